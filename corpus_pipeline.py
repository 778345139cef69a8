"""Prepares the ``documents`` table for training a language model.

The stages run one after the other, each on all documents that the previous one
kept. Their results are stored in the shared checkpoint folder, so a lost executor
repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecart.llm import byte_bpe, decontamination, private_data, simhash, toxicity
from lakecart.llm.jobs import rank_file
from lakecart.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score as toxic; the classifier is trained on the labelled ones."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = toxicity.train(docs, labels)
    scored = toxicity.add_toxicity(docs.select(F.struct("*").alias("doc"), "text"), model)
    return scored.where("toxicity < 0.5").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return decontamination.drop_contaminated(docs, benchmark)


def replace_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put surrogates in the place of personal data."""
    columns = docs.columns
    replaced = private_data.replace_private_data(docs, private_data.surrogate_key(spark))
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each text's token ids and their number."""
    encoded = byte_bpe.add_token_ids(docs, rank_file())
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("private data", replace_private_data),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return what the last one gives."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
