"""The corpus jobs: each applies one operator to the whole ``documents`` table.

Every job has the shape ``job(spark, data_dir) -> DataFrame``; ``data_dir`` holds the
tables as ``<name>.parquet``. The results are small rows per document (counts, flags
and SHA-256 digests of the operators' texts, spans or ids), for comparing runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecart.llm import (
    byte_bpe,
    decontamination,
    lexical_search,
    periodic_runs,
    perplexity,
    piece_bpe,
    private_data,
    repetition,
    secret_scan,
    simhash,
    substring_dedup,
    token_recount,
    toxicity,
)

#: Rank file of the vocabulary that documents are encoded with, and the model file of the other one.
VOCABULARY, PIECE_MODEL = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"

#: What tidying replaces, by pattern. An address begins where no such character comes before, so a run is tried once.
TIDY = {
    r"(?<![\w.+-])[\w.+-]++@[\w-]+(?:\.[\w-]+)+": "[address]",
    r"\d{9,}": "[number]",
    r"([!?*$%&#|])\1+": r"\1",
}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def rank_file(tokenizer_dir: str | None = None, name: str = VOCABULARY) -> bytes:
    """Content of a vocabulary's file; TOKENIZER_DIR names the default folder."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, name), "rb") as file:
        return file.read()


def _joined(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(
        F.transform(
            spans,
            lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")),
        ),
        ",",
    )


def secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document: numbers by kind, a digest of the plain ones, and all spans."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = secret_scan.add_secrets(docs).select("doc_id", "secrets.plain", "secrets.all")

    def count(kind: str) -> Column:
        return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in secret_scan.KINDS),
        F.sha2(_joined(F.col("plain")), 256).alias("base_sha256"),
        _joined(F.col("all")).alias("spans"),
    )


def token_ids_job(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokens of each document, with digests of its token ids and of the text they decode to."""
    ranks = rank_file(tokenizer_dir)
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = byte_bpe.add_token_ids(docs, ranks).select("doc_id", "token_ids")
    return byte_bpe.add_decoded_text(encoded, ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        byte_bpe.digest_of_ids(F.col("token_ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tidy_recount_job(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokens of each document before and after tidying, which edits it in many small places.

    Tidying masks mail addresses and long numbers and shortens runs of one mark.
    ``chars_encoded`` tells how much text the edits made to be encoded again.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    edited = token_recount.add_pattern_edits(docs, TIDY)
    return token_recount.recount_after_edits(edited, rank_file(tokenizer_dir)).select(
        "doc_id",
        F.col("recount.n_tokens_before").alias("n_tokens"),
        F.size("edits").cast("long").alias("n_edits"),
        F.col("recount.n_tokens").alias("n_tokens_after"),
        "recount.chars_encoded",
        F.sha2("recount.text", 256).alias("text_sha256"),
    )


def repetition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures of each document and whether it passes the quality rules."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return repetition.add_repetition(docs).select(
        "doc_id",
        *(
            f"quality.{name}"
            for name in (
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
                "base_failed",
                "kept",
                "repeat_share",
                "line_share",
            )
        ),
    )


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document; a fifth of the ids is held out from training."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = _table(spark, data_dir, "labels").where(~held_out)
    model = toxicity.train(docs, labels)
    scored = toxicity.add_toxicity(docs, model, name="score")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def private_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text with surrogates for its personal data, and how many there are."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return private_data.replace_private_data(docs, private_data.surrogate_key(spark))


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document, those in passages of 35 words that repeat, and a digest of the rest."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def benchmark_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document inside benchmark passages of ten words, and the items they are from."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_words(docs, _table(spark, data_dir, "benchmark"))
    n_hit = F.size("hits").cast("long")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def text_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of each document under a model of those labelled as good, and whether it passes."""
    labels = _table(spark, data_dir, "labels")
    return perplexity.judge_quality(
        _table(spark, data_dir, "documents"), labels.where("quality = 1").select("doc_id")
    )


def ranked_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item's words best."""
    return lexical_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def periodic_runs_summary(docs: DataFrame) -> DataFrame:
    """Periodic runs of each document: their number, the longest one, and digests of all and of the rest."""
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text")).select("doc_id", "runs.*")
    # The longest run; of equals the first one, and of these the one with the shortest period.
    longest = F.array_max(
        F.transform("found", lambda r: F.struct(r["length"], (-r["start"]).alias("s"), (-r["period"]).alias("p")))
    )
    lines = F.transform("found", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("found").cast("long").alias("n_runs"),
        (-F.col("longest.s")).alias("start"),
        "longest.length",
        (-F.col("longest.p")).alias("period"),
        F.expr("1000 * longest.length div -longest.p").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def piece_ids_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of each document, the bytes that they stand for, and digests of ids and decoded text."""
    model = rank_file(tokenizer_dir, PIECE_MODEL)
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = piece_bpe.add_pieces(docs, model).select("doc_id", "pieces.*")
    return piece_bpe.add_text_of_pieces(encoded, model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.element_at("offsets", -1).cast("long").alias("n_bytes"),
    )
