"""Text quality by a language model: how much a text surprises a model of trusted text.

The model predicts each word from the two before it, by interpolated modified
Kneser-Ney smoothing. Words are kept as they are, in any script, and n-grams are
counted over all trusted texts. The table of n-grams grows with the texts, so it stays
in Spark: each document's distinct n-grams are joined with it.

The table is made so that one join is enough. A word's log-probability is a sum: what
its n-grams of each size add to the shorter ones (``gain``) and what the contexts
before it leave to shorter n-grams (``rest``). N-grams that the table lacks add
nothing, so a document's score is the sum over those that it has.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecart.llm.texts import flat_map, use_small_batches
from lakecart.session import checkpoint_dir, scratch_path

#: Words of the longest n-grams.
ORDER = 3
#: Words; marks count as words, and so do single characters of scripts that don't part words by spaces.
UNSPACED = "฀-໿က-႟ក-៿぀-ヿ㐀-䶿一-鿿\U00020000-\U0003ffff"
WORD = re.compile(rf"[^\W{UNSPACED}]+|\S")
#: Numbers that stand for a text's start and end, and the base of the n-grams' polynomial hashes.
START, END, BASE = 1, 2, np.uint64(0x9E3779B97F4A7C15)
#: Discounts for n-grams seen once, twice and more often, where a corpus has too few to estimate them.
USUAL_DISCOUNTS = (0.5, 1.0, 1.5)
#: Parts that each language's documents are split into when they meet their limit.
PARTS = 64


class Model(NamedTuple):
    """``grams`` has the columns (gram, gain, rest, seen), the last one being its count in the texts.

    ``unknown`` is the log-probability of a new word, and ``spread`` the standard
    deviation of a word's log-probability in the trusted texts.
    """

    grams: DataFrame
    unknown: float
    spread: float


def hash_grams(text: str | None) -> list[np.ndarray]:
    """Hashes of the n-grams of each size that end at the text's start, its words and its end."""
    words = np.array(WORD.findall(text or ""), dtype=object)
    own = pd.util.hash_array(words, categorize=False) if len(words) else np.empty(0, dtype=np.uint64)
    own = np.concatenate([np.full(ORDER, START, np.uint64), own, np.full(1, END, np.uint64)])
    n, sizes = len(words) + 2, [own]
    for _ in range(1, ORDER):
        sizes.append(sizes[-1][:-1] * BASE + own[len(own) - len(sizes[-1]) + 1 :])
    return [grams[len(grams) - n :].view(np.int64) for grams in sizes]


def _with_contexts(text: str | None) -> tuple[np.ndarray, ...]:
    """For each word and the end: its n-grams by size, then those that end before it."""
    sizes = hash_grams(text)
    return *(grams[1:] for grams in sizes), *(grams[:-1] for grams in sizes[:-1])


def _distinct(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(np.concatenate(hash_grams(text)), return_counts=True)


def _discounts(once: int, twice: int, thrice: int, four: int) -> tuple[float, ...]:
    """What modified Kneser-Ney takes off counts of one, two and more, from how many n-grams have each count."""
    if not (once and twice and thrice):
        return USUAL_DISCOUNTS
    part = once / (once + 2 * twice)
    found = (1 - 2 * part * twice / once, 2 - 3 * part * thrice / twice, 3 - 4 * part * four / thrice)
    return found if all(0 < cut < i + 1 for i, cut in enumerate(found)) else USUAL_DISCOUNTS


def _count_levels(texts: DataFrame) -> list[DataFrame]:
    """Counts of the n-grams of each size, shortest first: (g1.., c1.., n, seen).

    ``g1..`` are the n-gram's endings by size and ``c1..`` those of its context.
    Shorter n-grams count (``n``) in how many different longer ones they end.
    """
    ends, contexts = [f"g{i + 1}" for i in range(ORDER)], [f"c{i + 1}" for i in range(ORDER - 1)]
    level = flat_map(texts, _with_contexts, [*ends, *contexts]).withColumn("seen", F.lit(1))
    levels = []
    for size in range(ORDER, 0, -1):
        others = [*ends[: size - 1], *contexts[: size - 1]]
        level = level.groupBy(f"g{size}").agg(
            F.count("*").alias("n"), F.sum("seen").alias("seen"), *(F.first(name).alias(name) for name in others)
        ).checkpoint()
        levels.insert(0, level)
    return levels


def train(texts: DataFrame) -> Model:
    """Fit the model to whole trusted texts; ``texts`` has the columns (key, text).

    NULL and empty texts add nothing. Without any text all words are unknown.
    """
    checkpoint_dir(texts.sparkSession)
    levels = _count_levels(texts.where("text != ''"))
    lower, tables = None, []
    unknown = spread = 0.0
    for size, level in enumerate(levels, 1):
        gram, context = F.col(f"g{size}"), f"c{size - 1}"
        rare = level.agg(F.count("*"), *(F.count_if(F.col("n") == i) for i in range(1, 5))).first()
        cuts = F.array(*map(F.lit, _discounts(*rare[1:])))
        level = level.withColumn("cut", F.get(cuts, F.least("n", F.lit(3)).cast("int") - 1))
        sums = [F.sum("n").alias("total"), F.sum("cut").alias("all_cut"), F.sum("seen").alias("context_seen")]
        if size == 1:
            total, all_cut, _ = level.agg(*sums).first()
            if not total:
                break
            unknown = float(np.log(all_cut / total / (rare[0] + 1)))
            level = level.withColumns({"total": F.lit(total), "all_cut": F.lit(all_cut), "low": F.lit(1 / (rare[0] + 1))})
        else:
            of_contexts = level.groupBy(context).agg(*sums)
            rest = F.log(F.col("all_cut") / F.col("total"))
            tables.append(of_contexts.select(F.col(context).alias("gram"), F.lit(0.0).alias("gain"), rest.alias("rest"), F.col("context_seen").alias("seen")))
            level = level.join(of_contexts, context).join(lower, f"g{size - 1}")
        left = F.col("all_cut") / F.col("total") * F.col("low")
        chance = (F.col("n") - F.col("cut")) / F.col("total") + left
        level = level.withColumns({"chance": chance, "gain": F.log(chance / left)}).checkpoint()
        tables.append(level.select(gram.alias("gram"), "gain", F.lit(0.0).alias("rest"), "seen"))
        lower = level.select(gram, F.col("chance").alias("low"))
        if size == ORDER:
            log = F.log("chance")
            n, first, second = level.agg(F.sum("seen"), F.sum(log * F.col("seen")), F.sum(log * log * F.col("seen"))).first()
            spread = float(max(0.0, second / n - (first / n) ** 2) ** 0.5)
    if not tables:
        return Model(texts.sparkSession.createDataFrame([], "gram long, gain double, rest double, seen long"), unknown, spread)
    grams = tables[0]
    for table in tables[1:]:
        grams = grams.union(table)
    merged = grams.groupBy("gram").agg(F.sum("gain").alias("gain"), F.sum("rest").alias("rest"), F.max("seen").alias("seen"))
    return Model(merged, unknown, spread)


def score_texts(texts: DataFrame, model: Model) -> DataFrame:
    """What each text's known n-grams add to its log-probability: (key, score, others_score).

    ``others_score`` passes over n-grams that no other trusted text has. It is what a
    trusted text would get from a model that hasn't seen it. Texts without known
    n-grams are left out; texts of the same key are added up.
    """
    found = flat_map(texts, _distinct, ["gram", "n"]).join(model.grams, "gram")
    adds = F.col("n") * (F.col("gain") + F.col("rest"))
    return found.groupBy("key").agg(
        F.sum(adds).alias("score"), F.sum(F.when(F.col("seen") > F.col("n"), adds).otherwise(0.0)).alias("others_score")
    )


@F.pandas_udf(T.LongType())
def count_words(texts: pd.Series) -> pd.Series:
    """Words of each text and its end; 0 for NULL and empty texts."""
    return pd.Series([len(WORD.findall(text)) + 1 if text else 0 for text in texts], dtype="int64")


def _perplexity(score: Column, model: Model) -> Column:
    """Perplexity per word as a struct (value, least), from a text's score and ``words``."""
    mean = -(score / F.col("words") + model.unknown)
    error = 2 * model.spread / F.sqrt("words")
    return F.when(F.col("words") > 0, F.struct(F.exp(mean).alias("value"), F.exp(mean - error).alias("least")))


def judge_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    quantile: float = 0.99,
    tolerance: float = 1.1,
) -> DataFrame:
    """Judge each document by a model of the trusted ones: (id, language, perplexity, limit, kept).

    ``trusted_ids`` has one column, the ids of trusted documents. A document is kept
    if its perplexity, at the lower end of its error range, is at most ``limit``:
    ``tolerance`` times the quantile of its language's trusted documents, or of all
    trusted ones where its language has none or is NULL. The range is two standard
    errors wide, as a short text says little about its quality. Trusted documents are
    scored as if the model hadn't seen them, so the limit suits new ones. Documents
    without text have no perplexity and aren't kept; without any trusted text, all
    others are. Repeated rows stay repeated.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    trusted = trusted_ids.toDF("id").where("id IS NOT NULL").distinct()
    rows = docs.select(
        F.xxhash64(id_column, text_column).alias("key"),
        F.col(text_column).alias("text"),
        F.col(id_column).alias("id"),
        F.col(language_column).alias("language"),
    )
    model = train(rows.join(trusted, "id", "left_semi").select("key", "text"))

    scores = score_texts(rows.where("text != ''").select("key", "text"), model)
    short = rows.select("key", "id", "language", count_words("text").alias("words")).checkpoint()
    copies = short.groupBy("key").agg(F.count("*").alias("copies"))
    path = scratch_path(spark, "perplexity")
    own = F.when(F.col("known"), F.col("others_score")).otherwise(F.col("score"))
    (
        short.join(copies.join(scores, "key"), "key", "left")
        .join(trusted.withColumn("known", F.lit(True)), "id", "left")
        .withColumn("perplexity", _perplexity(F.coalesce(own / F.col("copies"), F.lit(0.0)), model))
        .select("id", "language", "perplexity.*")
        .write.parquet(path)
    )
    scored = spark.read.parquet(path)
    known = scored.join(trusted, "id", "left_semi")
    limit = F.percentile_approx("value", quantile, 1000) * tolerance
    by_language = known.where("language IS NOT NULL").groupBy("language").agg(limit.alias("own_limit"))
    overall = known.agg(limit.alias("limit")).first()["limit"]
    # A language may have most of the documents, so its limit is copied to each part of them.
    by_language = by_language.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    parted = scored.withColumn("part", F.pmod(F.xxhash64("id", "value"), F.lit(PARTS)).cast("int"))
    judged = parted.join(by_language, ["language", "part"], "left").withColumn(
        "limit", F.coalesce("own_limit", F.lit(overall).cast("double"), F.lit(float("inf")))
    )
    return judged.select(
        F.col("id").alias(id_column),
        F.col("language").alias(language_column),
        F.col("value").alias("perplexity"),
        "limit",
        F.coalesce(F.col("least") <= F.col("limit"), F.lit(False)).alias("kept"),
    )
