"""Finds and removes benchmark passages in training documents, with built-in functions only.

Every ``window`` consecutive words of a benchmark item are one window; an item of
fewer words is one window as a whole. A training window that equals one of them
contains a *probe*, a shorter run of words, at a word number that a fixed step
divides. So only every few words one run is hashed and looked up in the broadcast
set of benchmark runs; hits are then verified word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecart.llm.texts import row_key
from lakecart.session import checkpoint_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Letters, digits and whatever is not ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The same words before A-Z are lowered.
ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Up to so many benchmark windows the set of probes is broadcast (about 100 bytes each).
BROADCAST_WINDOWS = 500_000


def normalised_words(text: Column) -> Column:
    """Words of a text with A-Z as a-z; NULL has none."""
    ascii_only = F.length(text) == F.octet_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.coalesce(F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def probe_size(words: int) -> tuple[int, int]:
    """Length of the probes for windows of so many words, and the step between them."""
    size = (words + 1) // 2
    return size, words - size + 1


def benchmark_windows(benchmark: DataFrame, item_column: str, text_column: str, window: int) -> DataFrame:
    """Distinct windows: (words, n, items), items being the ids of all items that hold it."""
    items = benchmark.select(F.col(item_column).alias("item"), normalised_words(F.col(text_column)).alias("w"))
    items = items.where(F.size("w") > 0).withColumn("n", F.least(F.size("w"), F.lit(window)))
    starts = F.explode(F.sequence(F.lit(1), F.size("w") - F.col("n") + 1))
    windows = items.select("item", "w", "n", starts.alias("at")).select("item", "n", F.slice("w", F.col("at"), F.col("n")).alias("words"))
    return windows.groupBy("words", "n").agg(F.collect_set("item").alias("items"))


def _text_probes(n: int) -> Column:
    """Hashes of a text's words ``w`` at every step, as an array of (n, at, probe)."""
    size, step = probe_size(n)
    starts = F.sequence(F.lit(0), F.size("w") - size, F.lit(step))
    return F.transform(
        F.when(F.size("w") >= size, starts).otherwise(F.array().cast("array<int>")),
        lambda at: F.struct(
            F.lit(n).alias("n"),
            at.alias("at"),
            F.xxhash64(F.slice("w", at + 1, size)).alias("probe"),
        ),
    )


def _benchmark_probes(windows: DataFrame, n: int) -> DataFrame:
    """Every probe that a step may pick from the benchmark's windows of n words."""
    size, step = probe_size(n)
    shifts = F.explode(F.sequence(F.lit(0), F.lit(step - 1)))
    return (
        windows.where(F.col("n") == n)
        .select("*", shifts.alias("shift"))
        .withColumn("probe", F.xxhash64(F.slice("words", F.col("shift") + 1, size)))
    )


def _probe_hits(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Where a benchmark window may stand in a text: (key, spots).

    A spot holds the window's words, the number of the text's word that it would
    start with, and the items it is from.
    """
    lengths = {row["n"]: row["count"] for row in windows.groupBy("n").count().collect()}
    if not lengths:
        return texts.select("key", F.array(F.struct(F.lit(0).alias("start"), "w")).alias("spots")).limit(0)
    table = reduce(DataFrame.union, [_benchmark_probes(windows, n) for n in sorted(lengths)])
    if sum(lengths.values()) <= BROADCAST_WINDOWS:
        table = F.broadcast(table)
    spots = (
        texts.select("key", F.explode(F.concat(*map(_text_probes, sorted(lengths)))).alias("p"))
        .select("key", "p.*")
        .join(table, ["n", "probe"])
        .select("key", F.struct((F.col("at") - F.col("shift")).alias("start"), "words", "items").alias("spot"))
    )
    return spots.where("spot.start >= 0").groupBy("key").agg(F.collect_set("spot").alias("spots"))


def find_benchmark_words(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    benchmark_text: str = "text",
    window: int = 10,
) -> DataFrame:
    """Add to each document what it shares with the benchmark.

    New columns (existing ones of these names are replaced): ``n_words``; ``hits``,
    the numbers (from 0) of the words inside any benchmark window; and ``items``,
    the ids as strings, sorted, of the items with such windows. NULL and empty
    texts, and an empty benchmark, give no hits. Items with a NULL id count for
    hits but aren't named. Repeated rows stay repeated.
    """
    checkpoint_dir(docs.sparkSession)
    windows = benchmark_windows(benchmark, item_column, benchmark_text, window).checkpoint()
    key = row_key(id_column, text_column)
    texts = docs.select(key.alias("key"), normalised_words(F.col(text_column)).alias("w"))
    spots = _probe_hits(texts, windows)
    rows = docs.select(key.alias("key"), F.struct("*").alias("doc")).join(spots, "key", "left")
    checked = rows.withColumn("w", normalised_words(F.col("doc")[text_column])).withColumn(
        "found",
        F.filter(
            F.coalesce("spots", F.array()),
            lambda s: F.slice("w", s["start"] + 1, F.size(s["words"])) == s["words"],
        ),
    )
    numbers = F.transform(
        "found", lambda s: F.sequence(s["start"], s["start"] + F.size(s["words"]) - 1)
    )
    items = F.flatten(F.transform("found", lambda s: s["items"].cast("array<string>")))
    return checked.select(
        "doc.*",
        F.struct(
            F.size("w").cast("long").alias("n_words"),
            F.array_distinct(F.flatten(numbers)).alias("hits"),
            F.array_sort(F.array_distinct(items)).alias("items"),
        ).alias("_found"),
    ).withColumns({name: F.col("_found")[name] for name in ("n_words", "hits", "items")}).drop("_found")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, spans_only: bool = False, **columns
) -> DataFrame:
    """Remove benchmark passages from the documents, whose columns stay as they are.

    Drops every document with a hit; with ``spans_only`` it keeps all documents and
    cuts the hit words, each with the other characters before it. ``columns`` are
    the further arguments of :func:`find_benchmark_words`.
    """
    text_column = columns.get("text_column", "text")
    kept = docs.select("*", F.struct("*").alias("_doc"))
    found = find_benchmark_words(kept, benchmark, **columns)
    if not spans_only:
        return found.where(F.size("hits") == 0).select("_doc.*")
    text = F.col("_doc")[text_column]
    pieces = F.regexp_extract_all(text, F.lit(rf"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*{ANY_CASE}"), F.lit(0))
    rest = F.regexp_extract(text, r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*\z", 0)
    flags = F.map_from_arrays("hits", "hits")
    cut = F.concat(
        F.array_join(F.filter(pieces, lambda piece, at: ~F.map_contains_key(flags, at)), ""), rest
    )
    return found.select("_doc.*", F.when(F.size("hits") > 0, cut).otherwise(text).alias("_text")).withColumn(
        text_column, F.col("_text")
    ).drop("_text")
