"""Removal of long passages that occur more than once in a corpus.

Documents are cut into blocks, and the corpus is searched for equal ones by counting
their hashes:

1. *Reference blocks.* Every text is cut where its own words say so: each window
   of ``window`` words picks the run of ``ANCHOR_WORDS`` words with the smallest
   hash as its anchor, and the neighbouring windows with one anchor form a block.
   Equal passages have equal anchors, so they are cut alike wherever they stand.
   The index counts the anchors and tells whether all blocks at one are equal.
2. *Factors.* A document's longest runs of blocks that the index holds more than
   once are its factors: all their windows occur elsewhere too.
3. *Factor boundaries.* A passage rarely ends with a block. Where an anchor has
   several different blocks, their windows are compared one by one.

Together the steps find exactly the windows that occur twice or more. No step
pairs documents, and popular anchors are counted before they are shuffled.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecart.llm.texts import flat_map, row_key, split_words, use_small_batches
from lakecart.session import checkpoint_dir, scratch_path

#: Words of an anchor.
ANCHOR_WORDS = 6
#: An odd base of the polynomial hashes modulo 2**64, and its inverse there.
BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 2**64)
#: A random number for each byte.
BYTE_VALUES = np.random.default_rng(35).integers(1, 2**64, 256, dtype=np.uint64)


@lru_cache(8)
def _powers(base: int, n: int) -> np.ndarray:
    """Powers 0 to n - 1 of a base modulo 2**64."""
    factors = np.full(n, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


class Words(NamedTuple):
    """A text's words joined by one space: where they start and end, and prefix hashes."""

    starts: np.ndarray
    ends: np.ndarray
    prefixes: np.ndarray

    def hashes(self, first: np.ndarray, n: np.ndarray | int) -> np.ndarray:
        """Hashes of n words from each first one, equal for equal words wherever they stand."""
        begin, end = self.starts[first], self.ends[first + n - 1]
        back = _powers(UNBASE, 1 << len(self.prefixes).bit_length())
        mixed = (self.prefixes[end] - self.prefixes[begin]) * back[begin]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ (mixed >> np.uint64(32))


def parse_words(text: str | None) -> Words:
    """Prepare a text's words for hashing any run of them."""
    joined = np.frombuffer(b" ".join(split_words(text)), dtype=np.uint8)
    spaces = np.flatnonzero(joined == 32)
    prefixes = np.zeros(len(joined) + 1, dtype=np.uint64)
    powers = _powers(BASE, 1 << len(prefixes).bit_length())
    np.cumsum(BYTE_VALUES[joined] * powers[: len(joined)], out=prefixes[1:])
    edge = [len(joined)] if len(joined) else []
    starts = np.concatenate([[0] if len(joined) else [], spaces + 1]).astype(np.int64)
    return Words(starts, np.concatenate([spaces, edge]).astype(np.int64), prefixes)


def cut_blocks(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """First and last window start, anchor hash and own hash of each block."""
    n_windows = len(words.starts) - window + 1
    if n_windows < 1:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    size = min(ANCHOR_WORDS, window)
    runs = words.hashes(np.arange(n_windows + window - size), size)
    choices = np.lib.stride_tricks.sliding_window_view(runs, window - size + 1)
    anchors = np.arange(n_windows) + choices.argmin(axis=1)
    cuts = np.flatnonzero(anchors[1:] != anchors[:-1])
    first = np.concatenate([[0], cuts + 1])
    last = np.concatenate([cuts, [n_windows - 1]])
    return first, last, runs[anchors[first]], words.hashes(first, last - first + window)


def repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """Runs of repeated windows of each text that has any: (key, factors).

    ``texts`` has the columns key and whole_text. ``factors`` holds structs (first, last),
    the first and last start of neighbouring windows whose words also start
    anywhere else, in the same text or another.
    """

    def blocks_of(text: str | None) -> tuple[np.ndarray, ...]:
        return cut_blocks(parse_words(text), window)

    def windows_of(text: str | None, edges: list[dict]) -> tuple[np.ndarray, ...]:
        ranges = [np.arange(edge["first"], edge["last"] + 1) for edge in edges]
        first = np.concatenate(ranges)
        anchors = np.repeat([edge["anchor"] for edge in edges], [len(r) for r in ranges])
        return first, anchors, parse_words(text).hashes(first, window)

    blocks = flat_map(texts, blocks_of, ["first", "last", "anchor", "block"])
    index = (
        blocks.groupBy("anchor")
        .agg(F.count("*").alias("n"), (F.min("block") != F.max("block")).alias("contested"))
        .where("n > 1")
        .select("anchor", "contested")
        .checkpoint()
    )
    known = blocks.join(index, "anchor")
    path = scratch_path(texts.sparkSession, "repeated-blocks")
    known.write.parquet(path)
    known = texts.sparkSession.read.parquet(path)

    contested = known.where("contested")
    place = F.xxhash64("key", "first")
    distinct = contested.groupBy("anchor", "block").agg(
        F.count("*").alias("n"), F.min(place).alias("place")
    )
    contested = contested.join(distinct, ["anchor", "block"])
    whole = known.where("NOT contested").select("key", "first", "last")
    whole = whole.union(contested.where("n > 1").select("key", "first", "last"))
    # One occurrence of each distinct block stands for all.
    edges = (
        contested.where(F.col("place") == place)
        .groupBy("key")
        .agg(F.collect_list(F.struct("first", "last", "anchor")).alias("edges"))
    )
    windows = flat_map(texts.join(edges, "key"), windows_of, ["first", "anchor", "words"])
    shared = windows.groupBy("anchor", "words").agg(F.count("*").alias("n")).where("n > 1")
    single = windows.join(shared, ["anchor", "words"], "left_semi")
    factors = whole.union(single.select("key", "first", F.col("first").alias("last")))
    return factors.groupBy("key").agg(F.collect_set(F.struct("first", "last")).alias("factors"))


def _cut(words: list[bytes], factors, window: int) -> tuple[int, str]:
    """Remove the words that repeated windows cover; their number and the kept text."""
    if factors is None or not len(factors):
        return 0, b" ".join(words).decode("utf-8", "surrogatepass")
    edge = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edge, [f["first"] for f in factors], 1)
    np.add.at(edge, [f["last"] + window for f in factors], -1)
    keep = np.cumsum(edge[:-1]) == 0
    kept = [word for word, stays in zip(words, keep.tolist(), strict=True) if stays]
    return len(words) - len(kept), b" ".join(kept).decode("utf-8", "surrogatepass")


def remove_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 35
) -> DataFrame:
    """Remove every word covered by a window of words that also starts anywhere else.

    Returns one row per document, with its id and text under their names: the text
    holds the kept words, joined by one space; ``n_words`` and ``n_removed`` (bigint)
    count the words before and those removed. Words are compared as they are. All
    occurrences go, the first included; windows are judged on the input. Repeated
    rows stay, and count as occurrences of each other. NULL and empty texts become
    empty texts of no words; texts of fewer words than a window stay whole.
    """

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def cut(texts: pd.Series, factors: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, factors, strict=True):
            words = split_words(text)
            rows.append((len(words), *_cut(words, found, window)))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    checkpoint_dir(docs.sparkSession)
    use_small_batches(docs.sparkSession)
    # The new name makes Spark see that all joins need the same shuffle of the texts.
    texts = docs.select(
        row_key(id_column, text_column).alias("key"), F.col(text_column).alias("whole_text")
    )
    parsed = texts.join(repeated_windows(texts, window), "key", "left")
    return parsed.select("key", cut("whole_text", "factors").alias("cut")).select(
        F.col("key.id").alias(id_column), F.col("cut.kept").alias(text_column), "cut.n_words", "cut.n_removed"
    )
