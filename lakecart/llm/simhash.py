"""Near-duplicate documents by SimHash fingerprints, searched with vantage-point trees.

A fingerprint holds one bit per position: 1 where over half of the document's
word shingles have a 1 in their hash. Similar documents differ in few bits.

To find all pairs within a few bits, distinct fingerprints are dealt to shards
by a vantage-point tree: each tree node compares a fingerprint with one vantage
point and sends it inside or outside a ball. By the triangle inequality two
fingerprints within ``max_bits`` can only be parted if the outer one lies at most
``max_bits`` beyond the ball's surface, so exactly those also visit the inside.
Every close pair thus meets in some shard, and shards prune with trees of their own.
A large family of near copies can't be parted by any ball. It is cut into blocks, and
each two blocks meet in a shard of their own, so no task gets the whole family.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecart.llm.components import connected_components
from lakecart.llm.texts import row_key, split_words, use_small_batches
from lakecart.session import checkpoint_dir

#: Fingerprints that a tree node compares directly instead of splitting further.
LEAF_SIZE = 256
#: Spreads similar fingerprints over blocks; any large odd number would do.
BLOCK_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of a text, as a signed number; 0 for a text without words.

    A-Z count as a-z. Shingles are joined by one space and hashed by XXH64 with
    seed 42, repeats included; a text of fewer words is one shingle.
    """
    words = [word.lower() for word in split_words(text)]
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
        axis=0, dtype=np.int64
    )
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def add_fingerprint(
    docs: DataFrame, text_column: str = "text", shingle_words: int = 3, name: str = "fingerprint"
) -> DataFrame:
    """Add each document's SimHash fingerprint as a bigint column."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    use_small_batches(docs.sparkSession)
    return docs.withColumn(name, of(F.col(text_column)))


def _distance(points: np.ndarray, other) -> np.ndarray:
    return np.bitwise_count(points ^ other)


def _vantage_point(points: np.ndarray) -> tuple[np.uint64, int]:
    """The candidate whose distances to a few points spread most, and the ball's radius."""
    tried = points[:: max(1, len(points) // 8)][:8]
    seen = points[:: max(1, len(points) // 512)]
    best = max(tried, key=lambda p: float(_distance(seen, p).std()))
    return best, int(np.median(_distance(seen, best)))


class Leaf(NamedTuple):
    """A tree's leaf: its points are cut into ``blocks``; its shards are numbered from ``first``."""

    first: int
    blocks: int

    def shards_of(self, block: int) -> list[int]:
        """The shards that a block visits: one for each other block, or the only one."""
        if self.blocks == 1:
            return [self.first]
        pairs = [(min(block, other), max(block, other)) for other in range(self.blocks) if other != block]
        return [self.first + high * (high - 1) // 2 + low for low, high in pairs]


def build_tree(sample: np.ndarray, leaf_points: int, max_bits: int, numbers: Iterator[int] | None = None) -> dict | Leaf:
    """A vantage-point tree whose leaves, or their blocks, hold about ``leaf_points`` of the sample."""
    numbers = numbers or count()
    blocks = 1
    if len(sample) > leaf_points:
        point, radius = _vantage_point(sample)
        far = _distance(sample, point)
        inner, outer = sample[far <= radius + max_bits], sample[far > radius]
        if max(len(inner), len(outer)) <= 0.9 * len(sample):
            return {
                "point": point,
                "radius": radius,
                "inner": build_tree(inner, leaf_points, max_bits, numbers),
                "outer": build_tree(outer, leaf_points, max_bits, numbers),
            }
        blocks = -(-len(sample) // leaf_points)
    first = next(numbers)
    for _ in range(blocks * (blocks - 1) // 2 - 1):
        next(numbers)
    return Leaf(first, blocks)


def shards_of(points: np.ndarray, tree: dict | Leaf, max_bits: int) -> list[list[int]]:
    """For each point the numbers of the shards that it visits."""
    visited: list[list[int]] = [[] for _ in points]
    todo = [(tree, np.arange(len(points)))]
    while todo:
        node, rows = todo.pop()
        if isinstance(node, Leaf):
            blocks = (points[rows] * BLOCK_FACTOR >> np.uint64(32)) % np.uint64(node.blocks)
            for block in np.unique(blocks):
                shards = node.shards_of(int(block))
                for row in rows[blocks == block]:
                    visited[row].extend(shards)
        elif len(rows):
            far = _distance(points[rows], node["point"])
            todo.append((node["inner"], rows[far <= node["radius"] + max_bits]))
            todo.append((node["outer"], rows[far > node["radius"]]))
    return visited


def _flood(rest: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """Groups of points that are joined by chains of close pairs, each with two points or more.

    Memory stays in proportion to the points: found points leave the rest at once.
    """
    while len(rest) > 1:
        group, rest, at = [rest[0]], rest[1:], 0
        while at < len(group) and len(rest):
            near = _distance(rest, group[at]) <= max_bits
            if near.any():
                group.extend(rest[near])
                rest = rest[~near]
            at += 1
        if len(group) > 1:
            yield np.array(group)


def close_groups(points: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """Groups of close points in a shard, found by splitting it with vantage points.

    Groups may overlap; joined where they do, they are the exact components.
    """
    todo = [points]
    while todo:
        part = todo.pop()
        if len(part) > LEAF_SIZE:
            point, radius = _vantage_point(part)
            far = _distance(part, point)
            inner, outer = part[far <= radius + max_bits], part[far > radius]
            if max(len(inner), len(outer)) <= 0.9 * len(part):
                todo += [inner, outer]
                continue
        yield from _flood(part, max_bits)


def link_fingerprints(
    points: DataFrame, max_bits: int = 3, shard_rows: int = 50_000, sample_rows: int = 100_000
) -> DataFrame:
    """Components of distinct fingerprints that chains of close pairs join.

    ``points`` has one bigint column of distinct fingerprints without NULLs. Returns
    (node, root) for every fingerprint that has a close partner. The tree that
    deals out the shards is built from at most about ``sample_rows`` fingerprints;
    it only steers the balance: which pairs are found doesn't depend on it.
    """
    column = points.columns[0]
    n = points.count()
    shards = max(1, min(n // shard_rows, sample_rows // 20))
    tree = Leaf(0, 1)
    if shards > 1:
        picked = points.where(
            F.pmod(F.xxhash64(column), F.lit(max(1, n // sample_rows))) == 0
        ).toPandas()[column]
        sample = np.sort(picked.to_numpy(dtype="int64")).view("uint64")
        tree = build_tree(sample, max(20, len(sample) // shards), max_bits)

    @F.pandas_udf("array<long>")
    def visited(values: pd.Series) -> pd.Series:
        return pd.Series(shards_of(values.to_numpy(dtype="int64").view("uint64"), tree, max_bits))

    def links(shard: pd.DataFrame) -> pd.DataFrame:
        groups = list(close_groups(shard["point"].to_numpy(dtype="int64").view("uint64"), max_bits))
        if not groups:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        ends = np.concatenate([np.stack([g, np.full(len(g), g.min())]) for g in groups], axis=1)
        return pd.DataFrame(np.unique(ends.view("int64"), axis=1).T, columns=["a", "b"])

    dealt = points.select(
        F.col(column).alias("point"), F.explode(visited(F.col(column))).alias("shard")
    )
    return connected_components(dealt.groupBy("shard").applyInPandas(links, "a long, b long"))


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_bits: int = 3,
) -> DataFrame:
    """One row per document: (id, text_hash, fingerprint, root, component_id).

    ``root`` is the smallest fingerprint of the document's group.
    ``component_id`` is the smallest id among the documents that chains of
    fingerprints within ``max_bits`` join to this one, itself included. NULL and
    empty texts have fingerprint 0 and are linked like others. NULL ids never
    become a component's id unless all its ids are NULL. Repeated rows stay repeated.
    """
    checkpoint_dir(docs.sparkSession)
    keyed = docs.select(row_key(id_column, text_column).alias("key"), F.col(text_column).alias("text"))
    signed = (
        add_fingerprint(keyed, "text", shingle_words)
        .select("key.id", "key.text_hash", "fingerprint")
        .checkpoint()
    )
    points = signed.groupBy("fingerprint").agg(F.min("id").alias("least_id")).checkpoint()
    roots = link_fingerprints(points.select("fingerprint"), max_bits)
    rooted = points.join(roots, points["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root")
    )
    components = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = rooted.join(components, "root").select("fingerprint", "root", "component_id")
    return signed.join(named, "fingerprint").select(
        "id", "text_hash", "fingerprint", "root", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_bits: int = 3,
) -> DataFrame:
    """Keep one document of each near-duplicate group, with all its columns.

    The one with the smallest id stays (NULL ids last; then the smallest text
    hash). Of rows repeated with id and text, one stays.
    """
    groups = near_duplicate_groups(docs, id_column, text_column, shingle_words, max_bits)
    order = F.struct(F.col("id").isNull(), "id", "text_hash")
    first = groups.groupBy("root").agg(F.min(order).alias("first"))
    kept = first.select(F.struct("first.id", "first.text_hash").alias("key"))
    rows = docs.select(row_key(id_column, text_column).alias("key"), F.struct("*").alias("doc"))
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")
