"""Close fingerprints are linked however they are dealt to shards."""

from __future__ import annotations

from itertools import combinations

import numpy as np

from lakecart.llm import simhash


def roots_by_comparing_all(points: np.ndarray, max_bits: int) -> dict[int, int]:
    """The smallest point that each linked point can reach, by comparing all points."""
    root = points.copy()
    near = [np.flatnonzero(np.bitwise_count((points ^ p).view("uint64")) <= max_bits) for p in points]
    while True:
        after = np.array([root[some].min() for some in near])
        if (after == root).all():
            return {int(p): int(r) for p, r, some in zip(points, root, near, strict=True) if len(some) > 1}
        root = after


def test_families_that_no_ball_can_part(spark):
    noise = np.random.default_rng(7)
    alone = noise.integers(-(2**63), 2**63, 1500, dtype="int64")
    pairs = alone[:300] ^ np.int64(0b111)
    chain = alone[300] ^ np.cumsum(np.int64(7) << np.arange(0, 60, 3))
    middle = alone[301]
    family = [middle ^ np.uint64(sum(1 << bit for bit in bits)).view("int64") for bits in combinations(range(64), 2)]
    points = np.unique(np.concatenate([alone, pairs, chain, np.array(family, dtype="int64")]))

    tree = simhash.build_tree(np.sort(points.view("uint64")), 100, 3)
    leaves, todo = [], [tree]
    while todo:
        node = todo.pop()
        if isinstance(node, simhash.Leaf):
            leaves.append(node)
        else:
            todo += [node["inner"], node["outer"]]
    assert len(leaves) > 3 and max(leaf.blocks for leaf in leaves) > 3
    visited = simhash.shards_of(points.view("uint64"), tree, 3)
    sizes = np.bincount(np.concatenate([np.array(shards) for shards in visited]))
    assert sizes.max() < 500

    table = spark.createDataFrame([(int(p),) for p in points], "fingerprint long")
    found = simhash.link_fingerprints(table, 3, shard_rows=100, sample_rows=10_000)
    assert {row.node: row.root for row in found.collect() if row.node != row.root} == {
        p: r for p, r in roots_by_comparing_all(points, 3).items() if p != r
    }


def test_no_fingerprints(spark):
    assert simhash.link_fingerprints(spark.createDataFrame([], "fingerprint long")).count() == 0
