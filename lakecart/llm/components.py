"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecart.session import checkpoint_dir


def _edge_sum(edges: DataFrame) -> tuple:
    """Count and checksum of a set of links, equal for equal sets."""
    return tuple(
        edges.agg(
            F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))
        ).first()
    )


def _rehang(links: DataFrame, only_smaller: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them (or to the node itself).

    ``links`` holds (node, near). With ``only_smaller`` the neighbours below the
    node and the node itself are rehung, else the neighbours above it.
    """
    if only_smaller:
        links = links.where("near < node")
    least = links.groupBy("node").agg(F.min("near").alias("least"))
    least = least.select("node", F.least("node", "least").alias("root"))
    moved = links.join(least, "node")
    if only_smaller:
        near = moved.where("near > root").select(F.col("near").alias("node"), "root")
        return near.union(least)
    return moved.where("near > node").select(F.col("near").alias("node"), "root")


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node that it can reach.

    ``links`` has two columns of one type, the ends of each link; order and
    repeats don't matter, links of a node to itself and NULL ends are ignored.
    Returns (node, root) for each node with a link to another; root is the
    smallest reachable node. An empty link table gives an empty result.

    Alternates between hanging larger and smaller neighbours on each node's
    smallest neighbour, which needs a number of steps in the logarithm of the
    longest chain. The links never outnumber the original ones, and each step
    is stored in the shared checkpoint folder, so a lost executor costs one step.
    """
    checkpoint_dir(links.sparkSession)
    a, b = links.columns
    edges = (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .distinct()
        .checkpoint()
    )
    before = None
    while (now := _edge_sum(edges)) != before:
        before = now
        both = edges.select("node", F.col("root").alias("near")).union(
            edges.select(F.col("root").alias("node"), F.col("node").alias("near"))
        )
        large = _rehang(both, only_smaller=False).distinct()
        small = _rehang(large.withColumnRenamed("root", "near"), only_smaller=True)
        edges = small.distinct().checkpoint()
    return edges
