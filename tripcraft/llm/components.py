"""Connected components of a graph given by its links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Links that one task joins by itself at most; it needs some 100 bytes for each.
LINKS_AT_ONCE = 1_000_000


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All nodes of the links between a and b, and the smallest node that each can reach."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = places[: len(a)], places[len(a) :]
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        ends = np.sort([root[left], root[right]], axis=0)
        np.minimum.at(root, ends[1], ends[0])
        while (root[root] != root).any():
            root = root[root]
    return nodes, nodes[root]


def join_in_one_task(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for the links (a, b), without a shuffle."""
    kind = edges.schema["a"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is not None and table.num_rows:
            found = smallest_reachable(table["a"].to_numpy(), table["b"].to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(x, table["a"].type) for x in found], names=["node", "component"])

    return edges.coalesce(1).mapInArrow(run, f"node {kind}, component {kind}")


def connected_components(links: DataFrame, at_once: int = LINKS_AT_ONCE) -> DataFrame:
    """Rows (node, component) for every node of the links (a, b); a component is named by its smallest node.

    Up to at_once links are joined in one task. More are joined by shuffles,
    which alternate two steps until nothing changes: every node points its larger
    neighbours, then its smaller ones, to the smallest node it knows. The number
    of passes grows with the logarithm of the longest path. Links of a node to
    itself are ignored, so a node without others isn't returned.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    if edges.count() <= at_once:
        return join_in_one_task(edges).checkpoint()
    before = None
    while True:
        mark = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before = mark
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        edges = (
            both.join(least, F.col("a") == F.col("node"))
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
            .distinct()
        )
        least = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        edges = (
            edges.join(least, F.col("a") == F.col("node"))
            .where("b != least")
            .select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least)
            .distinct()
            .checkpoint()
        )
