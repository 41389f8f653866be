"""A manifest of a dataset that proves each row: hash trees over the rows of each source, and one over the sources.

Every row's hash is a leaf. Sixteen neighbours at a time are hashed to their
parent until one node is left. Windows over blocks of whole runs give each node
its siblings by fixed offsets, so a source of any size is hashed by many tasks.
A row's proof is the siblings of all nodes above it: with these alone, anyone who
holds the row can compute the root of the dataset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Neighbours hashed together.
RUN = 16
#: Nodes that one window holds, a multiple of RUN.
BLOCK = RUN**2
#: What a leaf is hashed from.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

SIBLINGS = "struct<before: string, after: string>"


def hash_of(*texts: Column) -> Column:
    """Lowercase hex SHA-256 of the texts, one after the other."""
    return F.sha2(F.concat(*texts), 256)


def row_hash(fields: list[Column]) -> Column:
    """The leaf of a row: each value with its length in bytes before it, so that no two rows read the same."""
    values = [field.cast("string") for field in fields]
    return hash_of(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values])


def in_order(rows: DataFrame, order: list[str]) -> DataFrame:
    """The rows (tree, ...) with their place in their tree from 0 on and the number n of rows in that tree.

    Tasks sort ranges of all rows, so that a large tree is numbered by many of
    them; the rows before a range are known from the counts of the ranges.
    """
    ranged = rows.repartitionByRange("tree", *order).withColumn("range", F.spark_partition_id()).checkpoint()
    ranges = Window.partitionBy("tree")
    before = F.sum("count").over(ranges.orderBy("range")) - F.col("count")
    counts = ranged.groupBy("tree", "range").count().select("tree", "range", before.alias("start"), F.sum("count").over(ranges).alias("n"))
    number = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order))
    return ranged.join(counts, ["tree", "range"]).withColumn("place", F.col("start") + number - 1).drop("range", "start")


def with_siblings(level: DataFrame) -> DataFrame:
    """The nodes (tree, n, place, node, ...) with the hashes before and after each one in its run of sixteen."""
    window = Window.partitionBy("tree", F.floor(F.col("place") / BLOCK)).orderBy("place")
    slot = F.col("place") % RUN
    length = F.least(F.lit(RUN), F.col("n") - F.col("place") + slot)
    before = [F.when(slot >= k, F.lag("node", k).over(window)) for k in range(RUN - 1, 0, -1)]
    after = [F.when(slot + k < length, F.lead("node", k).over(window)) for k in range(1, RUN)]
    return level.withColumns({"before": F.concat_ws("", *before), "after": F.concat_ws("", *after)})


def parents(level: DataFrame) -> DataFrame:
    """The next level: the first child of each run hashes the run; a node alone in its tree stays as it is."""
    first = with_siblings(level).where(F.col("place") % RUN == 0)
    return first.select(
        "tree",
        F.ceil(F.col("n") / RUN).alias("n"),
        F.floor(F.col("place") / RUN).alias("place"),
        F.when(F.col("n") > 1, hash_of(F.col("node"), F.col("after"))).otherwise(F.col("node")).alias("node"),
    )


def levels_above(leaves: DataFrame) -> list[DataFrame]:
    """All levels from the leaves up to one node for each tree."""
    levels = [leaves]
    most = leaves.agg(F.max("n")).first()[0] or 1
    while most > 1:
        levels.append(parents(levels[-1]).checkpoint())
        most = -(-most // RUN)
    return levels


def with_proofs(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest level with what its tree's top (tree, ...) knows, and with the siblings from itself to the root as `proof`.

    A run's first child takes over what the parent knows and hands it to the
    others through the window, so that a proof moves once for sixteen nodes.
    """
    known = [name for name in tops.columns if name != "tree"]
    above = levels[-1].select("tree", "place").join(tops, "tree")
    if len(levels) == 1:
        return levels[0].join(tops, "tree")
    for level in reversed(levels[:-1]):
        first = above.select("tree", (F.col("place") * RUN).alias("place"), F.struct(*known).alias("parent"))
        window = Window.partitionBy("tree", F.floor(F.col("place") / BLOCK)).orderBy("place")
        parent = F.last("parent", ignorenulls=True).over(window)
        own = F.when(F.col("n") > 1, F.array(F.struct("before", "after"))).otherwise(F.array().cast(f"array<{SIBLINGS}>"))
        above = (
            with_siblings(level.join(first, ["tree", "place"], "left")).withColumn("parent", parent)
            .select(*level.columns, *[F.col(f"parent.{name}") for name in known if name != "proof"], F.concat(own, "parent.proof").alias("proof"))
        )
    return above


def root_from(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with the siblings of its proof."""
    return F.aggregate(proof, leaf, lambda node, run: hash_of(run["before"], node, run["after"]))


def prove_rows(
    docs: DataFrame,
    key: str = "doc_id",
    source: str = "source",
    fields: tuple[str, ...] = FIELDS,
    received: dict[str, str] | None = None,
) -> DataFrame:
    """Per row: its key, leaf, subroot (of its source), root (of the dataset), proof, folded_root and verified.

    Leaves stand in the order of the keys, those with equal keys in the order of
    their hashes; rows without a key come first, as does the source of rows
    without one. Repeated rows are leaves of their own. For an empty table, no
    row is returned.

    received names, for fields that were sent elsewhere, the column with the value
    that arrived: folded_root is computed from the row as received, and verified
    tells whether it is the root, that is, whether the row arrived unchanged.
    """
    arrived = [F.col((received or {}).get(name, name)) for name in fields]
    leaves = docs.select(
        # Sorts like the source, with null first, and is never null.
        F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("tree"),
        F.col(key).alias("key"),
        row_hash([F.col(name) for name in fields]).alias("node"),
        row_hash(arrived).alias("received"),
    )
    levels = levels_above(in_order(leaves, ["key", "node", "received"]).checkpoint())
    subroots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("of"), "node")
    over_sources = levels_above(in_order(subroots, ["of"]).checkpoint())
    top = over_sources[-1].select("tree", F.col("node").alias("root"), F.array().cast(f"array<{SIBLINGS}>").alias("proof"))
    sources = with_proofs(over_sources, top).select(F.col("of").alias("tree"), F.col("node").alias("subroot"), "root", "proof")
    folded = root_from(F.col("received"), F.col("proof"))
    return (
        with_proofs(levels, sources)
        .select(F.col("key").alias(key), F.col("node").alias("leaf"), "subroot", "root", "proof", folded.alias("folded_root"))
        .withColumn("verified", F.col("folded_root") == F.col("root"))
    )


def proof_digest(proof: Column) -> Column:
    """One hash of all hashes in a proof, from the row's siblings up to those of its source."""
    return F.sha2(F.array_join(F.transform(proof, lambda run: F.concat(run["before"], run["after"])), ""), 256)
