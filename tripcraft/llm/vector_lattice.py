"""Find near-equal embeddings by hashing them to points of the E8 lattice.

Random projections of a vector to eight dimensions are each decoded to the
nearest lattice points. A vector enters the cell of the nearest one and those
of the next nearest, and vectors that meet in a cell are compared by cosine.
In simulations this finds 99 % of the pairs with a cosine of 0.95 and nearly all
closer ones. For billions of vectors, a smaller spacing keeps cells small and
more tables keep the recall.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.llm.batches import read_table, whole_groups
from tripcraft.llm.components import connected_components
from tripcraft.llm.word_hashes import mix

COSINE = 0.95
TABLES = 4
#: Cells of each projection that a vector enters: its own and the neighbours nearest to it.
CELLS = 4
#: Lattice spacing, against unit vectors projected so that their mean length is 1.
SPACING = 0.5
#: Vectors of one cell that one task compares with as many others.
TILE = 1000


def lattice_points(points: np.ndarray) -> np.ndarray:
    """The four nearest candidates in E8 for each row of eight numbers, doubled to be whole, nearest first.

    E8 is made of the whole points with an even sum and of the same moved by one
    half. In each of the two parts the nearest point rounds every number, and
    where the sum is odd it rounds the least certain number the other way; the
    next nearest point differs in the rounding of the least certain ones.
    """
    found, distances = [], []
    rows = np.arange(len(points))
    for shift in (0.0, 0.5):
        moved = points - shift
        near = np.round(moved)
        error = moved - near
        order = np.argsort(-np.abs(error), axis=1)
        other = np.where(error >= 0, 1.0, -1.0)
        odd = near.sum(axis=1) % 2 != 0
        for second in (False, True):
            point = near.copy()
            first, then = order[:, 0], order[:, 1]
            turn = np.where(odd & second, then, first)
            turned = odd | second
            point[rows[turned], turn[turned]] += other[rows[turned], turn[turned]]
            both = ~odd & second
            point[rows[both], then[both]] += other[rows[both], then[both]]
            found.append(point + shift)
            distances.append(((points - found[-1]) ** 2).sum(axis=1))
    ranked = np.argsort(np.stack(distances, axis=1), axis=1, kind="stable")
    return (2 * np.stack(found, axis=1)[rows[:, None], ranked]).astype(np.int64)


def cells_of(vectors: np.ndarray, tables: int = TABLES, cells: int = CELLS, spacing: float = SPACING) -> np.ndarray:
    """For each unit vector, tables x cells names of lattice cells."""
    size = vectors.shape[1]
    draw = np.random.default_rng([8, size])
    found = []
    for table in range(tables):
        projection = draw.normal(size=(size, 8)) / np.sqrt(8)
        points = lattice_points(vectors @ projection / spacing)[:, :cells]
        names = np.full(points.shape[:2], 1 + table + tables * size, np.uint64)
        for place in range(8):
            names = mix(names + points[:, :, place].astype(np.uint64))
        found.append(names.astype(np.int64))
    return np.stack(found, axis=1)


def dealt_cells(vectors: DataFrame, tables: int, cells: int, spacing: float) -> DataFrame:
    """Each vector (id, copies, embedding) once per cell that it enters, as a unit vector with all of its cells."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(2).value_lengths().to_numpy()
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                values = part.column(2).flatten().to_numpy().astype(float).reshape(-1, length)
                values /= np.abs(values).max(axis=1, keepdims=True)
                values /= np.linalg.norm(values, axis=1, keepdims=True)
                names = cells_of(values, tables, cells, spacing).reshape(len(values), -1)
                at = np.repeat(np.arange(len(values)), names.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(at)),
                        part.column(1).take(pa.array(at)),
                        pa.array(names.ravel()),
                        pa.array([row.tobytes() for row in values]).take(pa.array(at)),
                        pa.array([row.tobytes() for row in names]).take(pa.array(at)),
                    ],
                    names=["id", "copies", "cell", "unit", "cells"],
                )

    return vectors.mapInArrow(run, "id long, copies long, cell long, unit binary, cells binary")


def first_meeting(ours: np.ndarray, theirs: np.ndarray, cell: int, cells: int) -> np.ndarray:
    """Whether a cell is the smallest that each pair of rows has in common, so that a pair counts once."""
    smallest = np.full(len(ours), np.iinfo(np.int64).max)
    for start in range(0, ours.shape[1], cells):
        for place in range(start, start + cells):
            own = ours[:, place]
            met = (own[:, None] == theirs[:, start : start + cells]).any(axis=1)
            smallest = np.where(met & (own < smallest), own, smallest)
    return smallest == cell


def compare_cells(members: DataFrame, cosine: float, cells: int) -> DataFrame:
    """Rows (id, links, root): the links that a vector has in one cell, and the smallest id they lead to there.

    members holds the rows of dealt_cells with tile, low and high: the vectors
    of a crowded cell are dealt into tiles, and tiles are compared in pairs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["cell", "low", "high"]):
            column = {name: table[name].to_numpy() for name in ("id", "copies", "cell", "tile", "low", "high")}
            units, names = table["unit"].to_pylist(), table["cells"].to_pylist()
            changed = np.any([np.diff(column[name]) != 0 for name in ("cell", "low", "high")], axis=0)
            starts = [0, *(np.flatnonzero(changed) + 1).tolist(), table.num_rows]
            found = []
            for start, end in zip(starts, starts[1:], strict=False):
                if end - start < 2:
                    continue
                unit = np.frombuffer(b"".join(units[start:end])).reshape(end - start, -1)
                near = unit @ unit.T >= cosine
                np.fill_diagonal(near, False)
                if column["low"][start] != column["high"][start]:
                    tile = column["tile"][start:end]
                    near &= tile[:, None] != tile
                if not near.any():
                    continue
                ids, copies = column["id"][start:end], column["copies"][start:end]
                left, right = np.nonzero(near)
                own = np.frombuffer(b"".join(names[start:end]), np.int64).reshape(end - start, -1)
                links = np.zeros(end - start, np.int64)
                for part in range(0, len(left), 200_000):
                    a, b = left[part : part + 200_000], right[part : part + 200_000]
                    first = first_meeting(own[a], own[b], column["cell"][start], cells)
                    np.add.at(links, a[first], copies[b[first]])
                roots, before = ids, None
                while before is None or (roots != before).any():
                    before = roots
                    roots = np.minimum(roots, np.where(near, roots, np.iinfo(np.int64).max).min(axis=1))
                kept = near.any(axis=1)
                found.append((ids[kept], links[kept], roots[kept]))
            parts = [np.concatenate([row[i] for row in found] or [np.empty(0, np.int64)]) for i in range(3)]
            yield pa.RecordBatch.from_arrays([pa.array(part) for part in parts], names=["id", "links", "root"])

    return (
        members.repartition("cell", "low", "high").sortWithinPartitions("cell", "low", "high")
        .mapInArrow(run, "id long, links long, root long")
    )


def link_vectors(
    vectors: DataFrame,
    key: str = "vec_id",
    embedding: str = "embedding",
    cosine: float = COSINE,
    tables: int = TABLES,
    cells: int = CELLS,
    spacing: float = SPACING,
) -> DataFrame:
    """Per vector row: its key, n_links, component_id and kept.

    Two vectors link if they meet in a cell and their cosine, in double
    precision, is large enough. Equal vectors always link and are compared with
    others once. Vectors that are null or zero or hold a null, an infinity or a
    NaN link with nothing; neither do vectors of different lengths. The key is a
    whole number; rows without one link only with equal vectors. Only the named
    columns are read.
    """
    usable = F.coalesce(
        F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists("embedding", lambda x: x != 0),
        F.lit(False),
    )
    rows = vectors.select(F.col(key).cast("long").alias("key"), F.col(embedding).alias("embedding")).withColumn("usable", usable)
    distinct = rows.where("usable").groupBy("embedding").agg(F.min("key").alias("id"), F.count("*").alias("copies")).checkpoint()
    dealt = dealt_cells(distinct.where("id is not null").select("id", "copies", "embedding"), tables, cells, spacing)
    crowded = dealt.groupBy("cell").count().where(F.col("count") > TILE).withColumnRenamed("cell", "crowded").checkpoint()
    tiles = F.coalesce(F.ceil(F.col("count") / TILE), F.lit(1))
    members = (
        dealt.join(crowded, F.col("cell") == F.col("crowded"), "left")
        .withColumns({"tile": F.pmod(F.xxhash64("id"), tiles), "other": F.explode(F.sequence(F.lit(0), tiles - 1))})
        .withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")})
        .drop("crowded", "count", "other")
    )
    found = compare_cells(members, cosine, cells).checkpoint()
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    judged = (
        distinct.join(counts, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
        .select(F.col("embedding").alias("equal"), "id", "copies", "links", "component")
    )
    component = F.coalesce("component", "id", "key")
    return rows.join(judged, F.col("usable") & (F.col("embedding") == F.col("equal")), "left").select(
        F.col("key").alias(key),
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("key") == component, F.lit(False)).alias("kept"),
    )


def near_equal_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's number of near-equal others and the group it belongs to."""
    return link_vectors(read_table(spark, folder, "embeddings"))
