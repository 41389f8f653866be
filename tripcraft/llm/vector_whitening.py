"""Whiten embeddings: turn them onto their main axes and give every axis the same spread.

Entries are first rounded to whole steps. Vectors that are then equal are grouped,
so that the model is fitted on each different vector once, weighted by how often
it stands in the table, and each is whitened once, whatever its number of copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.llm.batches import read_table

#: Steps per unit, and what is added to make the numbers of usual entries positive.
STEPS, OFFSET = 64, 1_000_000
COMPONENTS = 32
#: Parts into which the copies of one vector are dealt.
SALTS = 256
#: An axis with less than this share of the whole spread is rounding noise.
NOISE = 1e-13
LONG = np.iinfo(np.int64)


@dataclass(frozen=True)
class Space:
    """The model for vectors of one length: their number, the exact sums of their entries, and the axes."""

    n: int
    sums: list[int]
    axes: np.ndarray
    spreads: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """The vectors less their mean, without rounding the large parts of either."""
        whole = np.array([total // self.n for total in self.sums])
        rest = np.array([total % self.n / self.n for total in self.sums])
        return (x - whole) - rest

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.axes / np.sqrt(self.spreads)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Per vector the sum of (n * x - sum) squared, exact; None where it exceeds a long."""
        rough = (np.abs(self.centred(x)).max(axis=1, initial=0) * self.n) ** 2 * max(x.shape[1], 1)
        kind = np.int64 if rough.max(initial=0) < LONG.max / 2 and self.n * int(np.abs(x).max(initial=0)) < LONG.max / 2 else object
        exact = ((x.astype(kind) * self.n - np.array(self.sums, kind)) ** 2).sum(axis=1).tolist()
        return [value if value <= LONG.max else None for value in exact]


def in_steps(embedding: Column) -> Column:
    """The entries as whole steps; null if the vector or an entry is null, not finite, or too large for a long."""
    steps = F.transform(embedding, lambda c: F.when(F.abs(c) < float(2**56), F.floor(c.cast("double") * STEPS) + OFFSET))
    return F.when(F.forall(steps, lambda x: x.isNotNull()), steps)


def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """Per length of vector in a batch: the length, its rows, and their column x as a matrix."""
    for batch in batches:
        lengths = batch.column("x").value_lengths().to_numpy()
        for length in np.unique(lengths):
            part = batch.filter(pa.array(lengths == length))
            yield int(length), part, part.column("x").flatten().to_numpy().reshape(-1, length)


def totals(vectors: DataFrame, of: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """Per length of vector, the sum of the matrices that `of` (length, x, weights) makes of all batches.

    Every task adds up its own batches, and then the rows of a matrix are added
    up apart from each other. What reaches the driver depends on the length only.
    """

    def as_batch(sums: dict[tuple[int, int], np.ndarray]) -> pa.RecordBatch:
        lengths, rows = ([key[i] for key in sums] for i in (0, 1))
        columns = [pa.array(lengths, pa.int64()), pa.array(rows, pa.int64()), pa.array(list(sums.values()), pa.list_(pa.float64()))]
        return pa.RecordBatch.from_arrays(columns, names=["length", "row", "total"])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for length, part, x in matrices(batches):
            found[length] = found.get(length, 0) + of(length, x, part.column("weight").to_numpy().astype(float))
        yield as_batch({(length, i): row for length, total in found.items() for i, row in enumerate(total)})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for length, i, total in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                found[length, i] = found.get((length, i), 0) + np.array(total)
        yield as_batch(found)

    shape = "length long, row long, total array<double>"
    rows = vectors.select("x", "weight").mapInArrow(multiply, shape).repartition("length", "row").mapInArrow(add_up, shape).collect()
    lengths = {row.length for row in rows}
    return {length: np.array([row.total for row in sorted(rows) if row.length == length]) for length in lengths}


def covariance(vectors: DataFrame, numbers: dict[int, int], of: Callable[[int, np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """Per length, the weighted covariance of what `of` makes of the vectors, centred before it is multiplied."""
    sums = totals(vectors, lambda length, x, weights: weights[None] @ of(length, x))
    means = {length: total[0] / numbers[length] for length, total in sums.items()}

    def products(length: int, x: np.ndarray, weights: np.ndarray) -> np.ndarray:
        off = of(length, x) - means[length]
        return (off * weights[:, None]).T @ off / numbers[length]

    return totals(vectors, products)


def fit_spaces(vectors: DataFrame, components: int = COMPONENTS) -> dict[int, Space]:
    """A model for each length of the vectors (x, weight)."""
    entries = vectors.select(F.posexplode("x"), "weight", F.size("x").alias("length"))
    exact = F.sum(F.col("col").cast("decimal(38,0)") * F.col("weight").cast("decimal(20,0)"))
    rows = entries.groupBy("length", "pos").agg(exact.alias("total"), F.sum("weight").alias("n")).orderBy("length", "pos").collect()
    sums: dict[int, list[int]] = {}
    for row in rows:
        sums.setdefault(row.length, []).append(int(row.total))
    numbers = {row.length: row.n for row in rows}
    none = np.empty(0)
    centres = {length: Space(numbers[length], total, none, none, none) for length, total in sums.items()}
    spaces = {}
    for length, spread in covariance(vectors.where(F.size("x") > 0), numbers, lambda length, x: centres[length].centred(x)).items():
        values, axes = np.linalg.eigh(spread)
        order = [i for i in np.argsort(-values) if values[i] > NOISE * np.trace(spread)][:components]
        spaces[length] = Space(numbers[length], sums[length], axes[:, order], values[order], values[order] / np.trace(spread))
    return spaces


def whiten(
    vectors: DataFrame, key: str = "vec_id", embedding: str = "embedding", weighted: bool = True, components: int = COMPONENTS
) -> DataFrame:
    """Per vector: its key, n (vectors fitted on), deviation, whitened and explained (arrays by component), identity_error.

    Vectors that are null or hold a null, an entry that is not finite or one too
    large for a long are left out, as are those without entries. weighted=False
    counts equal vectors once in the fit. Vectors of another length are a space
    of their own. A component without spread is left out, so the arrays are
    shorter where there are fewer different vectors than components, and empty
    where all vectors are equal. deviation is the exact sum
    of (n * x - sum of all x) squared, null where it exceeds a long.
    identity_error is the largest difference between the covariance of the
    whitened vectors and the identity. Repeated rows stay. The other columns
    don't matter.
    """
    rows = vectors.select(F.col(key).alias("key"), in_steps(F.col(embedding)).alias("x")).where("x is not null")
    rows = rows.withColumn("salt", F.pmod(F.xxhash64("key"), F.lit(SALTS)).cast("int"))
    distinct = (
        rows.groupBy("x", "salt").count().groupBy("x")
        .agg((F.sum("count") if weighted else F.lit(1).cast("long")).alias("weight"), F.collect_list("salt").alias("salts"))
        .checkpoint()
    )
    spaces = fit_spaces(distinct, components)
    fitted = distinct.where(F.size("x").isin(list(spaces)))
    spread = covariance(fitted, {length: space.n for length, space in spaces.items()}, lambda length, x: spaces[length].whitened(x))
    errors = {length: float(np.abs(found - np.eye(len(found))).max(initial=0)) for length, found in spread.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, part, x in matrices(batches):
            space = spaces[length]
            count = len(x)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("x"),
                    part.column("salts"),
                    pa.array([space.n] * count, pa.int64()),
                    pa.array(space.deviations(x), pa.int64()),
                    pa.array(list(space.whitened(x)), pa.list_(pa.float64())),
                    pa.array([space.explained] * count, pa.list_(pa.float64())),
                    pa.array([errors.get(length, 0.0)] * count, pa.float64()),
                ],
                names=["x", "salts", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    shape = "x array<long>, salts array<int>, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    done = fitted.select("x", "salts").mapInArrow(run, shape).withColumn("salt", F.explode("salts")).drop("salts")
    return rows.join(done, ["x", "salt"]).select(
        F.col("key").alias(key), "n", "deviation", "whitened", "explained", "identity_error"
    )


def whitened_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's whitened value on each component, with the share of the spread that the component explains."""
    found = whiten(read_table(spark, folder, "embeddings"))
    each = found.select("*", F.posexplode(F.arrays_zip("whitened", "explained")))
    return each.select(
        "vec_id", (F.col("pos") + 1).alias("component"), "n", "deviation", "col.whitened", "col.explained", "identity_error"
    )
