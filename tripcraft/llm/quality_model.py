"""Score documents for quality with a kernel model over simple text statistics.

Random Fourier features stand in for a Gaussian kernel, so that the model is a
ridge regression: tasks sum their share of the normal equations, Spark adds the
shares up, and the driver solves a small system. Isotonic regression on other
labelled rows turns the ridge scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.llm.batches import as_bytes, fold, read_table

#: Labelled rows used to fit the model at most.
FIT_ROWS = 400_000
N_FEATURES = 384
BANDWIDTH = 4.0
RIDGE = 1e-4
#: Tasks that sum the normal equations; the rows they share are at most FIT_ROWS.
FIT_TASKS = 12
BINS = 1000

_CLASSES = {
    "upper": range(0x41, 0x5B),
    "lower": range(0x61, 0x7B),
    "digit": range(0x30, 0x3A),
    "space": b" \t\r",
    "line": b"\n",
    "stop": b".,",
    "mark": b"!?;:'\"()-",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "wide": range(0x80, 0x100),
}
_CLASS_OF_BYTE = np.array([[byte in members for members in _CLASSES.values()] for byte in range(256)], float)
STATISTICS = [*_CLASSES, "bytes", "words", "word_length", "distinct_words", "distinct_pairs", "repeats", "distinct_lines", "entropy"]


def statistics_of(text: bytes) -> np.ndarray:
    """The statistics of a UTF-8 text, in the order of STATISTICS; all are 0 for an empty one."""
    if not text:
        return np.zeros(len(STATISTICS))
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / len(text)
    words, lines = text.split(), text.split(b"\n")
    n = max(1, len(words))
    present = shares[shares > 0]
    return np.concatenate([
        np.sqrt(shares @ _CLASS_OF_BYTE),
        [
            np.log1p(len(text)),
            np.log1p(len(words)),
            np.log1p(len(text) / n),
            len(set(words)) / n**0.9,
            len(set(zip(words, words[1:], strict=False))) / n,
            np.sqrt(sum(map(eq, words, words[1:])) / n),
            len(set(lines)) / len(lines),
            -(present @ np.log2(present)),
        ],
    ])


def with_statistics(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Rows (key, held_out, statistics); held_out rows never teach the model."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [statistics_of(content) for content in as_bytes(batch.column(2))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found, pa.list_(pa.float64()))],
                names=["key", "held_out", "statistics"],
            )

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(F.col(key), (fold(key, 3) == 1).alias("held_out"), F.col(text)).mapInArrow(
        measure, f"key {kind}, held_out boolean, statistics array<double>"
    )


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))


@dataclass
class QualityModel:
    """A fitted model: the projection, the ridge weights and the calibration curve."""

    centre: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features of some rows, with a constant."""
        scaled = np.clip((statistics - self.centre) / self.spread, -6, 6)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(waves), 1))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """The probability of label 1."""
        return np.interp(self.raw(statistics), self.knots, self.levels)


def rising_curve(places: np.ndarray, counts: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression by pooling neighbours: the mean place and level of each pool, rising."""
    pools: list[list[float]] = []
    for place, count, total in zip(places.tolist(), counts.tolist(), sums.tolist(), strict=True):
        pools.append([place * count, count, total])
        while len(pools) > 1 and pools[-2][2] * pools[-1][1] >= pools[-1][2] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    return np.array([p[0] / p[1] for p in pools]), np.array([p[2] / p[1] for p in pools])


def fit_quality(statistics: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS, seed: int = 7) -> QualityModel:
    """Fit the model to labelled rows (key, label) that are not held out, at most about fit_rows of them.

    One labelled row in five only serves the calibration. Without any labels
    every score is 0.5.
    """
    known = statistics.where("not held_out").join(labels.where("label in (0, 1)"), "key")
    rows = known.count()
    if rows > fit_rows:
        known = known.where(F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1_000_000)) < int(1_000_000 * fit_rows / rows))
    known = known.select("statistics", F.col("label").cast("double"), (F.pmod(F.xxhash64("key"), F.lit(5)) == 0).alias("tests")).repartition(FIT_TASKS)
    moments = known.select(F.posexplode("statistics").alias("place", "value")).groupBy("place").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("spread")
    )
    found = {row.place: row for row in moments.collect()}  # a row for each statistic
    draw, size = np.random.default_rng(seed), len(STATISTICS)
    model = QualityModel(
        centre=np.array([found[i].mean if i in found else 0.0 for i in range(size)]),
        spread=np.array([(found[i].spread if i in found else 0.0) or 1.0 for i in range(size)]),
        directions=draw.normal(size=(size, N_FEATURES)) / BANDWIDTH,
        phases=draw.uniform(0, 2 * np.pi, N_FEATURES),
        weights=np.zeros(N_FEATURES + 1),
        knots=np.array([0.0]),
        levels=np.array([0.5]),
    )
    above = np.triu_indices(N_FEATURES + 1)

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        square, right = np.zeros((N_FEATURES + 1,) * 2), np.zeros(N_FEATURES + 1)
        for batch in batches:
            features = model.features(_matrix(batch.column(0)))
            square += features.T @ features
            right += batch.column(1).to_numpy() @ features
        sums = np.concatenate([square[above], right])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], names=["cell", "total"])

    shares = known.where("not tests").select("statistics", "label").mapInArrow(share, "cell long, total double")
    cells = shares.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()  # as many cells at any input size
    if not cells.num_rows:
        return model
    sums = np.zeros(cells.num_rows)
    sums[cells["cell"].to_numpy()] = cells["total"].to_numpy()
    square = np.zeros((N_FEATURES + 1,) * 2)
    square[above] = sums[: len(above[0])]
    square += np.triu(square, 1).T
    count = max(1.0, square[-1, -1])
    model.weights = np.linalg.solve(square + RIDGE * count * np.eye(len(square)), sums[len(above[0]) :])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = np.round(np.clip(model.raw(_matrix(batch.column(0))), -0.5, 1.5) * BINS).astype(int)
            yield pa.RecordBatch.from_arrays([pa.array(bins), batch.column(1)], names=["bin", "label"])

    tested = known.where("tests").select("statistics", "label").mapInArrow(judge, "bin long, label double")
    curve = tested.groupBy("bin").agg(F.count("*").alias("n"), F.sum("label").alias("ones")).orderBy("bin").toArrow()
    if curve.num_rows:
        columns = [curve[name].to_numpy().astype(float) for name in ("bin", "n", "ones")]
        model.knots, model.levels = rising_curve(columns[0] / BINS, *columns[1:])
    return model


def train_quality(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> QualityModel:
    """A model for other texts, fitted as in score_quality."""
    known = labels.select(F.col(key).alias("key"), F.col(label).alias("label"))
    return fit_quality(with_statistics(documents, key, text).checkpoint(), known)


def quality_of(text: str, model: QualityModel) -> Column:
    """A column with the score of each text by a fitted model; a null text is an empty one."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack([statistics_of((text or "").encode()) for text in texts]))) if len(texts) else pd.Series(dtype=float)

    return score(text)


def score_quality(
    documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality"
) -> DataFrame:
    """Per document row: its key, held_out and score, the probability that its label is 1.

    Labels of rows whose crc32(key as text) mod 3 is 1 are never used. A null
    text is an empty one, and empty texts are scored like others. Labels other
    than 0 and 1 teach nothing; a row whose key is null or repeated is scored
    on its own, and only the named columns are read.
    """
    statistics = with_statistics(documents, key, text).checkpoint()
    model = fit_quality(statistics, labels.select(F.col(key).alias("key"), F.col(label).alias("label")))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(_matrix(batch.column(2)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(scores)], names=[key, "held_out", "score"])

    kind = documents.schema[key].dataType.simpleString()
    return statistics.mapInArrow(judge, f"`{key}` {kind}, held_out boolean, score double")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, and 1 or 0 for good or poor."""
    scored = score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
