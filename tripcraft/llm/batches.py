"""Helpers for functions that work on Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table called name in a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def as_bytes(texts: pa.Array) -> list[bytes]:
    """The texts as UTF-8; a null text is empty."""
    return [text or b"" for text in texts.cast(pa.binary()).to_pylist()]


def portions(batches: Iterator[pa.RecordBatch], column: int, size: int) -> Iterator[pa.RecordBatch]:
    """The batches in parts of about size bytes of text in a column; a longer text is a part of its own."""
    for batch in batches:
        lengths = np.array([len(text) for text in as_bytes(batch.column(column))], np.int64)
        part = (np.cumsum(lengths) - lengths) // size
        starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(starts, starts[1:], strict=False):
            yield batch.slice(start, end - start)


def fold(key: str, folds: int) -> Column:
    """A stable fold number for a row: crc32 of its key as text, modulo folds."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds


def sha256_of_list(values: Column) -> Column:
    """Lowercase hex digest of the values' decimal or text forms joined by commas."""
    return F.sha2(F.concat_ws(",", values), 256)


def whole_groups(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[pa.Table]:
    """Tables in which no group is cut, from batches sorted by the group's columns."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = [batch.column(name) for name in columns]
        last = [key[-1] for key in keys]
        cut = batch.num_rows - 1
        while cut and all(key[cut - 1] == value for key, value in zip(keys, last, strict=True)):
            cut -= 1
        if cut or (waiting and any(waiting[-1].column(n)[-1] != v for n, v in zip(columns, last, strict=True))):
            yield pa.Table.from_batches([*waiting, batch.slice(0, cut)])
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield pa.Table.from_batches(waiting)
