"""Find benchmark passages inside documents, to keep test questions out of training data.

A document and a benchmark item are compared as words: runs of ASCII letters
(lower-cased), ASCII digits and all non-ASCII characters. Every run of ten
consecutive words of an item is a window; a shorter item is one window. The
windows are searched with the Wu-Manber algorithm: a table of byte blocks says
how far the search may jump, a block that ends some window selects a bucket of
windows, and a direct comparison confirms each of them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.llm.batches import as_bytes, read_table, sha256_of_list

WINDOW_WORDS = 10
#: Benchmark text searched at once; larger benchmarks are searched in several rounds.
ROUND_BYTES = 2_000_000
#: Windows of similar length share a table, so that a short one doesn't shorten every jump.
LENGTH_CLASSES = (0, 8, 16, 32, 64)

_WORD_BYTES = bytes(
    byte + 32 if 0x41 <= byte <= 0x5A else byte if 0x30 <= byte <= 0x39 or 0x61 <= byte <= 0x7A or byte >= 0x80 else 0x20
    for byte in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text, A-Z in lower case."""
    return text.translate(_WORD_BYTES).split()


def windows_of(text: bytes, size: int) -> set[bytes]:
    """An item's windows, each as its words between single spaces."""
    words = words_of(text)
    if not words:
        return set()
    return {b" %s " % b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))}


class ShiftTable:
    """Wu-Manber search for patterns of at least three bytes."""

    def __init__(self, patterns: Iterable[bytes]):
        patterns = list(patterns)
        self.length = min(map(len, patterns))
        self.block = min(8, max(2, self.length // 4))
        self.jump = self.length - self.block + 1
        self.shifts: dict[bytes, int] = {}
        self.buckets: dict[bytes, list[bytes]] = defaultdict(list)
        for pattern in patterns:
            for end in range(self.block, self.length + 1):
                block = pattern[end - self.block : end]
                self.shifts[block] = min(self.shifts.get(block, self.jump), self.length - end)
            self.buckets[pattern[self.length - self.block : self.length]].append(pattern)

    def search(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """Every (start, pattern) at which a pattern occurs in the text."""
        shift_of, jump, block, length = self.shifts.get, self.jump, self.block, self.length
        end, last = length, len(text)
        while end <= last:
            shift = shift_of(text[end - block : end], jump)
            if shift:
                end += shift
                continue
            start = end - length
            for pattern in self.buckets[text[end - block : end]]:
                if text.startswith(pattern, start):
                    yield start, pattern
            end += 1


class WindowSearch:
    """The windows of some benchmark items, ready to be searched in documents."""

    def __init__(self, items: Iterable[tuple[str | None, bytes]], size: int):
        self.items: dict[bytes, set[str | None]] = defaultdict(set)
        for item, text in items:
            for window in windows_of(text, size):
                self.items[window].add(item)
        classes = defaultdict(list)
        for window in self.items:
            classes[max(x for x in LENGTH_CLASSES if x <= len(window))].append(window)
        self.tables = [ShiftTable(patterns) for patterns in classes.values()]

    def mark(self, text: bytes, hit: np.ndarray, found: set[str]) -> None:
        """Mark the hit words of a text of spaced words, and add the items that occur."""
        gaps = None
        for table in self.tables:
            for start, window in table.search(text):
                if gaps is None:
                    gaps = np.flatnonzero(np.frombuffer(text, np.uint8) == 0x20)
                first = int(np.searchsorted(gaps, start))
                hit[first : first + window.count(b" ") - 1] = True
                found.update(item for item in self.items[window] if item is not None)


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    round_bytes: int = ROUND_BYTES,
    whole_rows: bool = False,
) -> DataFrame:
    """Per document row: its key, n_words, n_hit (words inside any occurrence of a window) and the sorted items.

    A null text has no words. Items without words occur nowhere; an item
    without a key marks words but can't be named. Repeated rows, of either
    table, are judged one by one. Only the named columns are read, and rows
    are never moved between machines. The benchmark is sent to the executors
    in rounds of about round_bytes. With whole_rows, the column row holds the
    document's columns in place of its key.
    """
    items = benchmark.select(F.col(item_key).cast("string").alias("item"), F.col(item_text).cast("binary").alias("content"))
    size = items.agg(F.sum(F.length("content"))).first()[0] or 0
    rounds = size // round_bytes + 1
    context = documents.sparkSession.sparkContext
    parts = []
    for number in range(rounds):
        part = items.where(F.pmod(F.xxhash64("item", "content"), F.lit(rounds)) == number)
        parts.append(context.broadcast([(row.item, bytes(row.content or b"")) for row in part.collect()]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = WindowSearch(parts[0].value, window) if len(parts) == 1 else None
        for batch in batches:
            texts = [words_of(content) for content in as_bytes(batch.column(1))]
            counts = [len(words) for words in texts]
            texts = [b" %s " % b" ".join(words) for words in texts]
            hits = [np.zeros(count, bool) for count in counts]
            found: list[set[str]] = [set() for _ in counts]
            for part in parts:
                search = ready or WindowSearch(part.value, window)
                for content, hit, names in zip(texts, hits, found, strict=True):
                    search.mark(content, hit, names)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(counts, pa.int64()),
                    pa.array([int(hit.sum()) for hit in hits], pa.int64()),
                    pa.array([sorted(names) for names in found], pa.list_(pa.string())),
                ],
                names=[name, "n_words", "n_hit", "items"],
            )

    name = "row" if whole_rows else key
    carried = F.struct(*documents.columns) if whole_rows else F.col(key)
    rows = documents.select(carried.alias(name), F.col(text).alias("content"))
    kind = rows.schema[name].dataType.simpleString()
    return rows.mapInArrow(scan, f"`{name}` {kind}, n_words long, n_hit long, items array<string>")


def benchmark_overlap_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and a digest of the items they come from."""
    found = find_overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        sha256_of_list(F.col("items")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
