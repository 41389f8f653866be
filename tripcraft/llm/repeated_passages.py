"""Cut passages that occur more than once out of documents, wherever they stand.

A byte goes if it lies in a string of a given length that also starts anywhere
else in the documents. Strings meet without sorting all texts at once:

1. Every string is led by its smallest hash of 32 bytes. Neighbouring strings
   with the same leader form a stretch of text, and equal strings always have
   equal leaders.
2. Stretches that are equal as a whole are repeated. Where a leader stands in
   different stretches, or more than once in a string, the stretches are put
   together and indexed: a Burrows-Wheeler transform is searched breadth first,
   from short common prefixes to longer ones, by extending strings to the left.
   What is still undivided at the given length is repeated.
3. A leader with more stretches than one task can index has its strings
   compared one by one, by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcraft.llm.batches import as_bytes, read_table, whole_groups
from tripcraft.llm.word_hashes import mix

LENGTH = 200
LEADER_BYTES = 32
#: Stretches of one leader that are indexed together at most; each is shorter than twice LENGTH.
CROWDED = 4000
#: Text indexed at once; an index this small stays in the processor's cache.
INDEX_BYTES = 60_000
#: Leaders sent to all executors at most; beyond, stretches are joined by shuffling.
SENT_LEADERS = 2_000_000
#: A byte that no UTF-8 text holds.
GAP = 0xFF

_VALUES = np.random.default_rng(99).integers(1, 2**63, 256).astype(np.uint64)
_PLACES = np.uint64(0xFFF)


def rolling_hashes(content: np.ndarray, length: int) -> np.ndarray:
    """A hash of every string of length bytes; length is a power of two."""
    hashes, step, factor = _VALUES[content], 1, 0x9E3779B97F4A7C15
    while step < length:
        hashes = hashes[:-step] * np.uint64(factor) + hashes[step:]
        step, factor = 2 * step, factor * factor % 2**64
    return hashes


def least_of_each(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every width neighbouring values."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[: step - width], values[width - step :]) if width > step else values


def stretches(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The leader, first string and number of strings of each stretch of a text, and whether a string holds its leader twice."""
    if len(text) < length:
        return (np.empty(0, np.int64),) * 4
    hashes = rolling_hashes(np.frombuffer(text, np.uint8), LEADER_BYTES) & ~_PLACES
    # The place in the low bits keeps apart the occurrences of one leader.
    places = np.arange(len(hashes), dtype=np.uint64) & _PLACES
    least = least_of_each(hashes | places, length - LEADER_BYTES + 1)
    # With the places reversed, another occurrence wins wherever there is one.
    twice = (least ^ least_of_each(hashes | (places ^ _PLACES), length - LEADER_BYTES + 1)) != _PLACES
    starts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    strings = np.diff(np.append(starts, len(least)))
    return (least[starts] >> np.uint64(12)).astype(np.int64), starts, strings, np.logical_or.reduceat(twice, starts)


def suffix_order(content: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The suffixes sorted by at least depth bytes; the bytes by which the first pass sorted them, and how many those are.

    Each pass sorts numbers made of the ranks of neighbouring pieces, with the
    suffix's own place in the low bits.
    """
    n = len(content)
    bits = np.uint64(n.bit_length())
    places = np.arange(n, dtype=np.uint64)
    first = pieces = (64 - int(bits)) // 8
    values, width, span = content.astype(np.uint64), np.uint64(8), 1
    keys = None
    while True:
        padded = np.concatenate([values, np.zeros(pieces * span, np.uint64)])
        packed = padded[:n]
        for piece in range(1, pieces):
            packed = (packed << width) | padded[piece * span : piece * span + n]
        packed = np.sort((packed << bits) | places)
        order = (packed & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
        packed >>= bits
        keys = packed if keys is None else keys
        span *= pieces
        if span >= depth:
            return order, keys, first
        values = np.empty(n, np.uint64)
        values[order] = np.cumsum(np.concatenate([[True], packed[1:] != packed[:-1]])).astype(np.uint64)
        width, pieces = bits, (64 - int(bits)) // int(bits)


def repeated_starts(content: np.ndarray, length: int) -> np.ndarray:
    """The places at which a string of length bytes starts that also starts elsewhere; strings with a GAP don't count.

    The content ends with a GAP. An interval of the sorted suffixes holds all
    that begin with one string. Level by level, the strings are extended to the
    left by each byte found before them, and the end of a new interval divides
    neighbours that share no more than the level's bytes. Only intervals that
    divide something new are extended further.
    """
    n = len(content)
    order, keys, level = suffix_order(content, length)
    gaps = np.flatnonzero(content == GAP)
    room = (gaps[np.searchsorted(gaps, order)] - order)
    before = content[order - 1]
    by_byte = np.argsort(before, kind="stable")
    row_of = np.empty(n, np.int64)  # where the suffix one byte longer stands
    row_of[by_byte] = np.arange(n)
    same = before[by_byte[1:]] == before[by_byte[:-1]]
    last, following = np.full(n, -1), np.full(n, n)  # the nearest rows with the same byte before them
    last[by_byte[1:][same]] = by_byte[:-1][same]
    following[by_byte[:-1][same]] = by_byte[1:][same]

    divided = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
    edges = np.flatnonzero(divided)
    low, high = edges[:-1], edges[1:] - 1
    # The first sort has done the first levels; what its last byte divided is extended.
    shorter = keys >> np.uint64(8)
    newest = np.append(shorter[high[:-1]] == shorter[low[1:]], False) & (room[low] >= level)
    low, high = low[newest], high[newest]
    while len(low) and level < length:
        sizes = high - low + 1
        ends = np.cumsum(sizes)
        rows = np.arange(ends[-1]) + np.repeat(low - ends + sizes, sizes)
        open_rows = before[rows] != GAP
        firsts = rows[open_rows & (last[rows] < np.repeat(low, sizes))]
        lasts = rows[open_rows & (following[rows] > np.repeat(high, sizes))]
        low, high = np.sort(row_of[firsts]), np.sort(row_of[lasts])
        new = ~divided[high + 1]
        low, high = low[new], high[new]
        divided[high + 1] = True
        level += 1
    return order[(room >= length) & ~(divided[:-1] & divided[1:])]


def find_stretches(texts: DataFrame, length: int, wanted: np.ndarray | None, with_text: bool) -> DataFrame:
    """Rows (text_id, leader, content, start, strings, twice, known, stretch) for the texts (text_id, text).

    content is a hash of the stretch. A stretch with its leader twice in a string
    may repeat strings of its own. Of equal texts in one partition, two stand
    for all. From the third equal stretch of a batch on, a stretch is known to be
    repeated; it gets a leader of its own, so that a very common one isn't
    gathered in one task. With the texts of the stretches, only one of equal ones
    is returned. With wanted, sorted, only stretches of those leaders are.
    """
    sent = texts.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaders_wanted, seen = sent.value, {}
        for batch in batches:
            found: list[tuple] = []
            names, slices = [], []
            for text_id, text in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1)), strict=True):
                seen[text_id] = seen.get(text_id, 0) + 1
                if seen[text_id] > (1 if with_text else 2):
                    continue
                leaders, starts, strings, twice = stretches(text, length)
                if leaders_wanted is not None and len(leaders):
                    at = np.minimum(np.searchsorted(leaders_wanted, leaders), len(leaders_wanted) - 1)
                    kept = leaders_wanted[at] == leaders
                    leaders, starts, strings, twice = leaders[kept], starts[kept], strings[kept], twice[kept]
                found.append((np.full(len(leaders), text_id), leaders, starts, strings, twice))
                parts = [text[a:b] for a, b in zip(starts.tolist(), (starts + strings + length - 1).tolist(), strict=True)]
                names.extend(map(xxhash.xxh3_64_intdigest, parts))
                if with_text:
                    slices.extend(parts)
            columns = [np.concatenate([row[i] for row in found] or [np.empty(0, np.int64)]).astype(np.int64) for i in range(5)]
            content = np.array(names, np.uint64).astype(np.int64)
            order = np.argsort(content, kind="stable")
            first = np.searchsorted(content[order], content[order])
            place = np.empty(len(order), np.int64)  # among the equal stretches of the batch
            place[order] = np.arange(len(order)) - first
            known = place > 1
            own = mix((columns[0] ^ columns[2]).astype(np.uint64)).astype(np.int64)
            leader = np.where(known, own, columns[1])
            rows = pa.RecordBatch.from_arrays(
                [
                    *map(pa.array, (columns[0], leader, content, columns[2], columns[3], columns[4] > 0, known)),
                    pa.array(slices, pa.binary()) if with_text else pa.nulls(len(content), pa.binary()),
                ],
                names=["text_id", "leader", "content", "start", "strings", "twice", "known", "stretch"],
            )
            yield rows.filter(pa.array(place == 0)) if with_text else rows

    return texts.mapInArrow(
        run, "text_id long, leader long, content long, start long, strings long, twice boolean, known boolean, stretch binary"
    )


def index_stretches(found: DataFrame, length: int) -> DataFrame:
    """Rows (text_id, start, end): the bytes that repeated strings cover, by an index of the stretches of each leader."""

    def search(parts: list[tuple[int, int, bytes]]) -> Iterator[tuple[int, int, int]]:
        gap = bytes([GAP])
        starts = np.cumsum([0, *(len(part[2]) + 1 for part in parts)])
        at = np.sort(repeated_starts(np.frombuffer(gap.join(part[2] for part in parts) + gap, np.uint8), length))
        if not len(at):
            return
        owner = np.searchsorted(starts, at, "right") - 1
        breaks = np.flatnonzero((np.diff(at) > 1) | (np.diff(owner) > 0)) + 1
        for a, b in zip([0, *breaks], [*(breaks - 1), len(at) - 1], strict=True):
            text_id, start, _ = parts[owner[a]]
            moved = start - int(starts[owner[a]])
            yield text_id, int(at[a]) + moved, int(at[b]) + moved + length

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["leader"]):
            leaders, contents = table["leader"].to_numpy(), table["content"].to_numpy()
            rows = zip(table["text_id"].to_pylist(), table["start"].to_pylist(), table["stretch"].to_pylist(), strict=True)
            spans, group, waiting, size = [], [], [], 0
            for i, row in enumerate(rows):
                if i and leaders[i] != leaders[i - 1]:
                    if waiting and size > INDEX_BYTES:
                        spans.extend(search(waiting))
                        waiting, size = [], 0
                    waiting, group = waiting + group, []
                if i and leaders[i] == leaders[i - 1] and contents[i] == contents[i - 1]:
                    continue  # a copy from another partition, known to be repeated
                group.append(row)
                size += len(row[2]) + 1
            spans.extend(search(waiting + group))
            columns = zip(*spans, strict=True) if spans else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.int64()) for x in columns], names=["text_id", "start", "end"])

    return found.repartition("leader").sortWithinPartitions("leader", "content").mapInArrow(run, "text_id long, start long, end long")


def compare_strings(found: DataFrame, length: int) -> DataFrame:
    """The same as index_stretches, by a hash of every single string; for leaders in very many stretches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strings = [[xxhash.xxh3_64_intdigest(x[i : i + length]) for i in range(len(x) - length + 1)] for x in batch.column(2).to_pylist()]
            counts = [len(x) for x in strings]
            at = pa.array(np.repeat(np.arange(len(counts)), counts))
            first = np.repeat(batch.column(1).to_numpy(), counts) + np.concatenate([np.arange(n) for n in counts] or [[]])
            hashes = np.array([value for row in strings for value in row], np.uint64).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), pa.array(first.astype(np.int64)), pa.array(hashes)], names=["text_id", "start", "string"]
            )

    strings = found.dropDuplicates(["leader", "content"]).select("text_id", "start", "stretch").mapInArrow(run, "text_id long, start long, string long")
    repeated = strings.groupBy("string").count().where("count > 1").select("string")
    return strings.join(repeated, "string", "left_semi").select("text_id", "start", (F.col("start") + length).alias("end"))


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """Rows (text_id, start, end), possibly overlapping: all bytes of the texts (text_id, text) that are repeated."""
    leader, content = Window.partitionBy("leader"), Window.partitionBy("leader", "content")
    repeated = (
        find_stretches(texts, length, None, with_text=False).drop("stretch")
        .withColumns({"least": F.min("content").over(leader), "most": F.max("content").over(leader), "times": F.count("*").over(leader)})
        .where("times > 1 or known or twice")
        .withColumn("copies", F.when(F.col("known"), 2).otherwise(F.count("*").over(content)))
        .withColumn("indexed", F.expr("least < most or (twice and copies = 1)"))
        .select("text_id", "leader", "content", "start", "strings", "copies", "indexed")
        .checkpoint()
    )
    spans = repeated.where("copies > 1").select("text_id", "start", (F.col("start") + F.col("strings") + length - 1).alias("end"))
    indexed = repeated.where("indexed").select("leader", "content").distinct().groupBy("leader").count().checkpoint()
    amount = indexed.count()
    if not amount:
        return spans
    wanted = np.sort(indexed.select("leader").toArrow()["leader"].to_numpy()) if amount <= SENT_LEADERS else None
    found = find_stretches(texts, length, wanted, with_text=True)
    if wanted is None:
        found = found.join(indexed.select("leader"), "leader", "left_semi")
    crowded = indexed.where(F.col("count") > CROWDED).select("leader")
    if crowded.isEmpty():
        return spans.union(index_stretches(found, length))
    return (
        spans.union(index_stretches(found.join(crowded, "leader", "left_anti"), length))
        .union(compare_strings(found.join(crowded, "leader", "left_semi"), length))
    )


def cut_repeats(documents: DataFrame, text: str = "text", length: int = LENGTH, as_text: bool = False, whole_rows: bool = False) -> DataFrame:
    """The documents with a column cut: struct (kept, n_bytes, n_removed, n_spans), kept being the bytes that are left.

    Texts count as UTF-8 bytes, and what is left may begin or end inside a
    character. All copies of a string go, the first one included. A null text is
    empty. Rows are judged one by one, so a long text that is repeated in another
    row goes as a whole. All columns of the documents are kept; with whole_rows,
    in the column row, so that one of them may be called cut. With as_text, kept is text, without the characters that were cut
    in two.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    texts = documents.select(F.xxhash64(content, F.length(content)).alias("text_id"), content.alias("text"))
    spans = (
        repeated_spans(texts.where(F.octet_length("text") >= length), length)
        .groupBy("text_id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    )

    @F.pandas_udf(f"kept {'string' if as_text else 'binary'}, n_bytes long, n_removed long, n_spans long")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans in zip(texts, found, strict=True):
            whole, kept, end, runs = text.encode(), [], 0, 0
            for span in spans if spans is not None else ():
                if span["start"] > end or not runs:
                    kept.append(whole[end : span["start"]])
                    runs += 1
                end = max(end, span["end"])
            kept.append(whole[end:])
            left = b"".join(kept)
            rows.append((left.decode("utf-8", "ignore") if as_text else left, len(whole), len(whole) - len(left), runs))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    rows = documents.select(F.struct("*").alias("row"), content.alias("content"))
    joined = rows.join(spans, F.xxhash64("content", F.length("content")) == F.col("text_id"), "left")
    return joined.select("row" if whole_rows else "row.*", cut("content", "spans").alias("cut"))


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of each document are repeated somewhere, and a digest of what is left without them."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return cut_repeats(documents).select(
        "doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256")
    )
