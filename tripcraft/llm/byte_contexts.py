"""Score texts with a language model over bytes: prediction by partial matching.

The model is a trie of byte contexts with up to five bytes and counts of what
followed them. A byte is predicted from its longest known context. If it never
followed there, the model pays for an escape to the next shorter context, where
the bytes already ruled out no longer compete. Bytes never seen share what is
left evenly. Every text begins and ends with a mark, and predicting the end
counts too, so the probabilities of all texts add up to one.

Each block of documents counts its strings of six symbols once and deals them
into buckets by hash. The buckets sum the counts of all blocks, every distinct
string gets its probability from the trie, and each block gets back the
probabilities of its own strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.llm.batches import as_bytes, fold, read_table, whole_groups
from tripcraft.llm.word_hashes import mix, word_hashes

ORDER = 5
#: A symbol is a byte plus one, or 0 for the mark at both ends of a text.
BITS, SYMBOLS = 9, 257
#: Rows of a file that are counted and scored together.
BLOCK_ROWS = 8192
#: Text counted and scored at once, in bytes; each byte takes about fifty while it is worked on.
COUNTED, SCORED = 1 << 21, 1 << 19
#: Stands for the end of a text among the hashes of words.
END = 0


def symbol_strings(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every symbol of the texts with the ORDER before it, as one number, and the number of symbols of each text."""
    counts = np.array([len(text) + 1 for text in texts])
    starts = np.cumsum(counts + ORDER - 1) - counts + 1  # of the texts, each after ORDER marks
    symbols = np.zeros(starts[-1] + counts[-1] - 1 + ORDER, np.uint64)
    places = np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)
    is_end = np.zeros(len(places), bool)
    is_end[np.cumsum(counts) - 1] = True
    symbols[places[~is_end]] = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64) + np.uint64(1)
    strings = np.zeros(len(places), np.uint64)
    for back in range(ORDER, -1, -1):
        strings = (strings << np.uint64(BITS)) | symbols[places - back]
    return strings.astype(np.int64), counts


def chunks(texts: list[bytes], most: int) -> Iterator[slice]:
    """Slices of the texts that hold at most so many bytes, or one longer text."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > most:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if texts:
        yield slice(start, len(texts))


def summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys and the sums of their counts."""
    found, at = np.unique(np.concatenate([*keys, np.empty(0, np.int64)]), return_inverse=True)
    return found, np.bincount(at, np.concatenate([*counts, np.empty(0)]), len(found)).astype(np.int64)


def pack(values: np.ndarray) -> bytes:
    """Eight-byte or four-byte values, compressed place by place."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return len(values).to_bytes(8) + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(content: bytes, kind: type) -> np.ndarray:
    size, width = int.from_bytes(content[:8]), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(content[8:], size * width, "zstd", asbytes=True), np.uint8).reshape(width, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def pack_items(items: np.ndarray) -> bytes:
    return pack(np.diff(items, prepend=0))


def unpack_items(content: bytes) -> np.ndarray:
    return np.cumsum(unpack(content, np.int64))


def bucket_of(items: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(items.astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)


def count_blocks(texts: DataFrame, buckets: int) -> DataFrame:
    """Rows (block, bucket, is_word, items, times): a block's strings and words, and how often its training texts hold them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["block"]):
            blocks, held_out = table["block"].to_numpy(), table["held_out"].to_numpy()
            contents = [text for piece in table["text"].chunks for text in as_bytes(piece)]
            for block in np.unique(blocks):
                parts: dict[bool, tuple[list, list]] = {False: ([], []), True: ([], [])}
                for held in (False, True):
                    own = [contents[i] for i in np.flatnonzero((blocks == block) & (held_out == held))]
                    for piece in chunks(own, COUNTED):
                        words = [*word_hashes(own[piece]), np.full(len(own[piece]), END, np.uint64)]
                        for is_word, items in ((False, symbol_strings(own[piece])[0]), (True, np.concatenate(words).astype(np.int64))):
                            found, times = np.unique(items, return_counts=True)
                            parts[is_word][0].append(found)
                            parts[is_word][1].append(times * (not held))
                rows = []
                for is_word, (keys, counts) in parts.items():
                    items, times = summed(keys, counts)
                    dealt = bucket_of(items, buckets)
                    order = np.argsort(dealt, kind="stable")
                    ends = np.searchsorted(dealt[order], np.arange(buckets + 1))
                    for bucket, (start, end) in enumerate(zip(ends, ends[1:], strict=False)):
                        if start < end:
                            own = order[start:end]
                            rows.append((block, bucket, is_word, pack_items(items[own]), pack(times[own])))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], names=["block", "bucket", "is_word", "items", "times"])

    return texts.mapInArrow(run, "block long, bucket long, is_word boolean, items binary, times binary")


def sum_buckets(counted: DataFrame) -> DataFrame:
    """Rows (is_word, items, times, total, kinds): the counts of all blocks, and how many words or strings were learnt."""

    def add(table: pa.Table) -> pa.Table:
        keys, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for items, times in zip(table["items"].to_pylist(), table["times"].to_pylist(), strict=True):
            keys.append(unpack_items(items))
            counts.append(unpack(times, np.int64))
        items, times = summed(keys, counts)
        return pa.table({
            "is_word": table["is_word"].slice(0, 1), "items": [pack_items(items)], "times": [pack(times)],
            "total": [int(times.sum())], "kinds": [int((times > 0).sum())],
        })

    return counted.groupBy("bucket", "is_word").applyInArrow(add, "is_word boolean, items binary, times binary, total long, kinds long")


def as_rows(summed_up: DataFrame) -> DataFrame:
    """Rows (item, times) from rows of packed ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for items, times in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                yield pa.RecordBatch.from_arrays([pa.array(unpack_items(items)), pa.array(unpack(times, np.int64))], names=["item", "times"])

    return summed_up.select("items", "times").mapInArrow(run, "item long, times long")


class Level:
    """The contexts of one length: for each row of strings, what its context and its symbol have been seen to do."""

    def __init__(self, strings: np.ndarray, times: np.ndarray, order: int):
        self.keys, at = np.unique(strings & ((1 << BITS * (order + 1)) - 1), return_inverse=True)
        self.times = np.bincount(at, times, len(self.keys))
        self.contexts, self.context_of = np.unique(self.keys >> BITS, return_inverse=True)
        self.totals = np.bincount(self.context_of, self.times, len(self.contexts))
        self.kinds = np.bincount(self.context_of, self.times > 0, len(self.contexts))
        self.order = order

    def find(self, strings: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each string: times, and the total and number of kinds of its context."""
        at = np.searchsorted(self.keys, strings & ((1 << BITS * (self.order + 1)) - 1))
        context = self.context_of[at]
        return self.times[at], self.totals[context], self.kinds[context]

    def ruled_out(self, strings: np.ndarray, shorter: Level) -> np.ndarray:
        """For each string: what the symbols seen in its context count for in the next shorter one."""
        weights = shorter.find(self.keys)[0] * (self.times > 0)
        at = np.searchsorted(self.keys, strings & ((1 << BITS * (self.order + 1)) - 1))
        return np.bincount(self.context_of, weights, len(self.contexts))[self.context_of[at]]


def log_probabilities(strings: np.ndarray, times: np.ndarray, short: tuple[np.ndarray, np.ndarray], order: int = ORDER) -> np.ndarray:
    """The log10 probability of each string's last symbol after the others.

    The strings hold all that end in the same three symbols as one of them;
    short has all strings of two symbols and their counts.
    """
    levels = {n: Level(*(short if n < 2 else (strings, times)), n) for n in range(order + 1)}
    result = np.zeros(len(strings))
    waiting = np.ones(len(strings), bool)
    gone, gone_kinds = np.zeros(len(strings)), np.zeros(len(strings))
    for n in range(order, -1, -1):
        seen, total, kinds = levels[n].find(strings)
        new_kinds = kinds - gone_kinds
        whole = total - gone + new_kinds  # an escape counts once for each kind of symbol still possible
        hit = waiting & (seen > 0)
        result[hit] += np.log10(seen[hit] / whole[hit])
        waiting &= ~hit
        escape = waiting & (new_kinds > 0)
        result[escape] += np.log10(new_kinds[escape] / whole[escape])
        if n:
            gone, gone_kinds = levels[n].ruled_out(strings, levels[n - 1]), kinds
        else:
            result[waiting] -= np.log10(SYMBOLS - kinds[waiting])
    return result.astype(np.float32).astype(float)  # half as long when packed, and precise enough


def rate_strings(strings: DataFrame) -> DataFrame:
    """Rows (item, value): the log10 probability of every distinct string (item, times)."""
    # At most 257 * 257 rows at any input size.
    pairs = strings.groupBy(F.col("item").bitwiseAND((1 << 2 * BITS) - 1).alias("item")).agg(F.sum("times").alias("times")).toArrow()
    short = tuple(pairs[name].to_numpy() for name in ("item", "times"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["ending"]):
            items, times = table["item"].to_numpy(), table["times"].to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(items), pa.array(log_probabilities(items, times, short))], names=["item", "value"])

    # Two bytes before the last symbol: a group has at most 257 ** 3 strings.
    ending = F.shiftright("item", BITS).bitwiseAND((1 << 2 * BITS) - 1)
    return strings.withColumn("ending", ending).repartition("ending").sortWithinPartitions("ending").mapInArrow(run, "item long, value double")


def score_texts(documents: DataFrame, block: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document row: its key, held_out, n_tokens, n_known, train_tokens, base_score and score.

    The model learns from the rows whose crc32(key as text) mod 5 is not 1;
    score is the log10 probability that it gives the text. For comparison,
    base_score is that of a smoothed count of words: A-Z count as a-z, and the
    end of a text is a word. A null text is empty. Rows without a key teach the
    model, and repeated rows are scored and learnt one by one. block deals the
    rows into parts that a task can hold; only the named columns are read.
    """
    texts = documents.select(
        F.col(key).alias("key"), F.col(text).alias("text"), (fold(key, 5) == 1).alias("held_out"), F.xxhash64(block).alias("block")
    )
    buckets = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = count_blocks(texts, buckets).checkpoint()
    totals = sum_buckets(counted).checkpoint()
    tokens, kinds = totals.where("is_word").agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("kinds"), F.lit(0))).first()
    rated = rate_strings(as_rows(totals.where("not is_word"))).withColumn("is_word", F.lit(False))
    words = as_rows(totals.where("is_word")).select("item", F.col("times").cast("double").alias("value"), F.lit(True).alias("is_word"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dealt = bucket_of(batch.column(0).to_numpy(), buckets)
            yield pa.RecordBatch.from_arrays([pa.array(dealt), *batch.columns], names=["bucket", "item", "value", "is_word"])

    values = rated.unionByName(words).mapInArrow(deal, "bucket long, item long, value double, is_word boolean")

    def answer(asked: pa.Table, values: pa.Table) -> pa.Table:
        values = values.sort_by("item")
        items, value = values["item"].to_numpy(), values["value"].to_numpy()
        found = [pack(value[np.searchsorted(items, unpack_items(own))]) for own in asked["items"].to_pylist()]
        return asked.select(["block", "is_word", "items"]).append_column("values", pa.array(found, pa.binary()))

    keys = ["bucket", "is_word"]
    known = counted.drop("times").groupBy(keys).cogroup(values.groupBy(keys)).applyInArrow(
        answer, "block long, is_word boolean, items binary, values binary"
    )

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        tables = {}
        for is_word in (False, True):
            part = known.filter(pc.equal(known["is_word"], is_word))
            items = np.concatenate([unpack_items(x) for x in part["items"].to_pylist()] or [[]])
            order = np.argsort(items)
            tables[is_word] = items[order], np.concatenate([unpack(x, np.float64) for x in part["values"].to_pylist()] or [[]])[order]
        contents = [content for piece in texts["text"].chunks for content in as_bytes(piece)]
        scores, n_tokens, n_known, base = [], [], [], []
        for piece in chunks(contents, SCORED):
            items, values = tables[False]
            symbols, counts = symbol_strings(contents[piece])
            scores.append(np.add.reduceat(values[np.searchsorted(items, symbols)], np.cumsum(counts) - counts))
            items, values = tables[True]
            for words in word_hashes(contents[piece]):
                times = values[np.searchsorted(items, np.append(words, np.uint64(END)).astype(np.int64))]
                n_tokens.append(len(times))
                n_known.append(int((times > 0).sum()))
                base.append(np.log10((times + 0.5) / (tokens + 0.5 * (kinds + 1))).sum())
        found = [n_tokens, n_known, np.full(len(base), tokens), base, np.concatenate([*scores, np.empty(0)])]
        return pa.table([texts["key"], texts["held_out"], *map(pa.array, found)], names=names)

    names = [key, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kind = documents.schema[key].dataType.simpleString()
    return texts.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        score, f"`{key}` {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is to a byte model learnt from four fifths of them."""
    documents = read_table(spark, folder, "documents")
    block = F.struct("_metadata.file_path", F.floor(F.col("_metadata.row_index") / BLOCK_ROWS))
    return score_texts(documents.select("doc_id", "text", block.alias("block")), F.col("block"))
