"""Find groups of documents that share most of their five-word shingles.

Two documents link when their sets of shingles have a Jaccard similarity of 0.8
or more. Every link is found:

1. Documents with equal sets are taken as one.
2. The shingles of all sets are put in one order, rare ones first. Two sets that
   link share a shingle among the first fifth of each, so sets meet at those
   shingles only. Shingles are counted where their hash is small; the others
   come last, so that a set is sent around by less than half of its shingles. A
   set with enough shingles of its own meets no other, however many passages it
   shares.
3. The shingles of a set are hashed into groups, and the counts of the groups
   are a point. At each shingle an R-tree over the points of its sets finds the
   pairs that can still link: the overlap of two sets is at most the sum of the
   smaller counts, and that of a set with a whole branch at most the sum over
   the branch's largest counts.
4. The pairs left are tested again with more groups, and then all their shingles
   are compared.

Sets are first compared with one set at each shingle only, and then the closest
pair of any two components that meet at a shingle. That joins nearly all near
copies, so that the last search, for all pairs still in different components,
finds few of them, however large a group of near copies is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcraft.llm.batches import as_bytes, read_table, whole_groups
from tripcraft.llm.components import connected_components
from tripcraft.llm.word_hashes import mix, word_hashes

SHINGLE_WORDS = 5
#: Hash groups of the count vectors.
GROUPS = 128
#: A count of this or more is stored as this, and read as unlimited.
MOST = 255
#: Shingles with a hash below this, two fifths of all, are counted and come first in the order.
COUNTED = np.uint64(2**64 * 2 // 5)
#: Sets of one shingle that one task compares with as many others.
TILE = 1000
#: Pairs whose counts are held at once.
PAIRS_AT_ONCE = 20_000
#: Entries of a node of the R-tree.
FAN_OUT = 16
#: Set ids sent to all executors at most; more are joined by shuffling.
SENT_IDS = 1_000_000

_draw = np.random.default_rng(5)
_FACTORS = _draw.integers(1, 2**62, SHINGLE_WORDS).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct shingles; a text of fewer words is one shingle."""
    for words in word_hashes(texts):
        n = min(len(words), SHINGLE_WORDS)
        if not n:
            yield words
            continue
        rows = len(words) - n + 1
        total = np.full(rows, n, np.uint64)
        for place in range(n):
            total += words[place : place + rows] * _FACTORS[place]
        yield np.unique(mix(total))


def set_id(shingles: np.ndarray) -> int:
    """A signed 64-bit name of a set, equal for equal sets."""
    name = xxhash.xxh3_64_intdigest(shingles.tobytes())
    return name - (name >> 63 << 64)


def group_counts(shingles: np.ndarray, groups: int) -> bytes:
    """How many shingles fall into each of a power of two of hash groups."""
    counts = np.bincount((shingles % np.uint64(groups)).astype(np.intp), minlength=groups)
    return np.minimum(counts, MOST).astype(np.uint8).tobytes()


def read_counts(content: bytes) -> np.ndarray:
    counts = np.frombuffer(content, np.uint8).astype(np.int64)
    counts[counts == MOST] = 1 << 40
    return counts


def describe_sets(documents: DataFrame) -> DataFrame:
    """Rows (key, set, size, counts, fine) for the documents (key, text); a set without shingles is null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, sizes, counts, fine = [], [], [], []
            for shingles in shingle_sets(as_bytes(batch.column(1))):
                names.append(set_id(shingles) if len(shingles) else None)
                sizes.append(len(shingles))
                counts.append(group_counts(shingles, GROUPS))
                fine.append(group_counts(shingles, 1 << (len(shingles) // 2).bit_length()))
            columns = [pa.array(names, pa.int64()), pa.array(sizes, pa.int64()), pa.array(counts, pa.binary()), pa.array(fine, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["key", "set", "size", "counts", "fine"])

    kind = documents.schema["key"].dataType.simpleString()
    return documents.mapInArrow(run, f"key {kind}, set long, size long, counts binary, fine binary")


def first_shingles(documents: DataFrame) -> DataFrame:
    """Rows (token, set, spare): the counted shingles of each set, and more by hash if they are less than its first fifth.

    Spare is how many of them are beyond the first fifth. Equal sets may come more than once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            found, owners, spare = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int32)]
            for shingles in shingle_sets(as_bytes(batch.column(1))):
                name = set_id(shingles) if len(shingles) else None
                if name is None or name in seen:
                    continue
                seen.add(name)
                first = len(shingles) - (4 * len(shingles) + 4) // 5 + 1
                sent = max(first, int(np.searchsorted(shingles, COUNTED)))
                found.append(shingles[:sent])
                owners.append(np.full(sent, name))
                spare.append(np.full(sent, sent - first, np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(found).astype(np.int64)), pa.array(np.concatenate(owners)), pa.array(np.concatenate(spare))],
                names=["token", "set", "spare"],
            )

    return documents.mapInArrow(run, "token long, set long, spare int")


def meeting_places(documents: DataFrame) -> DataFrame:
    """Rows (token, set, leader, members, next, later): the shingles at which several sets meet.

    The leader is the smallest of these sets. next and later are the two shingles
    after this one at which the set may meet others, or the shingle itself if
    there are none.
    """
    at_token = Window.partitionBy("token")
    # Equal rows get the same rank, and a shingle of one set only is no match for any other.
    rank = F.dense_rank().over(Window.partitionBy("set").orderBy(F.desc("times"), F.desc("token")))
    following = Window.partitionBy("set").orderBy("times", "token")
    shared = (
        first_shingles(documents)
        .withColumns({"leader": F.min("set").over(at_token), "last": F.max("set").over(at_token), "times": F.count("*").over(at_token)})
        .where("leader < last").drop("leader", "last")
        .withColumn("rank", rank).where("rank > spare").select("set", "token", "times").distinct()
        .withColumns({name: F.lead("token", n).over(following) for n, name in ((1, "next"), (2, "later"))})
        .select("set", "token", F.coalesce("next", "token").alias("next"), F.coalesce("later", "token").alias("later"))
    )
    return (
        shared.withColumns({"leader": F.min("set").over(at_token), "members": F.count("*").over(at_token)})
        .where("members > 1").select("token", "set", "leader", "members", "next", "later")
    )


class CountTree:
    """An R-tree over count vectors that finds the pairs whose overlap can reach the threshold."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        self.order = np.lexsort((counts[:, 1], counts[:, 0], sizes))
        self.counts, self.sizes = counts[self.order].astype(np.int64), sizes[self.order]
        self.levels = [(self.counts, self.sizes)]
        while len(self.levels[-1][1]) > FAN_OUT:
            largest, smallest = self.levels[-1]
            starts = np.arange(0, len(smallest), FAN_OUT)
            self.levels.append((np.maximum.reduceat(largest, starts), np.minimum.reduceat(smallest, starts)))

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """The places of both sides of every pair that passes."""
        found = [np.empty((2, 0), np.intp)]
        everything = np.arange(len(self.sizes))
        waiting = [(len(self.levels) - 1, i, everything) for i in range(len(self.levels[-1][1]))]
        while waiting:
            level, node, queries = waiting.pop()
            largest, smallest = self.levels[level]
            queries = queries[can_link(self.counts[queries], largest[node], self.sizes[queries], smallest[node])]
            if not len(queries):
                continue
            if level:
                children = range(node * FAN_OUT, min((node + 1) * FAN_OUT, len(self.levels[level - 1][1])))
                waiting.extend((level - 1, child, queries) for child in children)
            else:
                queries = queries[queries > node]
                found.append(np.stack([np.full(len(queries), node), queries]))
        left, right = np.concatenate(found, axis=1)
        return self.order[left], self.order[right]


def can_link(counts: np.ndarray, others: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
    """Whether sets with these counts and sizes can have a similarity of 0.8; overlap >= 4/9 of both sizes says the same."""
    return 9 * np.minimum(counts, others).sum(axis=-1) >= 4 * (sizes + other_sizes)


def vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return read_counts(b"".join(column.to_pylist())).reshape(-1, GROUPS)


def most_overlap(counts: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The largest possible overlap of each pair of rows, a slice of pairs at a time."""
    slices = [slice(start, start + PAIRS_AT_ONCE) for start in range(0, len(left), PAIRS_AT_ONCE)]
    return np.concatenate([np.empty(0, np.int64), *[np.minimum(counts[left[s]], counts[right[s]]).sum(axis=1) for s in slices]])


def search_shingles(members: DataFrame, closest: bool) -> DataFrame:
    """Distinct pairs (a, b) of sets in different components that meet at a shingle and can link.

    members has the columns of meeting_places but leader, and size, counts and
    component. Two sets that meet again soon after are left to that shingle. The
    sets of a very frequent shingle are dealt into tiles, and each pair of tiles
    is searched on its own. With closest, only the
    pair with the largest possible overlap is returned for two components that
    meet in one search.
    """
    tiles = F.ceil(F.col("members") / TILE)
    dealt = (
        members.withColumns({"tile": F.pmod(F.col("set"), tiles), "other": F.explode(F.sequence(F.lit(0), tiles - 1))})
        .withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")})
        .drop("members", "other")
        .repartition("token", "low", "high")
        .sortWithinPartitions("token", "low", "high")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["token", "low", "high"]):
            column = {name: table[name].to_numpy() for name in table.column_names if name != "counts"}
            counts = vectors(table["counts"])
            changes = [np.flatnonzero(np.diff(column[name])) + 1 for name in ("token", "low", "high")]
            starts = np.unique(np.concatenate([[0], *changes]))
            lengths = np.diff(np.append(starts, table.num_rows))
            group = np.repeat(np.arange(len(starts)), lengths)
            joined = np.minimum.reduceat(column["component"], starts) == np.maximum.reduceat(column["component"], starts)
            small = np.repeat(lengths <= FAN_OUT, lengths)
            left, right = [], []
            for step in range(1, FAN_OUT):  # a group that fits one node needs no tree
                at = np.flatnonzero(small[:-step] & (group[:-step] == group[step:]))
                at = at[can_link(counts[at], counts[at + step], column["size"][at], column["size"][at + step])]
                left.append(at)
                right.append(at + step)
            for start, length in zip(starts[~joined], lengths[~joined], strict=True):
                if length > FAN_OUT:
                    own = slice(start, start + length)
                    a, b = CountTree(counts[own], column["size"][own]).pairs()
                    left.append(start + a)
                    right.append(start + b)
            left, right = np.concatenate(left), np.concatenate(right)
            new = (column["component"][left] != column["component"][right]) & (
                (column["low"][left] == column["high"][left]) | (column["tile"][left] != column["tile"][right])
            )
            for ahead in ("next", "later"):
                for other in ("next", "later"):
                    new &= (column[ahead][left] != column[other][right]) | (column[ahead][left] == column["token"][left])
            left, right = left[new], right[new]
            if closest:
                low, high = np.sort([column["component"][left], column["component"][right]], axis=0)
                overlap = most_overlap(counts, left, right)
                order = np.lexsort((-overlap, high, low, group[left]))
                same = np.all([np.diff(x[order]) == 0 for x in (group[left], low, high)], axis=0)
                first = order[np.append(True, ~same)[: len(order)]]
                left, right = left[first], right[first]
            ends = np.sort(np.stack([column["set"][left], column["set"][right]]), axis=0)
            ends = np.unique(ends, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(ends[0]), pa.array(ends[1])], names=["a", "b"])

    return dealt.mapInArrow(run, "a long, b long").distinct()


def refine(pairs: DataFrame, owners: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets that can also link by their fine counts, which tell large sets apart."""
    side = lambda name: owners.select(F.col("set").alias(name), F.col("fine").alias(f"fine_{name}"), F.col("size").alias(f"size_{name}"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passed = []
            columns = [batch.column(name).to_pylist() for name in ("fine_a", "fine_b", "size_a", "size_b")]
            for of_a, of_b, size_a, size_b in zip(*columns, strict=True):
                groups = min(len(of_a), len(of_b))
                a, b = (read_counts(x).reshape(-1, groups).sum(axis=0) for x in (of_a, of_b))
                passed.append(bool(can_link(a, b, size_a, size_b)))
            yield batch.select(["a", "b"]).filter(pa.array(passed, pa.bool_()))

    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(run, "a long, b long")


def linked_pairs(pairs: DataFrame, documents: DataFrame, owners: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets whose Jaccard similarity is 0.8 or more, by comparing all their shingles."""
    pairs = refine(pairs, owners).checkpoint()
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct().join(owners.select("set", "key"), "set").select("key").distinct()
    if wanted.count() <= SENT_IDS:
        wanted = F.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(as_bytes(batch.column(1))))
            names = [set_id(shingles) if len(shingles) else None for shingles in sets]
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.int64()), pa.array([x.astype(np.int64) for x in sets], pa.list_(pa.int64()))],
                names=["set", "shingles"],
            )

    sets = documents.join(wanted, "key", "left_semi").mapInArrow(run, "set long, shingles array<long>").dropDuplicates(["set"]).checkpoint()
    side = lambda name: sets.select(F.col("set").alias(name), F.col("shingles").alias(f"of_{name}"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(side("a"), "a").join(side("b"), "b")
        .where(100 * common >= 80 * (F.size("of_a") + F.size("of_b") - common))
        .select("a", "b")
    )


def group_near_copies(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document row: its key, n_shingles and component_id, the smallest key reachable by links.

    A null text is empty; a text without words has no shingles and links with
    nothing. A row without a key belongs to the group of a document with the same
    shingles, if there is one, and else to none. Repeated rows are documents with
    equal sets. Only the named columns are read.
    """
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    rows = describe_sets(texts).checkpoint()
    meetings = meeting_places(texts).checkpoint()
    owners = rows.where("set is not null").groupBy("set").agg(
        F.min("key").alias("key"), F.first("size").alias("size"), F.first("counts").alias("counts"), F.first("fine").alias("fine")
    ).checkpoint()

    side = lambda name: owners.select(F.col("set").alias(name), F.col("size").alias(f"size_{name}"), F.col("counts").alias(f"counts_{name}"))
    stars = meetings.where("set != leader").select(F.col("leader").alias("a"), F.col("set").alias("b")).distinct()

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [batch.column(name).to_numpy() for name in ("size_a", "size_b")]
            passed = can_link(vectors(batch.column("counts_a")), vectors(batch.column("counts_b")), *sizes)
            yield batch.select(["a", "b"]).filter(pa.array(passed))

    near = stars.join(side("a"), "a").where("size_a > 0").join(side("b"), "b").where("5 * size_a >= 4 * size_b and 5 * size_b >= 4 * size_a")
    links = linked_pairs(near.mapInArrow(bound, "a long, b long"), texts, owners).checkpoint()
    for closest in (True, False):
        joined = connected_components(links).withColumnRenamed("node", "set")
        # Shingles of few sets are left to the last search.
        held = meetings.where(F.col("members") > FAN_OUT) if closest else meetings
        members = held.drop("leader").join(owners.drop("key", "fine").join(joined, "set", "left"), "set").withColumn(
            "component", F.coalesce("component", "set")
        )
        links = links.union(linked_pairs(search_shingles(members, closest), texts, owners)).checkpoint()
    named = owners.select("set", "key").join(connected_components(links).withColumnRenamed("node", "set"), "set", "left").withColumn(
        "component", F.coalesce("component", "set")
    )
    smallest = named.groupBy("component").agg(F.min("key").alias("component_id"))
    groups = named.join(smallest, "component").select("set", "component_id")
    return rows.join(groups, "set", "left").select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id")
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of shingles and the group of near copies it belongs to."""
    return group_near_copies(read_table(spark, folder, "documents"))
