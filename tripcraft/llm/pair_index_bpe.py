"""Byte-level BPE encoding and decoding with a published vocabulary.

The distinct words of a batch are encoded together. An index maps every merge
to all positions at which its pair stands. Merges are applied in ascending
rank, each at all of its positions at once, and the pairs that appear beside a
merged one are added to their own lists. A pair that holds a merged token
always ranks after the merge that made it, so one ascending pass is enough.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.llm.batches import as_bytes, portions, read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Words of which the encodings are kept between batches.
KEPT_WORDS = 250_000
#: Bytes of text that are split into words at once.
TEXT_AT_ONCE = 4_000_000
#: The split pattern of byte-level BPE vocabularies.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same for characters below U+0250, with the classes written out; the standard library is twice as fast.
_L, _N, _S = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾", "\t-\r \x85\xa0"
LATIN_PATTERN = f" ?[{_L}]+|'(?:s|t|re|ve|m|ll|d)| ?[{_N}]+| ?[^{_S}{_L}{_N}]+|[{_S}]+(?![^{_S}])|[{_S}]+"


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files: itself, or the next free one from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


class PairIndexBpe:
    """An encoder and decoder for the content of a tokenizer file."""

    def __init__(self, definition: str):
        tokenizer = json.loads(definition)
        vocabulary, merges = tokenizer["model"]["vocab"], tokenizer["model"]["merges"]
        alphabet = byte_alphabet()
        self.token_bytes = {i: bytes(alphabet[c] for c in token) for token, i in vocabulary.items()}
        self.special = {token["content"]: token["id"] for token in tokenizer["added_tokens"]}
        self.token_bytes |= {i: token.encode() for token, i in self.special.items()}
        self.of_byte = np.zeros(256, np.int32)
        for character, byte in alphabet.items():
            self.of_byte[byte] = vocabulary[character]
        pairs = [merge if isinstance(merge, list) else merge.split(" ") for merge in merges]
        self.left = np.array([vocabulary[a] for a, _ in pairs], np.int64)
        self.right = np.array([vocabulary[b] for _, b in pairs], np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int32)
        keys = self.left << 32 | self.right
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]
        self.wide, self.any_words, self.latin_words = re.compile("[ɐ-\U0010ffff]"), regex.compile(PATTERN), re.compile(LATIN_PATTERN)
        self.at_special = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None

    def split(self, text: str) -> Iterator[str]:
        """The words of a text; special tokens stand alone."""
        words, start = (self.any_words if self.wide.search(text) else self.latin_words).findall, 0
        for match in self.at_special.finditer(text) if self.at_special else ():
            yield from words(text[start : match.start()])
            yield match[0]
            start = match.end()
        yield from words(text[start:] if start else text)

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge, or -1; negative tokens are in no pair."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (right >= 0), self.ranks[at], -1)

    def encode_words(self, words: list[str]) -> list[np.ndarray]:
        """The token ids of each word."""
        contents = [word.encode() for word in words]
        if not contents:
            return []
        # One gap before each word and one after the last, so that every position has neighbours.
        content = np.frombuffer(b"\0" + b"\0".join(contents) + b"\0", np.uint8)
        ends = np.cumsum([len(x) + 1 for x in contents])
        tokens = self.of_byte[content]
        tokens[0] = -1
        tokens[ends] = -1
        following = np.arange(1, len(tokens) + 1, dtype=np.int32)
        previous = following - 2

        positions: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(at: np.ndarray, ranks: np.ndarray) -> None:
            known = ranks >= 0
            at, ranks = at[known], ranks[known]
            if not len(at):
                return
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(at)]
            for rank, start, end in zip(ranks[starts[:-1]].tolist(), starts, starts[1:], strict=False):
                if rank in positions:
                    positions[rank].append(at[start:end])
                else:
                    positions[rank] = [at[start:end]]
                    heapq.heappush(active, rank)

        add(np.arange(len(tokens) - 1, dtype=np.int32), self.ranks_of(tokens[:-1], tokens[1:]))
        while active:
            rank = heapq.heappop(active)
            left, right = self.left[rank], self.right[rank]
            found = positions.pop(rank)
            at = found[0] if len(found) == 1 else np.concatenate(found)
            at = at[(tokens[at] == left) & (tokens[following[at]] == right)]
            if len(at) > 1:
                at = np.unique(at)
                if left == right:  # of overlapping pairs, the first, third and so on are merged
                    begins = np.concatenate([[True], following[at[:-1]] != at[1:]])
                    first = np.maximum.accumulate(np.where(begins, np.arange(len(at)), 0))
                    at = at[(np.arange(len(at)) - first) % 2 == 0]
            if not len(at):
                continue
            gone = following[at]
            after = following[gone]
            tokens[at] = self.merged[rank]
            tokens[gone] = -2
            following[at] = after
            previous[after] = at
            before = previous[at]
            sides = np.concatenate([before, at])
            add(sides, self.ranks_of(tokens[sides], tokens[following[sides]]))
        kept = np.flatnonzero(tokens != -2)
        tokens = tokens[kept]
        gaps = np.flatnonzero(tokens == -1).tolist()
        return [tokens[start + 1 : end] for start, end in zip(gaps, gaps[1:], strict=False)]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the tokens stand for."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist()))


def valid_text(content: bytes) -> bytes:
    """UTF-8 in which broken sequences are replaced by U+FFFD."""
    return content.decode("utf-8", "replace").encode()


def tokenizer_definition(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The content of a tokenizer file; its folder is by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_texts(
    documents: DataFrame, definition: str, key: str = "doc_id", text: str = "text", digests: bool = False
) -> DataFrame:
    """Per document row: its key, n_tokens, ids (array) and decoded (text made from the ids).

    With digests, ids_sha256 (of the decimal ids joined by commas) and
    decoded_sha256 stand in place of ids and decoded. A null text is empty and
    has no tokens; repeated rows are encoded one by one. Only the named columns
    are read, and no row moves between machines.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)  # one vocabulary file, whatever the input

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PairIndexBpe(shared.value)
        known: dict[str, tuple] = {}
        for batch in portions(batches, 1, TEXT_AT_ONCE):
            texts = [list(model.split(content.decode())) for content in as_bytes(batch.column(1))]
            if len(known) > KEPT_WORDS:
                known.clear()
            known |= {word: (np.array([i], np.int32), str(i).encode(), 1, word.encode()) for word, i in model.special.items()}
            new = list({word for words in texts for word in words if word not in known})
            for word, ids in zip(new, model.encode_words(new), strict=True):
                known[word] = (ids, b",".join(b"%d" % i for i in ids.tolist()), len(ids), model.decode(ids))
            counts, encoded, decoded = [], [], []
            for words in texts:
                parts = [known[word] for word in words]
                counts.append(sum(part[2] for part in parts))
                content = valid_text(b"".join([part[3] for part in parts]))
                if digests:
                    encoded.append(hashlib.sha256(b",".join([part[1] for part in parts])).hexdigest())
                    decoded.append(hashlib.sha256(content).hexdigest())
                else:
                    encoded.append(np.concatenate([part[0] for part in parts]) if parts else [])
                    decoded.append(content.decode())
            kind = pa.string() if digests else pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(encoded, kind), pa.array(decoded, pa.string())],
                names=[key, "n_tokens", "ids", "decoded"],
            )

    kind = documents.schema[key].dataType.simpleString()
    found = documents.select(key, text).mapInArrow(
        run, f"`{key}` {kind}, n_tokens long, ids {'string' if digests else 'array<int>'}, decoded string"
    )
    return found.withColumnsRenamed({"ids": "ids_sha256", "decoded": "decoded_sha256"}) if digests else found


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of tokens, with digests of its token ids and of the text decoded from them."""
    documents = read_table(spark, folder, "documents")
    return encode_texts(documents, tokenizer_definition(), digests=True).select(
        "doc_id", F.col("n_tokens"), "ids_sha256", "decoded_sha256"
    )
