"""Hashes of the words of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Text hashed at once, in bytes; a longer text is hashed alone.
CHUNK = 1 << 20

_draw = np.random.default_rng(20230101)
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_VALUES = np.where(_SPACE, 0, _draw.integers(1, 2**63, 256)).astype(np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the differences between 64-bit values over all bits."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _chunks(texts: list[bytes]) -> Iterator[list[bytes]]:
    chunk, size = [], 0
    for text in texts:
        if chunk and size + len(text) > CHUNK:
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text)
    if chunk:
        yield chunk


def word_hashes(texts: list[bytes]) -> Iterator[np.ndarray]:
    """For each UTF-8 text, the 64-bit hashes of its words in order.

    Words are what stands between ASCII white space; A-Z count as a-z. Equal
    words have equal hashes in every text and process.
    """
    for chunk in _chunks(texts):
        content = np.frombuffer(b"\n".join(chunk).lower() + b"\n", np.uint8)
        space = _SPACE[content]
        starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
        ends = np.cumsum([len(text) + 1 for text in chunk])
        if not len(starts):
            yield from (np.empty(0, np.uint64) for _ in chunk)
            continue
        lengths = np.diff(np.append(starts, len(content)))
        powers = np.cumprod(np.full(lengths.max(), _BASE))
        place = np.arange(starts[0], len(content)) - np.repeat(starts, lengths)
        sums = np.add.reduceat(_VALUES[content[starts[0] :]] * powers[place], starts - starts[0])
        yield from np.split(mix(sums), np.searchsorted(starts, ends)[:-1])
