"""Words of a column of texts as numpy arrays, for the operators that read whole corpora.

A word is a run of characters other than the six ASCII white-space characters. Texts are
taken in blocks of about a megabyte, so memory does not follow the size of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
FACTOR = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on every other (splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


POWERS = powers(FACTOR, BLOCK_BYTES)
INVERSE_POWERS = powers(pow(FACTOR, -1, 1 << 64), BLOCK_BYTES)


def hash_spans(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; spans are in order and do not overlap."""
    out = np.empty(len(begin), np.uint64)
    first = 0
    while first < len(begin):
        at = begin[first]
        last = max(first + 1, int(np.searchsorted(end, at + BLOCK_BYTES, "right")))
        size = end[last - 1] - at
        up, down = (POWERS, INVERSE_POWERS) if size <= BLOCK_BYTES else (
            powers(FACTOR, size), powers(pow(FACTOR, -1, 1 << 64), size))
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data[at:at + size]] * up[:size], out=total[1:])
        b, e = begin[first:last] - at, end[first:last] - at
        out[first:last] = mix((total[e] - total[b]) * down[np.minimum(b, len(down) - 1)])
        first = last
    return out


@dataclass
class TextBlock:
    """Some rows of a column: their UTF-8 bytes and the words in them."""

    data: np.ndarray
    offsets: np.ndarray  # where each row begins in data, and the end of the last
    begin: np.ndarray
    end: np.ndarray
    row: np.ndarray  # of each word

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.begin, self.end)

    def per_row(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each row are flagged."""
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return np.diff(total[self.offsets])


def text_blocks(texts: pa.Array, lower: bool = False) -> Iterator[TextBlock]:
    """The rows of a string column in order; null counts as empty."""
    texts = pc.fill_null(texts, "")
    texts = (pc.utf8_lower(texts) if lower else texts).cast(pa.large_string())
    _, where, raw = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(raw, np.uint8) if raw else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        at = offsets[first:last + 1]
        yield split_words(data[at[0]:at[-1]], at - at[0])
        first = last


def split_words(data: np.ndarray, offsets: np.ndarray) -> TextBlock:
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SPACE[data]
    starts = inside[1:] & ~inside[:-1]
    stops = inside[:-1] & ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edges] |= inside[edges + 1]  # a row's first word begins there although no space precedes it
    stops[edges] |= inside[edges]
    begin, end = np.flatnonzero(starts), np.flatnonzero(stops)
    row = np.searchsorted(offsets, begin, "right") - 1
    return TextBlock(data, offsets, begin, end, row)


class WordCodes:
    """Token ids of texts, put together from those of their words.

    ``code`` gives the ids of some words as little-endian 32-bit numbers. Words are separated by
    single blanks; up to ``kept`` of them are remembered for the next texts.
    """

    def __init__(self, code: Callable[[list[str]], list[bytes]], kept: int = 400_000):
        self.code, self.kept = code, kept
        self.known: dict[str, bytes] = {}

    def learn(self, words: list[str]) -> None:
        new = [word for word in words if word not in self.known]
        self.known.update(zip(new, self.code(new)))

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` in one array, and where those of each begin, with the end of the last."""
        split = pc.split_pattern(texts, " ")
        words = split.flatten().dictionary_encode()
        if len(self.known) > self.kept:
            self.known.clear()
        unique = words.dictionary.to_pylist()
        self.learn(unique)
        coded = pa.array(map(self.known.__getitem__, unique), pa.large_binary(), size=len(unique)).take(words.indices)
        _, where, data = coded.buffers()
        ends = np.frombuffer(where, np.int64)[:len(coded) + 1] // 4 if len(coded) else np.zeros(1, np.int64)
        lengths = pc.list_value_length(split).to_numpy(zero_copy_only=False)
        starts = ends[np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])]
        return np.frombuffer(data, "<i4")[:starts[-1]] if data else np.zeros(0, "<i4"), starts


def text_slices(texts: pa.Array, size: int = 8 * BLOCK_BYTES) -> Iterator[pa.Array]:
    """The rows of a string column in order, up to ``size`` bytes at a time or one longer row; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + size, "right")))
        yield texts.slice(first, last - first)
        first = last
