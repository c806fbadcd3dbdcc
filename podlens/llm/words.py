"""Words of many texts at once, as numpy arrays.

Operators that compare texts word by word read documents in Arrow batches.
This module turns a block of texts into flat arrays: where each word starts
and ends, the text it belongs to and a 64-bit hash of it.  A block holds about
a megabyte of text (or one longer text), so memory follows the longest text,
not the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

#: Bytes that end a word of running text: space, tab, line feed to carriage return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(direction: str, base: np.uint64, n: int) -> np.ndarray:
    """The first n powers of base modulo 2**64, kept between calls up to twice a block."""
    kept = _powers[direction]
    if len(kept) < n:
        steps = np.full(max(n, 2 * BLOCK_BYTES), base, np.uint64)
        steps[0] = 1
        kept = np.cumprod(steps, dtype=np.uint64)
        if n <= 2 * BLOCK_BYTES:
            _powers[direction] = kept
    return kept[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * MULTIPLIER)


class Words:
    """Words of a list of UTF-8 texts.

    ``starts`` and ``ends`` index ``data``; words of text i are those from
    ``first[i]`` up to ``first[i + 1]``.  ``ends_word`` marks the bytes that
    no word holds; ``lower`` folds A-Z before words are found and hashed.
    """

    def __init__(self, texts: list[bytes], ends_word: np.ndarray = SPACES, lower: bool = False):
        joined = b"\n" + b"\n".join(texts) + b"\n"
        self.raw = joined
        data = np.frombuffer(joined, np.uint8)
        if lower:
            data = data + ((data >= 65) & (data <= 90)) * np.uint8(32)
        inside = ~ends_word[data]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.data, self.starts, self.ends = data, edges[0::2], edges[1::2]
        lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        self.text_starts = np.concatenate([[1], 1 + np.cumsum(lengths)])
        self.first = np.searchsorted(self.starts, self.text_starts)

    def hashes(self, first_bytes: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word's bytes, or of its first few only."""
        if not len(self.starts):
            return np.empty(0, np.uint64)
        n = len(self.data)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(BYTE_CODES[self.data] * _power("up", MULTIPLIER, n), out=sums[1:])
        ends = self.ends if first_bytes is None else np.minimum(self.ends, self.starts + first_bytes)
        return mix((sums[ends] - sums[self.starts]) * _power("down", INVERSE, n)[self.starts])

    def text_of(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def sequence_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of n consecutive word hashes; shorter by n - 1 than the input."""
    if len(hashes) < n:
        return np.empty(0, np.uint64)
    powers = _power("up", MULTIPLIER, len(hashes))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=sums[1:])
    count = len(hashes) - n + 1
    return mix((sums[n:] - sums[:-n]) * _power("down", INVERSE, len(hashes))[:count] + np.uint64(n))


def text_blocks(column: pa.Array) -> Iterator[list[bytes]]:
    """UTF-8 texts of a string column in blocks of about a megabyte; null is an empty text."""
    values = pc.fill_null(column.cast(pa.large_binary()), b"")
    block, size = [], 0
    for value in values:
        text = value.as_py()
        if block and size + len(text) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block


def list_column(values: pa.Array, counts: np.ndarray) -> pa.Array:
    """A list column whose row i holds the next counts[i] values."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), values)
