"""Words of many texts at once, as NumPy arrays over the UTF-8 buffer of an Arrow column.

A word is a run of bytes that a 256-entry table accepts.  Every byte of a non-ASCII character is 0x80 or more,
so a table that treats those alike splits characters correctly without decoding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once; a longer text is worked on alone.
SLICE_BYTES = 4 << 20

#: Odd 64-bit multipliers of the hashes below.
MULTIPLY = np.uint64(0x9E3779B97F4A7C15)
ROLL = np.uint64(0xD6E8FEB86659FD93)

#: Everything but ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Letters, digits and everything outside ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: Lower-cases A-Z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each begins (one more entry at the end).  A null is an empty text."""
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), at


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Consecutive texts of at most ``limit`` bytes together, or one longer text, each as ``utf8`` returns them."""
    data, at = utf8(column)
    first = 0
    while first < len(at) - 1:
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        yield data[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


@dataclass
class Words:
    """Words in reading order; those of text ``i`` are ``first[i]`` up to ``first[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.per_text)


def split(data: np.ndarray, at: np.ndarray, accepts: np.ndarray) -> Words:
    inside = accepts[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = at[(at > 0) & (at < len(data))]  # texts stand side by side: a word ends where its text does
    starts[edges] |= inside[edges]
    ends[edges - 1] |= inside[edges - 1]
    start = np.flatnonzero(starts)
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(start, at))


def _mix(h: np.ndarray) -> np.ndarray:
    h ^= h >> np.uint64(32)
    h *= MULTIPLY
    h ^= h >> np.uint64(29)
    return h


def hashes(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of each word, which depends on nothing but its bytes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    lanes = np.ndarray(len(data) + 1, np.uint64, padded, strides=(1,))
    length = words.end - words.start
    out = _mix(length.astype(np.uint64) * ROLL)
    rest, at, done = np.arange(len(length)), words.start, 0
    while len(rest):
        left = length[rest] - done
        lane = lanes[at + done]
        short = left < 8
        lane[short] &= (np.uint64(1) << (left[short] * 8).astype(np.uint64)) - np.uint64(1)
        out[rest] = _mix((out[rest] ^ lane) * ROLL)
        on = left > 8
        rest, at, done = rest[on], at[on], done + 8
    return out


def windows(word_hashes: np.ndarray, lengths: set[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each length, shortest first, a rolling hash of every run of so many words (text ends are not heeded)."""
    rolled = word_hashes.copy()
    for n in range(1, max(lengths, default=0) + 1):
        if n > len(word_hashes):
            return
        if n > 1:
            rolled = rolled[:-1] * ROLL + word_hashes[n - 1 :]
        if n in lengths:
            yield n, rolled


def code_points_before(data: np.ndarray) -> np.ndarray:
    """Characters that begin before each byte, with one more entry at the end."""
    out = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=out[1:])
    return out


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values[first[i]:first[i + 1]]`` for every ``i``."""
    before = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=before[1:])
    return np.diff(before[first])
