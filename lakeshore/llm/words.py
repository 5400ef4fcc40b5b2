"""Words of Arrow text columns, found and hashed on the UTF-8 bytes with numpy.

A word is a longest run of bytes that are no ASCII white space (space, tab to
carriage return). No Python string is made for a word, so a pass over a text
costs a few nanoseconds per byte.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32
CODES = np.random.default_rng(20240229).integers(1, 2**62, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
WORD_CODES = np.where(SPACE, np.uint64(0), CODES)
POWERS = np.multiply.accumulate(np.full(65536, 0x9E3779B97F4A7C15, np.uint64))
BYTES_AT_ONCE = 1 << 20


class Words(NamedTuple):
    data: np.ndarray  # the column's bytes
    offsets: np.ndarray  # where each text starts, and the end of the last
    starts: np.ndarray  # of each word
    ends: np.ndarray
    text: np.ndarray  # index of the word's text


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each starts; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def words_of(column: pa.Array) -> Words:
    """Where the words of each text lie."""
    data, offsets = text_bytes(column)
    inside = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(offsets, starts, "right") - 1)


def run_hashes(data: np.ndarray, starts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to the next one; bytes of code 0 at a run's end don't count."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(out):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + BYTES_AT_ONCE)))
        begin, end = int(starts[at]), int(starts[to]) if to < len(out) else len(data)
        some = starts[at:to] - begin
        place = np.arange(end - begin) - np.repeat(some, np.diff(some, append=end - begin))
        out[at:to] = np.add.reduceat(codes[data[begin:end]] * POWERS[place & 0xFFFF], some)
        at = to
    return mixed(out)


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash per word, in which A-Z count as a-z."""
    return run_hashes(words.data, words.starts, WORD_CODES[LOWER])


def word_counts(column: pa.Array) -> np.ndarray:
    """The number of words in each text."""
    return np.bincount(words_of(column).text, minlength=len(column))
