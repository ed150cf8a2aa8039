"""Words of many texts at once, hashed with numpy inside a task.

The UTF-8 bytes of a block of texts lie in one array.  A running sum of
``byte * BASE**position`` (modulo 2**64) gives the hash of any stretch of bytes
in constant time, so whole words, prefixes and suffixes of all words in a block
cost a few array operations instead of a Python loop.  Equal stretches have
equal hashes wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Text bytes that are worked on at once; a longer single text makes a block of its own.
BLOCK_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Space and the control characters from tab to carriage return.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Every ASCII character but letters; bytes of other characters count as letters.
NO_LETTER = np.ones(256, dtype=bool)
NO_LETTER[65:91] = NO_LETTER[97:123] = NO_LETTER[128:] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(value: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of the splitmix64 generator)."""
    value = value ^ (value >> np.uint64(30))  # a new array, which the other steps change in place
    value *= np.uint64(0xBF58476D1CE4E5B9)
    value ^= value >> np.uint64(27)
    value *= np.uint64(0x94D049BB133111EB)
    value ^= value >> np.uint64(31)
    return value


def running_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums and scales so that ``(sums[b] - sums[a]) * scales[a]`` is the hash of data[a:b]."""
    powers, scales = np.full(len(data) + 1, _BASE, dtype=np.uint64), np.full(len(data) + 1, _INVERSE, dtype=np.uint64)
    powers[0] = scales[0] = 1
    np.multiply.accumulate(powers, out=powers)
    np.multiply.accumulate(scales, out=scales)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    sums[1:] = data
    sums[1:] += np.uint64(1)
    sums[1:] *= powers[:-1]
    np.cumsum(sums, out=sums)
    return sums, scales


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts together hold about ``limit`` bytes."""
    ends = text_offsets(column)
    first, n = 0, len(column)
    while first < n:
        last = int(np.searchsorted(ends, ends[first] + limit, side="right")) - 1
        last = min(n, max(last, first + 1))
        yield first, last
        first = last


def text_offsets(column: pa.Array) -> np.ndarray:
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    return np.frombuffer(column.buffers()[1], dtype=width)[column.offset : column.offset + len(column) + 1].astype(np.int64)


def as_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """One array of strings with nulls as empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    return column.fill_null("") if column.null_count else column


@dataclass
class Words:
    """Words of a block: byte range of each, and the range of words of each text."""

    data: np.ndarray  # lower-cased bytes
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # first word of each text, and the number of words at the end
    _sums: np.ndarray
    _scale: np.ndarray

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes from start to end, the same at any position."""
        return (self._sums[end] - self._sums[start]) * self._scale[start]


def split_words(column: pa.Array, first: int, last: int, outside: np.ndarray = WHITE_SPACE) -> Words:
    """Words of the texts ``first`` to ``last``: runs of bytes that aren't ``outside``.

    Only A-Z are lower-cased.  Words never reach across texts.
    """
    offsets = text_offsets(column)[first : last + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    data, offsets = _LOWER[data], offsets - offsets[0]
    inside = ~outside[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    start = np.flatnonzero(begins)
    stops = np.zeros(len(data) + 1, dtype=bool)
    stops[1:-1] = inside[:-1] & ~inside[1:] if len(data) else False
    if len(data):
        stops[-1] = inside[-1]
        cuts = offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(data))]
        stops[cuts] |= inside[cuts - 1]
    end = np.flatnonzero(stops)
    sums, scale = running_hashes(data)
    return Words(data, start, end, np.searchsorted(start, offsets), sums, scale)


def shingle_sets(column: pa.Array, first: int, last: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of all runs of ``size`` words of each text, sorted.

    Returns the hashes of all texts one after another and where each text's
    begin.  A text with fewer words has its whole sequence as one shingle; a text
    without words has none.
    """
    words = split_words(column, first, last)
    own = mix(words.hashes(words.start, words.end))
    begin, n = words.first[:-1], np.diff(words.first)
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    joined = np.zeros(len(own), dtype=np.uint64)
    for k in range(size):
        part = own[k:] * np.uint64(pow(0xD6E8FEB86659FD93, k + 1, 1 << 64))
        joined[: len(own) - k] += part
    for text in np.flatnonzero((n > 0) & (n < size)):  # the few short texts
        value = int(n[text])
        for k, word in enumerate(own[begin[text] : begin[text] + n[text]].tolist()):
            value = (value + word * pow(0xD6E8FEB86659FD93, k + 1, 1 << 64)) % (1 << 64)
        joined[begin[text]] = value
    starts = np.concatenate([[0], np.cumsum(count)])
    source = np.arange(starts[-1]) + np.repeat(begin - starts[:-1], count)
    found = mix(joined[source])
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        found[a:b].sort()
    new = np.ones(len(found), dtype=bool)
    new[1:] = found[1:] != found[:-1]
    new[starts[:-1][count > 0]] = True
    kept = np.concatenate([[0], np.cumsum(new)])
    return found[new], kept[starts]
