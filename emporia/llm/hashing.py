"""Vectorised word and shingle hashing over the raw bytes of Arrow string columns.

Words are runs of bytes other than the six ASCII white-space characters; A-Z count as
a-z unless asked otherwise. A word's hash is a polynomial in its bytes, read off one
running sum over the whole batch, so no Python string is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from emporia.llm.workers import kept

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SLICE_BYTES, SLICE_ROWS = 1 << 20, 1 << 11

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_IS_SPACE = np.isin(np.arange(256), list(WHITE_SPACE))
_LETTER = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE = _LETTER.copy()
_LETTER[ord("A"):ord("Z") + 1] = _LETTER[ord("a"):ord("z") + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (two multiply and shift steps)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xCA9B0C7EBA1DA115)
    return x ^ (x >> np.uint64(32))


def _power(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; those that a usual slice needs are kept."""
    def powers(count: int) -> np.ndarray:
        steps = np.full(count, base, dtype=np.uint64)
        steps[:1] = 1
        return np.multiply.accumulate(steps)

    return powers(n) if n > SLICE_BYTES + 1 else kept(("powers", int(base)), lambda: powers(SLICE_BYTES + 1))[:n]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start .. start + length - 1`` of all ranges, one after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into ranges of up to SLICE_ROWS rows and about ``slice_bytes`` of text.

    Yields ``first row, end row, bytes, offsets`` with offsets relative to the bytes. A
    longer text is a slice of its own; NULL counts as empty.
    """
    column = column.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + slice_bytes, "right")) - 1)
        end = min(end, row + SLICE_ROWS)
        yield row, end, data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
        row = end


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word of a slice, and for each row the index of its first word.

    The last array has one more entry than there are rows.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    letter = ~_IS_SPACE[data]
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    starts = letter.copy()
    starts[1:] &= ~letter[:-1] | cut[1:n]
    ends = letter.copy()
    ends[:-1] &= ~letter[1:] | cut[1:n]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of a slice, and for each row the index of its first word."""
    starts, ends, first = word_bounds(data, offsets)
    return range_hashes(data, starts, ends, fold_case), first


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """The hash of the bytes from each start to its end."""
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((_LETTER if fold_case else _BYTE)[data] * _power(_BASE, n), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _power(_INVERSE, n)[starts]
    return mix(hashes + (ends - starts).astype(np.uint64))


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Sorted distinct hashes of each text's ``size``-word shingles.

    A text with fewer words has its whole word sequence as its only shingle; a text
    without words has none. Yields the first row of a slice and one array per row.
    """
    for row, end, data, offsets in text_slices(column):
        words, first = word_hashes(data, offsets)
        shingles = np.zeros(len(words), np.uint64)
        for k in range(size):
            shingles[:len(words) - k] += words[k:] * np.uint64(2 * k + 3)
        shingles = mix(shingles)
        sets = []
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= size:
                own = np.sort(shingles[a:b - size + 1])
                sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
            elif b > a:
                odd = np.arange(3, 2 * (b - a) + 3, 2, dtype=np.uint64)
                sets.append(mix((words[a:b] * odd).sum(keepdims=True) + np.uint64(b - a)))
            else:
                sets.append(words[:0])
        yield row, sets


def rolling_hashes(data: bytes | np.ndarray, window: int) -> np.ndarray:
    """The hash of every ``window`` consecutive bytes (upper and lower case differ)."""
    data = np.frombuffer(data, np.uint8) if isinstance(data, bytes) else data
    n = len(data)
    if n < window:
        return np.zeros(0, np.uint64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE[data] * _power(_BASE, n), out=sums[1:])
    return mix((sums[window:] - sums[:-window]) * _power(_INVERSE, n)[:n - window + 1])
