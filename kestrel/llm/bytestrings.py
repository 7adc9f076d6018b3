"""Words and word shingles of whole Arrow text columns, computed on their UTF-8 bytes with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit of the result depends on every bit of ``h``."""
    h = (h ^ (h >> np.uint64(32))) * MULTIPLIER
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


#: One random-looking number for each byte value, and for each place in a shingle.
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * MULTIPLIER)
PLACE_CODES = mix(np.arange(1001, 1065, dtype=np.uint64)) | np.uint64(1)


def powers(n: int, base: np.uint64 = MULTIPLIER) -> np.ndarray:
    """``base`` to the power 0 .. ``n`` - 1, modulo 2**64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text or binary column and the offsets of its rows; a null is empty."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if offsets is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_chunks(offsets: np.ndarray, limit: int = 1 << 18) -> Iterator[tuple[int, int]]:
    """Ranges of rows with at most ``limit`` bytes each, or one longer row."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, A-Z in lower case, and the offsets of each row's words.

    Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and return.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    gap = (data == 32) | ((data >= 9) & (data <= 13))
    first = ~gap
    fresh = np.zeros(len(data) + 1, bool)
    fresh[offsets] = True
    first[1:] &= gap[:-1] | fresh[1:-1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    lower = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
    lengths = np.diff(np.append(starts, len(data)))
    place = np.zeros(len(data), np.int64)
    place[starts[0] :] = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    place[gap] = 0
    codes = BYTE_CODES[lower] * powers(int(place.max()) + 1)[place]
    codes[gap] = 0
    return mix(np.add.reduceat(codes, starts)), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every run of ``width`` words of a row, and the offsets of each row's runs.

    A row with fewer words has one run, all of its words; a row without words has none.
    """
    counts = np.diff(offsets)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    run_offsets = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(run_offsets[-1]) + np.repeat(offsets[:-1] - run_offsets[:-1], runs)
    ends = np.repeat(offsets[1:], runs)
    out = np.zeros(len(at), np.uint64)
    for j in range(width):
        inside = at + j < ends
        out += np.where(inside, words[np.minimum(at + j, len(words) - 1)] * PLACE_CODES[j], np.uint64(0)) if len(at) else 0
    return mix(out), run_offsets


def texts_of(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each row of a text column; a null is empty."""
    data, offsets = text_buffers(column)
    for first, last in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        yield data[first:last].tobytes()
