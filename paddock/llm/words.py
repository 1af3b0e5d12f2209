"""Hashing the words of many texts at once with NumPy, straight from Arrow buffers.

A word is a run of bytes other than the six ASCII white-space characters.  No
Python object is made per word, so a task's memory follows the size of one slice
of texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values; equal values stay equal."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


_BYTE = mix((np.arange(1, 257, dtype=np.uint64)) * _GOLDEN) | np.uint64(1)


def powers(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count-1) modulo 2**64."""
    table = np.full(max(count, 1), base, dtype=np.uint64)
    table[0] = 1
    return np.cumprod(table, dtype=np.uint64)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each begins (one entry more than texts).

    A missing text counts as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.cast(pa.large_string()).fill_null("")
    _, ends, data = column.buffers()
    if len(column) == 0 or ends is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.zeros(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]
    return raw, offsets - offsets[0]


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``limit`` bytes of text, or one longer text."""
    _, offsets = text_bytes(batch.column(batch.schema.get_field_index(text)))
    start, rows = 0, batch.num_rows
    while start < rows:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def hash_words(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word, A-Z in lower case, and where the words of each text begin (one entry more than texts).

    ``breaks`` marks the byte values that separate words.
    """
    solid = ~breaks[data]
    starts = solid.copy()
    starts[1:] &= ~solid[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[heads] = solid[heads]
    where = np.flatnonzero(starts)
    bounds = np.searchsorted(where, offsets)
    if not len(where):
        return np.zeros(0, np.uint64), bounds
    kept = _LOWER[data[solid]]
    begins = np.flatnonzero(starts[solid])
    lengths = np.diff(np.append(begins, len(kept)))
    place = np.arange(len(kept)) - np.repeat(begins, lengths)
    values = _BYTE[kept] * powers(0x9FB21C651E98DF25, int(lengths.max()))[place]
    return mix(np.add.reduceat(values, begins) + lengths.astype(np.uint64)), bounds


def shingles(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` consecutive words, and where those of each text begin.

    A text of fewer words has one shingle made of all its words; a text without
    words has none.
    """
    counts = np.diff(bounds)
    made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(made)])
    if not out_bounds[-1]:
        return np.zeros(0, np.uint64), out_bounds
    first = np.repeat(bounds[:-1] - out_bounds[:-1], made) + np.arange(out_bounds[-1])
    span = np.repeat(np.minimum(counts, width), made)
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    total = np.zeros(len(first), np.uint64)
    for k, factor in enumerate(powers(0xC2B2AE3D27D4EB4F, width + 1)[1:]):
        total += np.where(k < span, padded[first + k] * factor, np.uint64(0))
    return mix(total + span.astype(np.uint64)), out_bounds
