"""Words of Arrow text columns as 64-bit hashes, computed on the column's byte buffer.

Tokenizing a column in numpy instead of row by row keeps Python's cost per byte
constant: a lookup table marks word bytes, changes of that mask are the word
bounds, and a prefix sum of byte values times powers of one odd number gives the
hash of any slice by one subtraction and one multiplication modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
SPACES = b" \t\n\v\f\r"


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a fixed bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def lower_ascii_values() -> np.ndarray:
    """One 64-bit value per byte; A-Z share those of a-z."""
    folded = np.frombuffer(bytes(range(256)).lower(), np.uint8)
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))[folded]


BYTE_VALUES = lower_ascii_values()
NOT_SPACE = ~np.isin(np.arange(256), list(SPACES))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def of(number: int) -> np.ndarray:
        steps = np.full(size, number % 2**64, np.uint64)
        steps[0] = 1
        return np.cumprod(steps)

    return of(BASE), of(pow(BASE, -1, 2**64))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return held[at[0] : at[-1]], at - at[0]


def sized_slices(table: pa.Table | pa.RecordBatch, column: str, most: int = 4 << 20) -> Iterator:
    """Slices of whole rows with about ``most`` bytes of text each, so that work arrays stay small."""
    sizes = pc.fill_null(pc.binary_length(table.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes) // most
    cuts = np.flatnonzero(np.diff(part)) + 1
    for start, end in zip([0, *cuts], [*cuts, table.num_rows], strict=True):
        if end > start:
            yield table.slice(start, end - start)


def word_spans(data: np.ndarray, at: np.ndarray, is_word: np.ndarray = NOT_SPACE):
    """Start and end byte of every word, and the index of each text's first word (one more at the end)."""
    inside = is_word[data]
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(at), np.int64)
    filled = at[:-1][at[:-1] < at[1:]]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[filled] = False
    after[filled[1:] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, at)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of every word with A-Z lower-cased; equal words have equal hashes."""
    size = 1 << max(20, int(len(data)).bit_length())
    powers, inverse = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])
