"""Whole texts as byte arrays: their words, word hashes and lines.

Arrow hands a task a batch of texts as one UTF-8 buffer with offsets.  The
functions here work on that buffer as a whole, so no Python code runs per
character or per word.  ``text_slices`` keeps the working arrays small: it cuts a
batch into runs of rows of about a megabyte, and only one longer text is ever
held on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_RANDOM = np.uint64(0x9E3779B97F4A7C15)
_POWERS: dict[str, np.ndarray] = {}

#: Upper-case ASCII letters as lower-case ones, every other byte as itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that is true for the bytes in the inclusive ``ranges``."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Bytes of words that only ASCII white space separates.
NOT_SPACE = byte_class((0, 8), (14, 31), (33, 255))
#: Bytes of words made of digits, ASCII letters and any non-ASCII character.
ALPHANUMERIC = byte_class((48, 57), (97, 122), (128, 255))


def text_slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of rows with about ``limit`` bytes of text: (rows, bytes, offsets of the texts).

    A null text counts as an empty one.
    """
    if not batch.num_rows:
        return
    column = pc.fill_null(batch.column(batch.schema.get_field_index(text)), "")
    if pa.types.is_large_string(column.type):
        kind = np.int64
    else:
        column, kind = column.cast(pa.string()), np.int32
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        end = min(end, len(column))
        yield batch.slice(row, end - row), whole[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of true bytes that do not cross texts: (starts, ends, first run of each text)."""
    n = len(inside)
    if not n:
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    before = np.empty(n, bool)
    before[0] = False
    before[1:] = inside[:-1]
    before[offsets[offsets < n]] = False
    after = np.empty(n, bool)
    after[-1] = False
    after[:-1] = inside[1:]
    after[offsets[offsets > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def _powers(name: str, base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the power 0, 1, ... modulo 2**64."""
    if len(_POWERS.get(name, ())) < n:
        size = max(n, SLICE_BYTES + 1)
        table = np.full(size, base, np.uint64)
        table[0] = 1
        _POWERS[name] = np.multiply.accumulate(table)
    return _POWERS[name][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit over all others."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, equal for equal bytes wherever they stand."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    base = np.uint64(0xD6E8FEB86659FD93)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.multiply(data, _powers("up", base, len(data)), out=sums[1:])
    np.add(sums[1:], _powers("up", base, len(data)), out=sums[1:])
    np.cumsum(sums, out=sums)
    back = _powers("down", np.uint64(pow(int(base), -1, 1 << 64)), len(data))
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64) * _RANDOM)


def words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words made of bytes of ``kind``, and the first word of each text."""
    data = LOWER[data]
    starts, ends, first = spans(kind[data], offsets)
    return span_hashes(data, starts, ends), first
