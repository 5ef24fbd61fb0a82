"""Words of many texts at once: byte positions and 64-bit hashes as NumPy arrays.

An Arrow string column is one buffer of UTF-8 bytes.  Splitting and hashing that buffer with array
operations costs a few nanoseconds a byte, where a Python loop over the words costs hundreds.
Separators are ASCII, so working on bytes gives the same words as working on characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18  # array operations need some hundred bytes of memory for each


def _class_table(separators: list[int]) -> np.ndarray:
    table = np.ones(256, bool)
    table[separators] = False
    return table


# Bytes that belong to words: everything but ASCII white space, or only letters, digits and non-ASCII.
# With LINES the words are whole lines.
BLANK_SEPARATED = _class_table([0x20, *range(0x09, 0x0E)])
ALPHANUMERIC = _class_table([b for b in range(0x80) if not chr(b).isalnum()])

LINES = _class_table([0x0A])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits (a one-to-one mapping)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
BASE = 0xD6E8FEB86659FD93  # odd, so it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 2**64)
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse, at least ``size`` of each."""
    global _powers
    if len(_powers[0]) < size:
        tables = []
        for base in (BASE, INVERSE):
            table = np.full(max(size, SLICE_BYTES * 2), base, np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers = (tables[0], tables[1])
    return _powers


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of values[start:end] for every span, from one running sum."""
    power, inverse = _power_tables(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts])


@dataclass
class TextSlice:
    """Rows first_row.. of a column: their bytes, and where each row begins and ends."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a slice: byte positions, hashes, and for every row where its words begin."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    row_offsets: np.ndarray

    @property
    def row(self) -> np.ndarray:
        counts = np.diff(self.row_offsets)
        return np.repeat(np.arange(len(counts)), counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words that lies within one row."""
        last_start = np.repeat(self.row_offsets[1:], np.diff(self.row_offsets)) - size
        first = np.flatnonzero(np.arange(len(self.hash)) <= last_start)
        return first, span_hashes(self.hash, first, first + size)


def slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into runs of rows of about ``slice_bytes``; a null counts as empty.

    A row is never cut: one that is longer makes a slice of its own.
    """
    column = column.fill_null("")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offset_buffer, data_buffer = column.buffers()
    if len(column) == 0:
        return
    offsets = np.frombuffer(offset_buffer, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + slice_bytes, "right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield TextSlice(row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
        row = stop


def split_words(texts: TextSlice, word_bytes: np.ndarray, ignore_case: bool = True) -> Words:
    """Words of every row: runs of bytes marked in ``word_bytes``; hashes may treat A-Z as a-z."""
    inside = word_bytes[texts.data]
    size = len(inside)
    before, after = np.zeros(size + 1, bool), np.zeros(size + 1, bool)
    before[1:], after[: max(size - 1, 0)] = inside, inside[1:]
    before[texts.offsets[:-1]] = False
    after[texts.offsets[1:] - 1] = False
    start = np.flatnonzero(inside & ~before[:size])
    end = np.flatnonzero(inside & ~after[:size]) + 1
    hashes = span_hashes(BYTE_VALUES[LOWER[texts.data] if ignore_case else texts.data], start, end)
    return Words(start, end, hashes, np.searchsorted(start, texts.offsets))
