"""Vectorised words of Arrow text columns: spans, 64-bit hashes and hashes of word windows.

All functions work on whole Arrow slices with NumPy, so a task never loops over words.
Text is taken in slices of bounded size, whatever the batch; one very long text forms a
slice of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 2 << 20
# Space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a one-to-one function)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTES = mix(np.arange(1, 257, dtype=np.uint64))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, 1 << 16)
        for k, base in enumerate((_ODD, _ODD_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def _spans_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of ``values[start:end]`` for every span, modulo 2**64, then mixed."""
    up, down = _power_tables(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of every span."""
    return _spans_hash(_BYTES[data], starts, ends)


def lowered(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with ASCII and Latin-1 letters in lower case; every character keeps its length."""
    out = _LOWER[data]
    after = np.flatnonzero(data[:-1] == 0xC3) + 1
    letters = data[after]
    out[after] += np.where((letters <= 0x9E) & (letters != 0x97), 0x20, 0).astype(np.uint8)
    return out


@dataclass
class Words:
    """Words of a slice of texts: byte spans, hashes, and the first word of every row."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # row r has the words first[r]:first[r + 1]
    hashes: np.ndarray

    def rows(self) -> np.ndarray:
        """Row number of every word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def beginnings(self, n: int) -> np.ndarray:
        """Hash of the first ``n`` bytes of every word."""
        return hash_spans(self.data, self.starts, np.minimum(self.ends, self.starts + n))

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every window of ``n`` words that lies within one text."""
        ends = np.repeat(self.first[1:], np.diff(self.first))
        at = np.flatnonzero(np.arange(len(self.hashes)) + n <= ends)
        return at, _spans_hash(self.hashes, at, at + n)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column (null counts as empty) and the offset of every row."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, separators: np.ndarray = SPACES) -> Words:
    """Words of every text: longest runs of bytes that are not separators."""
    data, offsets = text_bytes(column)
    inside = ~separators[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    first_byte, last_byte = inside.copy(), inside.copy()
    first_byte[1:] &= ~inside[:-1] | edge[1:-1]
    last_byte[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(first_byte), np.flatnonzero(last_byte) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets), hash_spans(data, starts, ends))


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``limit`` bytes of text, or one longer text."""
    size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    total, at = np.concatenate([[0], np.cumsum(size, dtype=np.int64)]), 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(total, total[at] + limit, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def map_slices(df: DataFrame, text: str, schema: str,
               function: Callable[[pa.RecordBatch], pa.RecordBatch | dict], limit: int = SLICE_BYTES) -> DataFrame:
    """Apply ``function`` to every slice of ``df``; it returns a batch or a dictionary of columns."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, limit):
                out = function(part)
                yield out if isinstance(out, pa.RecordBatch) else pa.RecordBatch.from_pydict(out)

    return df.mapInArrow(run, schema)
