"""Vectorised helpers over Arrow string columns: bytes, words, hashes.

All helpers work on a part of a batch at a time (``parts``), so the memory of
a task is bounded by a few megabytes of text, or by its longest single text.
Hashes are 64-bit and only as good as that: equal spans always have equal
hashes, different spans share one with a chance of about 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

PART_BYTES = 2 << 20
#: Bytes of a batch that Spark sends to Python; by itself it sends 10,000 rows, however long their texts.
BATCH_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


class Text(NamedTuple):
    """Texts of several rows laid end to end; row i is data[rows[i]:rows[i + 1]]."""

    data: np.ndarray
    rows: np.ndarray


class Words(NamedTuple):
    """Runs of bytes other than ASCII white space; the words of row i are
    numbers first[i] to first[i + 1] - 1."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def in_small_batches(frame: DataFrame) -> DataFrame:
    """``frame``, whose session from now on sends batches of about
    ``BATCH_BYTES`` to Python, unless it has a limit of its own.  A task holds
    several batches at once, on both sides."""
    conf, limit = frame.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    if conf.get(limit, None) is None:
        conf.set(limit, str(BATCH_BYTES))
    return frame


def parts(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``PART_BYTES`` of ``column``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False),
                         dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = size[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(size, before + PART_BYTES, "right")))
            yield batch.slice(at, upto - at)
            at = upto


def text_of(column: pa.Array) -> Text:
    """The bytes of a string or binary column; null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, pa.scalar(b"").cast(column.type))
    if pa.types.is_large_string(column.type):
        column = column.cast(pa.string())
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return Text(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    rows = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return Text(np.frombuffer(data, np.uint8)[rows[0]:rows[-1]], rows - rows[0])


def words_of(text: Text) -> Words:
    """Words split at ASCII white space (tab to carriage return, and space)."""
    data, rows = text
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(_SPACE[data], out=inside[1:-1])
    edge = np.zeros(len(data) + 1, bool)
    edge[rows] = True
    starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    return Words(starts, ends, np.searchsorted(starts, rows))


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse mod 2**64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            values = np.full(n, base, np.uint64)
            values[0] = 1
            _powers[i] = np.cumprod(values, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


class SpanHash:
    """Hashes of any spans of one sequence, from one running sum."""

    def __init__(self, values: np.ndarray):
        up, self.down = powers(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.multiply(values, up[:-1], out=self.sums[1:])
        np.cumsum(self.sums, out=self.sums)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        spans = (self.sums[ends] - self.sums[starts]) * self.down[starts]
        return mixed(spans + (ends - starts).astype(np.uint64))

    def part(self, start: int, end: int) -> SpanHash:
        """Hashes of spans from ``start`` to ``end``, as numbered from there on."""
        part = object.__new__(SpanHash)
        part.sums, part.down = self.sums[start:end + 1], self.down[start:end + 1]
        return part

    def every(self, length: int) -> np.ndarray:
        """Hashes of all spans of ``length``, in order of their starts."""
        n = len(self.sums) - length
        if n <= 0:
            return np.zeros(0, np.uint64)
        spans = self.sums[length:] - self.sums[:n]
        spans *= self.down[:n]
        spans += np.uint64(length)
        return mixed(spans)


def word_hashes(text: Text, words: Words) -> np.ndarray:
    return SpanHash(text.data)(words.starts, words.ends)


def row_numbers(first: np.ndarray) -> np.ndarray:
    """The row of each item, where those of row i are first[i] to first[i + 1] - 1."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def unused_name(frame: DataFrame, name: str) -> str:
    """``name`` with underscores before it, until no column of ``frame`` has it in any letter case."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def add_columns(frame: DataFrame, new: StructType, make: Callable[[pa.RecordBatch], list[pa.Array]],
                drop: tuple[str, ...] = (), column: str = "text") -> DataFrame:
    """``frame`` with the columns ``new`` that ``make`` returns for parts of its
    rows, without the columns ``drop``.  A column of ``frame`` that has the name
    of a new one, in any letter case, gives way to it."""
    gone = {name.lower() for name in (*drop, *new.names)}
    kept = [f for f in frame.schema.fields if f.name.lower() not in gone]
    schema = StructType([*(StructField(f.name, f.dataType) for f in kept), *new.fields])
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, column):
            yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), *make(part)], names=schema.names)

    return in_small_batches(frame).mapInArrow(run, schema)
