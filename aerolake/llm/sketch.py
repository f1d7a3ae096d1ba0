"""Count-min sketch of 64-bit items over all partitions of a table.

Each task counts its own items in cells, a few of them shared by unlucky
items, so counts come out right or too high, never too low.  The partition
sketches are merged cell by cell, and what remains is one bit for each cell:
counted twice or more.  The sketch grows with the items, up to
``MOST_CELLS``; beyond that it lets more single items pass, and never loses a
repeated one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aerolake.llm.text import parts

#: Rows of cells; an item is estimated by the least of its cells.
DEPTH = 2
#: Cells of a row for each expected item, and at most: two rows of bits then take 128 MB.
CELLS_PER_ITEM, LEAST_CELLS, MOST_CELLS = 4, 1 << 20, 1 << 29
#: Cells of a page have 15 bits, so that a cell and its mark take two bytes.
_PAGE = 15
_FLUSH = 2 << 20


class RepeatedItems:
    """Tells which items may occur twice or more; never wrong about those that do."""

    def __init__(self, cells: int):
        self.cells = cells
        self.bits = np.zeros((DEPTH, cells // 8), np.uint8)

    def __call__(self, items: np.ndarray) -> np.ndarray:
        found = np.ones(len(items), bool)
        for line in range(DEPTH):
            cell = _cells(items, line, self.cells)
            found &= (self.bits[line][cell >> 3] >> (cell & 7).astype(np.uint8) & 1).astype(bool)
        return found


def _cells(items: np.ndarray, line: int, cells: int) -> np.ndarray:
    return ((items >> np.uint64(32 * line)) & np.uint64(cells - 1)).astype(np.int64)


def chosen_items(frame: DataFrame, column: str) -> RepeatedItems:
    """Sketch that holds the values of a column of longs, each as if it occurred twice."""
    return repeated_items(frame.select(column), lambda batch: batch.column(column).to_numpy().view(np.uint64).repeat(2), frame.count(), None)


def repeated_items(frame: DataFrame, items: Callable[[pa.RecordBatch], np.ndarray], expected: int,
                   column: str | None = "text") -> RepeatedItems:
    """Sketch of the ``items`` (uint64) of all rows of ``frame``, taken in parts
    of bounded size of ``column``.  ``expected``: about how many there are."""
    cells = LEAST_CELLS
    while cells < min(MOST_CELLS, CELLS_PER_ITEM * expected):
        cells *= 2

    def pages(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        hashes = np.concatenate(held)
        for line in range(DEPTH):
            cell, times = np.unique(_cells(hashes, line, cells), return_counts=True)
            marked = (cell & ((1 << _PAGE) - 1)).astype(np.uint16) | ((times > 1).astype(np.uint16) << np.uint16(_PAGE))
            page, first = np.unique(cell >> _PAGE, return_index=True)
            yield pa.RecordBatch.from_arrays([
                pa.array(page + line * (cells >> _PAGE), pa.int64()),
                pa.array([x.tobytes() for x in np.split(marked, first[1:])], pa.binary())], names=["page", "cells"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part in parts(batches, column) if column else batches:
            held.append(items(part))
            size += len(held[-1])
            if size > _FLUSH:
                yield from pages(held)
                held, size = [], 0
        if size:
            yield from pages(held)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Bits for "once" and "twice" of each page, from the partition sketches."""
        once: dict[int, np.ndarray] = {}
        twice: dict[int, np.ndarray] = {}
        for batch in batches:
            for page, data in zip(batch.column("page").to_pylist(), batch.column("cells").to_pylist()):
                marked = np.frombuffer(data, np.uint16)
                cell = marked & np.uint16((1 << _PAGE) - 1)
                if page not in once:
                    once[page], twice[page] = np.zeros(1 << _PAGE, bool), np.zeros(1 << _PAGE, bool)
                twice[page][cell[once[page][cell] | (marked > cell)]] = True
                once[page][cell] = True
        if twice:
            bits = [np.packbits(x, bitorder="little").tobytes() for x in twice.values()]
            yield pa.RecordBatch.from_arrays([pa.array(list(twice), pa.int64()), pa.array(bits, pa.binary())], names=["page", "cells"])

    schema = "page long, cells binary"
    merged = frame.mapInArrow(count, schema).repartition("page").mapInArrow(merge, schema)
    sketch = RepeatedItems(cells)
    by_page = sketch.bits.reshape(-1, (1 << _PAGE) // 8)
    for row in merged.toLocalIterator():
        by_page[row.page] = np.frombuffer(row.cells, np.uint8)
    return sketch


#: Cells of item counts at most, a byte each.
MOST_COUNTED = 1 << 25


class ItemCounts:
    """How often items occur, up to 255; never too low."""

    def __init__(self, cells: int):
        self.counts = np.zeros(cells, np.uint8)

    def __call__(self, items: np.ndarray) -> np.ndarray:
        return self.counts[_cells(items, 0, len(self.counts))]


def item_counts(frame: DataFrame, column: str, expected: int) -> ItemCounts:
    """Counts of all items (as longs) in the arrays of ``column``."""
    cells = LEAST_CELLS
    while cells < min(MOST_COUNTED, expected):
        cells *= 2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, times = np.unique(_cells(batch.column(column).flatten().to_numpy().view(np.uint64), 0, cells), return_counts=True)
            if len(cell):
                page, first = np.unique(cell >> _PAGE, return_index=True)
                packed = ((cell & ((1 << _PAGE) - 1)) | (np.minimum(times, 255) << _PAGE)).astype(np.uint32)
                yield pa.RecordBatch.from_arrays([pa.array(page, pa.int64()), pa.array([x.tobytes() for x in np.split(packed, first[1:])], pa.binary())],
                                                 names=["page", "cells"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages: dict[int, np.ndarray] = {}
        for batch in batches:
            for page, data in zip(batch.column("page").to_pylist(), batch.column("cells").to_pylist()):
                packed = np.frombuffer(data, np.uint32)
                cell = packed & np.uint32((1 << _PAGE) - 1)
                sums = pages.setdefault(page, np.zeros(1 << _PAGE, np.uint8))
                sums[cell] = np.minimum(sums[cell].astype(np.uint32) + (packed >> np.uint32(_PAGE)), 255)
        for page, sums in pages.items():
            yield pa.RecordBatch.from_arrays([pa.array([page], pa.int64()), pa.array([sums.tobytes()], pa.binary())], names=["page", "cells"])

    schema = "page long, cells binary"
    result = ItemCounts(cells)
    for row in frame.select(column).mapInArrow(count, schema).repartition("page").mapInArrow(merge, schema).toLocalIterator():
        result.counts[row.page << _PAGE:(row.page + 1) << _PAGE] = np.frombuffer(row.cells, np.uint8)
    return result
