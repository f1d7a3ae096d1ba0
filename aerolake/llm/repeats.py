"""Windows that occur more than once in a corpus, found without comparing all.

A window is ``length`` consecutive items, words or bytes, of one text.  Each
window elects an anchor: the n-gram inside it with the smallest hash.  Equal
windows elect equal anchors, so only windows whose anchor occurs twice can
repeat.  Neighbouring windows mostly elect the same anchor; such a run of
windows and the stretch of text that they cover is a region, and there are few
regions for each text.  In a long run of one character, all windows elect the
same anchor, at many places: it makes regions of ``PIECE`` windows, which are
mostly equal.

A count-min sketch of all anchors picks the regions that may repeat.  Only
these leave the scan, and equal ones are counted as one from then on, however
many texts hold them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from aerolake.llm.sketch import RepeatedItems, repeated_items
from aerolake.llm.text import SpanHash, in_small_batches, mixed, parts
from aerolake.session import new_work_dir

#: Columns for a text's identity and its repeated windows, named not to meet those of a table.
KEY, STARTS = "_text_key", "_repeated_starts"
#: Windows of a region at most.
PIECE = 1 << 14
#: Items of one text that are gone through at a time.
_STRETCH = 1 << 22


class Sequence(NamedTuple):
    """Items of several texts laid end to end, those of text i from first[i] to first[i + 1]."""

    hashes: SpanHash
    first: np.ndarray


class Regions(NamedTuple):
    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    again: np.ndarray


def find_regions(items: Sequence, length: int, gram: int) -> Regions:
    """The regions of all texts: text, first window, number of windows, anchor
    hash, and whether the region has its anchor at several places."""
    if len(items.first) == 2 and items.first[1] > _STRETCH:
        # Only a single text is that long.
        n, found = int(items.first[1]), []
        for at in range(0, n - length + 1, _STRETCH):
            end = min(n, at + _STRETCH + length - 1)
            regions = _regions(Sequence(items.hashes.part(at, end), np.array([0, end - at])), length, gram)
            found.append(regions._replace(start=regions.start + at))
        return Regions(*map(np.concatenate, zip(*found)))
    return _regions(items, length, gram)


def _regions(items: Sequence, length: int, gram: int) -> Regions:
    grams = items.hashes.every(gram)
    count = np.maximum(0, np.diff(items.first) - length + 1)
    total = int(count.sum())
    if not total:
        return Regions(*(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, bool)))
    # Numbers of items fit in 32 bits; there is one for each window, so their size counts.
    start = np.repeat((items.first[:-1] - np.cumsum(count) + count).astype(np.int32), count)
    start += np.arange(total, dtype=np.int32)
    # The upper half of a gram's hash ranks it, the lower half of the number is its place: the leftmost smallest wins.
    least = grams & np.uint64(0xFFFFFFFF00000000)
    least |= np.arange(len(grams), dtype=np.uint32)
    width, done = length - gram + 1, 1
    while done < width:
        step = min(done, width - done)
        np.minimum(least[:-step], least[step:], out=least[:-step])
        least = least[:-step]
        done += step
    elected = least.astype(np.uint32)[start]
    del least
    moved = np.concatenate([[True], elected[1:] != elected[:-1]])
    edge = np.zeros(total, bool)
    edge[(np.cumsum(count) - count)[count > 0]] = True
    place = np.flatnonzero(moved | edge)
    anchor = grams[elected[place]]
    # Neighbours with one anchor are one region, cut into pieces of bounded size.
    first = np.concatenate([[True], anchor[1:] != anchor[:-1]]) | edge[place]
    new, windows = place[first], np.diff(np.append(place[first], total))
    pieces = -(-windows // PIECE)
    part = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    new, windows = np.repeat(new, pieces) + part * PIECE, np.minimum(np.repeat(windows, pieces) - part * PIECE, PIECE)
    text, moves = np.searchsorted(np.cumsum(count), new, "right"), np.flatnonzero(moved)
    again = np.searchsorted(moves, new + windows) > np.searchsorted(moves, new + 1)
    return Regions(text, start[new].astype(np.int64), windows, grams[elected[new]], again)


def with_key(docs: DataFrame) -> DataFrame:
    """``docs`` with the identity of each text: the MD5 of its bytes."""
    return in_small_batches(docs).withColumn(KEY, F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary"))))


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written to the shared folder and read again: computed once,
    kept when executors are lost, and of known size to later joins."""
    path = new_work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def repeated_anchors(docs: DataFrame, sequence: Callable[[pa.RecordBatch], Sequence], length: int, gram: int,
                     bytes_per_item: int) -> RepeatedItems:
    """Sketch of the anchors of all texts."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    expected = 2 * size // (bytes_per_item * (length - gram + 2))

    def anchors(part: pa.RecordBatch) -> np.ndarray:
        regions = find_regions(sequence(part), length, gram)
        return np.concatenate([regions.anchor, regions.anchor[regions.again]])

    return repeated_items(docs.select("text"), anchors, expected)


def _chosen(part: pa.RecordBatch, sequence: Callable[[pa.RecordBatch], Sequence], length: int, gram: int,
            sketch: RepeatedItems) -> tuple[Sequence, Regions, np.ndarray, np.ndarray]:
    """Items and regions of a part whose anchors are in the sketch, with their last items and their digests."""
    items = sequence(part)
    regions = find_regions(items, length, gram)
    regions = Regions(*(x[sketch(regions.anchor)] for x in regions))
    end = regions.start + regions.windows - 1 + length
    return items, regions, end, items.hashes(regions.start, end)


def candidate_regions(docs: DataFrame, sequence: Callable[[pa.RecordBatch], Sequence], length: int, gram: int,
                      sketch: RepeatedItems) -> DataFrame:
    """Regions of ``docs`` (columns text, KEY) whose anchor may repeat.

    Columns: text_id (a number for the text, good within this result), KEY
    (only in the first row of a text), start (of the first window, in items
    of its text), windows, anchor and digest, which together stand for the
    region's content, and again: true if it has its anchor at several places.
    """
    shared = docs.sparkSession.sparkContext.broadcast(sketch)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 36
        for part in parts(batches):
            items, regions, _, digest = _chosen(part, sequence, length, gram, shared.value)
            later = np.diff(regions.text, prepend=-1) == 0
            yield pa.RecordBatch.from_arrays([
                pa.array(regions.text + number), part.column(KEY).take(pa.array(regions.text, mask=later)),
                pa.array(regions.start - items.first[regions.text]), pa.array(regions.windows),
                pa.array(regions.anchor.view(np.int64)), pa.array(digest.view(np.int64)), pa.array(regions.again)],
                names=["text_id", KEY, "start", "windows", "anchor", "digest", "again"])
            number += part.num_rows

    schema = f"text_id long, {KEY} binary, start long, windows long, anchor long, digest long, again boolean"
    return stored(docs.select("text", KEY).mapInArrow(run, schema), "regions")


def region_contents(docs: DataFrame, sequence: Callable[[pa.RecordBatch], Sequence], length: int, gram: int, sketch: RepeatedItems,
                    describe: Callable[[pa.RecordBatch, Sequence, np.ndarray, np.ndarray], pa.Array], kind: str) -> DataFrame:
    """One row for each content of the regions whose anchor is in ``sketch``:
    anchor, digest, number of ``copies``, and ``content``, of the type
    ``kind``, as ``describe`` gives it for the first and last items of regions."""
    shared = docs.sparkSession.sparkContext.broadcast(sketch)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            items, regions, end, digest = _chosen(part, sequence, length, gram, shared.value)
            if len(end):
                yield pa.RecordBatch.from_arrays([pa.array(regions.anchor.view(np.int64)), pa.array(digest.view(np.int64)),
                                                  describe(part, items, regions.start, end)], names=["anchor", "digest", "content"])

    contents = docs.select("text").mapInArrow(run, f"anchor long, digest long, content {kind}")
    return contents.groupBy("anchor", "digest").agg(F.count("*").alias("copies"), F.first("content").alias("content"))


def group_windows(single: DataFrame) -> DataFrame:
    """Exact groups of windows by hash: anchor, digest and ``runs`` of those
    that occur twice or more.  ``single`` has distinct regions (anchor,
    digest, copies) with their window hashes for ``content``.  Windows spread
    over all tasks, also those of one anchor."""
    windows = single.select("anchor", "digest", "copies", F.posexplode("content").alias("place", "window"))
    again = windows.groupBy("anchor", "window").agg(F.sum("copies").alias("n")).where("n > 1").select("anchor", "window")
    place = F.col("place").cast("long")
    return windows.join(again, ["anchor", "window"]).groupBy("anchor", "digest").agg(
        F.collect_list(F.struct(place.alias("first"), place.alias("last"))).alias("runs"))


def window_hashes(hashes: SpanHash, length: int, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """Hashes of the windows in each stretch of items.  They are of another
    kind than an anchor's hash, and make 128 bits together with it."""
    every = mixed(hashes.every(length) ^ np.uint64(0x5851F42D4C957F2D)).view(np.int64)
    count = end - start - length + 1
    upto = np.cumsum(count)
    place = np.repeat(start - upto + count, count) + np.arange(count.sum())
    return pa.ListArray.from_arrays(pa.array(np.append(0, upto), pa.int32()), pa.array(every[place]))


def repeated_starts(regions: DataFrame, found: DataFrame) -> DataFrame:
    """By text (KEY), the first and last of each run (STARTS) of windows that
    repeat.  ``found``: anchor, digest and ``runs`` of repeated windows in a region."""
    places = regions.select("text_id", "start", "anchor", "digest").join(stored(found, "repeated-regions"), ["anchor", "digest"])
    run = F.transform("runs", lambda r: F.struct((F.col("start") + r["first"]).alias("first"), (F.col("start") + r["last"]).alias("last")))
    by_text = places.groupBy("text_id").agg(F.collect_list(run).alias(STARTS))
    keys = regions.where(F.col(KEY).isNotNull()).select("text_id", KEY)
    # Copies of a text have the same runs.
    return stored(by_text.join(keys, "text_id").groupBy(KEY).agg(F.first(STARTS).alias(STARTS)), "repeated-starts")


def covered(starts: pa.Array, length: int, first: np.ndarray) -> np.ndarray:
    """Whether a repeated window covers each item of several texts, those of
    text i from first[i] to first[i + 1], with ``starts`` as STARTS has them."""
    lists = pc.list_flatten(starts)
    runs = pc.list_flatten(lists)
    text = pc.list_parent_indices(starts).to_numpy()[pc.list_parent_indices(lists).to_numpy()]
    change = np.zeros(first[-1] + 1, np.int32)
    np.add.at(change, first[text] + pc.struct_field(runs, "first").to_numpy(), 1)
    np.add.at(change, first[text] + pc.struct_field(runs, "last").to_numpy() + length, -1)
    return np.cumsum(change, out=change)[:-1] > 0


def count_by_text(marks: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many items of each text are marked."""
    return np.diff(np.searchsorted(np.flatnonzero(marks), first))
