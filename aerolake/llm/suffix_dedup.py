"""Removal of long byte strings that occur more than once, by suffix arrays.

The regions of text that may repeat (see ``repeats``) are grouped by anchor,
so that equal strings meet, and each task sorts the suffixes of a few groups
at a time in two stages.  Only suffixes smaller than the one that starts a
byte later are sorted directly.  All others are induced: going through the
buckets of first bytes in order, each suffix that is in place puts the suffix
that starts a byte earlier into the next free place of its bucket.  Neighbours
in the finished order with a common prefix of the wanted length repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from aerolake.llm.repeats import (
    KEY, STARTS, Sequence, candidate_regions, count_by_text, covered, group_windows, region_contents, repeated_anchors, repeated_starts, stored,
    window_hashes, with_key,
)
from aerolake.llm.text import SpanHash, add_columns, parts, text_of
from aerolake.sources.tables import read_table

#: Bytes of an anchor, and of the regions that a task sorts at a time.
GRAM, BLOCK = 32, 1 << 20
#: Distinct regions from which the windows of one anchor are grouped by hash over all tasks instead.
CROWD = 4096
#: Parts regions in a block; it is no byte of UTF-8 text.
_SEPARATOR = 0xFF
RESULT = StructType([StructField(n, LongType(), False) for n in ("n_bytes", "n_removed", "n_spans")]
                    + [StructField("kept_bytes", BinaryType(), False)])


def _eights(text: np.ndarray, more: int) -> np.ndarray:
    """The 8 bytes from each place on as one number, in byte order; zeros follow the text."""
    padded = np.concatenate([text, np.zeros(more + 16, np.uint8)]).astype(np.uint64)
    eights = padded
    for step in (1, 2, 4):
        eights = (eights[:-step] << np.uint64(8 * step)) | eights[step:]
    return eights


def _sorted_directly(starts: np.ndarray, eights: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` in the order of their suffixes' first ``depth`` bytes.  Each
    round sorts by 8 more bytes what the rounds before left tied."""
    starts = starts[np.argsort(eights[starts], kind="stable")]
    new = np.concatenate([[True], eights[starts[1:]] != eights[starts[:-1]]]) if len(starts) else np.zeros(0, bool)
    group = np.cumsum(new)
    tied = np.flatnonzero(~new | np.append(~new[1:], False)) if len(starts) else starts
    for at in range(8, depth, 8):
        if not len(tied):
            break
        key = eights[starts[tied] + at]
        order = np.lexsort((key, group[tied]))
        starts[tied], key, own = starts[tied][order], key[order], group[tied]
        first = np.concatenate([[True], (own[1:] != own[:-1]) | (key[1:] != key[:-1])])
        group[tied] = tied[np.maximum.accumulate(np.where(first, np.arange(len(tied)), 0))] + len(starts) + 1
        tied = tied[~first | np.append(~first[1:], False)]
    return starts


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``text`` in order, by ``depth`` bytes at least."""
    if not len(text):
        return np.zeros(0, np.int64)
    ends = np.append(np.flatnonzero(text[1:] != text[:-1]), len(text) - 1)
    rises = np.append(text[ends[:-1]] < text[ends[:-1] + 1], False)
    smaller = np.repeat(rises, np.diff(ends, prepend=-1))
    direct = _sorted_directly(np.flatnonzero(smaller), _eights(text, depth), depth)
    bounds = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([len(text) - 1]))
    order = []
    for byte in range(256):
        bucket = waiting[byte]
        run = np.concatenate(bucket) if bucket else np.zeros(0, np.int64)
        while len(run := run[run > 0] - 1) and len(run := run[text[run] == byte]):
            bucket.append(run)
        bucket.append(direct[bounds[byte]:bounds[byte + 1]])
        placed = np.concatenate(bucket)
        order.append(placed)
        before = placed[placed > 0] - 1
        before = before[text[before] > byte]
        first = text[before]
        before = before[np.argsort(first, kind="stable")]
        for other, number in enumerate(np.bincount(first, minlength=256).tolist()):
            if number:
                waiting[other].append(before[:number])
                before = before[number:]
    return np.concatenate(order)


def _share_prefix(left: np.ndarray, right: np.ndarray, eights: np.ndarray, length: int) -> np.ndarray:
    """Whether suffixes at ``left`` and ``right`` have a common prefix of ``length``."""
    same = np.arange(len(left))
    for at in range(0, length, 8):
        unused = np.uint64(8 * max(0, at + 8 - length))
        same = same[eights[left[same] + at] >> unused == eights[right[same] + at] >> unused]
    shares = np.zeros(len(left), bool)
    shares[same] = True
    return shares


def repeated_windows(contents: list[bytes], copies: list[int], length: int) -> list[list[dict[str, int]]]:
    """For each region of a block, the runs of windows of ``length`` bytes that
    occur again in the block, or in a copy of the region."""
    text = np.frombuffer(b"\xff".join(contents) + b"\xff", np.uint8)
    sizes = np.array([len(c) for c in contents])
    first = np.cumsum(sizes + 1) - sizes - 1
    windows = np.maximum(0, sizes - length + 1)
    region = np.full(len(text), -1)
    starts = np.repeat(first - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
    region[starts] = np.repeat(np.arange(len(contents)), windows)
    order = suffix_order(text, length)
    order = order[region[order] >= 0]
    shares = _share_prefix(order[:-1], order[1:], _eights(text, length), length)
    again = np.zeros(len(text) + 1, bool)
    again[order[:-1][shares]] = True
    again[order[1:][shares]] = True
    again[starts] |= np.array(copies)[region[starts]] > 1
    edges = np.flatnonzero(np.diff(again.astype(np.int8), prepend=0))
    runs: list[list[dict[str, int]]] = [[] for _ in contents]
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
        i = int(region[a])
        runs[i].append({"first": a - int(first[i]), "last": b - 1 - int(first[i])})
    return runs


_RUNS = "anchor long, digest long, runs array<struct<first: long, last: long>>"
_RUN = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))


def _sort_groups(single: DataFrame, length: int) -> DataFrame:
    """Repeated windows of distinct regions, by suffix arrays over whole groups of an anchor."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, int, int, bytes]]]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "digest", "copies", "content"))):
                if size > BLOCK and row[0] != held[-1][0]:
                    yield held
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield held

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            anchor, digest, copies, contents = zip(*block)
            found = [(a, d, r) for a, d, r in zip(anchor, digest, repeated_windows(contents, copies, length)) if r]
            if found:
                anchor, digest, runs = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(anchor, pa.int64()), pa.array(digest, pa.int64()), pa.array(runs, _RUN)],
                                                 names=["anchor", "digest", "runs"])

    return single.repartition("anchor").sortWithinPartitions("anchor").select("anchor", "digest", "copies", "content").mapInArrow(run, _RUNS)


def _hash_windows(single: DataFrame, length: int) -> DataFrame:
    """``single`` with window hashes for content, as ``group_windows`` takes them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, "content"):
            data, rows = text_of(part.column("content"))
            yield pa.RecordBatch.from_arrays([*part.select(names).columns, window_hashes(SpanHash(data), length, rows[:-1], rows[1:])],
                                             names=[*names, "content"])

    names = ["anchor", "digest", "copies"]
    return single.select(*names, "content").mapInArrow(run, "anchor long, digest long, copies long, content array<long>")


def _bytes(part: pa.RecordBatch) -> Sequence:
    text = text_of(part.column("text"))
    return Sequence(SpanHash(text.data), text.rows)


def remove_repeated_bytes(docs: DataFrame, length: int = 200, whole_characters: bool = False, drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_bytes``:
    its UTF-8 text without the bytes in a string of ``length`` bytes that also
    starts elsewhere in the corpus, in the same text too.

    Strings are judged on the input, so all occurrences go, the first
    included; they never cross texts.  ``whole_characters`` removes a character
    if any of its bytes goes, which keeps the rest valid text.  Null and short
    texts stay as they are, null as empty.  Repeated rows are copies of each
    other.  Columns of these names are replaced; ``drop`` names columns to
    leave out.
    """
    gram = min(GRAM, length)
    docs = with_key(docs)
    sketch = repeated_anchors(docs, _bytes, length, gram, bytes_per_item=1)

    def content(part: pa.RecordBatch, items: Sequence, start: np.ndarray, end: np.ndarray) -> pa.Array:
        data = text_of(part.column("text")).data.tobytes()
        return pa.array([data[a:b] for a, b in zip(start.tolist(), end.tolist())], pa.binary())

    regions = candidate_regions(docs, _bytes, length, gram, sketch)
    single = region_contents(docs, _bytes, length, gram, sketch, content, "binary")
    crowded = stored(regions.select("anchor", "digest").distinct().groupBy("anchor").count().where(f"count > {CROWD}").select("anchor"), "crowded")
    found = _sort_groups(single.join(crowded, "anchor", "left_anti"), length).unionByName(
        group_windows(_hash_windows(single.join(crowded, "anchor", "left_semi"), length)))
    marked = docs.join(repeated_starts(regions, found), KEY, "left")

    def make(part: pa.RecordBatch) -> list[pa.Array]:
        data, rows = text_of(part.column("text"))
        gone = covered(part.column(STARTS), length, rows)
        if whole_characters and gone.any():
            heads = np.flatnonzero((data & 0xC0) != 0x80)
            gone = np.repeat(np.logical_or.reduceat(gone, heads), np.diff(np.append(heads, len(data))))
        removed = count_by_text(gone, rows)
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        first = rows[:-1][np.diff(rows) > 0]
        begins[first] = gone[first]
        offsets = (rows - np.append(0, np.cumsum(removed))).astype(np.int32)
        kept = pa.Array.from_buffers(pa.binary(), len(removed), [None, pa.py_buffer(offsets), pa.py_buffer(data[~gone])])
        return [pa.array(np.diff(rows)), pa.array(removed), pa.array(count_by_text(begins, rows)), kept]

    return add_columns(marked, RESULT, make, (KEY, STARTS, *drop))


def run_suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without its repeated strings of 200 bytes or more."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_bytes(docs, drop=("text",)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
