"""Documents that hold passages of a benchmark, also edited or paraphrased ones.

Seeds are the shortest word n-grams of each test item that are rare: by the
frequency of their words in the whole corpus, chance would not bring them
about once.  A seed that a document shares with an item marks a passage, and
the passage is aligned with the item by the Smith-Waterman method over words.
Replaced, dropped and added words only lower the score, so edited copies are
found, while a shared phrase scores low.  An item without a rare seed, such as
one of a few common words, matches only texts that have no other words.

Test items are read in blocks of bounded size, with one scan of the documents
for each block, so neither side has to fit in memory.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from aerolake.llm.text import SpanHash, Text, in_small_batches, parts, text_of, word_hashes, words_of
from aerolake.sources.tables import read_table

#: Words of a seed, at least and at most.
SHORTEST, LONGEST = 3, 8
#: Characters of test items in one block.
BLOCK_CHARS = 4_000_000
#: Scores of an alignment for equal words, other words, and a word that one side lacks.
SAME, OTHER, GAP = 1.0, -0.5, -0.5

#: ASCII letters in lower case, other ASCII signs but digits as spaces, all other bytes as they are.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[:128] = [ord(chr(i).lower()) if chr(i).isalnum() else 32 for i in range(128)]


def plain_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text without case and signs, and where each text's begin."""
    text = text_of(column)
    text = Text(_PLAIN[text.data], text.rows)
    words = words_of(text)
    return word_hashes(text, words), words.first


class Block(NamedTuple):
    """Test items with their seeds: by length, sorted hashes and the item and word where each begins.
    ``common`` has the hashes of items without rare seeds, sorted, and their numbers."""

    ids: list[int | None]
    words: list[np.ndarray]
    seeds: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
    common: tuple[np.ndarray, np.ndarray]


def _word_shares(docs: DataFrame, wanted: np.ndarray) -> tuple[np.ndarray, int]:
    """Occurrences of the ``wanted`` words (sorted hashes) in all documents, and all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(len(wanted) + 1, np.int64)
        for part in parts(batches):
            hashes, _ = plain_words(part.column("text"))
            place = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
            times += np.bincount(np.where(wanted[place] == hashes, place, len(wanted)), minlength=len(times))
        found = np.flatnonzero(times)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(times[found])], names=["word", "n"])

    times = np.zeros(len(wanted) + 1)
    for row in docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        times[row.word] = row.n
    return times[:-1], int(times.sum())


def _block(docs: DataFrame, ids: list[int | None], texts: list[str]) -> Block:
    hashes, first = plain_words(pa.array(texts, pa.string()))
    words = [hashes[a:b] for a, b in zip(first[:-1], first[1:])]
    wanted = np.unique(hashes)
    times, total = _word_shares(docs, wanted) if len(wanted) else (np.zeros(0), 0)
    found: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    common: list[tuple[int, int]] = []
    for item, own in enumerate(words):
        if not len(own):
            continue
        share = np.log(np.maximum(times[np.searchsorted(wanted, own)], 1) / max(total, 1))
        spans, rare, seeds = SpanHash(own), False, []
        for at in range(len(own) - SHORTEST + 1):
            length, chance = SHORTEST, lambda: share[at:at + length].sum() + np.log(max(total, 1))
            while length < min(LONGEST, len(own) - at) and chance() > 0:
                length += 1
            rare |= chance() <= 0
            seeds.append((length, int(spans(np.array([at]), np.array([at + length]))[0]), at))
        if not rare:
            common.append((int(spans(np.array([0]), np.array([len(own)]))[0]), item))
            continue
        for length, seed, at in seeds:
            found[length].append((seed, item, at))
    seeds = {}
    for length, rows in found.items():
        gram, item, at = (np.array(x, t) for x, t in zip(zip(*sorted(rows)), (np.uint64, np.int64, np.int64)))
        seeds[length] = gram, item, at
    hashes, items = zip(*sorted(common)) if common else ((), ())
    return Block(ids, words, seeds, (np.array(hashes, np.uint64), np.array(items, np.int64)))


def align(item: np.ndarray, passage: np.ndarray) -> float:
    """Best Smith-Waterman score of any stretch of both, as a share of the item's words."""
    best, row = 0.0, np.zeros(len(passage) + 1)
    ramp = GAP * np.arange(len(passage) + 1)
    for word in item:
        step = np.maximum(row + GAP, 0)
        step[1:] = np.maximum(step[1:], row[:-1] + np.where(passage == word, SAME, OTHER))
        row = np.maximum.accumulate(step - ramp) + ramp
        best = max(best, float(row.max()))
    return best / (SAME * len(item))


def _matches(part: pa.RecordBatch, block: Block, least: float) -> Iterator[tuple[int, int, float]]:
    """Row, item and score of the items that texts of a part hold."""
    hashes, first = plain_words(part.column("text"))
    spans = SpanHash(hashes)
    starts: dict[tuple[int, int], set[int]] = defaultdict(set)
    for length, (gram, item, offset) in block.seeds.items():
        every = spans.every(length) if length > 1 else spans(np.arange(len(hashes)), np.arange(len(hashes)) + 1)
        low = np.searchsorted(gram, every)
        hit = np.flatnonzero(gram[np.minimum(low, len(gram) - 1)] == every)
        row = np.searchsorted(first, hit, "right") - 1
        inside = hit + length <= first[row + 1]
        for at, r, i in zip(hit[inside].tolist(), row[inside].tolist(), low[hit[inside]].tolist()):
            while i < len(gram) and gram[i] == every[at]:
                starts[r, int(item[i])].add(at - int(offset[i]))
                i += 1
    whole, (common, items) = spans(first[:-1], first[1:]), block.common
    for row in np.flatnonzero(np.isin(whole, common)).tolist():
        for i in range(int(np.searchsorted(common, whole[row])), int(np.searchsorted(common, whole[row], "right"))):
            yield row, int(items[i]), 1.0
    for (row, item), begins in starts.items():
        own = block.words[item]
        slack, best, done = len(own) // 2 + 2, 0.0, -1 << 60
        for begin in sorted(begins):
            if begin - done <= slack // 2:
                continue  # the last passage covers it
            a, b = max(int(first[row]), begin - slack), min(int(first[row + 1]), begin + len(own) + 2 * slack)
            best, done = max(best, align(own, hashes[a:b])), begin
        if best >= least:
            yield row, item, best


def _blocks(docs: DataFrame, benchmark: DataFrame) -> Iterator[Block]:
    docs, ids, texts, size = in_small_batches(docs), [], [], 0
    for row in benchmark.select("item_id", "text").where("text IS NOT NULL").toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        size += len(row.text)
        if size > BLOCK_CHARS:
            yield _block(docs, ids, texts)
            ids, texts, size = [], [], 0
    if texts:
        yield _block(docs, ids, texts)


FOUND = StructType([StructField("doc_id", LongType()), StructField("item_id", LongType()), StructField("score", DoubleType())])


def find_contamination(docs: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs of document (doc_id, text) and test item (item_id, text) with an
    alignment ``score`` of ``least`` or more; 1 is a full copy.

    An item of one or two words, or of common ones only, matches texts of just
    these words.  Null and wordless texts of either side match nothing, repeated rows give
    repeated pairs, and other columns are ignored.
    """
    found = [docs.sparkSession.createDataFrame([], FOUND)]
    for block in _blocks(docs, benchmark):
        def run(batches: Iterator[pa.RecordBatch], block: Block = block) -> Iterator[pa.RecordBatch]:
            for part in parts(batches):
                if rows := list(_matches(part, block, least)):
                    row, item, score = zip(*rows)
                    yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()).take(pa.array(row)),
                                                      pa.array([block.ids[i] for i in item], pa.int64()), pa.array(score)], names=FOUND.names)

        found.append(docs.select("doc_id", "text").mapInArrow(run, FOUND))
    return reduce(DataFrame.unionByName, found[1:] or found)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text holds no test item, columns unchanged."""
    clean = docs
    for block in _blocks(docs, benchmark):
        def run(batches: Iterator[pa.RecordBatch], block: Block = block) -> Iterator[pa.RecordBatch]:
            for part in parts(batches):
                held = {row for row, _, _ in _matches(part, block, least)}
                yield part.filter(pa.array([i not in held for i in range(part.num_rows)]))

        clean = clean.mapInArrow(run, docs.schema)
    return clean


def run_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that hold a benchmark item, with the item and how well it matches."""
    return find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
