"""Removal of word sequences that occur more than once in a corpus.

A count-min sketch, merged from one sketch for each partition, overestimates
how often windows of words occur.  A second pass groups exactly those that it
estimates as repeated; no repeated window is lost, and all others never leave
the scan.  See ``repeats`` for how windows are counted by anchors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from aerolake.llm.repeats import (
    KEY, STARTS, Sequence, candidate_regions, count_by_text, covered, group_windows, region_contents, repeated_anchors, repeated_starts, stored,
    window_hashes, with_key,
)
from aerolake.llm.sketch import chosen_items
from aerolake.llm.text import SpanHash, Text, Words, add_columns, text_of, word_hashes, words_of
from aerolake.sources.tables import read_table

#: Words of an anchor.
GRAM = 6
RESULT = StructType([StructField("n_words", LongType(), False), StructField("n_removed", LongType(), False),
                     StructField("kept_text", StringType(), False)])


def _words(part: pa.RecordBatch) -> Sequence:
    text = text_of(part.column("text"))
    words = words_of(text)
    return Sequence(SpanHash(word_hashes(text, words)), words.first)


def joined(text: Text, words: Words, kept: np.ndarray) -> pa.Array:
    """For each text, those of its words that are numbered in ``kept``, in order, joined by one space."""
    if not len(kept):
        return pa.array([""] * (len(words.first) - 1), pa.string())
    before = np.searchsorted(kept, words.first)
    more = np.ones(len(kept), bool)
    more[before[1:][before[1:] > 0] - 1] = False
    starts, ends = words.starts[kept], words.ends[kept]
    # A word that another one follows takes along the white space right after it.
    data = text.data.copy()
    data[ends[more]] = ord(" ")
    change = np.zeros(len(data) + 2, np.int8)
    change[starts] += 1
    change[ends + more] -= 1
    data = data[np.cumsum(change, out=change)[:len(data)] > 0]
    offsets = np.append(0, np.cumsum(ends + more - starts))[before].astype(np.int32)
    return pa.StringArray.from_buffers(len(before) - 1, pa.py_buffer(offsets), pa.py_buffer(data))


def remove_repeated_words(docs: DataFrame, length: int = 35, drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``: its words,
    joined by one space, without those in a window of ``length`` words that
    also starts elsewhere in the corpus, in the same text too.

    Windows are judged on the input, so all occurrences go, the first
    included.  Null and short texts keep their words.  Repeated rows are
    copies of each other.  Columns of these names are replaced; ``drop`` names
    columns to leave out.
    """
    gram = min(GRAM, length)
    docs = with_key(docs)
    sketch = repeated_anchors(docs, _words, length, gram, bytes_per_item=6)

    def windows(part: pa.RecordBatch, items: Sequence, start: np.ndarray, end: np.ndarray) -> pa.Array:
        return window_hashes(items.hashes, length, start, end)

    regions = candidate_regions(docs, _words, length, gram, sketch)
    # Where all occurrences of an anchor have the same surroundings, their windows all repeat; others are told apart one by one.
    differ = (F.min("digest") != F.max("digest")) | F.max("again")
    anchors = stored(regions.groupBy("anchor").agg(differ.alias("differ"), F.count("*").alias("n"), F.min("digest").alias("digest"),
                                                   F.min("windows").alias("windows")).where("n > 1 OR differ"), "anchors")
    last = F.struct(F.lit(0).cast("long").alias("first"), (F.col("windows") - 1).alias("last"))
    whole = anchors.where("NOT differ").select("anchor", "digest", F.array(last).alias("runs"))
    differing = region_contents(docs, _words, length, gram, chosen_items(anchors.where("differ"), "anchor"), windows, "array<long>")
    found = whole.unionByName(group_windows(differing.join(anchors.where("differ").select("anchor"), "anchor", "left_semi")))
    marked = docs.join(repeated_starts(regions, found), KEY, "left")

    def make(part: pa.RecordBatch) -> list[pa.Array]:
        text = text_of(part.column("text"))
        words = words_of(text)
        gone = covered(part.column(STARTS), length, words.first)
        return [pa.array(np.diff(words.first)), pa.array(count_by_text(gone, words.first)), joined(text, words, np.flatnonzero(~gone))]

    return add_columns(marked, RESULT, make, (KEY, STARTS, *drop))


def run_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without its repeated passages of 35 words or more."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    result = remove_repeated_words(docs, drop=("text",))
    return result.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
