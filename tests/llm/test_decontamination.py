"""Decontamination: alignment against the textbook recurrence, and made-up copies of test items."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st

from aerolake.llm.decontamination import GAP, OTHER, SAME, align, find_contamination, plain_words, remove_contaminated
from aerolake.llm.text import BATCH_BYTES

WORDS = st.lists(st.integers(0, 3), min_size=1, max_size=9)


@settings(deadline=None)
@given(WORDS, WORDS)
def test_alignment_equals_the_recurrence(a, b):
    score = [[0.0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            score[i][j] = max(0, score[i - 1][j - 1] + (SAME if x == y else OTHER), score[i - 1][j] + GAP, score[i][j - 1] + GAP)
    assert align(np.array(a), np.array(b)) == pytest.approx(max(map(max, score)) / len(a))


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up documents; numbers from 100 on hold item 1 or 2: whole, in other case, edited, and among long text."""
    choice = random.Random(4)
    text = lambda n: [choice.choice(["the", "of", "and", "".join(choice.choices("abcdefgh", k=6))]) for _ in range(n)]
    items = [text(30), text(40), ["the", "of", "and"], [], ["the"], ["and", "of"]]
    edited = [w if i % 7 else "changed" for i, w in enumerate(items[1])]
    docs = [(i, " ".join(text(120))) for i in range(30)] + [(40, None), (41, ""), (42, " ".join(text(90) + items[0][:6] + text(90)))]
    docs += [(100, " ".join(items[0])), (101, " ".join(text(50) + items[0] + text(50)).upper() + "!"), (102, ", ".join(text(9) + edited)),
             (103, " ".join(text(9000) + items[1][:15] + items[1][18:] + text(9000))), (103, " ".join(items[1])), (104, "And, of!"), (105, "the of and")]
    return (spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string").repartition(3),
            spark.createDataFrame([(i + 1, " ".join(t)) for i, t in enumerate(items)] + [(9, None)], "item_id long, text string"))


def test_copies_are_found_and_others_left_alone(tables):
    docs, benchmark = tables
    found = [(r.doc_id, r.item_id) for r in find_contamination(docs, benchmark).collect()]
    assert sorted(found) == [(100, 1), (101, 1), (102, 2), (103, 2), (103, 2), (104, 6), (105, 3)]


def test_pairs_equal_aligning_everything(tables):
    """All texts of up to 300 words against all items with more than three words."""
    docs, benchmark = tables
    words = lambda t: plain_words(pa.array([t or ""]))[0]
    texts = [(d.doc_id, words(d.text)) for d in docs.collect()]
    items = [(b.item_id, words(b.text)) for b in benchmark.collect()]
    expected = [(d, i, round(align(item, text), 9)) for d, text in texts for i, item in items if len(item) > 3 and 0 < len(text) <= 300]
    short = {d for d, _ in texts} - {d for d, text in texts if len(text) > 300}
    expected = [e for e in expected if e[0] in short]
    found = [(r.doc_id, r.item_id, round(r.score, 9)) for r in find_contamination(docs, benchmark).collect() if r.item_id < 3 and r.doc_id in short]
    assert sorted(e for e in expected if e[2] >= 0.5) == sorted(found)


def test_filter_keeps_clean_rows_unchanged(tables):
    docs, benchmark = tables
    kept = remove_contaminated(docs, benchmark)
    assert kept.schema == docs.schema
    assert sorted(kept.collect(), key=str) == sorted(docs.where("doc_id < 100").collect(), key=str)


def test_empty_tables(tables):
    docs, benchmark = tables
    assert find_contamination(docs, benchmark.limit(0)).count() == 0
    assert find_contamination(docs.limit(0), benchmark).count() == 0
    assert remove_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_long_texts_come_in_small_batches(spark, tables):
    _, benchmark = tables
    docs = spark.range(0, 4000, 1, 1).selectExpr("id AS doc_id", "repeat(concat(id, ' words '), 500) AS text")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    remove_contaminated(docs, benchmark)
    found = [row.size for row in docs.mapInArrow(sizes, "size long").collect()]
    assert sum(found) > 4 * BATCH_BYTES and max(found) < 1.5 * BATCH_BYTES
