"""Periodic runs against trying every period at every place."""

from __future__ import annotations

import random

import numpy as np
import pytest

from aerolake.llm.periodic_runs import WaveletTree, collapse_runs, describe_runs, find_runs
from aerolake.llm.text import mixed


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    n, found = len(words), {}
    for period in range(1, n // 3 + 1):
        at = 0
        while at + period < n:
            upto = at
            while upto + period < n and words[upto] == words[upto + period]:
                upto += 1
            if upto > at and upto + period - at >= max(24, 3 * period):
                found.setdefault((at, upto + period - at), period)
            at = max(upto, at) + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up(choice: random.Random) -> list[int]:
    """Made-up words with runs inside runs, broken runs and roots that are nearly periodic."""
    size, kinds, words = choice.choice([0, 5, 24, 30, 60, 100, 300, 600]), choice.choice([1, 2, 3, 50]), []
    while len(words) < size:
        root = [choice.randrange(kinds) for _ in range(choice.randint(1, max(1, size // 3)))]
        if choice.random() < 0.5:
            part = root[:choice.randint(1, len(root))]
            root = (part * len(root))[:len(root)] + [choice.randrange(kinds)]
        words += (root * 6)[:choice.randint(1, 6 * len(root))] + [choice.randrange(60)] * choice.randint(0, 1)
    return words[:size]


@pytest.mark.parametrize("seed", range(6))
def test_equals_trying_every_period(seed):
    choice = random.Random(seed)
    for _ in range(25):
        texts = [made_up(choice) for _ in range(choice.randint(1, 6))]
        first = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        found = find_runs(mixed(np.array([w + 1 for t in texts for w in t], np.uint64)), first)
        expected = [(start + int(first[i]), length, period) for i, t in enumerate(texts) for start, length, period in plain_runs(t)]
        assert sorted(zip(*(x.tolist() for x in found))) == sorted(expected)


def test_wavelet_tree_finds_next_values():
    choice = np.random.default_rng(3)
    for size in (1, 2, 63, 64, 65, 500):
        values = choice.permutation(size)
        tree, low = WaveletTree(values), choice.integers(0, size, 50)
        high, least = low + choice.integers(0, size - low + 1), choice.integers(0, size + 1, 50)
        ranges = [np.sort(values[a:b]) for a, b in zip(low, high)]
        before = tree.smaller(low, high, least)
        assert before.tolist() == [int((r < v).sum()) for r, v in zip(ranges, least)]
        left = np.flatnonzero(before < high - low)
        assert tree.ranked(low[left], high[left], before[left]).tolist() == [int(ranges[i][before[i]]) for i in left]


def test_collapses_texts_and_keeps_other_columns(spark):
    # Made-up rows: a run of one word, one of three, a long one, none, empty and null texts, and a repeated row.
    chant, song = "a  " * 30, "x y z\n" * 9
    texts = [f"so {chant}end", song, "la " * 200_000, "a b c", "", None, song]
    docs = spark.createDataFrame([(i, t, "kept", "gone") for i, t in enumerate(texts)], "doc_id long, text string, other string, RUNS string")
    rows = sorted(collapse_runs(docs.repartition(2)).collect())
    assert [r.kept_text for r in rows] == ["so a end", "x y z", "la", "a b c", "", "", "x y z"]
    assert [[tuple(run) for run in r.runs] for r in rows] == [[(1, 30, 1)], [(0, 27, 3)], [(0, 200_000, 1)], [], [], [], [(0, 27, 3)]]
    assert {r.other for r in rows} == {"kept"} and rows[0].n_words == 32
    told = sorted(describe_runs(collapse_runs(docs)).select("doc_id", "n_runs", "start", "length", "period", "exponent_milli").collect())
    assert tuple(told[1]) == (1, 1, 0, 27, 3, 9000) and tuple(told[5]) == (5, 0, None, None, None, None)
    assert collapse_runs(docs.limit(0)).count() == 0
