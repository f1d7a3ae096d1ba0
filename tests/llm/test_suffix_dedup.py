"""Suffix arrays against plain sorting, and repeated strings against a plain count."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st

from aerolake.llm import repeats, suffix_dedup
from aerolake.llm.suffix_dedup import remove_repeated_bytes, repeated_windows, suffix_order
from aerolake.llm.text import SpanHash


@settings(deadline=None)
@given(st.text(st.sampled_from("ab"), max_size=60) | st.binary(max_size=40).map(lambda b: b.decode("latin-1")))
def test_suffixes_come_in_order(text):
    raw = text.encode("latin-1")
    order = suffix_order(np.frombuffer(raw, np.uint8), len(raw) + 1)
    assert order.tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])


def starts_twice(texts: list[bytes], length: int) -> Counter:
    return Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))


@settings(deadline=None)
@given(st.lists(st.text(st.sampled_from("abc"), max_size=30).map(str.encode), min_size=1, max_size=6), st.integers(1, 12))
def test_repeated_windows_of_a_block(texts, length):
    times = starts_twice(texts, length)
    for text, runs in zip(texts, repeated_windows(texts, [1] * len(texts), length)):
        got = {i for r in runs for i in range(r["first"], r["last"] + 1)}
        assert got == {i for i in range(len(text) - length + 1) if times[text[i:i + length]] > 1}


def made_up(seed: int) -> list[str | None]:
    """Made-up texts with shared passages, copies, edited copies and runs of one character."""
    choice = random.Random(seed)
    text = lambda n: "".join(choice.choices("abcdeé ", k=n))
    passage, base = text(400), text(900)
    texts = [text(choice.randint(0, 600)) for _ in range(8)]
    texts += [text(choice.randint(0, 90)) + passage[choice.randint(0, 40):] + text(30) for _ in range(12)]
    texts += [base[:i] + "#" + base[i:] for i in (0, 100, 450, 890)]
    return texts + [base, base, "x" * 700, "=" * 50_000, "-" * 20_000 + passage, "xy" * 300, passage * 3, "", None, "é"]


def plain(texts: list[str | None], length: int) -> list[tuple[int, int, int, bytes]]:
    raw = [(t or "").encode() for t in texts]
    times, out = starts_twice(raw, length), []
    for t in raw:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if times[t[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return out


@pytest.mark.parametrize("length, seed, crowd", [(200, 1, 4096), (200, 2, 3), (50, 3, 4096), (20, 4, 1)])
def test_equals_a_plain_count(spark, monkeypatch, length, seed, crowd):
    monkeypatch.setattr(suffix_dedup, "CROWD", crowd)
    texts = made_up(seed)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, N_BYTES int")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes)) for r in remove_repeated_bytes(docs.repartition(3), length).collect()}
    assert [got[i] for i in range(len(texts))] == plain(texts, length)


def test_whole_characters_and_empty_table(spark):
    texts = ["aé" + "é" * 150, "b" + "é" * 150, "ß" * 101 + "ü"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for r in remove_repeated_bytes(docs, 201, whole_characters=True).collect():
        bytes(r.kept_bytes).decode()
    assert remove_repeated_bytes(docs.limit(0)).count() == 0


def test_long_texts_are_gone_through_in_stretches(monkeypatch):
    def anchors() -> list[int]:
        regions = repeats.find_regions(items, 20, 5)
        assert regions.start.tolist() == np.append(0, np.cumsum(regions.windows)[:-1]).tolist()
        return np.repeat(regions.anchor, regions.windows).tolist()

    text = np.random.default_rng(1).integers(0, 2, 5000).repeat(2)
    items = repeats.Sequence(SpanHash(text.astype(np.uint64)), np.array([0, len(text)]))
    expected = anchors()
    monkeypatch.setattr(repeats, "_STRETCH", 700)
    assert anchors() == expected
