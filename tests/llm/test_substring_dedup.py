"""Repeated word windows against a plain count over all windows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from aerolake.llm.substring_dedup import remove_repeated_words


def plain(texts: list[str | None], length: int) -> list[tuple[int, int, str]]:
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    times = Counter(tuple(w[i:i + length]) for w in split for i in range(len(w) - length + 1))
    out = []
    for w in split:
        gone = {i + j for i in range(len(w) - length + 1) if times[tuple(w[i:i + length])] > 1 for j in range(length)}
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def made_up(seed: int) -> list[str | None]:
    """Made-up texts with shared passages, copies, edited copies and runs of one word."""
    choice = random.Random(seed)
    word = lambda: "".join(choice.choices("abcé", k=choice.randint(1, 3)))
    text = lambda n: [word() for _ in range(n)]
    passage = text(60)
    texts = [text(choice.randint(0, 120)) for _ in range(12)]
    texts += [text(choice.randint(0, 9)) + passage[choice.randint(0, 9):] + text(5) for _ in range(12)]
    base = text(150)
    for _ in range(6):
        edited = list(base)
        edited[choice.randrange(150)] = "edit"
        texts.append(edited)
    texts += [base, base, ["x"] * 40_000, ["only", "here"] * 90, passage * 3, []]
    return ["\n ".join(t) for t in texts] + [None, " \t ", "one"]


@pytest.mark.parametrize("length, seed", [(35, 1), (35, 2), (8, 3), (3, 4)])
def test_equals_a_plain_count(spark, length, seed):
    texts = made_up(seed)
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words int, starts string")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_words(docs.repartition(3), length).collect()}
    assert [got[i] for i in range(len(texts))] == plain(texts, length)


def test_empty_table(spark):
    assert remove_repeated_words(spark.createDataFrame([], "doc_id long, text string")).count() == 0
