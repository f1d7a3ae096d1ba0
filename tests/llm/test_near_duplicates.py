"""Similarity join against comparing all pairs, and components against a plain search."""

from __future__ import annotations

import random
import re

import pytest

import aerolake.llm.near_duplicates as near_duplicates_module
from aerolake.llm.components import connected_components
from aerolake.llm.near_duplicates import near_duplicates


def roots(nodes, links) -> dict:
    """The smallest node that each node reaches."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return root


def plain(texts: list[str | None], words_each: int, percent: int) -> list[tuple[int, int]]:
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(words[i:i + words_each]) for i in range(max(1, len(words) - words_each + 1))} if words else set())
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= percent * len(a | b)]
    root = roots(range(len(texts)), links)
    return [(len(s), root[i]) for i, s in enumerate(sets)]


def made_up(seed: int) -> list[str | None]:
    """Made-up texts: chains of ever more edits, copies, a shared passage, short and empty ones."""
    choice = random.Random(seed)
    text = lambda n: ["".join(choice.choices("abcdeé", k=3)) for _ in range(n)]
    passage = text(30)
    texts = [text(choice.randint(1, 90)) for _ in range(10)] + [text(20) + passage + text(20) for _ in range(10)]
    for size in (30, 80, 120, 300, 700):
        copy = text(size)
        for _ in range(9):
            texts.append(copy)
            copy = list(copy)
            for _ in range(choice.randint(1, 1 + size // 60)):
                copy[choice.randrange(len(copy))] = choice.choice(["edit", "cut", "x y"])
            if choice.random() < 0.3:
                copy = copy[choice.randint(0, size // 20):]
    texts += [["a"], ["A"], ["a", "b"], ["a", "b", "c", "d"], ["a", "b", "c"], ["x"] * 50, ["X"] * 70, [], []]
    choice.shuffle(texts)
    return [" \n".join(t) for t in texts] + [None, "\t", "same " * 3, "same " * 3]


@pytest.mark.parametrize("seed, words_each, percent", [(1, 4, 85), (2, 5, 80), (3, 1, 60), (4, 2, 90)])
def test_equals_all_pairs(spark, seed, words_each, percent):
    texts = made_up(seed)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs.repartition(3), words_each, percent).collect()}
    assert [got[i] for i in range(len(texts))] == plain(texts, words_each, percent)


def test_large_groups_are_dealt_into_parts(spark, monkeypatch):
    """A made-up family of texts on both sides of the limit, in parts of three sets."""
    monkeypatch.setattr(near_duplicates_module, "GROUP", 3)
    choice = random.Random(5)
    base = ["".join(choice.choices("abcdefgh", k=5)) for _ in range(200)]
    texts = []
    for i in range(40):
        edited = list(base)
        for k in range(choice.randint(1, 5)):
            edited[choice.randrange(200)] = f"edit{i}-{k}"
        texts.append(" ".join(edited))
    got = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 4, 85).collect()
    assert [(r.n_shingles, r.component_id) for r in sorted(got)] == plain(texts, 4, 85)


def test_odd_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (None, "")], "doc_id long, text string")
    got = near_duplicates(docs).collect()
    assert sorted((r.n_shingles, r.component_id or 0) for r in got) == [(0, 0), (2, 4), (2, 4), (2, 4), (2, 4)]
    assert near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(3))
def test_components(spark, seed):
    choice = random.Random(seed)
    links = [(i, i + 1) for i in range(100, 130)] + [(0, i) for i in range(1, 20)] + [(choice.randrange(200, 260), choice.randrange(200, 260)) for _ in range(45)]
    links = [choice.choice([(a, b), (b, a)]) for a, b in links]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    root = roots({n for link in links for n in link}, links)
    assert got == {n: r for n, r in root.items() if n != r}
