"""SimHash groups against comparing all fingerprints."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

import aerolake.llm.simhash as simhash
from aerolake.llm.simhash import fingerprint, near_copies


def plain_fingerprint(text: str | None, words_each: int = 4) -> int:
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = [w for w in "".join(" " if c in " \t\n\v\f\r" else c for c in lowered).split(" ") if w]
    shingles = [" ".join(words[i:i + words_each]) for i in range(max(1, len(words) - words_each + 1))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_roots(values: list[int], bits: int) -> list[int]:
    """For each value, the first one of its component."""
    root = list(range(len(values)))
    for i, a in enumerate(values):
        for j, b in enumerate(values[:i]):
            if (a ^ b).bit_count() <= bits and root[i] != root[j]:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return root


def made_up(choice: random.Random, n: int) -> list[int]:
    """Made-up fingerprints: single ones, chains of changed bits, and one crowd of close ones."""
    values = [choice.getrandbits(64) for _ in range(n)]
    for _ in range(n):
        values.append(choice.choice(values) ^ sum(1 << b for b in choice.sample(range(64), choice.randint(1, 6))))
    return values + [values[0] ^ sum(1 << b for b in choice.sample(range(64), 3)) for _ in range(n)]


@pytest.mark.parametrize("bits", [0, 1, 3, 4, 7])
def test_links_in_shards_equal_all_pairs(spark, monkeypatch, bits):
    monkeypatch.setattr(simhash, "SHARD", 25)
    values = list(dict.fromkeys(made_up(random.Random(bits), 100)))
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    links = simhash.close_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long").repartition(3), bits).collect()
    place = {v: i for i, v in enumerate(signed)}
    assert all((values[place[a]] ^ values[place[b]]).bit_count() for a, b in links)
    roots = simhash.stars(len(values), np.array([place[a] for a, _ in links], int), np.array([place[b] for _, b in links], int))
    assert roots.tolist() == plain_roots(values, bits)


@pytest.mark.parametrize("bits", [0, 4, 9])
def test_one_shard_equals_all_pairs(monkeypatch, bits):
    monkeypatch.setattr(simhash, "LEAF", 8)
    values = list(dict.fromkeys(made_up(random.Random(bits), 200)))
    masks, slack = simhash.segments(bits)
    found = [simhash.links_in_shard(np.array(values, np.uint64), mask, slack, bits) for mask in masks]
    numbers = np.arange(len(values))
    assert simhash.stars(len(values), np.concatenate([numbers] * len(masks)), np.concatenate(found)).tolist() == plain_roots(values, bits)


def test_documents_equal_all_pairs(spark):
    """Made-up texts: copies with a changed word, odd white space, short, empty and null ones."""
    choice = random.Random(4)
    texts = [" ".join(choice.choices(["the", "Sea", "é", "blue", "x"] + [str(i) for i in range(90)], k=k)) for k in (300, 300, 900, 3, 1)]
    texts += [t.replace(" the ", " The\x0b\n", 1) for t in texts] + [texts[2] + " end", "", "  ", None, "A", "a", " "] + ["same text here again"] * 5
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    got = sorted(near_copies(docs.repartition(3)).collect())
    prints = [plain_fingerprint(t) for t in texts]
    assert [r.fingerprint for r in got] == [f"{p:016x}" for p in prints]
    assert [r.component_id for r in got] == plain_roots(prints, 4)


def test_long_text_empty_table_and_missing_ids(spark):
    words = [str(i) for i in range(70_000)]
    assert fingerprint(" ".join(words), 4) == plain_fingerprint(" ".join(words))
    docs = spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b"), (None, "c d e f g")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in near_copies(docs).collect()) == [(0, 0), (0, 3), (3, 3), (3, 3)]
    assert near_copies(docs.limit(0)).count() == 0
