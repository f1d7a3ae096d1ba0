"""Line quality: marginals against all label sequences, held-out accuracy on made-up texts."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from aerolake.llm.line_quality import marginals, score_documents, train


@pytest.mark.parametrize("seed", range(5))
def test_marginals_equal_the_sum_over_all_labels(seed):
    random_ = np.random.default_rng(seed)
    first = np.array([0, 3, 3, 4, 8])
    scores, moves = random_.normal(size=8), random_.normal(size=(2, 2))
    got, pairs = marginals(scores, moves, first)
    expected_pairs = np.zeros((2, 2))
    for a, b in zip(first[:-1], first[1:]):
        total, good = 0.0, np.zeros(b - a)
        found = np.zeros((2, 2))
        for labels in itertools.product((0, 1), repeat=b - a):
            weight = np.exp(sum(s * y for s, y in zip(scores[a:b], labels)) + sum(moves[x, y] for x, y in zip(labels, labels[1:])))
            total += weight
            good += weight * np.array(labels)
            for x, y in zip(labels, labels[1:]):
                found[x, y] += weight
        if b > a:
            np.testing.assert_allclose(got[a:b, 1], good / total)
            expected_pairs += found / total
    np.testing.assert_allclose(pairs, expected_pairs)


def made_up(spark, count: int):
    """Made-up documents: running text, and bad ones with noise in most lines."""
    choice, rows = random.Random(3), []
    for i in range(count):
        lines = []
        for _ in range(choice.randint(1, 9)):
            words = ["".join(choice.choices("abcdefg", k=choice.randint(2, 8))) for _ in range(choice.randint(4, 20))]
            noisy = i % 3 == 0 and choice.random() < 0.8 or i % 3 == 0 and not lines
            lines.append(" ".join(w.upper() + "!!" if noisy else w for w in words))
        rows.append((i, "\n".join(lines), int(i % 3 > 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality long")


def test_held_out_documents(spark):
    docs = made_up(spark, 400)
    model = train(docs.select("doc_id", "text"), docs.where("doc_id < 200").select("doc_id", "quality"))
    got = score_documents(docs, model, drop=("text",)).where("doc_id >= 200").collect()
    assert np.mean([r.predicted == r.quality for r in got]) > 0.95


def test_odd_texts_and_tables(spark):
    docs = made_up(spark, 60)
    model = train(docs.select("doc_id", "text"), docs.select("doc_id", "quality"))
    odd = spark.createDataFrame([(None, None, "x"), (1, "", "x"), (1, " \n \n", "x"), (2, "word\n" * 5000, "x")], "doc_id long, text string, Score string")
    got = score_documents(odd, model).collect()
    assert len(got) == 4 and all(0 <= r.score <= 1 for r in got)
    assert score_documents(odd.limit(0), model).count() == 0
    empty = train(docs.select("doc_id", "text").limit(0), docs.select("doc_id", "quality"))
    assert 0 <= score_documents(odd, empty).first().score <= 1
