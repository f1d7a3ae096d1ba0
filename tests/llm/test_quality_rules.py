"""Quality rules: counts against a plain count, verdicts on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from aerolake.llm.quality_rules import MEASURES, keep_documents, score_documents

CLEAN = "the ship left the harbour in the morning and the crew of the ship was ready to sail with the tide "
SCHEMA = "doc_id long, text string, lang string, kept string"


def plain_counts(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


ODD = [None, "", " \n\t\n ", "x", "a b c a b c", "a a a a a", "é ü ß\né ü ß\n\né ü ß\r\n", "#$ | <b> x y", "\x0b\x0cone\x1ctwo",
       "one two three\none two three\n one two three\n", "w " * 5000, "\n".join(["same line here"] * 40)]


def test_counts_equal_a_plain_count(spark):
    rows = [(i, t, "en", "x") for i, t in enumerate(ODD)]
    got = score_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(ODD[r.doc_id] or "")
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)


def varied(seed: int, words: int = 300) -> str:
    """Made-up running text: half common words, half rare ones."""
    choice = random.Random(seed)
    common, letters = CLEAN.split(), "abcdefghijklmnopqrstuvwxyz"
    return " ".join(choice.choice(common) if i % 2 else "".join(choice.choices(letters, k=5)) for i in range(words))


@pytest.fixture(scope="module")
def corpus(spark):
    good = [(i, varied(i), "en" if i % 5 else None, "x") for i in range(40)]
    bad = [(100, " ".join(w.upper() + "!!" for w in varied(3).split()), "en", "x"),
           (101, " ".join(w + "###" for w in varied(4).split()), "en", "x"),
           (102, "buy now " * 100, "en", "x")]
    return spark.createDataFrame(good + bad, SCHEMA)


def test_odd_mixes_are_rejected_and_running_text_is_kept(corpus):
    kept = {r.doc_id for r in score_documents(corpus).where("kept").collect()}
    assert kept == set(range(40))


def test_filter_keeps_rows_unchanged(corpus):
    kept = keep_documents(corpus)
    assert kept.schema == corpus.schema
    assert sorted(kept.collect()) == sorted(corpus.where("doc_id < 40").collect())


def test_empty_table_and_clashing_columns(corpus):
    scored = score_documents(corpus.limit(0))
    assert scored.count() == 0
    assert scored.columns == ["doc_id", "text", "lang", *MEASURES.names]


def test_a_junk_source_with_most_of_a_language_does_not_set_its_reference(spark):
    # Made-up junk: one source of different shouted texts, and many copies of one of them.
    junk = [(1000 + i, " ".join(w.upper() + "!!" for w in varied(1000 + i).split()), "es", "junk") for i in range(150)]
    good = [(i, varied(i), "es", f"site{i % 6}") for i in range(60)]
    docs = spark.createDataFrame(good + junk + junk[:1] * 200, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in keep_documents(docs).collect()} == set(range(60))


def test_small_and_unknown_languages_are_not_measured_against_others(spark):
    choice = random.Random(1)
    russian = "корабль вышел из гавани утром и команда была готова к плаванию вместе с приливом".split()
    texts = [" ".join("".join(choice.sample(w, len(w))) if i % 2 else w for i, w in enumerate(choice.choices(russian, k=200))) for _ in range(25)]
    latin = [(i, varied(i, 6000), "en", "x") for i in range(60)]
    rare = [(100, texts[0], "ru", "x"), (101, texts[1], None, "x"), (102, texts[2], "", "x")]
    own = [(200 + i, t, "bg", "x") for i, t in enumerate(texts)]
    scored = score_documents(spark.createDataFrame(latin + rare + own, SCHEMA)).where("doc_id >= 100").collect()
    assert len(scored) == 28 and all(r.kept for r in scored)
    assert all((r.class_distance > 0) == (r.doc_id >= 200) for r in scored)


def test_distances_do_not_depend_on_how_rows_are_split(spark):
    # Each text repeats a word that is common in its task only, when rows are split by that word.
    rows = [(i, f"{varied(i)} " + f"word{i % 8} and " * 4, "en", str(i % 8)) for i in range(64)]
    docs = spark.createDataFrame(rows, SCHEMA)
    one, many = ({r.doc_id: r.word_distance for r in score_documents(d).collect()}
                 for d in (docs.coalesce(1), docs.repartitionByRange(8, "kept")))
    assert one == pytest.approx(many, abs=1e-12)
