"""BPE: the same ids and texts as the tokenizers library, and a proof of the lookahead on small merge lists."""

from __future__ import annotations

import itertools
import json
import os
import random

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings, strategies as st

from aerolake.llm.bpe import Tokenizer, byte_characters, decode_documents, encode_documents, read_model

MODEL = read_model()
OURS = Tokenizer(MODEL)
LIBRARY = tokenizers.Tokenizer.from_str(MODEL)


def same(text: str) -> None:
    expected = LIBRARY.encode(text, add_special_tokens=False).ids
    ids = OURS.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == expected
    assert OURS.decode(ids) == LIBRARY.decode(expected, skip_special_tokens=False) == text


@settings(deadline=None, max_examples=300)
@given(st.text() | st.lists(st.sampled_from(["<|endoftext|>", "<|", "  ", "\n", "'s", "the", "ing", "ÿ", "1", "--"])).map("".join))
def test_any_text_equals_the_library(text):
    same(text)


def test_long_texts_and_long_words():
    choice = random.Random(5)
    same("".join(choice.choices("aetinshr", k=30_000)))
    same(" " * 70_000 + "x" + "ab " * 40_000 + "日本" * 3000)


def small_model(rules: list[tuple[str, str]]) -> str:
    vocab = {c: b for c, b in byte_characters().items()}
    for a, b in rules:
        vocab[a + b] = len(vocab)
    return json.dumps({"model": {"vocab": vocab, "merges": [f"{a} {b}" for a, b in rules]}})


@pytest.mark.parametrize("seed", range(12))
def test_tokens_before_the_lookahead_are_final(seed):
    """Over random merge lists, no continuation changes a token that the lookahead calls final."""
    choice, made, rules = random.Random(seed), ["a", "b"], []
    while len(rules) < 6:
        a, b = choice.choice(made), choice.choice(made)
        if a + b not in made:
            made.append(a + b)
            rules.append((a, b))
    own = Tokenizer(small_model(rules))
    for start in map("".join, itertools.product("ab", repeat=own.lookahead + 3 if own.lookahead < 8 else 9)):
        final = len(start) - own.lookahead
        seen = set()
        for more in map("".join, itertools.product("ab", repeat=3)):
            ends = itertools.accumulate(len(own.bytes_of[t]) for t in own._merged((start + more).encode()))
            seen.add(tuple(e for e in ends if e <= final))
        assert len(seen) == 1


def test_a_merge_list_out_of_order_is_refused():
    with pytest.raises(ValueError):
        Tokenizer(small_model([("ab", "a"), ("a", "b")]))


def test_documents(spark):
    texts = [None, "", "the cat", "the cat", "x" * 9999, "é"]
    rows = [(None if i == 2 else i, t, 7) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, N_tokens int")
    back = decode_documents(encode_documents(docs, MODEL), MODEL).collect()
    assert [r.decoded for r in back] == [t or "" for t in texts]
    assert [r.n_tokens for r in back] == [len(LIBRARY.encode(t or "").ids) for t in texts]
    assert encode_documents(docs.limit(0), MODEL).count() == 0


def test_the_model_comes_from_the_named_folder():
    assert MODEL == open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8").read()
