"""Chat formatting: exact round trips, also of texts made of control strings."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given, settings, strategies as st

from aerolake.llm.chat import describe_formatted, format_conversations, parse, render

# Made-up turns, built from the format's own control strings.
PIECES = st.lists(st.sampled_from(["<", "s>", "/s>", "\\", "\n", "<s>", "</s>", "é", "br>", "[INST]"]), max_size=9).map("".join) | st.text(max_size=5)


@settings(deadline=None)
@given(st.lists(st.tuples(PIECES, PIECES), max_size=4))
def test_any_turns_read_back(turns):
    assert [t[:2] for t in parse(render(turns)[0])] == turns


def test_plain_text_is_left_as_it_is():
    assert render([("user", "a < b \\ c"), ("assistant", "")]) == ("<s>user\na < b \\ c</s><s>assistant\n</s>", 0)
    with pytest.raises(ValueError):
        parse("<s>user\nhi</s>x")


def test_conversations_in_order_with_odd_rows(spark):
    told = {1: [(1, "assistant", "no</s>"), (0, "user", "hi")], 2: [(0, None, None), (None, "assistant", "first")],
            None: [(0, "assistant", "x"), (0, "assistant", "x")], 3: [(i, "assistant", f"<s>{i}" * 50) for i in range(300)]}
    rows = [(c, *t, "extra") for c, turns in told.items() for t in turns]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string").repartition(4)
    got = {r.conv_id: r for r in describe_formatted(format_conversations(frame)).collect()}
    assert set(got) == set(told)
    for conv, turns in told.items():
        turns = [(r or "", t or "") for _, r, t in sorted(turns, key=lambda t: -1 if t[0] is None else t[0])]
        loss = "".join(t for r, t in turns if r == "assistant")
        assert got[conv].n_turns == len(turns)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert describe_formatted(format_conversations(frame.limit(0))).count() == 0
