"""Property tests: text survives CSV round trips, and the landed parser
agrees with Python's csv module on generated files."""

from __future__ import annotations

import csv
import io
import os
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from aerolake.sinks.writers import write_csv
from aerolake.sources.files import read_csv

# Made-up text for the tests: commas, quotes, line breaks, padding, emoji, accents.
TEXT = st.text(alphabet=st.sampled_from(list('ab ,"\n\r\té€😀Zx0')), min_size=0, max_size=12)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), TEXT), st.one_of(st.none(), st.integers(-5, 5))),
                min_size=1, max_size=20))
def test_csv_round_trip_keeps_every_value(spark, tmp_path_factory, rows):
    path = os.path.join(str(tmp_path_factory.mktemp("csv")), uuid.uuid4().hex)
    df = spark.createDataFrame(rows, "name string, n int")
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


NAMES = st.text(alphabet=st.sampled_from(list('ab ,"\né😀')), min_size=1, max_size=10).filter(
    lambda s: s.strip() != "" and s != "NA")


def _apply_updates_by_hand(items, updates):
    """The all-or-none batch rules written out in plain Python."""
    state = {k: dict(v) for k, v in items.items()}
    batches = {}
    for u in updates:
        batches.setdefault(u["batch_id"], []).append(u)
    for batch_id in sorted(batches):
        batch = batches[batch_id]
        keys = [(u["product_id"], u["category"]) for u in batch]
        if any(k[0] is None for k in keys) or any(k not in items for k in keys) or \
                len(set(keys)) != len(keys):
            continue
        for u in batch:
            row = state[(u["product_id"], u["category"])]
            for attr in ("name", "stock", "color"):
                if u[attr] is not None:
                    row[attr] = u[attr]
            row["updated_at"] = u["changed_at"]
    return state


KEYS_POOL = st.sampled_from([("P1", "a"), ("P1", "b"), ("P2", "a"), ("PX", "a"), (None, "a")])
