"""Joins that attach per-key aggregates to rows.

The aggregate side is computed first (one row per key, partially
aggregated before its shuffle), then joined.  Spark's adaptive execution
broadcasts it only when its measured size is under the broadcast
threshold; otherwise both sides are shuffled on the key and a salt, so that
the rows of a hot key spread over several tasks.
Keys match with ``=``, so a NULL key matches
nothing, and text keys compare exactly (case and spaces matter).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.scalar import row_hash
from aerolake.operators.aggregate import group_count, group_mean


# Tasks that share the rows of one key.
SALTS = 16


def attach(left: DataFrame, per_key: DataFrame, key: str, how: str = "left",
           salt_buckets: int = SALTS) -> DataFrame:
    """Join ``per_key`` (unique in ``key``) onto ``left``; ``left``'s columns
    come first and keep their order.

    Adaptive execution does not split a hot key when one side is an
    aggregate on that key, so the join is salted: each ``left`` row gets a
    salt from a hash of its content (deterministic, so a recomputed row keeps
    its salt) and ``per_key`` is repeated once per salt, which spreads a hot
    key over ``salt_buckets`` tasks.
    """
    extra = [c for c in per_key.columns if c != key]
    salts = salt_buckets
    if salts <= 1:
        return left.join(per_key, on=key, how=how).select(*left.columns, *extra)
    salt = F.pmod(row_hash(left), F.lit(salts))
    salted_left = left.withColumn("_salt", salt)
    salted_right = per_key.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_left.join(salted_right, on=[key, "_salt"], how=how).select(*left.columns, *extra)


def attach_group_mean(df: DataFrame, key: str, value: str, name: str,
                      salt_buckets: int = SALTS) -> DataFrame:
    """Each row of ``df`` with the mean of non-NULL ``value`` over all rows of
    ``df`` sharing its ``key`` (NULL for a NULL key).

    Aggregating and joining back, rather than a window over ``key``, keeps a
    key with a large share of rows from landing whole in one sort task.
    """
    return attach(df, group_mean(df, key, value, name), key, salt_buckets=salt_buckets)


def attach_mean(left: DataFrame, right: DataFrame, key: str, value: str, name: str,
                how: str = "left") -> DataFrame:
    """Each ``left`` row with the mean of ``right.value`` over ``right`` rows
    sharing its key; ``how='inner'`` drops rows whose key ``right`` lacks."""
    return attach(left, group_mean(right, key, value, name), key, how)


def attach_count(left: DataFrame, right: DataFrame, key: str, name: str,
                 how: str = "left") -> DataFrame:
    """Each ``left`` row with the number of ``right`` rows sharing its key
    (NULL when there are none, with ``how='left'``)."""
    return attach(left, group_count(right, key, name), key, how)
