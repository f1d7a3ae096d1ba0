"""Every version of keyed items, made by applying changes one by one.

A put replaces an item whole or creates it; an update sets the attributes that
it gives and keeps the others.  An attribute's value in a version is thus the
last one set for it, where a put sets all of them, NULL included.

The changes of one key may be a large share of all.  So rows are numbered in
the order in which they apply and cut into blocks of ``block_rows``; each block
of a key is worked out by itself and takes over what the blocks before it end
with, of which there is one row per key and block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.operators.order import with_positions


def in_order_of_change(items: DataFrame, changes: DataFrame, keys: list[str], attributes: list[str],
                       time_col: str = "changed_at", tie_col: str = "change_id", action_col: str = "action") -> DataFrame:
    """Items and their changes in one table, numbered by ``place``: by key, the
    item first, then its changes by ``(time_col, tie_col)``.  Changes with a
    NULL key part come with the others, numbered like them.

    ``version_0`` marks the items, ``whole`` the rows that set every attribute;
    each attribute is a struct that holds the value set, or NULL if none is.
    Store the result before using it: it is read more than once.
    """
    def rows(df: DataFrame, whole, version_0: bool) -> DataFrame:
        given = {a: F.col(a) if a in df.columns else F.lit(None).cast(changes.schema[a].dataType) for a in attributes}
        return df.select(
            *keys, F.lit(version_0).alias("version_0"), whole.alias("whole"),
            *[(F.lit(None).cast(changes.schema[c].dataType) if version_0 else F.col(c)).alias(n) for c, n in ((time_col, "at"), (tie_col, "tie"))],
            *[F.when(whole | v.isNotNull(), F.struct(v.alias("value"))).alias(a) for a, v in given.items()])

    known = changes.where(F.col(action_col).isin("put", "update"))
    both = rows(items, F.lit(True), True).unionByName(rows(known, F.col(action_col) == "put", False))
    order = [*[F.col(k).asc_nulls_first() for k in keys], F.col("version_0").desc(), F.col("at").asc(), F.col("tie").asc()]
    return with_positions(both, order, "place")


def item_versions(ordered: DataFrame, keys: list[str], attributes: list[str], block_rows: int = 100_000) -> tuple[DataFrame, DataFrame]:
    """``(versions, rejected)`` of rows made by :func:`in_order_of_change`.

    ``versions`` has one row per key and ``version`` with the attributes and the
    time from ``valid_from`` (NULL for items as first given) to ``valid_to``
    (NULL for the latest).  Items as given are version 0; those created by a put
    start at 1.  ``rejected`` names each change without effect: by ``tie``, with
    the ``reason`` 'null_key' or, for an update before there was an item,
    'unknown_key'.
    """
    blocked = ordered.withColumn("block", F.floor(F.col("place") / F.lit(block_rows)))
    null_key = F.lit(False)
    for key in keys:
        null_key = null_key | F.col(key).isNull()
    keyed = blocked.where(~null_key)

    within = Window.partitionBy(*keys, "block").orderBy("place")
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = keyed.select(*keys, "block", "place", "at", "tie", F.lead("at").over(within).alias("next_at"),
                         *[F.last(a, ignorenulls=True).over(so_far).alias(a) for a in attributes])

    # What each block of a key ends with, then what the blocks before it do.
    start = F.struct("place", F.when(F.col("version_0"), 0).otherwise(1).alias("version"))
    ends = keyed.groupBy(*keys, "block").agg(
        F.min("at").alias("first_at"), F.min(F.when(F.col("whole"), start)).alias("start"),
        *[F.max_by(a, F.when(F.col(a).isNotNull(), F.col("place"))).alias(a) for a in attributes])
    blocks = Window.partitionBy(*keys).orderBy("block")
    before = blocks.rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*keys, "block", F.lead("first_at").over(blocks).alias("next_block_at"),
                          F.min("start").over(Window.partitionBy(*keys)).alias("start"),
                          *[F.last(a, ignorenulls=True).over(before).alias(f"before_{i}") for i, a in enumerate(attributes)])

    joined = local.join(carried, [*keys, "block"])
    exists = F.coalesce(F.col("place") >= F.col("start.place"), F.lit(False))
    versions = joined.where(exists).select(
        *keys, (F.col("place") - F.col("start.place") + F.col("start.version")).cast("int").alias("version"),
        *[F.coalesce(F.col(a), F.col(f"before_{i}"))["value"].alias(a) for i, a in enumerate(attributes)],
        F.col("at").alias("valid_from"), F.coalesce("next_at", "next_block_at").alias("valid_to"))
    rejected = (joined.where(~exists).select("tie", *keys, F.lit("unknown_key").alias("reason"))
                .unionByName(blocked.where(null_key & ~F.col("version_0")).select("tie", *keys, F.lit("null_key").alias("reason"))))
    return versions, rejected
