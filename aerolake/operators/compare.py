"""Multiset comparison of two frames with the same columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType


def content_digest(df: DataFrame) -> Column:
    """An aggregate over rows of ``df``: how many there are, and two sums of
    64-bit hashes of their values.

    Equal sets of rows give equal digests whatever their order, repeats counted.
    A changed, lost or doubled row changes the digest but for a chance of about
    1 in 2**128.  Only one row per task and group moves, never the data.
    """
    values = []
    for field in df.schema.fields:
        value = F.col(f"`{field.name}`")
        # The hash passes over NULLs, so their places are hashed too; text keeps those inside nested values.
        nested = isinstance(field.dataType, (ArrayType, MapType, StructType))
        values += [value.isNull(), F.to_json(F.struct(value), {"ignoreNullFields": "false"}) if nested else value]
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(19,0)")).alias(f"sum_{seed}") for seed in (1, 2)]
    return F.struct(F.count(F.lit(1)).alias("rows"), *sums)


def multiset_difference(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """One row: ``missing_rows`` (expected rows absent from ``actual``,
    repeats counted) and ``extra_rows`` (the reverse).

    Rows are counted per distinct value on both sides and compared with a
    full outer join, one shuffle per side; NULLs compare equal and NaN
    equals NaN, as in set operations.
    """
    cols = expected.columns
    left = expected.groupBy(*cols).agg(F.count(F.lit(1)).alias("_e"))
    right = actual.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_a"))
    cond = [left[c].eqNullSafe(right[c]) for c in cols]
    joined = left.join(right, on=cond, how="full_outer")
    e = F.coalesce(F.col("_e"), F.lit(0))
    a = F.coalesce(F.col("_a"), F.lit(0))
    return joined.agg(
        F.coalesce(F.sum(F.greatest(e - a, F.lit(0))), F.lit(0)).cast("bigint").alias("missing_rows"),
        F.coalesce(F.sum(F.greatest(a - e, F.lit(0))), F.lit(0)).cast("bigint").alias("extra_rows"),
    )
