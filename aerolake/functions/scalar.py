"""Scalar column functions: percentages, rounding, filling, load stamps,
weekday and hour.  All are built-in expressions, evaluated inside the JVM."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, MapType, NumericType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator * 100``, dividing first.  NULL when either
    side is NULL or the denominator is zero (no error under ANSI mode); a
    NaN input gives NaN."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double")) * F.lit(100)


def booked_rate(bookings: Column, capacity: Column) -> Column:
    """Bookings as an unrounded percentage of the seats, divided first: 0.0
    for a NULL capacity and +Infinity for one of 0."""
    return (F.when(capacity.isNull(), F.lit(0.0)).when(capacity == 0, F.lit(float("inf")))
            .otherwise(bookings.cast("double") / capacity.cast("double") * F.lit(100)))


def round_half_up(value: Column | str, places: int = 2) -> Column:
    """Round to ``places`` decimals with halves rounded away from zero
    (``round``, not the banker's ``bround``)."""
    return F.round(_col(value), places)


def round_ratio_half_up(numerator: Column | str, denominator: Column | str,
                        places: int = 2) -> Column:
    """Exact ``numerator / denominator`` of two integers rounded half away
    from zero to ``places`` decimals, as a double.

    Rounding the exact quotient in integer arithmetic avoids the error a
    binary double brings to values such as 5.025.  NULL when the denominator
    is NULL or zero.
    """
    n = _col(numerator).cast("decimal(38,0)")
    d = _col(denominator).cast("decimal(38,0)")
    scale = 10 ** places
    magnitude = F.floor((F.abs(n) * (2 * scale) + F.abs(d)) / (F.abs(d) * 2))
    signed = F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)
    return F.when(d != 0, signed.cast("double") / F.lit(float(scale)))


def row_hash(df: DataFrame) -> Column:
    """A deterministic 64-bit hash of each row's content (map columns, which
    have no hash, are left out).  Used to spread rows without randomness, so
    a recomputed row always lands where it did the first time."""
    hashable = [F.col(f.name) for f in df.schema.fields if not isinstance(f.dataType, MapType)]
    return F.xxhash64(*hashable) if hashable else F.lit(0).cast("bigint")


def nan_to_null(value: Column | str) -> Column:
    """NaN becomes NULL, so that aggregates skip it like a missing value."""
    c = _col(value)
    return F.when(~F.isnan(c), c)


def fill_missing(df: DataFrame, value: float = 0, subset: list[str] | None = None) -> DataFrame:
    """Replace NULL (and NaN in floating columns) with ``value`` in every
    numeric column, or in ``subset``; text and other columns are untouched."""
    targets = set(subset) if subset is not None else None
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        wanted = targets is None or field.name in targets
        if wanted and isinstance(field.dataType, (DoubleType, FloatType)):
            c = F.when(c.isNull() | F.isnan(c), F.lit(value).cast(field.dataType)).otherwise(c)
        elif wanted and isinstance(field.dataType, NumericType):
            c = F.coalesce(c, F.lit(value).cast(field.dataType))
        cols.append(c.alias(field.name))
    return df.select(*cols)


def load_timestamp(df: DataFrame, load_time: dt.datetime | None = None,
                   name: str = "date_insert") -> DataFrame:
    """Stamp every row with one naive timestamp.

    The value is fixed once, on the Spark driver, when the plan is built
    (the run clock unless ``load_time`` is given), so every row, every
    retried task and every sink of the run see the same value.
    """
    stamp = load_time or dt.datetime.now()
    literal = F.lit(stamp.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    return df.withColumn(name, literal)


def iso_weekday(ts: Column | str) -> Column:
    """ISO weekday of a naive timestamp or date: Monday 1 to Sunday 7."""
    return (F.weekday(_col(ts)) + 1).cast("int")


def weekday_hour(df: DataFrame, ts: str, weekday: str = "weekday", hour: str = "hour") -> DataFrame:
    """Add ISO weekday and hour (0-23) of column ``ts``, read as local
    wall-clock time with no time-zone shift."""
    return df.withColumn(weekday, iso_weekday(ts)).withColumn(hour, F.hour(F.col(ts)).cast("int"))
