"""Grouped aggregates.  Each is a single ``groupBy``, so Spark computes a
partial aggregate in every map task before the shuffle: a key holding a
large share of the rows costs one row per task in the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.scalar import nan_to_null


def group_count(df: DataFrame, key: str, name: str = "count") -> DataFrame:
    """Rows per non-NULL ``key``, repeated rows counted each time."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def group_mean(df: DataFrame, key: str, value: str, name: str = "mean") -> DataFrame:
    """Mean of non-NULL ``value`` per non-NULL ``key``; NULL when a key has
    no value."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.avg(value).alias(name))


def route_report(departures: DataFrame) -> DataFrame:
    """Per (origin, destination): departures, price statistics over prices
    that are neither NULL nor NaN, and total distance; busiest routes first."""
    price = nan_to_null("price")
    report = departures.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("departures"),
        F.avg(price).alias("avg_price"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        F.sum("distance_km").alias("total_km"),
    )
    return report.orderBy(F.col("departures").desc(), F.col("origin").asc(),
                          F.col("destination").asc())


def weekday_hour_report(departures: DataFrame) -> DataFrame:
    """Per ISO weekday and hour of departure: departures, mean price (NULL
    and NaN skipped) and mean distance."""
    ts = F.col("scheduled_departure")
    return (departures
            .groupBy((F.weekday(ts) + 1).cast("int").alias("weekday"), F.hour(ts).cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("departures"),
                 F.avg(nan_to_null("price")).alias("avg_price"),
                 F.avg("distance_km").alias("avg_distance_km")))
