"""Conform computed rows to a declared target table shape."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TargetColumn:
    """One column of a declared target shape: name, Spark type, optional length limit and source column."""
    name: str
    type: str
    max_length: int | None = None  # for VARCHAR(n) columns
    source: str | None = None      # input column to take it from, when renamed


class SchemaMismatch(ValueError):
    """Raised before any output when rows cannot take the target shape."""


def conform_to_schema(df: DataFrame, target: list[TargetColumn]) -> DataFrame:
    """Select, rename and cast ``df`` into ``target`` order; other columns
    are dropped.

    Fails with :class:`SchemaMismatch` naming the column when a target
    column has no source, or when any value is longer than its limit.  The
    length check is one aggregate pass over the data made before the
    conformed frame is returned, so nothing partial is ever written.
    """
    missing = [t.name for t in target if (t.source or t.name) not in df.columns]
    if missing:
        raise SchemaMismatch(f"input lacks target columns: {missing}")
    limited = [t for t in target if t.max_length is not None]
    if limited:
        longest = df.agg(*[F.max(F.length(F.col(t.source or t.name))).alias(t.name)
                           for t in limited]).first()
        too_long = [t.name for t in limited
                    if longest[t.name] is not None and longest[t.name] > t.max_length]
        if too_long:
            raise SchemaMismatch(f"values longer than the column limit in: {too_long}")
    return df.select(*[F.col(t.source or t.name).cast(t.type).alias(t.name) for t in target])
