"""Dictionary encoding of low-cardinality text columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.operators.join import attach
from aerolake.operators.order import with_positions


def build_dictionary(df: DataFrame, column: str, code: str = "code",
                     value: str = "value") -> DataFrame:
    """(code, value) for the distinct non-NULL values of ``column``, codes
    0..k-1 in code-point order of the values."""
    distinct = df.select(F.col(column).alias(value)).where(F.col(value).isNotNull()).distinct()
    ranked = with_positions(distinct, [F.col(value).asc()], "_pos")
    return ranked.select((F.col("_pos") - 1).cast("int").alias(code), value)


def categorical_encode(df: DataFrame, column: str, code_column: str | None = None,
                       dictionary: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Add ``code_column`` (default ``<column>_code``), the dictionary code of
    ``column``; NULL stays NULL.  Returns ``(encoded, dictionary)``.

    The dictionary has one row per distinct value; adaptive execution
    broadcasts it when its measured size allows and otherwise joins it by
    shuffle, so a column that turns out not to be low-cardinality still
    encodes correctly.
    """
    code_column = code_column or f"{column}_code"
    dictionary = dictionary if dictionary is not None else build_dictionary(df, column)
    lookup = dictionary.select(F.col("value").alias(column), F.col("code").alias(code_column))
    return attach(df, lookup, column, "left"), dictionary
