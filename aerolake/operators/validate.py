"""Row validation with a status column, for clean/quarantine splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rating_status(df: DataFrame, key: str = "flight_number", rating: str = "rating",
                  low: int = 1, high: int = 5) -> DataFrame:
    """Add ``status``: 'null_flight' for a NULL key, else 'null_rating', else
    'out_of_range' outside ``low``..``high``, else 'valid'."""
    status = (F.when(F.col(key).isNull(), "null_flight")
              .when(F.col(rating).isNull(), "null_rating")
              .when(~F.col(rating).between(low, high), "out_of_range")
              .otherwise("valid"))
    return df.withColumn("status", status)
