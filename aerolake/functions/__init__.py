"""Column expressions used by the jobs."""

from aerolake.functions.scalar import (
    fill_missing, load_timestamp, ratio_percent, round_half_up, round_ratio_half_up,
    weekday_hour, iso_weekday, nan_to_null, row_hash,
)

__all__ = ["fill_missing", "load_timestamp", "ratio_percent", "round_half_up",
           "round_ratio_half_up", "weekday_hour", "iso_weekday", "nan_to_null", "row_hash"]
