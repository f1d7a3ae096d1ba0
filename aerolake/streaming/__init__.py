"""Structured Streaming loads of files landing in a folder."""

from aerolake.streaming.landing_stream import (
    landed_objects_stream, stream_csv_to_parquet, stream_feedback_summary, stream_occupancy,
    stream_table_load, stream_uniform_csv_to_parquet,
)

__all__ = ["landed_objects_stream", "stream_csv_to_parquet", "stream_feedback_summary",
           "stream_occupancy", "stream_table_load", "stream_uniform_csv_to_parquet"]
