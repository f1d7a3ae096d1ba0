"""Bounded-batch processing of a table through a function of Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def batched_process(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch],
                    schema: StructType | str, batch_rows: int = 10_000) -> DataFrame:
    """Run ``fn`` over every row of ``df`` in batches of at most
    ``batch_rows`` rows, on the executors.

    Rows travel to Python as Arrow record batches (``mapInArrow``); each
    incoming batch is sliced so ``fn`` never sees more than ``batch_rows``
    rows, whatever the Arrow batch size setting.  ``fn`` must be row-wise
    (its output for a row may not depend on other rows) so that the result
    does not depend on ``batch_rows``.
    """
    if batch_rows < 1:
        raise ValueError("batch_rows must be positive")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, batch_rows):
                yield fn(batch.slice(start, batch_rows))

    return df.mapInArrow(run, schema)


def name_chars(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Passenger id and the number of Unicode code points in the name."""
    import pyarrow.compute as pc

    names = batch.column(batch.schema.get_field_index("name"))
    lengths = pc.cast(pc.utf8_length(names), pa.int32())
    ids = batch.column(batch.schema.get_field_index("passenger_id"))
    return pa.RecordBatch.from_arrays([ids, lengths], names=["passenger_id", "name_chars"])
