"""Keep a copy of a dataset equal to its source, writing only what differs.

The copy is a table stored in parts (:mod:`aerolake.sinks.parts`), one for each
folder of the source.  The rows of each part are compared by digest, so finding
the differences moves no data.  New and changed parts are written to new
folders, which then replace the old ones in one step: a sync that fails leaves
the copy as it was, and readers under way keep the files that they opened.
Folders that are no longer part of the copy stay on disk until the storage's
own retention rules remove them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.operators.compare import content_digest
from aerolake.sinks.parts import commit_parts, current_parts, read_parts, write_parts


def sync_parts(source: DataFrame, part: Column, path: str) -> DataFrame:
    """Make the copy at ``path`` hold exactly the rows of ``source``, which
    ``part`` (text without special characters) divides into folders.

    Returns one row per part on either side: ``part``, ``action`` ('copied' if
    the copy lacked it, 'removed' if the source does, 'replaced' if their rows
    differed, else 'kept') and the ``rows`` that the copy holds afterwards.
    Both sides' rows must have the part's value in their columns.
    """
    spark = source.sparkSession
    before = current_parts(spark, path)
    stored = read_parts(spark, before, source.schema)

    def digests(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(part.alias("part")).agg(content_digest(rows).alias(name))

    there, here = F.col("there"), F.col("here")
    action = (F.when(here.isNull(), "copied").when(there.isNull(), "removed")
              .when(there == here, "kept").otherwise("replaced"))
    # One row per folder, as in the table of parts.
    found = (digests(source, "there").join(digests(stored, "here"), "part", "full_outer")
             .select("part", action.alias("action"), F.coalesce("there.rows", F.lit(0)).alias("rows")).collect())
    changed = [row.part for row in found if row.action in ("copied", "replaced")]
    folders: dict[str, str | None] = {row.part: None for row in found if row.action == "removed"}
    if changed:
        folders |= write_parts(source.where(part.isin(changed)), part, path)
    if folders:
        commit_parts(spark, path, before, folders)
    return spark.createDataFrame(found, "part string, action string, rows bigint")
