"""Schema drift between a source database and the catalog.

The input is a table of column snapshots, one row per side ('source' or
'catalog') and column, as collected from the source's information schema
(for instance with ``spark.read.jdbc``) and from ``spark.catalog``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from aerolake.operators.reconcile import catalog_reconcile
from aerolake.schemas import COLUMN_SNAPSHOTS
from aerolake.sources.tables import read_table


def catalog_snapshot(spark: SparkSession, databases: list[str], side: str = "catalog",
                     captured_at: dt.datetime | None = None) -> DataFrame:
    """Column snapshot rows of the session catalog for ``databases``, in the
    shape :func:`catalog_reconcile` compares.  Reads catalog metadata only
    (one row per column), never table data."""
    stamp = captured_at or dt.datetime.now()
    rows = []
    for database in databases:
        for table in spark.catalog.listTables(database):
            if table.isTemporary:
                continue
            columns = spark.catalog.listColumns(f"{database}.{table.name}")
            for ordinal, column in enumerate(columns, start=1):
                rows.append((database, table.name, column.name, column.dataType, ordinal, side, stamp))
    return spark.createDataFrame(rows, COLUMN_SNAPSHOTS)


def run_catalog_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema drift between the source and catalog snapshots in ``column_snapshots``."""
    return catalog_reconcile(read_table(spark, data_dir, "column_snapshots"))


# Reference SQL (DuckDB dialect) over the same table, used to test the job.
CATALOG_RECONCILE_SQL = """
WITH s AS (SELECT DISTINCT database_name, table_name, column_name, data_type
           FROM column_snapshots WHERE side = 'source'),
     c AS (SELECT DISTINCT database_name, table_name, column_name, data_type
           FROM column_snapshots WHERE side = 'catalog')
SELECT coalesce(s.database_name, c.database_name) AS database_name,
       coalesce(s.table_name, c.table_name) AS table_name,
       coalesce(s.column_name, c.column_name) AS column_name,
       s.data_type AS source_type, c.data_type AS catalog_type,
       CASE WHEN c.data_type IS NULL THEN 'added'
            WHEN s.data_type IS NULL THEN 'deprecated'
            WHEN lower(trim(s.data_type)) <> lower(trim(c.data_type)) THEN 'updated'
            ELSE 'unchanged' END AS status
FROM s FULL OUTER JOIN c
  ON s.database_name = c.database_name AND s.table_name = c.table_name
 AND s.column_name = c.column_name
"""
