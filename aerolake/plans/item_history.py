"""The history of product items: what each one was at any time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake import session
from aerolake.operators.history import in_order_of_change, item_versions
from aerolake.plans.products import ATTRIBUTES, KEYS
from aerolake.sources.tables import read_table


def store_history(spark: SparkSession, products: DataFrame, changes: DataFrame, out_dir: str, block_rows: int = 100_000) -> DataFrame:
    """Write every version of each item to ``out_dir/versions`` and the changes
    without effect, with the reason, to ``out_dir/rejected``; return the versions."""
    in_order_of_change(products, changes, KEYS, ATTRIBUTES).write.parquet(f"{out_dir}/ordered")
    versions, rejected = item_versions(spark.read.parquet(f"{out_dir}/ordered"), KEYS, ATTRIBUTES, block_rows)
    rejected.withColumnRenamed("tie", "change_id").write.parquet(f"{out_dir}/rejected")
    versions.write.parquet(f"{out_dir}/versions")
    return spark.read.parquet(f"{out_dir}/versions")


def run_item_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All versions of all product items, with the time for which each was valid."""
    return store_history(spark, read_table(spark, data_dir, "products"), read_table(spark, data_dir, "product_changes"),
                         session.new_work_dir(spark, "item-history"))


# Reference SQL (DuckDB dialect) over the same tables, used to test the job.
ITEM_HISTORY_SQL = """
WITH rows AS (
  SELECT product_id, category, TRUE AS whole, 0 AS first_version, name, price, stock, tags, NULL::VARCHAR AS color,
         NULL::TIMESTAMP AS changed_at, NULL::BIGINT AS change_id
  FROM products
  UNION ALL
  SELECT product_id, category, action = 'put', 1, name, price, stock, tags, color, changed_at, change_id
  FROM product_changes WHERE product_id IS NOT NULL),
puts AS (
  SELECT *, count(*) FILTER (WHERE whole) OVER (PARTITION BY product_id, category ORDER BY changed_at NULLS FIRST, change_id NULLS FIRST) AS put_no
  FROM rows)
SELECT product_id, category,
       CAST(row_number() OVER item - 1 + min(first_version) OVER (PARTITION BY product_id, category) AS INT) AS version,
       last_value(name IGNORE NULLS) OVER put AS name, last_value(price IGNORE NULLS) OVER put AS price,
       last_value(stock IGNORE NULLS) OVER put AS stock, last_value(tags IGNORE NULLS) OVER put AS tags,
       last_value(color IGNORE NULLS) OVER put AS color, changed_at AS valid_from, lead(changed_at) OVER item AS valid_to
FROM puts WHERE put_no > 0
WINDOW item AS (PARTITION BY product_id, category ORDER BY changed_at NULLS FIRST, change_id NULLS FIRST),
       put AS (PARTITION BY product_id, category, put_no ORDER BY changed_at NULLS FIRST, change_id NULLS FIRST)
"""
