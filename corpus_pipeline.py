"""Cleaning of a text corpus in stages, each on what the one before it kept.

A stage takes the documents and returns those to go on with, with the same
columns; the last adds their tokens.  ``run`` stores what each stage returns
in the cluster's shared folder and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from aerolake.llm import bpe, decontamination, near_duplicates, quality_rules, suffix_dedup
from aerolake.llm.repeats import stored
from aerolake.llm.text import unused_name
from aerolake.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules; null and empty texts do not."""
    return quality_rules.keep_documents(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: five-word shingles, similarity of 0.8 or more.
    Repeated rows are copies too; documents without words stay."""
    # Rows are numbered and stored, as doc_id may be null or repeat.
    row = unused_name(docs, "row")
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates.near_duplicates(numbered.select(row, "text"), words_each=5, percent=80, id_column=row)
    # One bit for each row, 64 to a number: few enough to be broadcast, so that the documents need not move.
    kept = groups.where(F.col("component_id") == F.col(row)).groupBy(F.shiftright(row, 6).alias("_block")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast({row} & 63 AS int))")).alias("_bits"))
    rows = numbered.select(F.struct(*docs.columns).alias("_doc"), F.shiftright(row, 6).alias("_block"), (F.col(row) % 64).cast("int").alias("_bit"))
    return rows.join(stored(kept, "kept-rows"), "_block").where(F.getbit("_bits", "_bit") == 1).select("_doc.*")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without strings of 200 bytes that occur twice or more; n_chars follows the text."""
    others = [c for c in docs.columns if c != "text"]
    packed = docs.select("text", F.struct(*others).alias("others"))
    cleaned = suffix_dedup.remove_repeated_bytes(packed, whole_characters=True, drop=("text",))
    text = F.col("kept_bytes").cast("string")
    columns = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return cleaned.select([columns.get(c, F.col(f"others.`{c}`")).alias(c) for c in docs.columns])


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their tokens."""
    return bpe.encode_documents(docs, bpe.read_model())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", remove_repeated_passages),
    ("decontamination", remove_benchmark_items),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
