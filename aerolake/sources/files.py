"""File readers: CSV, JSON, Parquet, ORC, partitioned folders, file listings.

All readers take a declared schema where the format is text, so no pass
over the data is spent on inference and typed values never depend on
what a sample happened to contain.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Options that make CSV a faithful round trip: RFC 4180 quote escaping,
# values kept with their spaces, microsecond timestamps, quoted line breaks.
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "mode": "PERMISSIVE",
    "enforceSchema": "false",
}


# Spark reads an unquoted empty field and a quoted empty string ("") alike
# as the null value.  Quoted empties are read as this marker instead and
# turned back into empty strings, so NULL and "" both survive a round trip.
_EMPTY_MARK = "\u0001\u0002"


def _restore_empty_strings(df: DataFrame) -> DataFrame:
    cols = [F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields]
    return df.select(*cols)


def read_csv(spark: SparkSession, path: str | list[str], schema: StructType,
             multi_line: bool = True, **options: str) -> DataFrame:
    """Read CSV files that carry a header row, with a declared schema.

    ``enforceSchema`` is off, so a file whose header names differ from the
    schema fails the read instead of silently shifting values between
    columns.  Quoted values may span lines with ``multi_line``; then each
    file is read whole by one task.  Without it, large files are split over
    tasks, which suits tables without free text.  An unquoted
    empty field is NULL; a quoted empty field is an empty string.
    """
    opts = {**CSV_READ_OPTIONS, "emptyValue": _EMPTY_MARK, "multiLine": str(multi_line).lower(), **options}
    return _restore_empty_strings(spark.read.options(**opts).schema(schema).csv(path))


def read_csv_dialect(spark: SparkSession, path: str | list[str], schema: StructType,
                     line_sep: str = "\r\n", header: bool = True) -> DataFrame:
    """Read CSV whose records end in ``line_sep`` as splittable byte ranges.

    Unlike :func:`read_csv` this does not use ``multiLine``, so one large
    file is split across tasks, in pieces of the session's
    ``spark.sql.files.maxPartitionBytes``.  A line break inside a quoted
    value that differs from ``line_sep`` (an LF inside a CRLF file) stays
    inside its value.  Every file must carry the same header, which is
    checked against the schema.
    """
    opts = {**CSV_READ_OPTIONS, "multiLine": "false", "lineSep": line_sep,
            "header": "true" if header else "false", "emptyValue": _EMPTY_MARK}
    return _restore_empty_strings(spark.read.options(**opts).schema(schema).csv(path))


def read_csv_by_header(spark: SparkSession, path: str | list[str], schema: StructType,
                       source_key: str | None = None, line_sep: str | None = None) -> DataFrame:
    """Read CSV files whose headers list the columns in differing orders.

    Each file is read whole (one row per file) and parsed with the landed
    object parser, which finds every column by its header name; see
    :func:`aerolake.sources.landed.parse_csv_objects`.  Files are spread
    over tasks; one file is parsed by one task.  ``source_key`` adds the
    file path as a column.
    """
    from aerolake.sources.landed import parse_csv_objects

    files = spark.read.text(path, wholetext=True)
    objects = files.select(F.col("_metadata.file_path").alias("object_key"),
                           F.col("value").alias("content"))
    return parse_csv_objects(objects, schema, source_key=source_key, line_sep=line_sep)


def _filter(spark: SparkSession, df: DataFrame, where: str, quoted_identifiers: bool) -> DataFrame:
    """``df`` filtered by the SQL predicate ``where``; with
    ``quoted_identifiers`` a double-quoted name (``s."col"``) is a column, as
    in object-store query dialects, while this filter is analysed."""
    if not quoted_identifiers:
        return df.where(F.expr(where))
    key = "spark.sql.ansi.doubleQuotedIdentifiers"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        return df.where(F.expr(where))
    finally:
        spark.conf.set(key, before)


def select_from_files(spark: SparkSession, path: str, fmt: str, where: str,
                      columns: list[str] | None = None, schema: StructType | None = None,
                      alias: str | None = None, quoted_identifiers: bool = False,
                      **options: str) -> DataFrame:
    """``SELECT columns FROM files [alias] WHERE where`` straight over stored
    files of format ``fmt`` (parquet, orc, json, csv); ``where`` is a SQL
    predicate, which may name columns through ``alias`` and, with
    ``quoted_identifiers``, in double quotes.  For columnar formats the
    predicate and the column list reach the file scan."""
    if fmt == "csv":
        options = {**CSV_READ_OPTIONS, "emptyValue": _EMPTY_MARK, **options}
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    if fmt == "csv":
        df = _restore_empty_strings(df)
    if alias:
        df = df.alias(alias)
    df = _filter(spark, df, where, quoted_identifiers)
    return df.select(*columns) if columns else df


def read_parquet(spark: SparkSession, path: str | list[str],
                 schema: StructType | None = None) -> DataFrame:
    """Read a Parquet file or folder; predicates and projections applied to
    the result are pushed into the scan."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*([path] if isinstance(path, str) else path))


def read_orc(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read ORC files, with a declared schema when given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.orc(path)


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines (one object per line), splittable across tasks."""
    return spark.read.schema(schema).option("timestampNTZFormat",
                                            "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(path)


def read_json_array(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files that each hold one JSON array spanning many lines; every
    element becomes a row.  Such files cannot be split, one task per file."""
    return spark.read.schema(schema).option("multiLine", "true").json(path)


def read_partitioned(spark: SparkSession, path: str, where: Column | None = None,
                     columns: list[str] | None = None,
                     schema: StructType | None = None) -> DataFrame:
    """Read a partitioned Parquet folder, pruned by ``where`` and ``columns``.

    Conditions on partition columns select folders before any file is
    opened; other conditions and the column list reach the Parquet reader.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.option("basePath", path).parquet(path)
    if where is not None:
        df = df.where(where)
    if columns is not None:
        df = df.select(*columns)
    return df


def read_modified_after(spark: SparkSession, path: str, schema: StructType,
                        cutoff: dt.datetime, glob: str = "*.csv",
                        time_zone: str = "UTC", before: dt.datetime | None = None,
                        **options: str) -> DataFrame:
    """CSV files under ``path`` modified strictly after ``cutoff`` (and, with
    ``before``, strictly before it), file times read in ``time_zone``.

    The file listing is filtered before any file is opened.  With a schema
    an empty selection gives an empty frame rather than an error.
    """
    window = {"modifiedAfter": cutoff.strftime("%Y-%m-%dT%H:%M:%S")}
    if before is not None:
        window["modifiedBefore"] = before.strftime("%Y-%m-%dT%H:%M:%S")
    opts = {**CSV_READ_OPTIONS, "emptyValue": _EMPTY_MARK, **options, **window,
            "pathGlobFilter": glob, "recursiveFileLookup": "true",
            "timeZone": time_zone}
    return _restore_empty_strings(spark.read.options(**opts).schema(schema).csv(path))


def inventory_files(spark: SparkSession, path: str) -> DataFrame:
    """The files below ``path`` as rows (path, directory, size_bytes,
    modified_at), listed by the executors without reading any content.

    Hadoop listing skips names starting with ``_`` or ``.`` and the
    binary-file source leaves out empty files.
    """
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
               .load(path).select("path", "length", "modificationTime"))
    return listing.select(
        F.col("path"),
        F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("directory"),
        F.col("length").cast("bigint").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )
