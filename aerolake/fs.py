"""Small file-system checks: existence and emptiness of a path.

These touch only metadata (listings), never file contents, and work for
any Hadoop-supported URI (local, HDFS, object stores).  A classic session
asks Hadoop's FileSystem directly; a session without JVM access (Spark
Connect) lists through the binary-file source instead.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def _hadoop(spark: SparkSession, path: str):
    context = getattr(spark, "sparkContext", None)
    jvm = getattr(context, "_jvm", None) if context is not None else None
    if jvm is None:
        return None
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(context._jsc.hadoopConfiguration()), hpath


def _listed_files(spark: SparkSession, path: str) -> list[str] | None:
    """Data files below ``path`` as listed by the binary-file source, or
    None when the path does not exist."""
    try:
        listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    except AnalysisException:
        return None
    return listing.inputFiles()


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists (file or folder)."""
    try:
        hadoop = _hadoop(spark, path)
    except Exception:
        hadoop = None
    if hadoop is not None:
        fs, hpath = hadoop
        return bool(fs.exists(hpath))
    return _listed_files(spark, path) is not None


def has_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and holds at least one entry."""
    try:
        hadoop = _hadoop(spark, path)
    except Exception:
        hadoop = None
    if hadoop is not None:
        fs, hpath = hadoop
        if not fs.exists(hpath):
            return False
        if fs.getFileStatus(hpath).isFile():
            return True
        return len(fs.listStatus(hpath)) > 0
    return bool(_listed_files(spark, path))


def require_paths(spark: SparkSession, paths: list[str]) -> None:
    """Raise FileNotFoundError naming every path in ``paths`` that is absent."""
    missing = [p for p in paths if not path_exists(spark, p)]
    if missing:
        raise FileNotFoundError(f"missing input files: {missing}")
