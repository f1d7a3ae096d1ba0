"""aerolake: airline and data-lake ETL on Spark DataFrames.

Functions take and return DataFrames; readers and writers take paths. The
packages are:

* ``sources``   readers for CSV, JSON, Parquet, ORC, landed objects and file listings
* ``sinks``     writers for files, catalog tables and JDBC
* ``functions`` column expressions (percentages, rounding, filling, stamps, weekday/hour)
* ``operators`` joins, aggregates, ordering, keyed-table changes, encoding, batching
* ``catalog``   SQL, external and declared tables, result materialization
* ``plans``     the airline jobs and lake pipelines built from the above
* ``streaming`` Structured Streaming loads of arriving files
"""

__version__ = "0.1.0"
