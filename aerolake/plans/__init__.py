"""End-to-end jobs: the airline reports and the lake pipelines.

Each job has a pure transform (``DataFrame -> DataFrame``) and a runner
taking ``(spark, data_dir)`` that reads the named tables from ``data_dir``,
writes its outputs below the session's shared folder and returns the
result rows.
"""
