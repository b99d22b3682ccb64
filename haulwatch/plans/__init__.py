"""Predefined jobs. Each takes a Spark session and a data directory and returns a DataFrame.

The directory layout is defined by `haulwatch.sources.dataset.Dataset`, and jobs treat it as read-only.
Jobs that write tables use a new scratch lakehouse under `spark.checkpoint.dir`. To write to a
deployment's own tables, use the underlying `haulwatch.streaming` and `haulwatch.maintenance` APIs.

`sql/` contains the DuckDB reference queries that the tests validate job output against.
"""
