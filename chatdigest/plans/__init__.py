"""Job and report entry points. Each plan takes ``(spark, data_dir)`` and returns its result.

``data_dir`` contains the input tables as ``<name>.parquet``. Jobs that write use a new directory in
the shared scratch space and return the written output. Plans that can be expressed in SQL have a
DuckDB reference query next to them, which the tests use to verify their results.
"""
