"""Built-in queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds a warehouse export, one ``NAME.parquet`` per table (see :mod:`.export`). Queries
that write data use a scratch warehouse, so the export is never modified. The ``sql`` directory
contains DuckDB SQL reference implementations of most queries, which the tests compare against.
"""
