"""Jobs exposed as queries: functions that take a session and data directory and return a DataFrame.

The directory holds the captured tables declared in ``fareline.sources.catalog``. Queries that write
data use a new directory under ``spark.checkpoint.dir``. Each module has a companion ``*_sql``
module with equivalent DuckDB SQL, which the tests use to compute expected results.
"""
