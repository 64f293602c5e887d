"""Row-level expressions that use only Spark built-in functions.

Most helpers take column names and return Spark SQL strings for ``selectExpr``, ``where`` or
``expr``, so a wide projection needs a single JVM call instead of one per operator.
"""
