"""Scalar SQL expression builders.

Each function takes Spark SQL strings, usually column names, and returns a SQL string for ``selectExpr`` or
``expr``. Strings compose without JVM calls, which matters for projections of fifty or more columns.
Every expression returns the same result with ANSI mode on or off.
"""
