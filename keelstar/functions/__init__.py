"""Scalar and aggregate expressions.

Each helper takes column names and returns a Spark SQL expression string that uses only built-in functions,
so it works in ``selectExpr``, ``F.expr`` and ``spark.sql`` and runs entirely in the JVM.
"""
