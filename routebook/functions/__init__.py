"""Scalar and aggregate expressions that use only Spark's built-in functions.

The helpers take and return SQL strings, so they can be nested, work in ``selectExpr``, ``F.expr``
and ``spark.sql``, and need only one JVM call regardless of expression size.
"""
