"""Scalar and aggregate expressions. All use Spark built-in functions and are independent of the session time zone.

The helpers take and return Spark SQL strings, so they can be nested and used in ``selectExpr``, ``where``, ``F.expr``
and ``spark.sql``. A SQL string also reaches the JVM in one call, whereas a ``Column`` tree needs about 20 per node.
"""
