"""Column expression helpers that take and return Spark SQL strings.

The expressions work with `selectExpr`, `where` and `spark.sql`, run inside whole-stage code
generation, never raise on invalid values and are independent of the session time zone.
"""
