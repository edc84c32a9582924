"""Scalar functions implemented as Spark SQL expressions.

Each takes and returns SQL expression strings, so they can be nested and used in `selectExpr`, `where`, `F.expr` and
SQL queries. All expressions are evaluated in the JVM.
"""
