"""Scalar and aggregate SQL expression builders.

Each function takes and returns Spark SQL strings, so rules can be declared in plain lookup tables and composed freely.
``functions.sql.columns`` converts the final expressions to aliased columns. Only Spark built-in functions are used.
"""
