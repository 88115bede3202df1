"""Banking business logic, with one package per pipeline stage.

In each package, ``jobs`` runs transformations against a warehouse, ``queries`` provides ``(spark, source)`` entry
points that read from a source folder, and ``sql`` holds independent DuckDB reference queries that the tests compare
against. The remaining modules contain the DataFrame transformations.
"""
