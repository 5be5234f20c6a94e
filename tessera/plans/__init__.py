"""End-to-end queries. Each query is a function ``(spark, base) -> DataFrame`` that
reads the input tables under folder ``base`` and composes operators.

Where a query's result can be stated in plain SQL, a ``*_SQL`` constant beside
it gives that statement (DuckDB dialect, tables registered as views under their
names); the test suite compares the two.
"""
