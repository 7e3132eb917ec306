"""Predefined queries: each takes a SparkSession and a data directory and returns a DataFrame.

Plans never modify the data directory. A plan that wraps a job runs it in a sandbox, on copies of
its output tables, and returns the resulting stored data. Each plan module has a ``*_sql``
counterpart with equivalent DuckDB queries, and the tests compare the results of the two.
"""
