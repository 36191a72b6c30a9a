"""Named queries: each takes a SparkSession and a directory of Parquet tables, and returns one DataFrame.

They only connect reports to their input tables. The ``.sql`` files next to each subpackage's ``queries.py``
compute the same results in plain, single-node SQL and serve as reference implementations for tests.
"""
