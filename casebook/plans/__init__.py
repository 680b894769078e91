"""Named jobs. Each takes a SparkSession and a directory of Parquet tables, and returns a DataFrame.

Jobs that write tables also take a `database`, which defaults to a new database in the shared work
directory. The `sql` package holds equivalent DuckDB queries that the tests compare results against.
"""
