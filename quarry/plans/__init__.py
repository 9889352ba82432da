"""The named analyses.

Each query is a function ``(spark, data_dir, **params)`` that reads the tables
it needs from ``data_dir`` and returns a DataFrame.  Where the result can be
stated in SQL, the module holds that SQL as a constant beside the query; the
tests run it in DuckDB over the same tables and compare.
"""
