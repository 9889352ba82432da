"""Incremental aggregations over files arriving in a folder.

A stream reads new Parquet files as they land, keeps its running aggregate in
Spark's state store, and writes the rows each micro-batch changed into a
result table.  The checkpoint folder records which files and which state
version each batch used, so a stopped stream resumes where it left off
without losing or double-counting a row.
"""
