"""quarry: batch and streaming analytics on Spark DataFrames.

The package is organised by role:

* ``sources``   - readers and parsers that turn raw tables, text lines and
                  delimited files into typed DataFrames, plus validating loaders
                  that write clean and quarantined rows.
* ``functions`` - column expressions (tokenisers, unit conversions, rounding,
                  hash buckets) that stay inside Spark's code generation.
* ``operators`` - reusable DataFrame -> DataFrame building blocks: ranking,
                  dimension lookups, skew-aware self pairs, graph searches,
                  similarity, factorisation and regression.
* ``plans``     - the named analyses, each a function ``(spark, data_dir)``
                  that reads the tables it needs and returns a DataFrame.
* ``streaming`` - incremental versions of the aggregations that keep a
                  result table current while input files arrive.
"""

__all__ = ["functions", "operators", "plans", "sources", "storage", "streaming"]
