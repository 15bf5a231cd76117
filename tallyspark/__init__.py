"""tallyspark: clean, load and explore daily case-count data on Apache Spark.

The package turns raw long and wide case-count feeds into validated fact and
dimension tables, loads them in batches with retry, and analyses the stored
tables with running totals, exact summary statistics, histograms, outlier
fences, rankings and correlations. Every operator is a plain function from
DataFrames to a DataFrame, so it composes with ``DataFrame.transform`` and
runs wherever Spark runs.

Layout:

* ``functions``  column expressions (date repair, integer text, ranges)
* ``sources``    readers for the raw feeds and the stored tables
* ``operators``  reusable DataFrame operators (reshaping, ordering,
  statistics, model joins, constraint checks, batched loading)
* ``plans``      the jobs: each takes ``(spark, data_dir)`` and returns a
  DataFrame
* ``streaming``  Structured Streaming jobs over the same tables
"""

__version__ = "0.1.0"
