"""tierwise: member risk tiering, feature tables and scoring on Apache Spark.

The package is organised the way a Spark job is:

* ``sources``   - declared table schemas, readers and writers (Parquet, CSV).
* ``functions`` - column-level helpers (tiering periods, text parsing, column sets).
* ``operators`` - reusable DataFrame operators that Spark has no single call for
  (latest-version dedup, whole-table running sums, exact resampling, exact ROC
  metrics, weight of evidence, per-class boosted trees).
* ``plans``     - the jobs themselves; each public ``*_job(spark, data_dir)``
  reads the raw tables from ``data_dir`` and returns a DataFrame.
* ``streaming`` - Structured Streaming versions of the load jobs.
"""

__version__ = "0.1.0"
