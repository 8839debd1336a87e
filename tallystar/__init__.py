"""tallystar: a retail sales star-schema warehouse built as Spark DataFrame jobs.

The package loads and validates a sales feed and its dimensions, publishes
versioned warehouse tables, generates reproducible synthetic data at any size,
and answers revenue reports, data-quality checks and approximate analytics.

Layout:

* ``functions`` - column expressions (money arithmetic, calendar parts,
  natural-key normalisation, seeded draws).
* ``sources`` - typed readers, file-system helpers, delimited export and a
  parallel JDBC reader.
* ``operators`` - reusable table operators (calendar, dense key assignment,
  insert-if-absent and upsert, quality checks, sampling, generators, sketches,
  connected components).
* ``plans`` - the reports, the fact publish/quarantine plan and the versioned
  warehouse build.
* ``streaming`` - Structured Streaming loads with exactly-once publishing.
* ``jobs`` - one function per named job, taking ``(spark, root)`` where
  ``root`` holds the raw Parquet tables.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
