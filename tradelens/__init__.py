"""tradelens: analytics over international trade transactions on Apache Spark.

The package reads trade records as they are delivered -- ';'-delimited text
lines or a columnar feed of the same ten text fields -- cleans them with
built-in column expressions, and computes transaction counts, mean prices and
price/amount ranges, plus data-quality, versioning, streaming and statistical
jobs built on the same cleaning rules.

Subpackages:

* ``functions`` -- column expressions: trimming, case folding, number parsing,
  report text formatting.
* ``sources``   -- readers for delivered lines, delivered files on disk and the
  columnar feed; the tab-separated report writer.
* ``operators`` -- DataFrame -> DataFrame building blocks (filters,
  aggregates, ordering, versioning, file checks, robust statistics).
* ``plans``     -- the named jobs, each a function of ``(spark, tables_dir)``.
* ``streaming`` -- Structured Streaming and restartable incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
