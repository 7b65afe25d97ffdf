"""paidlens: paid-search marketing analytics on Spark.

Cleans exported ad-platform reports into spend, placement, quality-score and
geographic facts, converts costs to GBP, attributes paying users to the
campaigns and ad groups that brought them in, and reports spend against
acquisitions and lifetime value.

Layout:

* ``sources``   - reading tables and raw export files, writing tables.
* ``functions`` - Column expressions (parsing, classification, buckets).
* ``operators`` - DataFrame-to-DataFrame building blocks (filters, lookups,
  roll-ups, restatement and table maintenance).
* ``plans``     - end-to-end dataflows composed from the operators.
* ``streaming`` - Structured Streaming versions of the loads.
* ``jobs``      - one callable per named job, taking ``(spark, tables_dir)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
