"""Spark-native hospitality warehouse.

innkeep loads the raw tables of a hotel chain (relational hotel-system extracts
and gift-shop documents) into a star-schema warehouse, keeps it current by full
or incremental loads and streams, and computes revenue, check-in, payroll,
amenity and cross-source reports, data-quality rules and a de-identified open
dataset. Every job is a lazy Spark plan over DataFrames.

Layout:

* ``innkeep.sources``   - source schemas, the source reader and the append-only
  warehouse store.
* ``innkeep.functions`` - column expressions (date keys, money, text).
* ``innkeep.operators`` - reusable relational building blocks (dense keys,
  top-n, filters, de-duplication).
* ``innkeep.plans``     - dimensions, facts, loads and every report.
* ``innkeep.streaming`` - incremental fact maintenance with Structured Streaming.
* ``innkeep.jobs``      - one ``(spark, source_dir)`` entry point per job.
"""

__version__ = "0.1.0"
