"""roadwatch: batch and streaming analytics for crowd-sourced road-traffic alerts on Spark.

The package is organised as plain DataFrame-to-DataFrame functions:

* ``roadwatch.functions``  column expressions shared by every job (defaults, tokens, time text)
* ``roadwatch.sources``    readers and writers: feed bodies, seed CSV, flat CSV, the event store
* ``roadwatch.operators``  validation, deduplication, normalisation, counts, reports, search
* ``roadwatch.plans``      multi-step batch plans (export, clean, result tables, incremental merge)
* ``roadwatch.streaming``  Structured Streaming ingestion and running counts
* ``roadwatch.jobs``       one callable per named job, taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
