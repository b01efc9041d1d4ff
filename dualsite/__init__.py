"""Spark jobs that ingest, clean, publish, replicate and verify bank-transaction snapshots.

The package is a set of plain functions over DataFrames and dataset URIs:

* ``functions`` - column expressions: seeded draws, identifier builders and the row rules
  that decide whether a transaction is valid.
* ``sources`` - Parquet scans, the staged snapshot writer, the Hadoop file-system helper and
  the synthetic transaction generator.
* ``operators`` - DataFrame-in, DataFrame-out transformations: cleaning, replica comparison,
  account analytics, ledger corrections and job-log and file-listing reports.
* ``plans`` - end-to-end jobs (ingest, replicate, fail back, incremental sync, ...) and one
  ``(spark, tables_dir)`` entry point per named job.
* ``streaming`` - Structured Streaming versions of ingest, replication and corrections.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
