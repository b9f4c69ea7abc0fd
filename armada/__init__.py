"""Armada: Spark jobs that turn a vehicle dealer's raw operational files into
reporting tables.

The package is layered the way a Spark job is read:

* ``armada.functions`` - ``Column -> Column`` expressions (text cleaning,
  region keywords, price and date parsing, banding).  All run inside
  whole-stage codegen; none is a Python UDF.
* ``armada.sources`` - readers for the raw tables, landing CSV files, the
  region dictionary and JDBC tables.
* ``armada.sinks`` - a small versioned Parquet table store with staged
  replace, idempotent batch append and create-if-absent.
* ``armada.operators`` - ``DataFrame -> DataFrame`` building blocks: latest
  row per key, keyed upsert, constraint audits, ordered file acceptance,
  sketches and connected components.
* ``armada.plans`` - the jobs and reports themselves (marts, ingest,
  cleaning, seeding, audits, analytics).
* ``armada.streaming`` - Structured Streaming versions of the ingest and the
  marts.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
