"""tarmac: airline on-time analytics as composable Spark DataFrame operations.

The package turns delivered monthly flight extracts into a cleaned, partitioned flight table and
computes delay, cause, cancellation and punctuality reports over it. Every operator is a plain
function from DataFrames to a DataFrame built from Spark's own expressions, so Catalyst can push
filters into the scans, prune columns and plan partial aggregation.

Sub-packages:

* ``functions`` - column expressions (key trimming, month labels, clock and date handling).
* ``sources``   - readers and writers: Parquet tables, CSV extracts, raw extract lines, lookups.
* ``operators`` - filters, joins, aggregates, windows and reports over flight records.
* ``plans``     - multi-step jobs that store tables: the flight table, upserts, exports, models.
* ``streaming`` - Structured Streaming versions of the ingest and running reports.
* ``jobs``      - one function per report, taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
