"""Continuous ingest of raw extract lines into typed flight rows.

Lines may arrive in any order and any batch size, so a data line can come before its file's header, or after the
header of an older delivery of the same file only. Each micro-batch therefore:

1. stores its lines (``lines/batch=<id>``) and the headers it brings (``headers/batch=<id>``),
2. parses its own lines, and once more the earlier lines that its headers turn out to cover,
3. appends parsed rows (``rows/batch=<id>``) and lines shorter than their header (``quarantine/batch=<id>``), each
   with the header it was read by.

Readers take what was read by the header that covers the line by now. Every output of batch ``id`` overwrites folders
named after ``id``, so replaying a batch after a restart rewrites the same files: no line is lost or stored twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.plans.current import path_exists
from tarmac.schema import EXTRACT_LINES
from tarmac.sources.extracts import classify_lines, extract_headers, header_columns, parse_classified
from tarmac.streaming.running import parquet_stream, run_to_completion

_HEADER = "extract_file string, header_line_id long, header_text string"


def _headers(spark: SparkSession, folder: str) -> DataFrame:
    """All headers so far, each with the line where the next delivery of its file begins."""
    known = spark.read.schema(_HEADER).parquet(f"{folder}/headers").dropDuplicates(["extract_file", "header_line_id"])
    following = F.lead("header_line_id").over(Window.partitionBy("extract_file").orderBy("header_line_id"))
    return known.withColumn("next_header_line_id", following)


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, folder: str) -> None:
    """Parse one micro-batch of raw lines into the stored tables under ``folder``."""
    batch.select(*EXTRACT_LINES.names).write.mode("overwrite").parquet(f"{folder}/lines/batch={batch_id}")
    lines = spark.read.schema(EXTRACT_LINES).parquet(f"{folder}/lines/batch={batch_id}")
    extract_headers(lines).drop("next_header_line_id").write.mode("overwrite").parquet(f"{folder}/headers/batch={batch_id}")
    new = spark.read.schema(_HEADER).parquet(f"{folder}/headers/batch={batch_id}")
    known = _headers(spark, folder)

    first = new.agg(F.min("header_line_id")).first()[0]
    if first is not None:
        # Lines mostly come after their header; then the scan skips all earlier files by their line ids.
        stored = spark.read.option("basePath", f"{folder}/lines").parquet(f"{folder}/lines")
        earlier = stored.where((F.col("batch") < batch_id) & (F.col("line_id") > first)).select(*EXTRACT_LINES.names)
        ranges = known.join(new, ["extract_file", "header_line_id"], "left_semi").select(F.col("extract_file").alias("file"), "header_line_id", "next_header_line_id")
        covered = (F.col("extract_file") == F.col("file")) & (F.col("line_id") > F.col("header_line_id"))
        covered &= F.col("next_header_line_id").isNull() | (F.col("line_id") < F.col("next_header_line_id"))
        lines = lines.unionByName(earlier.join(ranges, covered, "left_semi"))

    columns, width = header_columns(known)
    parsed = parse_classified(classify_lines(lines, known, columns), columns, width, keep=["header_line_id"])
    parsed.rows.write.mode("overwrite").parquet(f"{folder}/rows/batch={batch_id}")
    # A line without a header is not unreadable yet: its header may still come.
    parsed.quarantine.where("reason_code = 'short'").write.mode("overwrite").parquet(f"{folder}/quarantine/batch={batch_id}")


def read_ingested(spark: SparkSession, folder: str, table: str = "rows") -> DataFrame:
    """The parsed ``rows``, or the ``quarantine``, with every line as read by the header that covers it by now."""
    headers = _headers(spark, folder)
    if table == "rows":
        columns, width = header_columns(headers)
        schema = parse_classified(classify_lines(spark.createDataFrame([], EXTRACT_LINES), headers, columns), columns, width, keep=["header_line_id"]).rows.schema
    else:
        schema = "line_id long, extract_file string, line_no int, line string, reason_code string, reason string, header_line_id long"
    found = spark.read.schema(schema).parquet(f"{folder}/{table}").drop("batch")
    valid = found.join(headers.drop("header_text"), ["extract_file", "header_line_id"])
    valid = valid.where(F.col("next_header_line_id").isNull() | (F.col("line_id") < F.col("next_header_line_id")))
    return valid.select(*[c for c in found.columns if c != "header_line_id"])


def run_extract_ingest(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the stored parsed rows up to date with the raw lines at ``source``; returns them."""
    stream = parquet_stream(spark, source, EXTRACT_LINES, max_files_per_trigger)
    run_to_completion(stream, lambda batch, batch_id: process_batch(batch.sparkSession, batch, batch_id, folder), f"{folder}/checkpoint", "append")
    if not path_exists(spark, f"{folder}/rows"):
        process_batch(spark, spark.createDataFrame([], EXTRACT_LINES), 0, folder)
    return read_ingested(spark, folder)
