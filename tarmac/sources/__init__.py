"""Readers and writers: Parquet tables, CSV extracts and reports, raw extract lines, lookups."""
