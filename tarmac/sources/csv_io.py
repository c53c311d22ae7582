"""CSV extracts and text reports: reading with a declared schema, writing round-trippable files."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.sources.tables import conform

# Text and timestamp formats that read back into exactly the values written.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_CSV_COMMON = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": _TIMESTAMP_FORMAT,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


# A file whose fields may hold line breaks is read by one task, so large tables are written as several files.
RECORDS_PER_FILE = 500_000


def _typed_from_text(df: DataFrame, declared: T.StructType) -> DataFrame:
    """Cast text columns to the declared types: ``930.0`` reads as 930 in a column of whole numbers,
    ``NaN``, unreadable numbers and empty text are null; undeclared columns stay text."""
    lowered = df.toDF(*[c.lower() for c in df.columns])
    cols = []
    types = {f.name: f.dataType for f in declared.fields}
    for c in lowered.columns:
        target = types.get(c)
        raw = F.col(f"`{c}`")
        if target is None or isinstance(target, T.StringType):
            cols.append(F.nullif(raw, F.lit("")).alias(c))
        elif isinstance(target, (T.IntegerType, T.LongType, T.DoubleType)):
            d = raw.try_cast(T.DoubleType())
            d = F.when(~F.isnan(d), d)
            if isinstance(target, T.DoubleType):
                cols.append(d.alias(c))
            else:
                # Straight from the text where possible: a double holds large ids only roughly.
                cols.append(F.coalesce(raw.try_cast(target), F.when(F.abs(d) < 9.2e18, F.floor(d)).try_cast(target)).alias(c))
        else:
            cols.append(raw.try_cast(target).alias(c))
    return conform(lowered.select(*cols), declared)


def _text_reader(spark: SparkSession):
    return spark.read.options(**_CSV_COMMON).option("header", "true").option("multiLine", "true")


def read_flights_csv(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """Read one header-bearing CSV file into the declared schema, binding columns by name.

    Every field is read as text, then cast by name: empty fields and unreadable numbers are null,
    ``930.0`` in an integer column is 930, and an undeclared column passes through as text.
    """
    return _typed_from_text(_text_reader(spark).csv(path), declared)


def _bound_by_header(names: list[str], filled: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Put the fields of each file in the order of ``names``, by the file's own header, and drop records without the ``filled`` ones.

    A file's records come to one task, in order, so that its first record is its header.
    """

    def bind(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, header = None, []
        for batch in batches:
            files = batch.column("file").to_numpy(zero_copy_only=False)
            starts = [0, *(np.flatnonzero(files[1:] != files[:-1]) + 1), len(files)]
            for start, end in zip(starts, starts[1:]):
                part = batch.slice(start, end - start)
                if files[start] != file:
                    file = files[start]
                    fields = [part.column(i)[0].as_py() for i in range(1, part.num_columns)]
                    if fields[-1] is not None:
                        raise ValueError(f"{file} has more columns than are read; raise most_columns")
                    header = [(f or "").strip('\ufeff" ').lower() for f in fields]
                # A header can come again where files were joined.
                again = np.ones(part.num_rows, dtype=bool)
                for place, name in enumerate(header, start=1):
                    if name and again.any():
                        again &= pc.equal(pc.utf8_lower(pc.utf8_trim(part.column(place), '\ufeff" ')), name).fill_null(False).to_numpy(zero_copy_only=False)
                part = part.filter(pa.array(~again))
                found = [part.column(header.index(n) + 1) if n in header else pa.nulls(part.num_rows, pa.string()) for n in names]
                bound = pa.RecordBatch.from_arrays(found, names)
                for name in filled:
                    bound = bound.filter(pc.not_equal(bound.column(name), ""))
                yield bound

    return bind


def read_csv_folder(spark: SparkSession, folder: str, declared: T.StructType, glob: str = "*.csv", most_columns: int | None = None, filled: list[str] | None = None) -> DataFrame:
    """Read every matching file below a delivery folder as one table, binding columns by name.

    Each file has a header line, and its columns may come in any order: all files are read in one pass, and each
    task puts the fields of its files in order. Empty fields are null; so is a column that a file does not have.
    Other text stays as it is, with padding, quotes and line breaks. Columns that are not declared are left out.
    ``most_columns`` bounds the columns of a file; by default twenty more than are declared. Records with an empty field
    in a column of ``filled`` are left out as they are read, before their other fields are converted.
    """
    names = [f.name for f in declared.fields]
    width = (most_columns or len(names) + 20) + 1
    records = (
        spark.read.options(**_CSV_COMMON)
        .options(header="false", multiLine="true", pathGlobFilter=glob, recursiveFileLookup="true")
        .schema(", ".join(f"_c{i} string" for i in range(width)))
        .csv(folder)
    )
    records = records.select(F.col("_metadata.file_path").alias("file"), *records.columns)
    bound = records.mapInArrow(_bound_by_header(names, filled or []), ", ".join(f"`{n}` string" for n in names))
    return _typed_from_text(bound, declared)


def union_extracts(*frames: DataFrame) -> DataFrame:
    """Append tables by column name, keeping repeats; a column missing on one side is null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write header-bearing UTF-8 CSV: no index column, no byte-order mark, quotes doubled.

    Nulls are empty fields; an empty string is written as ``""`` so it reads back as itself. With ``partition_by``
    there is a folder for each value of these columns. No file has more than ``RECORDS_PER_FILE`` records.
    """
    writer = df.write.options(**_CSV_COMMON).options(header="true", quoteAll="false", maxRecordsPerFile=RECORDS_PER_FILE).mode(mode)
    writer.partitionBy(*(partition_by or [])).csv(path)


def read_csv(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """Read CSV written by ``write_csv`` back into the declared schema."""
    return (
        spark.read.options(**_CSV_COMMON)
        .option("header", "true")
        .option("multiLine", "true")
        .option("enforceSchema", "false")
        .schema(declared)
        .csv(path)
    )


def write_report(df: DataFrame, path: str, key: list[str] | str) -> None:
    """One headerless, tab-separated file ordered by key bytes (for small aggregated reports)."""
    keys = [key] if isinstance(key, str) else key
    (
        df.repartition(1)
        .sortWithinPartitions(*[F.col(k).asc_nulls_first() for k in keys])
        .write.mode("overwrite")
        .options(**_CSV_COMMON)
        .option("sep", "\t")
        .option("header", "false")
        .csv(path)
    )


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (
        spark.read.options(**_CSV_COMMON).option("sep", "\t").option("header", "false").schema(schema).csv(path)
    )
