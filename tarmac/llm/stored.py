"""Intermediate results as Parquet tables in the shared checkpoint folder.

A stored table cuts the lineage, survives lost executors and has a known size, from which Spark
chooses joins.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tarmac.session import checkpoint_root


# Folders of the tables that this process has stored, by their last part, which no other folder has.
_made: dict[str, str] = {}


def new_folder(spark, job: str) -> str:
    """A path for one run of ``job``, never used before."""
    return f"{checkpoint_root(spark)}/tarmac-llm/{job}-{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once and return the written table."""
    folder = new_folder(df.sparkSession, job)
    df.write.parquet(folder)
    _made[folder.rpartition("/")[2]] = folder
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def discard(table: DataFrame) -> None:
    """Delete a table that ``stored`` has written in this process, once nothing is computed from it any more."""
    spark = table.sparkSession
    for name in {file.split("/")[-2] for file in table.inputFiles()} & _made.keys():
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_made.pop(name))
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
