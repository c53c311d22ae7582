"""From raw documents to encoded training text: four stages, each over all that the one before kept.

1. Toxic documents go.
2. One document of each near-duplicate group stays.
3. Documents are sampled so that scarce sources, languages and topics gain weight.
4. Whole texts are encoded to SentencePiece ids.

``run`` writes every stage's result as a Parquet table in the shared checkpoint folder and reads it for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.llm.mixing import sample_mix
from tarmac.llm.pieces import encode_pieces
from tarmac.llm.queries import trained_toxicity
from tarmac.llm.signature_dedup import drop_near_duplicates
from tarmac.llm.stored import stored
from tarmac.llm.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_toxic(docs, trained_toxicity(spark, sf_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return sample_mix(docs)


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return encode_pieces(docs)


STAGES = [("toxicity", toxicity), ("near_duplicates", near_duplicates), ("mixing", mixing), ("encoding", encoding)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
