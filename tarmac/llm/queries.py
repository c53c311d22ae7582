"""The corpus operators over the tables ``documents``, ``embeddings``, ``pages`` and ``labels`` of a folder.

Each query applies one operator with production settings to its whole table. Where texts, ids or files
would be large, the query returns their sizes and checksums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.binary_codes import linked_vectors
from tarmac.llm.dimension_scan import nearest_vectors
from tarmac.llm.kd_shards import kd_shards
from tarmac.llm.matrices import all_finite
from tarmac.llm.mixing import mixing_probabilities
from tarmac.llm.page_text import extract_main_text
from tarmac.llm.piece_counts import count_pieces
from tarmac.llm.pieces import decode_pieces, encode_pieces
from tarmac.llm.signature_dedup import near_duplicate_groups
from tarmac.llm.stored import new_folder
from tarmac.llm.token_files import read_token_files, write_token_files
from tarmac.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tarmac.llm.whitening import whiten

END_OF_DOCUMENT = 2


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def vector_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate embeddings of equal label, at a cosine of 0.93 or more."""
    return linked_vectors(_table(spark, tables_dir, "embeddings"))


def token_file_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to seekable token files, read them back, and return each document's place and checksum."""
    folder = new_folder(spark, "token-files")
    write_token_files(_table(spark, tables_dir, "documents"), folder, END_OF_DOCUMENT, special_tokens=True)
    return read_token_files(spark, folder).select(
        "doc_id", "start", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32")
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, at 0.75 of their 5-word shingles or more."""
    return near_duplicate_groups(_table(spark, tables_dir, "documents"))


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of all documents, and whether decoding them gives the text back."""
    encoded = encode_pieces(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decode_pieces(encoded).select("doc_id", "n_pieces", "piece_ids", same.alias("restored"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greedy longest-match token counts of all documents."""
    return count_pieces(_table(spark, tables_dir, "documents")).select("doc_id", "lang", "source", "n_tokens")


def is_held_out(id_col: str) -> Column:
    """A fifth of the documents, by a checksum of the id, whose labels are never learned from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def trained_toxicity(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    labels = _table(spark, tables_dir, "labels").where(~is_held_out("doc_id"))
    return train_toxicity(_table(spark, tables_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents; the classifier has not seen the labels of the held-out fifth."""
    scored = score_toxicity(_table(spark, tables_dir, "documents"), trained_toxicity(spark, tables_dir))
    return scored.select(
        "doc_id",
        F.coalesce(is_held_out("doc_id"), F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        "is_toxic",
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    placed = kd_shards(_table(spark, tables_dir, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampling probability of all documents in a mix that raises scarce sources, languages and topics."""
    return mixing_probabilities(_table(spark, tables_dir, "documents")).select("doc_id", "mix.*")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all web pages."""
    text = extract_main_text(_table(spark, tables_dir, "pages"))
    return text.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first eight whitened components of all embeddings, one row for each vector and component.

    Entries are rounded down to steps of 1/1024, which makes near copies equal; those beyond 2 ** 31 count as that.
    """
    step = lambda c: F.floor(1024 * F.greatest(F.lit(-(2.0**31)), F.least(F.lit(2.0**31), c.cast("double")))) + 100_000
    usable = _table(spark, tables_dir, "embeddings").where(all_finite("embedding"))
    white = whiten(usable.select("vec_id", F.transform("embedding", step).alias("x")))
    return white.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "axis")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        "n",
        F.col("deviation").try_cast("long").alias("deviation"),
        "axis.whitened",
        "axis.explained",
        "identity_error",
    )


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings, by inner product, of each whose id is divisible by 20."""
    embeddings = _table(spark, tables_dir, "embeddings")
    return nearest_vectors(embeddings, embeddings.where("vec_id % 20 = 0"))
