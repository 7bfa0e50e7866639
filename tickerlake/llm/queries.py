"""Ready-to-run jobs over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .chat import rotate_perspectives
from .frames import read_parquet
from .licenses import scan_licenses
from .near_dedup import near_duplicates
from .packing import pack_documents
from .periodic_runs import collapse_runs
from .pieces import decode_pieces, encode_pieces
from .pseudonyms import pseudonymize
from .quality import fit_quality, score_quality
from .ranked_search import rank_documents
from .substring_dedup import cut_repeats
from .vectors import exact_top_k, near_top_k

#: Session setting with the key for pseudonyms.
KEY_SETTING = "spark.tickerlake.pseudonym.key"


def pseudonym_key(spark: SparkSession) -> str:
    """The key named by ``spark.tickerlake.pseudonym.key``; without it, a random one that the session then keeps.

    Pseudonyms of different runs are linked only if their keys are the same.
    """
    if not spark.conf.get(KEY_SETTING, ""):
        spark.conf.set(KEY_SETTING, secrets.token_hex(32))
    return spark.conf.get(KEY_SETTING)


def dialogue_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered once for each participant, with the ranges to learn from."""
    return rotate_perspectives(read_parquet(spark, folder, "conversations"))


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms of the same format."""
    return pseudonymize(read_parquet(spark, folder, "documents"), pseudonym_key(spark))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of up to 2,048 words without conflicting neighbours."""
    return pack_documents(read_parquet(spark, folder, "documents"))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words cut as repeated passages of 35 words or more, and a digest of what is left."""
    docs = cut_repeats(read_parquet(spark, folder, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[ \\t-\\r]+", " "))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and tags in every document, and how freely it may be used."""
    return scan_licenses(read_parquet(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def document_pieces(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Every document encoded to pieces and decoded again: number of ids, and digests of ids and text.

    ``model_path`` defaults to ``piece_bpe_32k.model`` in the folder named by ``TOKENIZER_DIR``.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(read_parquet(spark, folder, "documents").select("doc_id", "text"), model_path)
    decoded = decode_pieces(encoded, model_path)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def exact_vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five best integer inner products for every 50th vector, against all others."""
    return exact_top_k(read_parquet(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def near_vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """About the 20 nearest vectors of every 20th one, against all others."""
    return near_top_k(read_parquet(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: size of its set of three-word shingles, its near-duplicate group at 0.85, and whether it stays."""
    groups = near_duplicates(read_parquet(spark, folder, "documents"), shingle=3, percent=85)
    return groups.withColumnRenamed("id", "doc_id")


def is_held_out(doc_id: Column) -> Column:
    """A fixed third of all documents, whose labels never train a classifier."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labels of two thirds of them."""
    docs = read_parquet(spark, folder, "documents").select("doc_id", "text")
    labels = read_parquet(spark, folder, "labels").where(~is_held_out(F.col("doc_id")))
    scored = score_quality(docs, fit_quality(docs, labels))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: its number of periodic runs, the one with the most periods, and digests of all runs and of the
    text that is left when each run is cut to one period."""
    found = collapse_runs(docs.select("doc_id", "text"))
    # Fractions are compared by cross multiplication; the earlier run wins a tie.
    most = F.aggregate("runs", F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>"),
                       lambda best, run: F.when(best.isNull() | (run["length"] * best["period"]
                                                                 > best["length"] * run["period"]), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", *[run[c].cast("string") for c in (
        "start", "length", "period")]), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item, by weighted words."""
    return rank_documents(read_parquet(spark, folder, "documents"), read_parquet(spark, folder, "benchmark"))
