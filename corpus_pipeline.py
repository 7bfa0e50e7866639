"""From raw documents to packed training sequences: filter, two kinds of deduplication, pseudonyms, packing.

Every stage takes the session, the documents left by the stage before it, and the folder of all tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.frames import read_parquet, unused_name
from tickerlake.llm.near_dedup import near_duplicates
from tickerlake.llm.packing import pack_documents
from tickerlake.llm.pseudonyms import pseudonymize
from tickerlake.llm.quality import fit_quality, score_quality
from tickerlake.llm.queries import pseudonym_key
from tickerlake.llm.substring_dedup import cut_repeats
from tickerlake.session import ensure_workers_import, fresh_output_dir


def _as_documents(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of the documents table, its character count made to fit the new text."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    return docs.select(columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    ensure_workers_import(spark)
    model = fit_quality(docs, read_parquet(spark, sf_dir, "labels"))
    score = unused_name(docs, "quality_score")
    return score_quality(docs, model, score_col=score).where(F.col(score) >= 0.5).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every near-duplicate group: five-word shingles, similarity of 0.8 or more.

    Of a group the smallest id stays.  Rows are told apart by id and text, so repeated rows stay once, rows without
    an id are grouped as well, and different texts under one id are judged one by one.
    """
    ensure_workers_import(spark)
    row = unused_name(docs, "row_hash")
    rows = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    groups = near_duplicates(rows, id_col=row).select(F.col("id").alias(row), "component_id").distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    first = (rows.select("doc_id", row).join(groups, row).groupBy("component_id")
             .agg(F.min_by(row, order).alias(row)).select(row))
    return rows.join(first, row, "left_semi").dropDuplicates([row]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages that an earlier text has too, so every passage stays once; documents with nothing left go.

    Null and empty texts stay as they are.
    """
    ensure_workers_import(spark)
    own = {name: unused_name(docs, f"own_{name}") for name in ("n_words", "n_removed", "factors") if name in docs.columns}
    cut = cut_repeats(docs.withColumnsRenamed(own), keep_first=True).where("n_words = 0 or n_removed < n_words")
    cut = cut.drop("n_words", "n_removed", "factors").withColumnsRenamed({held: name for name, held in own.items()})
    return _as_documents(cut, docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts with personal data replaced by pseudonyms."""
    hidden = pseudonymize(docs, pseudonym_key(spark), count_col=unused_name(docs, "n_pseudonyms"))
    return _as_documents(hidden, docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of up to 2,048 words."""
    ensure_workers_import(spark)
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared folder and read again by the next."""
    docs = read_parquet(spark, sf_dir, "documents")
    folder = fresh_output_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
