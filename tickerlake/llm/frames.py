"""Small DataFrame helpers shared by the operators of this package."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root, ensure_workers_import


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def parts_for(amount: float | None, each: int) -> int:
    """How many parts of about ``each`` hold ``amount``; at least one."""
    return max(1, math.ceil((amount or 0) / each))


def text_bytes(df: DataFrame, text_col: str) -> int:
    """Bytes of all texts in a column."""
    return df.agg(F.sum(F.octet_length(F.col(text_col))).alias("n")).first()["n"] or 0


def stored(df: DataFrame) -> DataFrame:
    """``df`` stored once in the session's shared checkpoint folder, its lineage cut."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def read_parquet(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``, with this package importable in Python workers."""
    ensure_workers_import(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
