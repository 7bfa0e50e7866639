"""A flat map of chunk vectors."""

from __future__ import annotations

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def vector_map(embeddings: DataFrame) -> DataFrame:
    """``embedding_id, ticker, x, y``: every non-zero vector on the two axes along which all vectors vary most.

    The axes come from the covariance matrix, summed over partitions; only that matrix, whose size depends on the
    length of the vectors, reaches the driver.  Both coordinates have mean 0, and each axis points the way its largest
    component does.  A single vector lies at the origin.
    """
    rows = embeddings.where(F.exists("embedding", lambda v: v != 0)).select(
        "embedding_id", "ticker", array_to_vector(F.col("embedding").cast("array<double>")).alias("_vector"))
    if len(rows.take(2)) < 2:
        return rows.select("embedding_id", "ticker", F.lit(0.0).alias("x"), F.lit(0.0).alias("y"))
    model = PCA(k=2, inputCol="_vector", outputCol="_point").fit(rows)
    axes = model.pc.toArray()
    signs = [1.0 if max(axis, key=abs) > 0 else -1.0 for axis in axes.T]
    point = vector_to_array("_point")
    placed = model.transform(rows).select("embedding_id", "ticker", *[
        (point[n] * sign).alias(c) for n, (c, sign) in enumerate(zip("xy", signs))])
    centre = placed.agg(F.avg("x").alias("x"), F.avg("y").alias("y")).first()
    return placed.select("embedding_id", "ticker", (F.col("x") - centre["x"]).alias("x"), (F.col("y") - centre["y"]).alias("y"))
