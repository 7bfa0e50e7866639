"""Parallel reads from and writes to a relational store over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_relational(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                    lower_bound: int | None = None, upper_bound: int | None = None,
                    num_partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel range slices of ``partition_column``.

    Without a partition column the read is a single task, which only suits
    small tables.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    return reader.load()


def write_relational(df: DataFrame, url: str, table: str, mode: str = "append",
                     num_partitions: int = 8, batch_size: int = 10_000, properties: dict | None = None) -> int:
    """Write ``df`` to ``table`` from ``num_partitions`` parallel connections; return the rows written."""
    rows = df.count()
    writer = (df.coalesce(num_partitions).write.format("jdbc").mode(mode)
              .option("url", url).option("dbtable", table).option("batchsize", batch_size))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
    return rows
