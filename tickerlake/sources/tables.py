"""Read stored tables from a folder of Parquet files with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..schemas import TABLE_DDL


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``{folder}/{name}.parquet``) with its declared schema."""
    return spark.read.schema(TABLE_DDL[name]).parquet(table_path(folder, name))


VERSION_PREFIX = "v-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    _, hpath, fs = _fs(spark, path)
    return fs.exists(hpath)


def table_versions(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """Committed versions of the table at ``path`` (those with a ``_SUCCESS`` marker), oldest first."""
    jvm, hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        if name.startswith(VERSION_PREFIX) and name[len(VERSION_PREFIX):].isdigit() and \
                fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append((int(name[len(VERSION_PREFIX):]), os.path.join(path, name)))
    return sorted(out)


def latest_table_version(spark: SparkSession, path: str) -> str:
    """Folder of the newest committed version of the table at ``path``."""
    versions = table_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no committed version of the table at {path}")
    return versions[-1][1]


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of the table at ``path``; return that version's folder.

    Every run writes a complete new version (``{path}/v-000001``, ...), so a
    rerun on the same folder yields the same table as its newest version
    without appending duplicates, and nothing already stored is deleted.
    Readers use the returned folder or :func:`latest_table_version`.
    """
    spark = df.sparkSession
    jvm, hpath, fs = _fs(spark, path)
    taken = []
    if fs.exists(hpath):
        for st in fs.listStatus(hpath):
            name = st.getPath().getName()
            if name.startswith(VERSION_PREFIX) and name[len(VERSION_PREFIX):].isdigit():
                taken.append(int(name[len(VERSION_PREFIX):]))
    target = os.path.join(path, f"{VERSION_PREFIX}{max(taken, default=0) + 1:06d}")
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    return target
