"""Session helpers: a configured local session and the shared output folder for jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every tickerlake job relies on: UTC timestamps, adaptive execution
#: (coalescing and skew-join splitting), Arrow transfer for pandas UDFs and a
#: disk-backed state store for streaming jobs.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming dedup and merge state kept on local disk and in the checkpoint, not on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "tickerlake",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set by the cluster configuration (a path every
    executor can reach).  Only a local-mode session without the setting gets a
    fresh folder of its own, which is then registered as the checkpoint dir.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    root = tempfile.mkdtemp(prefix="tickerlake-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_output_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder under the shared checkpoint root for one run of ``job``.

    Each run writes to its own folder so that a DataFrame still reading an
    earlier run's files is never overwritten underneath.
    """
    path = os.path.join(checkpoint_root(spark), "runs", job, uuid.uuid4().hex)
    return path


_SHIPPED: set[int] = set()


def ensure_workers_import(spark: SparkSession) -> None:
    """Make this package importable by Python workers of a local-mode session.

    Local workers start from the launching process's environment and may not
    see the package; it is zipped once and added with ``addPyFile``.  Cluster
    deployments ship the package with ``--py-files`` or install it instead.
    """
    sc = spark.sparkContext
    if id(sc) in _SHIPPED or not sc.master.startswith("local"):
        return
    import shutil

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    base = os.path.join(tempfile.mkdtemp(prefix="tickerlake-pkg-"), "tickerlake")
    archive = shutil.make_archive(base, "zip", root_dir=os.path.dirname(pkg_dir), base_dir="tickerlake")
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))
