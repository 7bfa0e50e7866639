"""Structured Streaming forms of the ingest and metric jobs.

Each job reads a folder of Parquet files as a stream, keeps its state in the
checkpoint folder it is given, and writes its table through ``foreachBatch``
writing each micro-batch once under its batch id (a replayed batch that is
already committed is skipped), so a restart from the checkpoint after a stop
neither loses nor repeats rows.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.merge import NEWS_INSERT_COLS, NEWS_REASONING_DEFAULT, NEWS_UPDATE_COLS
from ..schemas import TABLE_DDL
from ..session import DEFAULT_CONF
from ..sources import landed

BRONZE_QUOTE_COLS = ["response_id", "ticker", "close_price", "open_price", "high_price", "low_price", "volume",
                     "timestamp", "api_status"]


def _source(spark: SparkSession, path: str, table: str, max_files: int | None) -> DataFrame:
    """Stream the Parquet files under ``path`` (a folder, or one file read through a glob)."""
    reader = spark.readStream.schema(TABLE_DDL[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    globbed = any(ch in path for ch in "*?[{")
    if path.endswith(".parquet") and not globbed and not _is_dir(spark, path):
        parent, name = os.path.split(path)
        reader = reader.option("basePath", parent)
        path = os.path.join(parent, name[:-1] + "[" + name[-1] + "]")
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def committed_batches(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """Folders of committed micro-batches (``_SUCCESS`` present), one per batch id."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found: dict[int, str] = {}
    if not fs.exists(path):
        return found
    for st in sorted(fs.listStatus(path), key=lambda x: x.getPath().getName()):
        name = st.getPath().getName()
        parts = name.split("-")
        if len(parts) >= 2 and parts[0] == "batch" and parts[1].isdigit() and \
                fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            found.setdefault(int(parts[1]), os.path.join(table_dir, name))
    return found


def _write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one micro-batch once.

    A batch id that already has a committed folder is skipped (a replayed
    batch carries the same rows); otherwise the rows go to a new attempt
    folder, so an interrupted attempt never has to be removed.
    """
    spark = df.sparkSession
    if batch_id in committed_batches(spark, table_dir):
        return
    attempt = uuid.uuid4().hex[:12]
    df.write.mode("errorifexists").parquet(os.path.join(table_dir, f"batch-{batch_id:08d}-{attempt}"))


def read_batches(spark: SparkSession, table_dir: str, schema=None) -> DataFrame | None:
    """All committed micro-batches of an append-style streaming table."""
    paths = [p for _, p in sorted(committed_batches(spark, table_dir).items())]
    if not paths:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*paths)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, which stateful processors need."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name, None)
    spark.conf.set(name, DEFAULT_CONF[name])
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def _run(query: StreamingQuery, until_drained: bool) -> StreamingQuery:
    if until_drained:
        query.processAllAvailable()
        query.stop()
    return query


def stream_bronze_ingest(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, until_drained: bool = True) -> StreamingQuery:
    """Landed responses as a stream into ``bronze_prices`` and ``bronze_news``, each response once.

    ``response_id`` is deduplicated across batches in the state store, so a
    response landed twice or replayed is emitted once; each batch's rows are
    written to a folder named by the batch id.
    """
    stream = _source(spark, source, "api_responses", max_files_per_trigger).dropDuplicates(["response_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(landed.parse_quotes(batch).select(*BRONZE_QUOTE_COLS),
                     os.path.join(out_dir, "bronze_prices"), batch_id)
        _write_batch(landed.parse_news(batch), os.path.join(out_dir, "bronze_news"), batch_id)

    q = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    return _run(q, until_drained)


QUOTE_FIELDS = ["snapshot_time", "snapshot_id", "open_price", "high_price", "low_price", "close_price", "volume"]


def stream_latest_quote(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, until_drained: bool = True) -> StreamingQuery:
    """Current quote per ticker kept up to date as snapshots arrive, late ones included.

    The running maximum of ``(snapshot_time, snapshot_id, ...)`` per ticker is
    streaming state; each batch writes the full current-quote table (one row
    per ticker) as a new version folder, so an older late row never replaces a
    newer one and a replayed batch rewrites the same version.
    """
    stream = _source(spark, source, "price_snapshots", max_files_per_trigger)
    current = stream.groupBy("ticker").agg(F.max(F.struct(*QUOTE_FIELDS)).alias("q"))
    table_dir = os.path.join(out_dir, "latest_quote")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("ticker", *[F.col(f"q.{c}").alias(c) for c in QUOTE_FIELDS])
        prev = latest_version(spark, table_dir, before=batch_id)
        merged = rows if prev is None else prev.unionByName(rows)
        best = (merged.groupBy("ticker").agg(F.max(F.struct(*QUOTE_FIELDS)).alias("q"))
                .select("ticker", *[F.col(f"q.{c}").alias(c) for c in QUOTE_FIELDS]))
        _write_batch(best, table_dir, batch_id)

    q = (current.writeStream.outputMode("update").foreachBatch(handle)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return _run(q, until_drained)


def latest_version(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame | None:
    """The newest committed batch folder of a versioned table (batch id < ``before`` when given)."""
    found = {n: p for n, p in committed_batches(spark, table_dir).items() if before is None or n < before}
    if not found:
        return None
    return spark.read.parquet(found[max(found)])


def stream_tool_call_metrics(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                             max_files_per_trigger: int | None = None,
                             until_drained: bool = True) -> StreamingQuery:
    """Tool-call metrics kept current as audit rows arrive (late rows counted, each call once)."""
    stream = _source(spark, source, "agent_tool_calls", max_files_per_trigger).dropDuplicates(["call_id"])
    sums = stream.groupBy("tool_name", "status").agg(
        F.count(F.lit(1)).alias("call_count"), F.sum("execution_time_ms").alias("_sum"),
        F.count("execution_time_ms").alias("_n"))
    table_dir = os.path.join(out_dir, "tool_call_metrics")

    def handle(batch: DataFrame, batch_id: int) -> None:
        total = batch.agg(F.lit("ALL").alias("tool_name"), F.lit("ALL").alias("status"),
                          F.sum("call_count").alias("call_count"), F.sum("_sum").alias("_sum"),
                          F.sum("_n").alias("_n"))
        both = batch.unionByName(total).select(
            "tool_name", "status", F.col("call_count").cast("bigint").alias("call_count"),
            F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n")).alias("avg_latency_ms"))
        _write_batch(both, table_dir, batch_id)

    q = (sums.writeStream.outputMode("complete").foreachBatch(handle)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return _run(q, until_drained)


def stream_news_upsert(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, until_drained: bool = True) -> StreamingQuery:
    """Landed news responses as a stream; read the merged articles with :func:`merged_news`.

    The stream's state holds, for every article that landed, its newest text and its first other values, by
    ``(fetched_at, response_id, position)``.  So late responses never overwrite newer ones and repeated ones change
    nothing.  Each batch writes only the articles it touched.
    """
    rows = landed.news_rows(_source(spark, source, "api_responses", max_files_per_trigger))
    order = F.struct("fetched_at", "response_id", "position")
    texts = [c for c in NEWS_UPDATE_COLS if c != "synced_at"]
    changed = rows.groupBy("article_id").agg(F.max(F.struct(order.alias("order"), *texts)).alias("newest"),
                                             F.min(F.struct(order.alias("order"), *NEWS_INSERT_COLS)).alias("first"))
    table_dir = os.path.join(out_dir, "news_changes")
    q = (changed.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(lambda batch, number: _write_batch(batch, table_dir, number)).trigger(availableNow=True).start())
    return _run(q, until_drained)


def merged_news(spark: SparkSession, articles: DataFrame, out_dir: str) -> DataFrame:
    """The stored ``articles`` with all that a streaming news sync has landed so far merged into them."""
    batches = read_batches(spark, os.path.join(out_dir, "news_changes"))
    if batches is None:
        return articles
    landed_news = batches.groupBy("article_id").agg(F.max("newest").alias("_new"), F.min("first").alias("_first"))
    joined = articles.withColumn("_stored", F.lit(True)).join(landed_news, "article_id", "full_outer")
    fresh = {c: F.col(f"_first.{c}") for c in NEWS_INSERT_COLS} | {"sentiment_reasoning": F.lit(NEWS_REASONING_DEFAULT)}

    def merged(name: str) -> Column:
        if name in NEWS_UPDATE_COLS:
            new = F.col("_new.order.fetched_at" if name == "synced_at" else f"_new.{name}")
            return F.when(F.col("_new").isNotNull(), new).otherwise(F.col(name)).alias(name)
        return F.when(F.col("_stored"), F.col(name)).otherwise(fresh.get(name, F.lit(None))).alias(name)

    return joined.select("article_id", *[merged(c) for c in articles.columns if c != "article_id"]).select(articles.columns)
