"""Streaming jobs drained over several batches, in shuffled order, with a restart, equal the batch queries."""

from __future__ import annotations

import os
import shutil
import tempfile

import numpy as np
import pytest

from tickerlake import queries as Q
from tickerlake import streaming as S
from tickerlake.sources.tables import read_table

from .compare import assert_same_rows


def split_source(spark, folder: str, table: str, parts: int = 4) -> str:
    """Copy a table into ``parts`` files in a fresh folder, rows shuffled so late rows come first or last."""
    src = tempfile.mkdtemp(prefix=f"stream-src-{table}-")
    df = read_table(spark, folder, table).orderBy((read_table(spark, folder, table).columns[0]))
    pdf = df.toPandas().sample(frac=1.0, random_state=7)
    chunk = (len(pdf) + parts - 1) // parts
    for i in range(parts):
        part = pdf.iloc[i * chunk:(i + 1) * chunk]
        spark.createDataFrame(part, df.schema).coalesce(1).write.parquet(os.path.join(src, "to_come", f"part{i}"))
    return src


def files_of(src: str) -> str:
    return src + "/landed/*/*.parquet"


def land(src: str, parts: list[int]) -> None:
    for i in parts:
        shutil.copytree(os.path.join(src, "to_come", f"part{i}"), os.path.join(src, "landed", f"part{i}"))


def run_twice(job, spark, *args, src, out, chk):
    # The second run resumes from the checkpoint, with files that landed after the first one had stopped.
    land(src, [0, 1])
    job(spark, *args, files_of(src), out, chk, max_files_per_trigger=1)
    land(src, [2, 3])
    job(spark, *args, files_of(src), out, chk, max_files_per_trigger=2)


@pytest.fixture()
def dirs():
    base = tempfile.mkdtemp(prefix="stream-run-")
    return os.path.join(base, "out"), os.path.join(base, "chk")


def test_stream_latest_quote_equals_batch(spark, sf01, dirs):
    out, chk = dirs
    src = split_source(spark, sf01, "price_snapshots")
    run_twice(S.stream_latest_quote, spark, src=src, out=out, chk=chk)
    got = S.latest_version(spark, out + "/latest_quote").select(*Q.P.QUOTE_COLS)
    assert_same_rows(got.toPandas(), Q.latest_quote(spark, sf01).toPandas())


def test_stream_bronze_equals_batch_once_per_response(spark, sf01, dirs):
    out, chk = dirs
    src = split_source(spark, sf01, "api_responses")
    run_twice(S.stream_bronze_ingest, spark, src=src, out=out, chk=chk)
    got = S.read_batches(spark, out + "/bronze_prices").select(*S.BRONZE_QUOTE_COLS)
    assert got.count() == got.select("response_id").distinct().count()
    assert_same_rows(got.toPandas(), Q.parse_quotes(spark, sf01).toPandas())


def test_stream_news_upsert_equals_batch(spark, sf01, dirs):
    out, chk = dirs
    articles = read_table(spark, sf01, "news_articles")
    assert_same_rows(S.merged_news(spark, articles, out).toPandas(), articles.toPandas())  # nothing landed yet
    src = split_source(spark, sf01, "api_responses")
    run_twice(S.stream_news_upsert, spark, src=src, out=out, chk=chk)
    assert_same_rows(S.merged_news(spark, articles, out).toPandas(), Q.upsert_news(spark, sf01).toPandas())
    # A batch holds the articles of its own files only.
    sizes = [spark.read.parquet(p).count() for p in S.committed_batches(spark, out + "/news_changes").values()]
    assert len(sizes) >= 3 and max(sizes) < Q.upsert_news(spark, sf01).count()
