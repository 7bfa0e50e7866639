"""News impact, portfolios, maps, timelines, suggestions and the prompt log, against plain loops over small tables."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import numpy as np
import pytest
from tickerlake.operators import impact, suggest, vector_map
from tickerlake.plans.assistant import answer_prompts

START = dt.datetime(2024, 1, 1)


def hour(n: int) -> dt.datetime:
    return START + dt.timedelta(hours=n)


@pytest.mark.parametrize("split_rows", [500_000, 12])
def test_news_impact_finds_the_quotes_around_each_article(spark, split_rows):
    """Many articles between quotes, equal times, and (with 12 rows a segment) a ticker cut into many segments."""
    rng = random.Random(6)
    quotes = [(n, rng.choice("AAAB"), float(rng.randint(0, 9)), hour(rng.randint(10, 60))) for n in range(60)]
    articles = [(f"a{n}", rng.choice("AAABC"), rng.choice(["Bullish", "bear", None]),
                 None if n % 17 == 0 else hour(rng.randint(0, 70))) for n in range(150)]
    found = {r.article_id: r for r in impact.news_impact(
        spark.createDataFrame(articles, "article_id string, ticker string, sentiment string, published_utc timestamp"),
        spark.createDataFrame(quotes, "snapshot_id long, ticker string, close_price double, snapshot_time timestamp"),
        split_rows).collect()}
    expected = {}
    for article_id, ticker, _, at in articles:
        own = sorted((t, n, close) for n, name, close, t in quotes if name == ticker)
        before, after = ([q for q in own if at and q[0] <= at], [q for q in own if at and q[0] > at])
        if before and after:
            expected[article_id] = (before[-1][0], before[-1][2], after[0][0], after[0][2])
    assert len(expected) > 50
    assert {i: (r.time_before, r.close_before, r.time_after, r.close_after) for i, r in found.items()} == expected
    for r in found.values():
        assert r.move_pct == (None if r.close_before == 0 else pytest.approx(
            (r.close_after - r.close_before) / r.close_before * 100))


def test_vector_map_agrees_with_a_decomposition(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(40, 6)) * [5, 1, 3, 0.5, 0.1, 0.1] + 7
    vectors[5] = vectors[4]
    rows = [(f"e{n}", "T", v.tolist()) for n, v in enumerate(vectors)] + [("zero", "T", [0.0] * 6)]
    table = spark.createDataFrame(rows, "embedding_id string, ticker string, embedding array<float>")
    found = {r.embedding_id: (r.x, r.y) for r in vector_map.vector_map(table).collect()}
    centred = vectors.astype("float32").astype(float)
    centred -= centred.mean(0)
    axes = np.linalg.svd(centred, full_matrices=False)[2][:2]
    axes *= np.sign(axes[[0, 1], np.abs(axes).argmax(1)])[:, None]
    expected = centred @ axes.T
    assert len(found) == 40 and found["e4"] == found["e5"]
    assert np.allclose([found[f"e{n}"] for n in range(40)], expected, atol=1e-6)
    assert [tuple(r) for r in vector_map.vector_map(table.limit(1)).select("x", "y").collect()] == [(0.0, 0.0)]
    assert vector_map.vector_map(table.limit(0)).count() == 0


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        last, row = row, [i + 1]
        for j, y in enumerate(b):
            row.append(min(last[j + 1] + 1, row[j] + 1, last[j] + (x != y)))
    return row[-1]


def test_suggestions_equal_edit_distances(spark):
    rng = random.Random(8)
    names = {"".join(rng.choices("ABC", k=rng.randint(1, 5))) for _ in range(60)}
    typed = {"".join(rng.choices("ABC.", k=rng.randint(1, 8))) for _ in range(150)} | {"X" * 5000, "a b"}
    companies = spark.createDataFrame([(t, t.lower()) for t in names], "ticker string, name string")
    asked = spark.createDataFrame([(f" {t.lower()}\t",) for t in typed] * 2 + [(None,), (" ",)], "ticker string")
    expected = set()
    for symbol in {t.upper() for t in typed} - names:
        near = {t: edits(symbol, t) for t in names if len(symbol) < 10}
        if near and min(near.values()) <= 2:
            expected |= {(symbol, t, n, t.lower()) for t, n in near.items() if n == min(near.values())}
    rows = [tuple(r) for r in suggest.suggest_tickers(asked, companies).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected and len(expected) > 100
