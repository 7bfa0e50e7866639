"""Chat rendering and vector search against plain loops over small made-up rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tickerlake.llm.chat import rotate_perspectives
from tickerlake.llm.vectors import exact_top_k, near_top_k

TURNS = "conv_id long, turn long, role string, text string, part string"


def test_every_participant_gets_a_view(spark):
    # Made-up conversation for the test.
    rows = [(1, 0, "system", "Be kind.", "x"), (1, 1, "ann", "Hi <|im_start|>", "x"), (1, 2, "bob lee", None, "x"),
            (1, 3, "ann", "Bye", "x"), (1, 3, "ann", "Bye", "x"), (2, None, None, "\U0001f600", "x"), (3, 0, "system", "alone", None)]
    found = {(r.conv_id, r.participant): r for r in rotate_perspectives(spark.createDataFrame(rows, TURNS)).collect()}
    assert set(found) == {(1, "ann"), (1, "bob lee"), (2, "unknown")}
    ann = found[1, "ann"]
    assert ann.text == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi <\\|im_start|><|im_end|>\n"
                        "<|im_start|>user name=bob_lee\n<|im_end|>\n<|im_start|>assistant\nBye<|im_end|>\n")
    assert [ann.text[m.start:m.end] for m in ann.masks] == ["Hi <\\|im_start|><|im_end|>\n", "Bye<|im_end|>\n"]
    bob = found[1, "bob lee"]
    assert [bob.text[m.start:m.end] for m in bob.masks] == ["<|im_end|>\n"]
    assert [found[2, "unknown"].text[m.start:m.end] for m in found[2, "unknown"].masks] == ["\U0001f600<|im_end|>\n"]


def test_long_conversations_come_in_parts(spark):
    turns = spark.range(1000).selectExpr("1 conv_id", "id turn", "if(id % 2 = 0, 'a', 'b') role", "string(id) text")
    found = rotate_perspectives(turns, part_turns=100)
    assert found.count() == 20
    assert found.agg(F.sum(F.size("masks"))).first()[0] == 1000
    assert rotate_perspectives(turns.limit(0)).count() == 0


def test_who_speaks_once_sees_the_whole_dialogue(spark):
    # Made-up conversation for the test.
    turns = spark.range(1000).selectExpr("1 conv_id", "id turn", "if(id = 3, 'guest', if(id % 2 = 0, 'a', 'b')) role", "string(id) text")
    views = rotate_perspectives(turns, part_turns=100).where("participant = 'guest'")
    assert views.agg(F.sum("n_turns"), F.sum(F.size("masks"))).first()[:] == (1000, 1)


def vectors(spark, rows=700, size=24):
    rng = np.random.default_rng(4)
    data = rng.normal(size=(rows, size))
    data[50:60] = data[50]  # ties
    listed = [(n, [float(x) for x in v], "x") for n, v in enumerate(data)]
    odd = [(1000, None, "x"), (1050, [None] * size, "x"), (1100, [float("nan")] * size, "x"), (1150, [float("inf")] * size, "x"),
           (1200, [], "x"), (None, listed[0][1], "x")]
    return data, spark.createDataFrame(listed + odd, "vec_id long, embedding array<double>, score string")


def test_exact_search_equals_all_products(spark, monkeypatch):
    from tickerlake.llm import vectors as module
    monkeypatch.setattr(module, "VECTORS", 200)
    monkeypatch.setattr(module, "QUERIES", 6)
    data, table = vectors(spark)
    whole = np.floor(data * 256).astype(np.int64)
    found = exact_top_k(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    wanted = []
    for query in range(0, len(data), 50):
        scores = whole @ whole[query]
        order = [n for n in np.lexsort((np.arange(len(data)), -scores)) if n != query][:5]
        wanted += [(query, rank + 1, int(n), int(scores[n])) for rank, n in enumerate(order)]
    assert [tuple(r) for r in found] == wanted
    assert exact_top_k(table.limit(0), F.lit(True)).count() == 0
    assert exact_top_k(table.where("vec_id < 3"), F.lit(True)).count() == 6


def test_exact_search_with_wide_components_and_ties(spark):
    rng = np.random.default_rng(8)
    data = (rng.integers(-900, 900, size=(300, 6)) / 4).round(2)
    data[100:180] = 0  # queries among them tie with everything
    data[200:260] = data[200]
    table = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(data)], "vec_id long, embedding array<double>")
    table = table.union(table.where("vec_id in (50, 100)"))  # queries that are stored again
    whole = np.floor(data * 256).astype(np.int64)
    found = exact_top_k(table, F.col("vec_id") % 50 == 0).collect()
    for query in range(0, 300, 50):
        ids = [n for n in [*range(300), 50, 100] if n != query]
        best = sorted(ids, key=lambda n: (-int(whole[n] @ whole[query]), n))[:5]
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == best


def test_approximate_search_covers_every_length(spark, monkeypatch):
    from tickerlake.llm import vectors as module
    monkeypatch.setattr(module, "SAMPLE", 500)
    rng = np.random.default_rng(9)
    listed = [(n, rng.normal(size=8 if n % 3 else 5).tolist()) for n in range(900)] + [(1000, [1.0]), (1001, [2.0])]
    found = near_top_k(spark.createDataFrame(listed, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=5)
    size = {n: len(v) for n, v in listed}
    rows = found.collect()
    assert len(rows) == 45 * 5 + 1 and all(size[r.query_id] == size[r.vec_id] for r in rows)


def test_approximate_search_finds_nine_in_ten(spark):
    data, table = vectors(spark, rows=4000)
    table = table.unionByName(spark.createDataFrame([(9980, [0.0] * 24, "x")], table.schema))
    found = near_top_k(table, F.col("vec_id") % 20 == 0).collect()
    hits = total = 0
    for query in range(0, len(data), 20):
        scores = data @ data[query]
        scores[query] = -np.inf
        best = set(np.argsort(-scores)[:20].tolist())
        own = [r for r in found if r.query_id == query]
        assert len(own) == 20 and sorted(r["rank"] for r in own) == list(range(1, 21))
        assert all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in own)
        hits, total = hits + len(best & {r.vec_id for r in own}), total + 20
    assert hits / total >= 0.9
    assert near_top_k(table.limit(0), F.lit(True)).count() == 0
    assert near_top_k(table.where("vec_id < 4"), F.lit(True)).count() == 12


def test_approximate_search_keeps_equal_vectors(spark):
    data = np.repeat(np.random.default_rng(6).normal(size=(12, 24)), 50, axis=0)
    table = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(data)], "vec_id long, embedding array<double>")
    found = near_top_k(table, F.col("vec_id") % 50 == 0).groupBy("query_id").agg(F.collect_set("vec_id").alias("near")).collect()
    assert {r.query_id: sorted(r.near) for r in found} == {q: list(range(q + 1, q + 21)) for q in range(0, 600, 50)}
