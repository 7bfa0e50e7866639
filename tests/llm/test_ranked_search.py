"""Ranked search against scoring every document, over small made-up texts and odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tickerlake.llm import ranked_search
from tickerlake.llm.ranked_search import rank_documents

DOCS = "doc_id long, text string, item_id string, score string"
ITEMS = "item_id string, text string, rank int"


def terms(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", lower)


def score_all(docs: list[tuple], items: dict[str, str], k: int) -> list[tuple]:
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    total = sum(1 for _, c in counts if c)
    length = sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in items.items():
        scores = []
        for doc_id, count in counts:
            norm = 50 + (50 * count.total() * total) // length if length else 0
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1)))
                        * (10 ** 9 * count[t] // (1000 * count[t] + 20 * norm)) for t in set(terms(text)) if count[t])
            if score > 0:
                scores.append((-score, doc_id))
        rows += [(item, n + 1, doc_id, -score) for n, (score, doc_id) in enumerate(sorted(scores)[:k])]
    return rows


@pytest.mark.parametrize("postings", [1 << 20, 300])
def test_ranks_equal_scoring_every_document(spark, monkeypatch, postings):
    monkeypatch.setattr(ranked_search, "POSTINGS", postings)  # small ones: many indexes in a task
    rng = random.Random(2)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(3000)] + ["Été", "ÉTÉ", "a_b", "x-y"]
    docs = [(n, " ".join(rng.choices(words, k=rng.randint(1, 60)))) for n in range(400)]
    docs += [(500 + n, docs[7][1]) for n in range(40)] + [(600, None), (601, ""), (602, "- _ !"), (603, "W1 " * 3000)]
    items = {f"i{n}": " ".join(rng.choices(words, k=rng.randint(1, 12))) for n in range(30)}
    items |= {"copy": docs[7][1], "none": "", "other": "not there", "all": " ".join(words)}
    rng.shuffle(docs)
    frame = spark.createDataFrame([(*row, None, None) for row in docs] + [(None, "w1 w2", None, None)], DOCS).repartition(3)
    asked = spark.createDataFrame([(i, t, None) for i, t in items.items()] + [("null", None, None), (None, "w1", None)], ITEMS)
    found = [tuple(row) for row in rank_documents(frame, asked, k=20).collect()]
    assert sorted(found) == sorted(score_all(docs, items, 20))


def test_repeated_rows_and_blocks_of_items(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 4)
    docs = spark.createDataFrame([(1, "blue sky", None, None)] * 2 + [(2, "red sea", None, None), (3, "x", None, None)], DOCS)
    items = spark.createDataFrame([("a", "blue", None), ("a", "sea", None), ("b", "red", None)], ITEMS)
    found = {tuple(row)[:3] for row in rank_documents(docs, items).collect()}
    assert found == {("a", 1, 2), ("a", 2, 1), ("a", 3, 1), ("b", 1, 2)}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a", None, None)], DOCS), spark.createDataFrame([("a", "a", None)], ITEMS)
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
