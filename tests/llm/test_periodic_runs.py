"""Periodic runs against a plain search over small made-up texts, odd rows included."""

from __future__ import annotations

import random
import re

import pytest

from tickerlake.llm.periodic_runs import collapse_runs
from tickerlake.llm.queries import run_digests

SCHEMA = "doc_id long, text string, runs string, collapsed int"


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by trying all periods at all places."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        place = 0
        while place + period < len(words):
            start = place
            while place + period < len(words) and words[place] == words[place + period]:
                place += 1
            length = place - start + period
            if place > start and length >= max(24, 3 * period):
                found.setdefault((start, length), period)
            place += place == start
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def made_up_texts() -> list[str]:
    """Random words, some of them in loops of up to twelve words, with runs that touch and overlap."""
    rng = random.Random(5)
    texts = []
    for _ in range(150):
        words: list[str] = []
        while rng.random() < 0.85:
            loop = rng.choices("ab" if rng.random() < 0.5 else "abcdefghijk", k=rng.randint(1, 12))
            words += (loop * rng.randint(1, 12))[:rng.randint(1, 90)]
        texts.append(" ".join(words))
    return texts


def test_runs_match_a_plain_search(spark):
    texts = made_up_texts() + [None, "", " \n ", "one", "x " * 24, "x " * 23, "\tà b\vc " * 9, "a b " * 30]
    docs = spark.createDataFrame([(n % 120, t, "kept out", n) for n, t in enumerate(texts)], SCHEMA).repartition(3)
    found = collapse_runs(docs.select("doc_id", "text", "runs", docs["collapsed"].alias("n"))).collect()
    assert len(found) == len(texts)
    some = 0
    for row in found:
        words = re.findall("[^\x20\x09-\x0d]+", row.text or "")
        runs = plain_runs(words)
        some += len(runs)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(run) for run in row.runs] == runs
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert some > 100


def test_the_run_with_most_periods(spark):
    loop, longer = "a b c " * 10, "d e f g h i " * 20
    docs = spark.createDataFrame([(1, f"{loop}. {longer}", None, None), (2, f"{loop}. {loop}", None, None),
                                  (3, "no run", None, None), (4, None, None, None)], SCHEMA)
    best = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in run_digests(docs).collect()}
    assert best == {1: (2, 31, 120, 6, 20000), 2: (2, 0, 30, 3, 10000), 3: (0, None, None, None, None),
                    4: (0, None, None, None, None)}


@pytest.mark.parametrize("words", [1, 7])
def test_a_long_loop_is_one_run(spark, words):
    text = " ".join(f"w{n % words}" for n in range(200_000))
    row = collapse_runs(spark.createDataFrame([(text,)], "text string")).first()
    assert [tuple(run) for run in row.runs] == [(0, 200_000, words)]
    assert len(row.collapsed.split()) == words


def test_no_rows(spark):
    assert run_digests(spark.createDataFrame([], SCHEMA)).count() == 0
