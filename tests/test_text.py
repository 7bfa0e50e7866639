"""Printed figures against Python's own formatting."""

from __future__ import annotations

import random

import pytest

from tickerlake.functions.text import print_fixed


@pytest.mark.parametrize("digits", [1, 2])
def test_figures_are_rounded_by_their_exact_value(spark, digits):
    rng = random.Random(digits)
    values = [12.35, 0.845, 0.25, 0.125, 2.5, 0.05, 1e9 + 0.15, 0.0, 99.995, 12.3] + [
        rng.randint(0, 10 ** 6) / 1000 for _ in range(500)]
    rows = spark.createDataFrame([(v,) for v in values], "x double")
    assert [r[0] for r in rows.select(print_fixed(rows.x, digits)).collect()] == [f"{v:.{digits}f}" for v in values]
