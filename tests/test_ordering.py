"""Exact order statistics found by narrowing ranges, against sorted values."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cancelscope.operators import ordering


@pytest.mark.parametrize(("accuracy", "look_at"), [(10_000, 100_000), (10_000, 50), (60, 40)])
def test_quantiles_equal_those_of_sorted_values(spark, monkeypatch, accuracy, look_at):
    monkeypatch.setattr(ordering, "SKETCH_ACCURACY", accuracy)
    monkeypatch.setattr(ordering, "VALUES_TO_LOOK_AT", look_at)
    rnd = random.Random(1)
    rows = [
        (rnd.choice(["a", "b", "b", None]), rnd.choice([None, rnd.gauss(0, 9)]), rnd.choice([1, 1, 1, 2, 5]), None)
        for _ in range(6_000)
    ]
    rows += [("one", 3.5, None, None), ("two", 1.0, 7, None), ("two", -2.0, 7, None)]
    df = spark.createDataFrame(rows, "g string, x double, ties int, nothing double").repartition(7)
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    for groups in ([], ["g"]):
        expected = {}
        for group in {tuple(r[0] for _ in groups) for r in rows}:
            for i, column in ((1, "x"), (2, "ties")):
                values = [r[i] for r in rows if r[i] is not None and (not groups or r[0] == group[0])]
                for p in probs if values else []:
                    expected[group, column, p] = float(np.quantile(np.array(values, float), p))
        found = ordering.exact_quantiles(df, groups, ["x", "ties", "nothing"], probs)
        assert found == pytest.approx(expected)
    assert ordering.exact_quantiles(df.limit(0), ["g"], ["x"], probs) == {}


def test_a_range_that_misses_its_rank_is_widened(spark):
    df = spark.range(300_000).selectExpr("CAST(id * 7 % 300000 AS double) AS v")
    found = ordering.rank_values(df, [], ["v"], [0.5], lambda n, p: (n // 2, n // 2 + 900), margin=1e-7)
    assert found[(), "v", 0.5] == (300_000, {150_000: 149_999.0, 150_900: 150_899.0})
