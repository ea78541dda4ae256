"""Exact quantiles against sorting, over made-up numbers."""

import math
import random

import pytest

from curbside.operators import quantiles as qu


def made_up():
    rng = random.Random(4)
    return {
        "spread": [rng.lognormvariate(0, 9) * rng.choice((1, -1)) for _ in range(3000)],
        "ties": [rng.choice((1.0, 2.0, 2.0, 2.0, 7.0)) for _ in range(999)],
        "one": [5.5], "huge": [-1.7e308, 1.7e308, 0.0, 3.0, -2.0],
        "endless": [math.inf, -math.inf, -math.inf, 1.0, math.inf, math.inf], "tiny": [5e-324, 0.0, -5e-324, 1e-323],
        "missing": [],
    }


@pytest.mark.parametrize("buckets", [4096, 2])
def test_quantiles_equal_those_of_a_sorted_list(spark, monkeypatch, buckets):
    monkeypatch.setattr(qu, "BUCKETS", buckets)
    columns = made_up()
    if buckets == 2:
        columns = {name: columns[name] for name in ("ties", "one", "endless")}
    rows = [(name, v) for name, values in columns.items() for v in values]
    values = spark.createDataFrame(rows, "column_name string, value double")
    got = {(r.column_name, r.percent): (r.n_values, r.quantile) for r in qu.exact_quantiles(values, (25, 50, 75)).collect()}
    assert got == {(name, p): (len(v), sorted(v)[math.ceil(len(v) * p / 100) - 1])
                   for name, v in columns.items() if v for p in (25, 50, 75)}


def test_extreme_values_lie_beyond_the_limits(spark):
    # Quartiles 2 and 6 put the limits at -4 and 12, which are not extreme themselves.
    rows = [(v, float(v), "x") for v in (1, 2, 2, 4, 4, 6, 6, 12)] + [(None, float("nan"), None)]
    df = spark.createDataFrame(rows, "a int, b double, c string")
    values = qu.long_values(df, ["a", "b"])
    got = sorted(map(tuple, qu.extreme_values(values, ["a", "b", "none"]).collect()))
    assert got == [("a", 8, 2.0, 6.0, -4.0, 12.0, 0, 0), ("b", 8, 2.0, 6.0, -4.0, 12.0, 0, 0),
                   ("none", 0, None, None, None, None, 0, 0)]
    assert [tuple(r)[-2:] for r in qu.extreme_values(values, ["a"], 1.2).collect()] == [(0, 1)]
