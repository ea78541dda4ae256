"""Cleaning operators: modes, fills, sparse columns and renaming."""

import math

from pyspark.sql import functions as F

from curbside.operators.clean import (
    fill_modes, fill_numeric, fit_modes, rename, rename_all, sparse_columns,
)
from curbside.operators.profile import most_frequent


def test_mode_ties_go_to_smallest_and_all_null_stays_null(spark):
    rows = [("b", None), ("b", None), ("a", None), ("a", None), ("c", None), (None, None)]
    df = spark.createDataFrame(rows, "x string, y string")
    top = {r.column_name: (r.value, r.n) for r in most_frequent(df, ["x", "y"]).collect()}
    assert top == {"x": ("a", 2), "y": (None, 0)}
    modes = fit_modes(df, ["x", "y"])
    filled = fill_modes(df, modes)
    assert [r.x for r in filled.collect()].count("a") == 3
    assert filled.where(F.col("y").isNotNull()).count() == 0
    again = fill_modes(filled, fit_modes(filled, ["x", "y"]))
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, filled.collect()), key=str)


def test_fill_numeric_replaces_null_and_nan_only_in_numbers(spark):
    rows = [(1, float("nan"), "t", ["a"]), (None, None, None, None), (3, 2.5, "", [])]
    df = spark.createDataFrame(rows, "n bigint, d double, s string, l array<string>")
    out = fill_numeric(df, 0).collect()
    assert [(r.n, r.d) for r in out] == [(1, 0.0), (0, 0.0), (3, 2.5)]
    assert [r.s for r in out] == ["t", None, ""] and [r.l for r in out] == [["a"], None, []]
    twice = fill_numeric(fill_numeric(df, 0), 0).collect()
    assert [tuple(r) for r in twice] == [tuple(r) for r in out]


def test_sparse_columns_keep_exactly_thirty_percent(spark):
    rows = [(i, None if i < 3 else "v", None if i < 4 else 1.0, float("nan") if i < 4 else 1.0)
            for i in range(10)]
    df = spark.createDataFrame(rows, "id int, s string, d double, e double")
    got = {r.column_name: (r.null_ratio, r.dropped) for r in sparse_columns(df, 0.3).collect()}
    assert got["s"] == (0.3, False)
    assert got["d"][1] and got["e"][1] and math.isclose(got["e"][0], 0.4)


def test_rename_turns_dots_into_underscores(spark):
    df = spark.createDataFrame([(1, 2)], "`hours.Monday` int, `attributes.WiFi` int")
    renamed = rename_all(df)
    assert renamed.columns == ["hours_Monday", "attributes_WiFi"]
    assert rename_all(renamed).columns == renamed.columns


def test_rename_ignores_names_that_are_not_there(spark):
    df = spark.createDataFrame([("3", "x")], "a string, b string")
    assert rename(df, {"a": "n", "missing": "z"}).columns == ["n", "b"]


def test_clean_business_fill_value_that_matches_a_keyword(spark):
    from curbside.plans.base_table import clean_business
    from curbside.sources.tables import HOURS_COLUMNS
    hours = {c: "9:0-17:0" for c in HOURS_COLUMNS}
    rows = [("b1", None), ("b2", "Barbers"), ("b3", "Food, Thai"), ("b4", "restaurants")]
    df = spark.createDataFrame([(b, c, *hours.values()) for b, c in rows],
                               "business_id string, categories string, " +
                               ", ".join(f"{c} string" for c in HOURS_COLUMNS))
    default = {r.business_id: r.categories for r in clean_business(df, drop=()).collect()}
    assert default == {"b3": "Food, Thai"}
    food = {r.business_id: r.categories for r in clean_business(df, drop=(), category_fill="Food").collect()}
    assert food == {"b1": "Food", "b3": "Food, Thai"}
