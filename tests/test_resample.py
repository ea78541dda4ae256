"""Ranges of model differences and shuffled columns, on scores made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbside.operators import resample
from curbside.operators.resample import difference_ranges, shuffled_columns
from curbside.plans.assessment_jobs import model_difference_range, source_column_importance
from curbside.plans.delivery_model import CATEGORICAL_FEATURES, NUMERIC_FEATURES

from .conftest import data_dir


def area(label, score):
    pos, neg = score[label == 1], score[label == 0]
    return ((pos[:, None] > neg).mean() + (pos[:, None] == neg).mean() / 2) if len(pos) and len(neg) else np.nan


def made_up_scores(rng, n):
    label = (rng.random(n) < 0.4).astype(float)
    good = np.round(label + rng.normal(0, 1, n), 1)
    return label, {"good": good, "same": good, "weak": np.round(0.3 * label + rng.normal(0, 1, n), 3)}


def as_table(spark, label, scores):
    return spark.createDataFrame(
        [(m, i, float(label[i]), float(s[i])) for m, s in scores.items() for i in range(len(label))],
        "model string, k int, label double, score double")


@pytest.mark.parametrize("levels", [256, 40])
def test_ranges_match_a_plain_bootstrap(spark, monkeypatch, levels):
    monkeypatch.setattr(resample, "MOST_LEVELS", levels)
    rng = np.random.default_rng(5)
    label, scores = made_up_scores(rng, 200)
    got = {(r.model_a, r.model_b): r for r in difference_ranges(as_table(spark, label, scores), "k").collect()}
    assert set(got) == {("good", "same"), ("good", "weak"), ("same", "weak")}
    equal = got["good", "same"]
    assert (equal.n_rows, equal.auc_difference, equal.low, equal.high) == (200, 0, 0, 0)
    draws = [rng.integers(0, 200, 200) for _ in range(4000)]
    low, high = np.quantile([area(label[d], scores["good"][d]) - area(label[d], scores["weak"][d]) for d in draws],
                            [0.025, 0.975])
    r = got["good", "weak"]
    assert r.auc_difference == pytest.approx(area(label, scores["good"]) - area(label, scores["weak"]))
    assert abs(r.low - low) < 0.1 * (high - low) and abs(r.high - high) < 0.1 * (high - low)


def test_range_is_null_without_both_classes(spark):
    scores = as_table(spark, np.ones(5), {"a": np.arange(5.0), "b": np.arange(5.0)})
    (r,) = difference_ranges(scores, "k").collect()
    assert (r.n_rows, r.auc_difference, r.low, r.high) == (5, None, None, None)


@pytest.mark.parametrize("together", [50_000, 7])
def test_a_shuffle_moves_the_values_of_one_column(spark, monkeypatch, together):
    monkeypatch.setattr(resample, "SHUFFLED_TOGETHER", together)
    rows = spark.range(60).select(F.col("id").alias("k"), (F.col("id") * 2).alias("a"), (F.col("id") * 3).alias("b"))
    got = shuffled_columns(rows, "k", ["a", "b"], 3).collect()
    orders = set()
    for shuffle in (1, 2, 3):
        for column, other, times, kept in (("a", "b", 2, 3), ("b", "a", 3, 2)):
            part = sorted((r for r in got if (r.shuffled, r.shuffle) == (column, shuffle)), key=lambda r: r.k)
            assert [r[other] for r in part] == [kept * k for k in range(60)]
            assert sorted(r[column] for r in part) == [times * k for k in range(60)]
            assert sum(r[column] == times * r.k for r in part) < 10
            orders.add(tuple(r[column] for r in part))
    assert len(orders) == 6
    assert sorted(got) == sorted(shuffled_columns(rows.repartition(5), "k", ["a", "b"], 3).collect())


def test_every_pair_of_delivery_models_has_a_range(spark):
    rows = model_difference_range(spark, data_dir("sf0.1")).collect()
    assert len({(r.model_a, r.model_b) for r in rows}) == len(rows) == 6
    assert all(r.model_a < r.model_b and r.low <= r.high and r.low <= r.auc_difference <= r.high for r in rows)


def test_tree_relies_on_the_planted_column(spark):
    rows = {r.column_name: r for r in source_column_importance(spark, data_dir("sf0.1")).collect()}
    assert set(rows) == {*NUMERIC_FEATURES, *CATEGORICAL_FEATURES}
    assert sorted(r["rank"] for r in rows.values()) == list(range(1, 47)) and len({r.auc for r in rows.values()}) == 1
    assert rows["grubhub_enabled"].auc_drop > 0
