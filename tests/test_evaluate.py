"""Evaluation operators on worked cases and against brute-force pair counting."""

import random

import pytest

from curbside.operators import evaluate as ev


def cells(spark, n00, n01, n10, n11):
    rows = [(0.0, 0.0)] * n00 + [(0.0, 1.0)] * n01 + [(1.0, 0.0)] * n10 + [(1.0, 1.0)] * n11
    return spark.createDataFrame(rows, "label double, prediction double")


def test_confusion_and_metrics_worked_case(spark):
    df = cells(spark, 5, 1, 2, 3)
    c = ev.confusion(df).first()
    assert (c.total, c.correct, c.wrong, c.tp, c.tn, c.fp, c.fn) == (11, 8, 3, 3, 5, 1, 2)
    std = ev.metrics(df, "standard").first()
    assert std.precision == pytest.approx(3 / 4) and std.recall == pytest.approx(3 / 5)
    assert std.specificity == pytest.approx(5 / 6) and std.f1 == pytest.approx(2 / 3)
    assert std.accuracy == pytest.approx(8 / 11) and std.error_rate == pytest.approx(3 / 11)
    legacy = ev.metrics(df, "legacy").first()
    assert legacy.precision == pytest.approx(500 / 6) and legacy.recall == pytest.approx(500 / 7)
    assert legacy.specificity == pytest.approx(75.0) and legacy.f1 == pytest.approx(1000 / 13)
    assert ev.hard_label_auc(df).first().auc == pytest.approx(43 / 60)


def test_empty_denominators_give_null(spark):
    df = cells(spark, 4, 0, 0, 0)
    std = ev.metrics(df, "standard").first()
    assert std.precision is None and std.recall is None and std.specificity == 1.0
    assert ev.hard_label_auc(df).first().auc is None
    empty = spark.createDataFrame([], "label double, prediction double, score double")
    assert ev.metrics(empty).first().accuracy is None
    assert ev.probability_auc(empty).first().auc is None


def test_roc_worked_case(spark):
    df = spark.createDataFrame([(0.9, 1.0), (0.6, 1.0), (0.6, 0.0), (0.2, 0.0)], "score double, label double")
    pts = sorted((r.threshold, r.fpr, r.tpr) for r in ev.roc_points(df).collect())
    assert pts == [(0.2, 1.0, 1.0), (0.6, 0.5, 1.0), (0.9, 0.0, 0.5), (float("inf"), 0.0, 0.0)]
    assert ev.probability_auc(df).first().auc == pytest.approx(0.875)
    area = ev.trapezoid_area(ev.roc_table(df)).first()
    assert area.area == pytest.approx(0.875) and area.n_points == 4


def brute_auc(rows):
    pos = [s for s, lab in rows if lab == 1]
    neg = [s for s, lab in rows if lab == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_probability_auc_equals_pair_counting(spark, seed):
    rnd = random.Random(seed)
    # Coarse scores so that ties are common; few ranges so that offsets matter.
    rows = [(round(rnd.random(), 1) if rnd.random() < 0.7 else rnd.random(), float(rnd.random() < 0.4))
            for _ in range(400)]
    df = spark.createDataFrame(rows, "score double, label double")
    exact = brute_auc(rows)
    assert ev.probability_auc(df, ranges=4).first().auc == pytest.approx(exact, abs=1e-12)
    assert ev.trapezoid_area(ev.roc_table(df, ranges=5)).first().area == pytest.approx(exact, abs=1e-12)
    negated = spark.createDataFrame([(-s, lab) for s, lab in rows], "score double, label double")
    assert ev.probability_auc(negated).first().auc == pytest.approx(1 - exact, abs=1e-12)
    assert ev.binned_auc(df, bins=4096).first().auc == pytest.approx(exact, rel=0.01)


def test_grouped_auc_matches_per_group(spark):
    rnd = random.Random(7)
    rows = [(g, rnd.random(), float(rnd.random() < 0.5)) for g in ("a", "b") for _ in range(100)]
    df = spark.createDataFrame(rows, "g string, score double, label double")
    got = {r.g: r.auc for r in ev.probability_auc(df, by=("g",), ranges=3).collect()}
    for g in ("a", "b"):
        assert got[g] == pytest.approx(brute_auc([(s, lab) for gg, s, lab in rows if gg == g]))


def test_threshold_sweep_matches_counting(spark):
    rnd = random.Random(11)
    rows = [(round(rnd.random(), 2), float(rnd.random() < 0.5)) for _ in range(300)]
    df = spark.createDataFrame(rows, "score double, label double")
    got = {r.threshold: r for r in ev.threshold_sweep(df, [0.25, 0.5]).collect()}
    for t in (0.25, 0.5):
        tp = sum(1 for s, lab in rows if s > t and lab == 1)
        fp = sum(1 for s, lab in rows if s > t and lab == 0)
        assert (got[t].tp, got[t].fp) == (tp, fp)
        assert got[t].tp + got[t].fp + got[t].tn + got[t].fn == len(rows)
