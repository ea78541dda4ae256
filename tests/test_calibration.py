"""Corrected probabilities: on made-up scores that are too sure, and on the tables."""

import random

from pyspark.sql import functions as F

from curbside.operators.evaluate import probability_auc
from curbside.plans import calibration_jobs as cal
from curbside.plans.model_jobs import keyed_train_test_split

from .conftest import data_dir


def error(df, column):
    """Mean distance between chance and outcome over tenths, weighed by rows."""
    table = cal.reliability(df.withColumn("probability", F.col(column))).collect()
    return sum(r.n_rows * abs(r.mean_probability - r.share_delivering) for r in table) / sum(r.n_rows for r in table)


def test_correction_lowers_the_error_and_keeps_the_order(spark):
    rng = random.Random(12)

    def draw(n):
        # The true chance lies half way between the score and a half.
        scores = [round(rng.random(), 4) for _ in range(n)]
        return spark.createDataFrame([(s, float(rng.random() < 0.25 + s / 2)) for s in scores], "score double, label double")

    got = cal.corrected(draw(4000), draw(4000)).cache()
    assert error(got, "score") > 0.1 > 0.04 > error(got, "probability")
    rows = sorted((r.score, r.probability) for r in got.collect())
    assert all(a[1] <= b[1] for a, b in zip(rows, rows[1:]))


def test_every_test_business_gets_a_probability(spark):
    root = data_dir("sf0.1")
    got = cal.calibrated_delivery_probabilities(spark, root)
    assert got.columns == ["business_id", "label", "score", "probability"]
    assert got.where("score BETWEEN 0 AND 1 AND probability BETWEEN 0 AND 1").count() == got.count()
    wanted = keyed_train_test_split(spark, root).where("split = 'test'").select("business_id")
    assert sorted(map(tuple, got.select("business_id").collect())) == sorted(map(tuple, wanted.collect()))
    assert probability_auc(got, "score", "label").first().auc >= 0.7
    rows = sorted((r.score, r.probability) for r in got.collect())
    assert all(a[1] <= b[1] for a, b in zip(rows, rows[1:]))
