"""Predicted ratings and best new items, over made-up ratings with two tastes."""

import random

import pytest
from pyspark.sql import functions as F

from curbside.operators import recommend as rc
from curbside.plans import recommendation_jobs as jobs

from .conftest import data_dir


def made_up():
    """Even users like even items, odd users odd ones; item i99 is liked by all."""
    rng = random.Random(6)
    return [(f"u{u}", f"i{i}", 5.0 if i == 99 or (u - i) % 2 == 0 else 2.0)
            for u in range(60) for i in (*rng.sample(range(40), 18), 99)]


@pytest.fixture(scope="module")
def learned(spark):
    ratings = spark.createDataFrame(made_up(), "user string, item string, stars double").cache()
    return ratings, rc.fit_ratings(ratings, "user", "item", "stars")


def test_factors_tell_tastes_apart(spark, learned):
    _, model = learned
    pairs = spark.createDataFrame([(f"u{u}", f"i{i}") for u in range(60) for i in range(40)] + [("new", "i99"), ("new", "none")],
                                  "user string, item string")
    got = {(r.user, r.item): r.predicted for r in model.predict(pairs, "user", "item").collect()}
    for u in range(60):
        liked, other = ([got[f"u{u}", f"i{i}"] for i in range((u + odd) % 2, 40, 2)] for odd in (0, 1))
        assert min(liked) > max(other), u
    assert got["new", "i99"] > got["new", "none"] == pytest.approx(model.mean)


@pytest.mark.parametrize("block", [1 << 16, 7])
def test_best_items_match_a_ranking_of_all_pairs(spark, monkeypatch, learned, block):
    monkeypatch.setattr(rc, "BLOCK_ITEMS", block)
    ratings, model = learned
    # Items that nobody rated have equal scores; "glutton" has seen all but three items.
    items = [f"i{i}" for i in range(30)] + ["x1", "x2", "x3"]
    users = [f"u{u}" for u in range(60)] + ["new", "glutton"]
    seen = {(r.user, r.item) for r in ratings.collect()} | {("glutton", i) for i in items[:-3]}
    pairs = spark.createDataFrame([(u, i) for u in users for i in items if (u, i) not in seen], "user string, item string")
    want = []
    scores = {}
    for r in model.predict(pairs, "user", "item").collect():
        scores.setdefault(r.user, []).append((-round(r.predicted, 5), r.item))
    for user, found in scores.items():
        want += [(user, n, -score) for n, (score, _) in enumerate(sorted(found)[:10], 1)]
    got = rc.best_new_items(model, spark.createDataFrame([(u,) for u in users], "id string"),
                            spark.createDataFrame([(i,) for i in items], "id string"),
                            spark.createDataFrame(sorted(seen), "user string, item string"), 10).collect()
    assert sorted((r.user, r.position) for r in got) == sorted(w[:2] for w in want)
    assert {(r.user, r.position): r.score for r in got} == pytest.approx({w[:2]: w[2] for w in want}, abs=2e-5)
    assert not {(r.user, r.item) for r in got} & seen and len({(r.user, r.item) for r in got}) == len(got)
    assert [r.item for r in sorted(got, key=lambda r: r.position) if r.user == "glutton"] == ["x1", "x2", "x3"]


def test_reviewers_get_places_they_have_not_reviewed(spark):
    root = data_dir("odd")
    got = jobs.delivery_recommendations(spark, root)
    assert got.columns == ["user_id", "position", "business_id", "predicted_stars"]
    review = spark.read.parquet(f"{root}/review.parquet")
    assert got.join(review, ["user_id", "business_id"]).count() == 0
    assert got.select("user_id").distinct().count() == jobs.rated(review).select("user_id").distinct().count()
    assert got.groupBy("user_id").agg(F.max("position").alias("last"), F.count("*").alias("n"), F.countDistinct("business_id").alias("d")).where(
        "last <> n OR n <> d OR n > 10").count() == 0


def test_predictions_beat_the_mean_on_held_out_reviews(spark):
    ratings = jobs.rated(spark.read.parquet(data_dir("sf0.1") + "/review.parquet")).cache()
    model = rc.fit_ratings(ratings.where("NOT held_out"), "user_id", "business_id", "stars")
    error = jobs.rating_error(model, ratings.where("held_out")).first()
    assert error.n_ratings > 500 and error.rmse < error.rmse_of_mean


def test_no_ratings(spark):
    ratings = spark.createDataFrame([], "user string, item string, stars double")
    model = rc.fit_ratings(ratings, "user", "item", "stars")
    one = spark.createDataFrame([("a",)], "id string")
    got = rc.best_new_items(model, one, one, spark.createDataFrame([], "user string, item string"), 10).collect()
    assert [tuple(r) for r in got] == [("a", 1, "a", 0.0)]
