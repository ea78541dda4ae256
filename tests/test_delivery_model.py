"""Invariants of the delivery-model flow on the sf0.01 tables."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from curbside.operators.models import class1_probability, split_importances, tree
from curbside.plans.delivery_model import NUMERIC_FEATURES, DeliveryStudy, compare
from curbside.plans.summary_jobs import base_table

from .conftest import data_dir


@pytest.fixture(scope="module")
def study(spark):
    return DeliveryStudy(spark, data_dir("sf0.01"), parallelism=8)


def test_split_is_disjoint_and_covers_base_table(spark, study):
    rows = study.rows
    assert rows.count() == base_table(spark, data_dir("sf0.01")).count()
    assert rows.select("business_id").distinct().count() == rows.count()
    folds = study.folds(5).groupBy("business_id").agg(F.countDistinct("fold").alias("n"))
    assert folds.where("n != 1").count() == 0


def test_tree_scores_and_importances(study):
    scores = study.scores(study.full_tree)
    probs = [r.probability for r in scores.collect()]
    assert all(0.0 <= p <= 1.0 for p in probs) and len(set(probs)) <= 32
    ranking = study.ranking.collect()
    assert sum(r.importance for r in ranking) == pytest.approx(1.0)
    assert sorted(r.rank for r in ranking) == list(range(1, len(ranking) + 1))
    grubhub = [r for r in ranking if r.name == "grubhub_enabled"][0]
    assert grubhub.importance > 0


def test_tree_equals_the_one_on_whole_vectors_but_holds_few_slots(study):
    whole = tree().fit(study.train_encoded)
    few = study.full_tree.stages[-1]
    # Each of the 31 inner nodes can ask for a slot of its own, however many values there are.
    assert few.numFeatures <= len(NUMERIC_FEATURES) + 31 < whole.numFeatures == study.width
    vector = whole.featureImportances
    assert split_importances(study.full_tree) == pytest.approx(dict(zip(map(int, vector.indices), vector.values)))
    scored = class1_probability(whole.transform(study.encoder.transform(study.test))).select("business_id", "p1")
    assert {r.business_id: r.probability for r in study.scores(study.full_tree).collect()} == dict(map(tuple, scored.collect()))


def test_reduced_trees_read_k_inputs_and_score_same_rows(study):
    full = {r.business_id for r in study.scores(study.full_tree).collect()}
    for k in (10, 20):
        model = study.reduced_tree(k)
        assert model.stages[-1].numFeatures == k
        assert {r.business_id for r in study.scores(model).collect()} == full


def test_comparison_selects_one_model_and_counts_add_up(study):
    table = compare(study).collect()
    assert sorted(r.model for r in table) == ["logistic", "tree_full", "tree_top10", "tree_top20"]
    assert sum(r.selected for r in table) == 1
    for r in table:
        assert r.tp + r.fp + r.tn + r.fn == r.n_test_rows
    best = max(r.probability_auc for r in table)
    chosen = [r for r in table if r.selected][0]
    assert chosen.probability_auc >= best - 0.01


def test_grid_search_marks_the_best_point(study):
    grid = study.grid_search(5).collect()
    assert len(grid) == 6 and sum(r.is_best for r in grid) == 1
    best = [r for r in grid if r.is_best][0]
    assert best.mean_auc == max(r.mean_auc for r in grid)
    assert all(0.0 <= r.mean_auc <= 1.0 for r in grid)


def test_saved_model_scores_like_the_fitted_one(study):
    fitted = {r.business_id: r.probability for r in study.scores(study.full_tree).collect()}
    loaded = PipelineModel.load(study.model_path("tree_full"))
    again = {r.business_id: r.probability for r in study.scores(loaded).collect()}
    assert again == fitted
