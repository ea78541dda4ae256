"""What must hold between the model jobs, whose results no SQL can state."""

import pytest

from curbside.operators.evaluate import probability_auc
from curbside.plans import model_jobs as jobs
from curbside.plans.delivery_model import GRID

from .conftest import data_dir


@pytest.fixture(scope="module")
def tree_scores(spark):
    return jobs.delivery_tree_holdout(spark, data_dir("sf0.01")).cache()


def test_logistic_model_scores_the_businesses_that_the_tree_scores(spark, tree_scores):
    scores = jobs.delivery_logistic_holdout(spark, data_dir("sf0.01")).collect()
    assert {(r.business_id, r.label) for r in scores} == {(r.business_id, r.label) for r in tree_scores.collect()}
    assert all(0 <= r.probability <= 1 and r.prediction == (r.probability > 0.5) for r in scores)


def test_tree_ranks_test_businesses_well(spark):
    # A few hundred test businesses; the smaller tables have too few to measure this on.
    scores = jobs.delivery_tree_holdout(spark, data_dir("sf0.1"))
    assert probability_auc(scores, "probability", "label").first().auc >= 0.7


def test_every_training_business_is_scored(spark, tree_scores):
    split = jobs.keyed_train_test_split(spark, data_dir("sf0.01")).collect()
    scored = jobs.score_all_businesses(spark, data_dir("sf0.01")).collect()
    assert {r.business_id for r in scored if r.split == "train"} == {r.business_id for r in split if r.split == "train"}
    assert {r.business_id: r.probability for r in scored if r.split == "test"} == {
        r.business_id: r.probability for r in tree_scores.collect()}


def test_tuned_tree_is_a_grid_point_measured_on_all_scored_test_rows(spark, tree_scores):
    row = jobs.tuned_holdout_auc(spark, data_dir("sf0.01")).first()
    assert (row.max_depth, row.max_bins) in GRID and row.n_test_rows == tree_scores.count()
    assert 0.5 <= row.hard_label_auc <= 1 and 0.5 <= row.probability_auc <= 1


def test_twenty_folds_tell_grid_points_apart(spark):
    grid = jobs.tree_grid_search_20fold(spark, data_dir("sf0.01")).collect()
    assert {(r.max_depth, r.max_bins) for r in grid} == set(GRID)
    assert len({r.mean_auc for r in grid}) > 1 and [r.mean_auc for r in grid if r.is_best] == [max(r.mean_auc for r in grid)]


def test_whole_flow_selects_one_of_five_models(spark, tree_scores):
    rows = jobs.delivery_model_end_to_end(spark, data_dir("sf0.01")).collect()
    assert sorted(r.model for r in rows) == ["logistic", "tree_full", "tree_top10", "tree_top20", "tree_tuned"]
    assert sum(r.selected for r in rows) == 1 and {r.n_test_rows for r in rows} == {tree_scores.count()}
