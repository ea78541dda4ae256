"""Jobs of the delivery-model flow: split, folds, encoding, models, feature
importance, reduced models, tuning, comparison and batch scoring.

Each job takes a session and the folder holding the tables and runs the part
of ``DeliveryStudy`` it needs in a fresh run folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators.evaluate import hard_label_auc, probability_auc, threshold_sweep
from curbside.operators.models import class1_probability
from curbside.plans.delivery_model import DeliveryStudy, compare, select_model
from curbside.plans.summary_jobs import BASE_TABLE_BUILD_SQL
from curbside.session import write_table

KEY = "business_id"
#: More slots than a column can have values.
EVERY_VALUE = 1 << 30
#: Activity counts that a few very busy businesses dominate.
CAPPED = ("review_count", "compliment_count", "tips_count", "checkin_count", "number_of_cool_votes",
          "number_of_funny_votes", "number_of_useful_votes", "number_user_id", "number_reviews")


def keyed_train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Every base-table business with its hash bucket and its split."""
    return DeliveryStudy(spark, root, write_base=False).rows.select(KEY, "bucket", "split")


def keyed_fold_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Every training business with its fold for 5- and 20-fold cross-validation."""
    study = DeliveryStudy(spark, root, write_base=False)
    return reduce(lambda a, b: a.unionByName(b), [
        study.folds(k).select(KEY, F.lit(k).alias("k"), F.col("fold")) for k in (5, 20)])


def outlier_treatment(spark: SparkSession, root: str) -> DataFrame:
    """Activity counts capped at the training businesses' 99th percentile, so that a few very
    busy businesses don't dominate a model.

    Writes the whole base table with the capped columns in place and returns those columns
    with the number of values changed per business.  Test businesses never influence a cap,
    and a second treatment changes nothing.
    """
    study = DeliveryStudy(spark, root)
    # One row, whatever the size of the table.
    caps = study.train.agg(*(F.expr(f"percentile_disc(0.99) WITHIN GROUP (ORDER BY {c})").cast("long").alias(c)
                             for c in CAPPED)).first()
    over = {c: F.col(c) > caps[c] if caps[c] is not None else F.lit(False) for c in CAPPED}
    columns = [F.when(over[c], F.lit(caps[c])).otherwise(F.col(c)).cast("long").alias(c) if c in over else c
               for c in study.base.columns]
    changed = reduce(lambda a, b: a + b, (F.when(test, 1).otherwise(0) for test in over.values()))
    treated = write_table(study.base.select(*columns, changed.alias("n_capped")), f"{study.folder}/capped_base_table")
    return treated.select(KEY, *CAPPED, "n_capped")


def string_index_categoricals(spark: SparkSession, root: str) -> DataFrame:
    """The string index of the ten categorical columns, learned on training rows."""
    return DeliveryStudy(spark, root, write_base=False).index_table()


def encoded_feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Non-zero feature-vector slots of every scorable base-table business; each value has a
    slot of its own, however many there are."""
    return DeliveryStudy(spark, root, own_slots=EVERY_VALUE).encoded_vectors()


def feature_slot_names(spark: SparkSession, root: str) -> DataFrame:
    """Name and source column of every feature-vector slot, one for each value."""
    return DeliveryStudy(spark, root, own_slots=EVERY_VALUE).slot_names()


def delivery_tree_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Depth-5 Gini tree fitted on training businesses, scored on test businesses."""
    study = DeliveryStudy(spark, root)
    scores = study.scores(study.full_tree)
    study.release()
    return scores


def delivery_logistic_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Unregularised logistic model fitted on training businesses, scored on test businesses."""
    study = DeliveryStudy(spark, root)
    scores = study.scores(study.logistic)
    study.release()
    return scores


def tree_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Importance and rank of every slot of the full delivery tree; written as a table."""
    study = DeliveryStudy(spark, root)
    out = write_table(study.ranking, f"{study.folder}/importance")
    study.release()
    return out


def _reduced_scores(spark: SparkSession, root: str, k: int) -> DataFrame:
    study = DeliveryStudy(spark, root)
    scores = study.scores(study.reduced_tree(k))
    study.release()
    return scores


def reduced_tree_top10(spark: SparkSession, root: str) -> DataFrame:
    """Tree refitted on the 10 most important slots, scored on test businesses."""
    return _reduced_scores(spark, root, 10)


def reduced_tree_top20(spark: SparkSession, root: str) -> DataFrame:
    """Tree refitted on the 20 most important slots, scored on test businesses."""
    return _reduced_scores(spark, root, 20)


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Full, top-20 and top-10 trees and the logistic model compared on test
    businesses, one selected; written as a table."""
    study = DeliveryStudy(spark, root)
    out = write_table(compare(study), f"{study.folder}/comparison")
    study.release()
    return out


SWEEP_THRESHOLDS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def tree_threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts and metrics of the full tree's test scores at cut-offs
    0.1 to 0.9, so the 0.5 cut can be chosen rather than assumed."""
    study = DeliveryStudy(spark, root)
    scores = write_table(study.scores(study.full_tree), f"{study.folder}/tree_scores")
    study.release()
    return threshold_sweep(scores, SWEEP_THRESHOLDS, "probability", "label")


def tree_grid_search_5fold(spark: SparkSession, root: str) -> DataFrame:
    """Mean held-out AUC of six depth and bin settings over 5 folds."""
    return DeliveryStudy(spark, root).grid_search(5)


def tree_grid_search_20fold(spark: SparkSession, root: str) -> DataFrame:
    """Mean held-out AUC of six depth and bin settings over 20 folds."""
    return DeliveryStudy(spark, root).grid_search(20)


def _aucs(scores: DataFrame):
    prob = probability_auc(scores, "probability", "label").first()["auc"]
    hard = hard_label_auc(scores, "label", "prediction").first()["auc"]
    return prob, hard


def tuned_holdout_auc(spark: SparkSession, root: str) -> DataFrame:
    """The best 5-fold grid point refitted on all training rows, measured on test rows."""
    study = DeliveryStudy(spark, root)
    depth, bins, model = study.tuned(5)
    scores = write_table(study.scores(model), f"{study.folder}/tuned_scores")
    study.release()
    prob, hard = _aucs(scores)
    return spark.createDataFrame(
        [(depth, bins, scores.count(), prob, hard)],
        "max_depth int, max_bins int, n_test_rows bigint, probability_auc double, hard_label_auc double")


def score_all_businesses(spark: SparkSession, root: str) -> DataFrame:
    """Every scorable base-table business scored by the saved full tree,
    loaded back from storage; written as a table."""
    study = DeliveryStudy(spark, root)
    study.full_tree  # fits and saves the model
    study.release()
    model = PipelineModel.load(study.model_path("tree_full"))
    scored = class1_probability(model.transform(study.rows))
    out = scored.select(KEY, "split", F.col("p1").alias("probability"),
                        F.col("p1_prediction").alias("prediction"))
    return write_table(out, f"{study.folder}/all_scores")


def delivery_model_end_to_end(spark: SparkSession, root: str) -> DataFrame:
    """The whole flow from raw tables to a selected classifier: base table,
    split, encoding, full and reduced trees, logistic model, tuned tree and
    comparison; writes the base table, each model and the comparison."""
    study = DeliveryStudy(spark, root)
    depth, bins, tuned = study.tuned(5)
    table = compare(study, {"tree_tuned": (study.scores(tuned), study.width)})
    out = table.select("model", "n_features", "n_test_rows", "probability_auc", "hard_label_auc")
    written = write_table(select_model(out), f"{study.folder}/comparison")
    study.release()
    return written


def _bucket_sql(salt: str, modulus: int) -> str:
    return f"(('0x' || substr(md5('{salt}' || business_id), 1, 8))::UBIGINT % {modulus})"


def _model_sql():
    from curbside.plans.delivery_model import CATEGORICAL_FEATURES, NUMERIC_FEATURES

    split = f"""WITH bt AS ({BASE_TABLE_BUILD_SQL})
SELECT business_id, {_bucket_sql('42:', 100)}::INTEGER AS bucket,
       CASE WHEN {_bucket_sql('42:', 100)} < 20 THEN 'test' ELSE 'train' END AS split FROM bt"""
    train = f"""bt AS ({BASE_TABLE_BUILD_SQL}),
train AS (SELECT * FROM bt WHERE {_bucket_sql('42:', 100)} >= 20)"""
    folds = f"""WITH {train}
SELECT business_id, k::INTEGER AS k, {_bucket_sql('fold:42:', 'k')}::INTEGER AS fold
FROM train, (VALUES (5), (20)) ks(k)"""
    long_train = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS value FROM train WHERE {c} IS NOT NULL"
        for c in CATEGORICAL_FEATURES)
    index = f"""{train},
counts AS (SELECT column_name, value, count(*) AS n FROM ({long_train}) GROUP BY column_name, value),
idx AS (SELECT column_name, value, n,
               (row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC) - 1)::INTEGER AS idx
        FROM counts)"""
    positions = ", ".join(f"('{c}', {i})" for i, c in enumerate(CATEGORICAL_FEATURES))
    offsets = f"""{index},
sizes AS (SELECT column_name, count(*) AS m FROM idx GROUP BY column_name),
off AS (SELECT p.column_name, s.m,
          {len(NUMERIC_FEATURES)} + coalesce(sum(greatest(s.m - 1, 0)) OVER (ORDER BY p.pos
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS slot_offset
        FROM (VALUES {positions}) p(column_name, pos) JOIN sizes s USING (column_name))"""
    numeric_names = ", ".join(f"({i}, '{c}')" for i, c in enumerate(NUMERIC_FEATURES))
    slots = f"""WITH {offsets}
SELECT slot::INTEGER AS slot, name AS source_column, name FROM (VALUES {numeric_names}) v(slot, name)
UNION ALL
SELECT (off.slot_offset + idx.idx)::INTEGER AS slot, idx.column_name AS source_column,
       idx.column_name || '_v_' || idx.value AS name
FROM idx JOIN off USING (column_name) WHERE idx.idx < off.m - 1"""
    long_all = " UNION ALL ".join(
        f"SELECT business_id, '{c}' AS column_name, {c} AS value FROM bt" for c in CATEGORICAL_FEATURES)
    numeric_long = " UNION ALL ".join(
        f"SELECT business_id, {i} AS slot, {c}::DOUBLE AS value FROM bt" for i, c in enumerate(NUMERIC_FEATURES))
    vectors = f"""WITH {offsets},
coded AS (SELECT l.business_id, l.column_name, idx.idx, off.slot_offset, off.m
          FROM ({long_all}) l JOIN idx USING (column_name, value) JOIN off USING (column_name)),
scorable AS (SELECT business_id FROM coded GROUP BY business_id HAVING count(*) = {len(CATEGORICAL_FEATURES)})
SELECT business_id, slot::INTEGER AS slot, value FROM ({numeric_long}) n
WHERE value <> 0 AND business_id IN (SELECT business_id FROM scorable)
UNION ALL
SELECT business_id, (slot_offset + idx)::INTEGER AS slot, 1.0::DOUBLE AS value FROM coded
WHERE idx < m - 1 AND business_id IN (SELECT business_id FROM scorable)"""
    return split, folds, f"WITH {index} SELECT column_name, value, n, idx FROM idx", slots, vectors


(KEYED_TRAIN_TEST_SPLIT_SQL, KEYED_FOLD_ASSIGNMENT_SQL, STRING_INDEX_CATEGORICALS_SQL,
 FEATURE_SLOT_NAMES_SQL, ENCODED_FEATURE_VECTORS_SQL) = _model_sql()

OUTLIER_TREATMENT_SQL = f"""
WITH bt AS ({BASE_TABLE_BUILD_SQL}), sp AS ({KEYED_TRAIN_TEST_SPLIT_SQL}),
cap AS (SELECT {", ".join(f"quantile_disc({c}, 0.99) AS {c}" for c in CAPPED)}
        FROM bt JOIN sp USING (business_id) WHERE split = 'train')
SELECT business_id, {", ".join(f"least(bt.{c}, cap.{c}) AS {c}" for c in CAPPED)},
       {" + ".join(f"coalesce(bt.{c} > cap.{c}, false)::INT" for c in CAPPED)} AS n_capped
FROM bt, cap
"""
