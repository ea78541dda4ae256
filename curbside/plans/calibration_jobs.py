"""Delivery probabilities that can be taken at their word: of businesses at 70%, about 70%
deliver."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators.encode import fold_of
from curbside.operators.models import class1_probability, hashed_logistic
from curbside.plans.delivery_model import CATEGORICAL_FEATURES, KEY, NUMERIC_FEATURES, DeliveryStudy
from curbside.plans.forecast_jobs import category_tokens
from curbside.session import run_folder, write_table

#: One in so many training businesses corrects the scores and is not learned from.
CORRECTING = 4


def reliability(scored: DataFrame) -> DataFrame:
    """(tenth, n_rows, mean_probability, share_delivering) per tenth of probability."""
    tenth = F.least(F.floor(F.col("probability") * 10), F.lit(9)).cast("int")
    return scored.groupBy(tenth.alias("tenth")).agg(
        F.count("*").alias("n_rows"), F.avg("probability").alias("mean_probability"), F.avg("label").alias("share_delivering"))


def corrected(scores: DataFrame, known: DataFrame) -> DataFrame:
    """``scores`` with ``probability``: the rising step curve through the share of label 1 by
    score that fits ``known`` (score, label) best."""
    curve = IsotonicRegression(featuresCol="score", labelCol="label", predictionCol="probability").fit(known)
    return curve.transform(scores)


def calibrated_delivery_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each test business offers delivery or takeout, as scored and as
    corrected: (business_id, label, score, probability).

    A logistic model learns from three quarters of the training businesses.  Its scores of
    the rest show how often businesses with such a score deliver, which corrects them.  The
    order of businesses stays, but for ties.  A table that compares probabilities with what
    happened, per tenth, is written beside the result.  Without training businesses all
    chances are a half.
    """
    numbers = [*NUMERIC_FEATURES]
    fields = F.array_compact(F.array(*(F.concat(F.lit(f"{c} "), c) for c in CATEGORICAL_FEATURES if c != "categories")))
    # Counts differ by orders of magnitude.
    rows = write_table(DeliveryStudy(spark, root, write_base=False).rows.select(
        KEY, "split", F.col("target").alias("label"), F.concat(category_tokens(), fields).alias("tokens"),
        *(F.log1p(F.greatest(F.col(c), F.lit(0)).cast("double")).alias(c) for c in numbers)), run_folder(spark, "calibration-inputs"))
    train, test = (rows.where(F.col("split") == part) for part in ("train", "test"))
    correcting = fold_of(KEY, CORRECTING) == 0
    if train.where(correcting).isEmpty() or train.where(~correcting).isEmpty():
        found = test.withColumn("score", F.lit(0.5)).withColumn("probability", F.lit(0.5))
    else:
        model = hashed_logistic("tokens", numbers, "label").fit(train.where(~correcting))

        def scored(part: DataFrame) -> DataFrame:
            # Sums over tasks differ in the last digits between runs.
            return class1_probability(model.transform(part)).select(KEY, "label", F.round("p1", 6).alias("score"))

        found = corrected(scored(test), scored(train.where(correcting)))
    folder = run_folder(spark, "calibrated")
    found = write_table(found.select(KEY, "label", "score", "probability"), f"{folder}/probabilities")
    write_table(reliability(found), f"{folder}/reliability")
    return found
