"""How far to trust the delivery models: whether one really beats another, and which source
columns the tree relies on."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.operators.encode import slot_offsets
from curbside.operators.evaluate import probability_auc
from curbside.operators.models import class1_probability, split_importances
from curbside.operators.resample import difference_ranges, shuffled_columns
from curbside.plans.delivery_model import CATEGORICAL_FEATURES, KEY, NUMERIC_FEATURES, DeliveryStudy
from curbside.session import write_table

SHUFFLES = 20


def model_difference_range(spark: SparkSession, root: str) -> DataFrame:
    """Per pair of delivery models, the difference of their ROC areas on test businesses and
    the range that it would keep to if other such businesses were drawn.

    A range that holds 0 means that chance may explain the difference.
    """
    study = DeliveryStudy(spark, root)
    scores = reduce(DataFrame.unionByName, (
        part.select(F.lit(model).alias("model"), KEY, "label", F.col("probability").alias("score"))
        for model, (part, _) in study.test_scores().items()))
    scores = write_table(scores, f"{study.folder}/pair_scores")
    study.release()
    return write_table(difference_ranges(scores, KEY), f"{study.folder}/difference_ranges")


def split_columns(slots: Iterable[int], sizes: dict[str, int]) -> list[str]:
    """The source columns of the slots that a fitted tree splits on."""
    offsets = slot_offsets(NUMERIC_FEATURES, CATEGORICAL_FEATURES, sizes)
    # A column with one value has no slot, and the next block starts in the same place.
    blocks = [c for c in CATEGORICAL_FEATURES if sizes[c] > 1]
    starts = [offsets[c] for c in blocks]
    return sorted({NUMERIC_FEATURES[i] if i < len(NUMERIC_FEATURES) else blocks[bisect_right(starts, i) - 1]
                   for i in slots})


def source_column_importance(spark: SparkSession, root: str) -> DataFrame:
    """How much of the delivery tree's ROC area on test businesses is lost when the values of
    one source column are shuffled: (column_name, auc, shuffled_auc, auc_drop, rank).

    A text column has thousands of slots in the feature vector; here it counts as one.  Columns
    that the tree never splits on lose nothing and are not shuffled.
    """
    study = DeliveryStudy(spark, root)
    head = PipelineModel(stages=[*study.encoder.stages[1:], *study.full_tree.stages[1:]])
    indexed = {c: f"{c}_index" for c in CATEGORICAL_FEATURES}
    rows = write_table(study.indexer.transform(study.test).select(KEY, "target", *NUMERIC_FEATURES, *indexed.values()),
                       f"{study.folder}/indexed_test")
    used = split_columns(split_importances(study.full_tree), study.sizes)
    study.release()
    auc = F.lit(probability_auc(class1_probability(head.transform(rows)), "p1", "target").first()["auc"]).cast("double")
    names = spark.createDataFrame([(c, indexed.get(c, c)) for c in (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)],
                                  "column_name string, shuffled string")
    if used:
        trials = shuffled_columns(rows, KEY, [indexed.get(c, c) for c in used], SHUFFLES)
        lost = probability_auc(class1_probability(head.transform(trials)), "p1", "target", by=("shuffled", "shuffle"))
        names = names.join(lost.groupBy("shuffled").agg(F.avg("auc").alias("mean_auc")), "shuffled", "left")
    else:
        names = names.withColumn("mean_auc", F.lit(None).cast("double"))
    shuffled = F.coalesce(F.col("mean_auc"), auc)
    # One row per source column.
    rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("auc_drop").desc_nulls_last(), "column_name"))
    table = names.select("column_name", auc.alias("auc"), shuffled.alias("shuffled_auc"), (auc - shuffled).alias("auc_drop"))
    return write_table(table.withColumn("rank", rank), f"{study.folder}/column_importance")
