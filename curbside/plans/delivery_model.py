"""Delivery classifiers on the base table: split, encoding, trees, logistic
model, feature reduction, cross-validated tuning and comparison.

A ``DeliveryStudy`` runs one flow for one set of input tables.  It writes the
base table once (so every later step re-reads files instead of recomputing the
joins), fits each model at most once, and saves every fitted model together
with its encoders below its run folder.  All fitting is MLlib's distributed
training; only model-sized results (importances, metrics) reach the driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.operators.encode import (
    OWN_SLOTS, TableIndexer, featurizer, flatten_features, fold_index_tables, fold_of, hot_slots, index_table,
    keyed_split, slot_names,
)
from curbside.operators.evaluate import balanced_accuracy, confusion, probability_auc
from curbside.operators.models import (
    binary_target, class1_probability, fit_reduced, importances, logistic, split_importances, split_slots, top_slots,
)
from curbside.plans.base_table import IS_OPEN_DAY, REVIEW_MEASURES, SERVICE_FLAGS, build_base_table
from curbside.session import run_folder, write_table
from curbside.sources.tables import read_tables

KEY = "business_id"
# Numeric inputs in vector order, then the categorical columns in block order.
NUMERIC_FEATURES = (
    ("is_open", "review_count", "stars", "compliment_count", "tips_count", "checkin_count")
    + SERVICE_FLAGS + REVIEW_MEASURES
    + tuple(f"hours_open_{d}" for d in
            ("friday", "monday", "saturday", "sunday", "thursday", "tuesday", "wednesday"))
    + ("is_food_restaurant", "is_drinks_restaurant") + IS_OPEN_DAY + ("open_days_week",)
)
CATEGORICAL_FEATURES = ("city", "categories", "hours_monday", "hours_saturday", "hours_friday",
                        "hours_sunday", "hours_thursday", "hours_tuesday", "hours_wednesday", "state")
GRID = [(depth, bins) for depth in (2, 4, 6) for bins in (20, 60)]
FOLDS_AT_ONCE = 5
AUC_TOLERANCE = 0.01


class DeliveryStudy:
    """One run of the delivery-model flow over the tables in ``root``."""

    def __init__(self, spark: SparkSession, root: str, folder: str | None = None,
                 parallelism: int | None = None, write_base: bool = True, own_slots: int = OWN_SLOTS):
        self.spark = spark
        self.root = root
        self.write_base = write_base
        self.own_slots = own_slots
        self.folder = folder or run_folder(spark, "delivery_model")
        # Concurrent model fits; each fit is itself a distributed job.
        self.parallelism = parallelism or max(1, min(8, spark.sparkContext.defaultParallelism))

    def release(self) -> None:
        """Drop the cached frames of this run; results stay readable, since any
        later use recomputes them from written tables."""
        for name in ("train_encoded", "ranking"):
            if name in self.__dict__:
                self.__dict__[name].unpersist()

    # ----- data -------------------------------------------------------------
    @cached_property
    def base(self) -> DataFrame:
        """The base table, written once and read back.

        With ``write_base`` off it stays a plan, from which Spark drops the tables that a
        job does not use."""
        t = read_tables(self.spark, self.root, ("business", "tip", "checkin", "covid_flags", "review"))
        bt = build_base_table(t["business"], t["tip"], t["checkin"], t["covid_flags"], t["review"])
        return write_table(bt, f"{self.folder}/base_table") if self.write_base else bt

    @cached_property
    def rows(self) -> DataFrame:
        """Base rows with ``bucket``, ``split`` and the 0/1 ``target``."""
        return binary_target(keyed_split(self.base, KEY))

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("split") == "test")

    def folds(self, k: int) -> DataFrame:
        """Training rows with their fold for ``k``-fold cross-validation."""
        return self.train.withColumn("fold", fold_of(KEY, k))

    # ----- encoding ---------------------------------------------------------
    def featurizer(self):
        return featurizer(NUMERIC_FEATURES, CATEGORICAL_FEATURES, self.own_slots)

    @cached_property
    def indexer(self) -> TableIndexer:
        """The index of the categorical columns, learned from training rows only."""
        return self.featurizer().fit_index(self.train)

    @cached_property
    def encoder(self) -> PipelineModel:
        return self.featurizer().with_index(self.spark, self.indexer)

    @cached_property
    def sizes(self) -> dict[str, int]:
        return self.indexer.sizes()

    def index_table(self) -> DataFrame:
        return index_table(self.train, CATEGORICAL_FEATURES)

    def slot_names(self) -> DataFrame:
        return slot_names(self.indexer.slots(self.spark), NUMERIC_FEATURES, CATEGORICAL_FEATURES, self.sizes)

    def encoded_vectors(self) -> DataFrame:
        """(business_id, slot, value) for every scorable business, train and test."""
        return flatten_features(self.indexer.transform(self.rows), KEY, NUMERIC_FEATURES, CATEGORICAL_FEATURES, self.sizes)

    @cached_property
    def train_encoded(self) -> DataFrame:
        hot = hot_slots(NUMERIC_FEATURES, CATEGORICAL_FEATURES, self.sizes)
        return self.encoder.transform(self.train).select(KEY, "target", "features", hot.alias("hot")).cache()

    # ----- models -----------------------------------------------------------
    def _save(self, model: PipelineModel, name: str) -> PipelineModel:
        model.write().save(self.model_path(name))
        return model

    def model_path(self, name: str) -> str:
        return f"{self.folder}/models/{name}"

    def _fit_tree(self, name: str, depth: int = 5, bins: int = 32) -> PipelineModel:
        """Fit a tree on the cached encoded training rows and save it together with the
        encoders as one model."""
        slots = split_slots(self.train_encoded, len(NUMERIC_FEATURES), depth, bins)
        head = fit_reduced(self.train_encoded, slots, depth, bins)
        return self._save(PipelineModel(stages=[self.encoder, *head.stages]), name)

    @cached_property
    def full_tree(self) -> PipelineModel:
        return self._fit_tree("tree_full")

    @cached_property
    def logistic(self) -> PipelineModel:
        return self._save(PipelineModel(stages=[self.encoder, logistic().fit(self.train_encoded)]), "logistic")

    @cached_property
    def ranking(self) -> DataFrame:
        """(idx, name, importance, rank) of the full tree's slots."""
        return importances(split_importances(self.full_tree), self.slot_names()).cache()

    def reduced_tree(self, k: int) -> PipelineModel:
        """Tree refitted on the ``k`` most important slots, saved with the
        encoders of the full tree."""
        name = f"tree_top{k}"
        if name not in self.__dict__:
            slots = top_slots(self.ranking, k)
            head = fit_reduced(self.train_encoded, slots)
            model = PipelineModel(stages=[self.encoder, *head.stages])
            self.__dict__[name] = self._save(model, name)
        return self.__dict__[name]

    # ----- scoring ----------------------------------------------------------
    def scores(self, model: PipelineModel, rows: DataFrame | None = None) -> DataFrame:
        """(business_id, label, probability, prediction) of the rows the model
        can score (rows with unseen categorical values are dropped)."""
        scored = class1_probability(model.transform(self.test if rows is None else rows))
        return scored.select(KEY, F.col("target").alias("label"), F.col("p1").alias("probability"),
                             F.col("p1_prediction").alias("prediction"))

    @property
    def width(self) -> int:
        """Length of the full feature vector."""
        return len(NUMERIC_FEATURES) + sum(max(n - 1, 0) for n in self.sizes.values())

    def test_scores(self) -> dict[str, tuple[DataFrame, int]]:
        """Test scores and input width of the four compared models."""
        return {
            "tree_full": (self.scores(self.full_tree), self.width),
            "tree_top20": (self.scores(self.reduced_tree(20)), 20),
            "tree_top10": (self.scores(self.reduced_tree(10)), 10),
            "logistic": (self.scores(self.logistic), self.width),
        }

    # ----- tuning -----------------------------------------------------------
    def grid_search(self, k: int, grid=GRID) -> DataFrame:
        """(max_depth, max_bins, mean_auc, is_best) by ``k``-fold cross-validation.

        For each fold the vocabulary comes from the other folds; every grid
        point's tree is then fitted on those encoded rows, without the slots that
        no tree of the grid would split on, and scores the held-out fold.  Fits run concurrently (each is a distributed job), and
        all held-out scores are evaluated together in one grouped AUC job.

        ``FOLDS_AT_ONCE`` folds have their encoded rows cached at a time, whatever ``k``.
        """
        folded = self.folds(k).cache()
        vocabularies = f"{self.folder}/cv{k}/vocabularies"
        fold_index_tables(folded, CATEGORICAL_FEATURES, k).write.partitionBy("fold").parquet(vocabularies)

        def score_fold(f: int) -> str:
            indexer = self.featurizer().over(self.spark, f"{vocabularies}/fold={f}")
            encoder = self.featurizer().with_index(self.spark, indexer)
            hot = hot_slots(NUMERIC_FEATURES, CATEGORICAL_FEATURES, indexer.sizes())
            rows = encoder.transform(folded).select("fold", "target", "features", hot.alias("hot")).cache()
            encoded, held = rows.where(F.col("fold") != f), rows.where(F.col("fold") == f).drop("fold")
            # The deepest tree of each number of bins holds the shallower ones.
            deepest = {bins: max(d for d, b in grid if b == bins) for _, bins in grid}
            slots = sorted(set().union(*fits.map(
                lambda bins: split_slots(encoded, len(NUMERIC_FEATURES), deepest[bins], bins), deepest)))

            def fit_point(point: tuple[int, int]) -> DataFrame:
                depth, bins = point
                model = fit_reduced(encoded, slots, depth, bins)
                return class1_probability(model.transform(held)).select(
                    F.lit(f).alias("fold"), F.lit(depth).alias("max_depth"), F.lit(bins).alias("max_bins"),
                    F.col("target").alias("label"), F.col("p1").alias("score"))

            # Held-out scores are written once per fold: the grouped AUC job
            # then reads small files instead of re-planning every fitted model.
            path = f"{self.folder}/cv{k}/fold_{f}"
            reduce(DataFrame.unionByName, fits.map(fit_point, grid)).write.parquet(path)
            rows.unpersist()
            return path

        with (ThreadPoolExecutor(max_workers=self.parallelism) as fits,
              ThreadPoolExecutor(max_workers=FOLDS_AT_ONCE) as folds):
            paths = list(folds.map(score_fold, range(k)))
        folded.unpersist()
        scored = self.spark.read.parquet(*paths)
        per_fold = probability_auc(scored, "score", "label", by=("fold", "max_depth", "max_bins"))
        mean = per_fold.groupBy("max_depth", "max_bins").agg(F.avg("auc").alias("mean_auc"))
        return mark_best(mean)

    def tuned(self, k: int = 5) -> tuple[int, int, PipelineModel]:
        """Refit the best grid point of the ``k``-fold search on all training rows."""
        best = self.grid_search(k).where("is_best").first()
        depth, bins = int(best["max_depth"]), int(best["max_bins"])
        return depth, bins, self._fit_tree("tree_tuned", depth, bins)


def mark_best(grid: DataFrame) -> DataFrame:
    """Add ``is_best``: the greatest mean_auc, ties to smaller depth then fewer bins.

    The grid has one row per parameter point (a handful), so a single-partition
    ranking is bounded.
    """
    w = Window.partitionBy(F.lit(0)).orderBy(F.col("mean_auc").desc_nulls_last(),
                                             F.col("max_depth").asc(), F.col("max_bins").asc())
    return grid.select(F.col("max_depth").cast(T.IntegerType()), F.col("max_bins").cast(T.IntegerType()),
                       "mean_auc", (F.row_number().over(w) == 1).alias("is_best"))


def compare(study: DeliveryStudy, extra: dict[str, tuple[DataFrame, int]] | None = None) -> DataFrame:
    """One row per model: width, test rows, confusion counts, accuracy, both
    AUCs and ``selected`` (fewest inputs among models within 0.01 of the best
    probability AUC; ties to higher AUC, then name)."""
    models = {**study.test_scores(), **(extra or {})}
    tagged = None
    widths = []
    for name, (scores, width) in models.items():
        part = scores.select(F.lit(name).alias("model"), "label", "probability", "prediction")
        tagged = part if tagged is None else tagged.unionByName(part)
        widths.append((name, width))
    tagged = write_table(tagged, f"{study.folder}/test_scores")
    counts = confusion(tagged, "label", "prediction", by=("model",))
    aucs = probability_auc(tagged, "probability", "label", by=("model",))
    width_df = study.spark.createDataFrame(widths, "model string, n_features int")
    out = (width_df.join(counts, "model", "left").join(aucs, "model", "left")
           .select("model", "n_features", F.col("total").alias("n_test_rows"), "tp", "fp", "tn", "fn",
                   F.try_divide((F.col("tp") + F.col("tn")).cast(T.DoubleType()),
                                F.col("total").cast(T.DoubleType())).alias("accuracy"),
                   F.col("auc").alias("probability_auc"), balanced_accuracy().alias("hard_label_auc")))
    return select_model(out)


def select_model(table: DataFrame, tolerance: float = AUC_TOLERANCE) -> DataFrame:
    """Mark one row ``selected``: among models within ``tolerance`` of the best
    probability AUC, the fewest features, then higher AUC, then model name.
    The table has one row per model, so the single-partition window is bounded."""
    everything = Window.partitionBy(F.lit(0))
    best = F.max("probability_auc").over(everything)
    eligible = F.col("probability_auc") >= best - F.lit(tolerance)
    w = Window.partitionBy(F.lit(0)).orderBy(
        F.when(eligible, 0).otherwise(1), F.col("n_features").asc(),
        F.col("probability_auc").desc_nulls_last(), F.col("model").asc())
    return table.withColumn("selected", F.row_number().over(w) == 1)
