"""Classifier fitting, scoring, feature importance and reduced models.

Models are stock ``pyspark.ml`` estimators: trees aggregate split statistics on
the executors and logistic regression aggregates gradients on them; only model
coefficients reach the driver.  Every estimator gets an explicit seed.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEED = 42
#: Slots that tokens are hashed into.
TOKEN_SLOTS = 1 << 12
#: Weight of small coefficients, which keeps rare tokens from being learned by heart.
SHRINKAGE = 0.1


def binary_target(df: DataFrame, label: str = "label", out: str = "target") -> DataFrame:
    """0/1 double target: 1 when ``label`` is above 0 (summed flags can reach 2)."""
    return df.withColumn(out, F.when(F.col(label) > 0, F.lit(1.0)).otherwise(F.lit(0.0)))


def tree(max_depth: int = 5, max_bins: int = 32, features: str = "features",
         target: str = "target", seed: int = SEED) -> DecisionTreeClassifier:
    """Gini classification tree, at least one row per node."""
    return DecisionTreeClassifier(featuresCol=features, labelCol=target, impurity="gini",
                                  maxDepth=max_depth, maxBins=max_bins, minInstancesPerNode=1,
                                  seed=seed)


def logistic(features: str = "features", target: str = "target") -> LogisticRegression:
    """Unregularised logistic regression with an intercept, at most 100 iterations."""
    return LogisticRegression(featuresCol=features, labelCol=target, regParam=0.0,
                              elasticNetParam=0.0, maxIter=100, fitIntercept=True, threshold=0.5)


def hashed_logistic(tokens: str, numbers: list[str], target: str = "target") -> Pipeline:
    """Logistic regression on the numbers and on a column of token lists.

    Tokens are hashed into a fixed number of slots, so no vocabulary is kept and values that
    training never saw are scored like any other.
    """
    return Pipeline(stages=[
        HashingTF(inputCol=tokens, outputCol="hashed", numFeatures=TOKEN_SLOTS, binary=True),
        VectorAssembler(inputCols=[*numbers, "hashed"], outputCol="features"),
        logistic("features", target).setRegParam(SHRINKAGE)])


def class1_probability(df: DataFrame, probability: str = "probability") -> DataFrame:
    """Add ``p1``, the class-1 probability, and a 0/1 prediction (p1 above 0.5)."""
    p1 = vector_to_array(F.col(probability)).getItem(1)
    return (df.withColumn("p1", p1)
            .withColumn("p1_prediction", F.when(F.col("p1") > 0.5, F.lit(1.0)).otherwise(F.lit(0.0))))


def best_slots(placed: DataFrame, target: str = "target") -> list[int]:
    """The one-hot slots whose split lowers the impurity of a node most, for each node.

    ``placed`` has the ``node`` of each row and ``hot``, the one-hot slots that hold a 1.  Of
    slots that hold it in as many rows of either class, a tree takes the first.
    """
    def spread(n, ones):
        return ones * (n - ones) / n

    # Every row counts for slot -1 too, which gives the totals of its node.
    counts = (placed.select("node", target, F.explode(F.array_append("hot", F.lit(-1))).alias("slot")).groupBy("node", "slot")
              .agg(F.count("*").alias("n"), F.sum(target).alias("k")))
    # A node has few different pairs of counts, so few rows reach the driver.
    found = counts.groupBy("node", "n", "k").agg(
        F.min("slot").alias("total"), F.min(F.when(F.col("slot") >= 0, F.col("slot"))).alias("slot")).collect()
    totals = {r["node"]: (r["n"], r["k"]) for r in found if r["total"] < 0}
    gains = defaultdict(list)
    for r in found:
        (rows, ones), n, k = totals[r["node"]], r["n"], r["k"]
        if r["slot"] is not None and n < rows:
            gains[r["node"]].append((spread(rows, ones) - spread(n, k) - spread(rows - n, ones - k), r["slot"]))
    best = {node: max(of)[0] for node, of in gains.items()}
    # Rounding must not decide between equal gains.
    return sorted({slot for node, of in gains.items() for gain, slot in of if gain > 0 and gain >= best[node] * (1 - 1e-9)})


def split_slots(encoded: DataFrame, n_numeric: int, max_depth: int = 5, max_bins: int = 32,
                target: str = "target") -> list[int]:
    """The numeric slots and all one-hot slots that a tree on the whole vector would split on.

    MLlib's trees hold every slot of every row, zeros too, which grows with rows times
    values.  So each level's best one-hot slots are found from the ones alone, and a tree on
    these slots equals the tree on all of them.  A regression tree on the 0/1 target, whose
    variance is half the Gini impurity, places the rows, as its leaves are not merged.
    """
    slots = list(range(n_numeric))
    for level in range(max_depth):
        if level:
            sliced = VectorSlicer(inputCol="features", outputCol="reduced_features", indices=slots).transform(encoded)
            grown = DecisionTreeRegressor(
                featuresCol="reduced_features", labelCol=target, leafCol="node", maxDepth=level, maxBins=max_bins,
                minInstancesPerNode=1, seed=SEED).fit(sliced)
            placed = grown.transform(sliced)
        else:
            placed = encoded.withColumn("node", F.lit(0.0))
        slots = sorted({*slots, *best_slots(placed.select("node", "hot", target), target)})
    return slots


def split_importances(model: PipelineModel) -> dict[int, float]:
    """Importance of each slot of the whole vector that a tree of ``fit_reduced`` splits on."""
    slicer, fitted = model.stages[-2:]
    slots, vector = slicer.getIndices(), fitted.featureImportances
    return {int(slots[i]): float(v) for i, v in zip(vector.indices, vector.values) if v > 0}


def importances(found: dict[int, float], names: DataFrame) -> DataFrame:
    """(idx, name, importance, rank): tree importance of every slot, rank 1 the
    most important, ties to the smaller slot.

    ``found`` comes from ``split_importances``; ``names`` is (slot, name), one row per slot.  Only slots that the tree splits
    on have an importance, at most one per inner node; those are ranked here.  The
    others follow in slot order, so their rank comes from the slot itself.
    """
    used = sorted(found.items(), key=lambda slot: (-slot[1], slot[0]))
    ranked = names.sparkSession.createDataFrame(
        [(i, v, rank) for rank, (i, v) in enumerate(used, 1)], "slot int, importance double, rank int")
    used_before = F.size(F.filter(F.lit([i for i, _ in used]).cast("array<int>"), lambda i: i < F.col("slot")))
    return names.join(F.broadcast(ranked), "slot", "left").select(
        F.col("slot").alias("idx"), "name", F.coalesce("importance", F.lit(0.0)).alias("importance"),
        F.coalesce("rank", F.col("slot") + 1 + len(used) - used_before).cast(T.IntegerType()).alias("rank"))


def top_slots(ranking: DataFrame, k: int) -> list[int]:
    """Slot indices of ranks 1..k, in rank order (k small integers)."""
    rows = ranking.where(F.col("rank") <= k).orderBy("rank").select("idx").collect()
    return [int(r["idx"]) for r in rows]


def fit_reduced(train_encoded: DataFrame, slots: list[int], max_depth: int = 5, max_bins: int = 32,
                target: str = "target") -> PipelineModel:
    """Slice the encoded vector to ``slots`` (in that order) and refit a tree."""
    slicer = VectorSlicer(inputCol="features", outputCol="reduced_features", indices=slots)
    return Pipeline(stages=[slicer, tree(max_depth, max_bins, "reduced_features", target)]).fit(
        train_encoded)
