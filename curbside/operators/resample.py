"""What chance does to a model's figures: ranges of differences between models, and columns
whose values are shuffled."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.operators.encode import SEED
from curbside.operators.evaluate import probability_auc, roc_table

#: Resamples per pair of models; they place the ends of a range to about 2% of its length.
RESAMPLES = 2000
#: Tasks that share a pair's resamples.
PARTS = 8
#: Distinct scores of a model beyond which neighbouring ones are taken together.
MOST_LEVELS = 256
#: Rows among which values are shuffled in one task.
SHUFFLED_TOGETHER = 50_000


def _levels(scores: DataFrame) -> DataFrame:
    """(model, score, level): levels rise with the score and number at most ``MOST_LEVELS`` a
    model, or one more."""
    table = roc_table(scores, "score", "label", by=("model",))
    many = table.groupBy("model").agg((F.count("*") > MOST_LEVELS).alias("many"))
    share_above = (F.col("tp") + F.col("fp")) / (F.col("n_pos") + F.col("n_neg"))
    return table.join(many, "model").select(
        "model", "score", F.when(F.col("many"), -F.floor(share_above * MOST_LEVELS)).otherwise(F.col("score")).alias("level"))


def _areas(level: np.ndarray, label: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """ROC area per row of ``weights``, whose columns are rows of this level and label; NaN
    without both classes."""
    order = np.argsort(level, kind="stable")
    starts = np.flatnonzero(np.r_[True, np.diff(level[order]) != 0])
    pos = np.add.reduceat(weights[:, order] * label[order], starts, axis=1).astype(float)
    neg = np.add.reduceat(weights[:, order] * (1 - label[order]), starts, axis=1).astype(float)
    won = (pos * (np.cumsum(neg, axis=1) - neg / 2)).sum(axis=1)
    pairs = pos.sum(axis=1) * neg.sum(axis=1)
    return np.divide(won, pairs, out=np.full(len(won), np.nan), where=pairs > 0)


def _resampled(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
    """How far the difference of two models' areas moves in this part's resamples."""
    model_a, model_b, part = key
    cells = cells.sort_values(["level_a", "level_b", "label"])
    n, label = cells["n"].to_numpy(np.int64), cells["label"].to_numpy(np.int64)

    def difference(weights: np.ndarray) -> np.ndarray:
        return (_areas(cells["level_a"].to_numpy(), label, weights)
                - _areas(cells["level_b"].to_numpy(), label, weights))

    rng = np.random.default_rng([SEED, int(part), *f"{model_a}\n{model_b}".encode()])
    share = n / n.sum()
    # A few resamples at a time, as each holds a number per cell.
    moved = np.concatenate([difference(rng.multinomial(n.sum(), share, size=25)) for _ in range(RESAMPLES // PARTS // 25)])
    moved = moved - difference(n[None, :])
    return pd.DataFrame({"model_a": model_a, "model_b": model_b, "moved": moved[~np.isnan(moved)]})


def difference_ranges(scores: DataFrame, key: str) -> DataFrame:
    """(model_a, model_b, n_rows, auc_difference, low, high) per pair of models.

    ``scores`` is (model, key, label, score), the same keys for every model.  low and high
    hold 95% of the differences found when as many rows are drawn again with replacement, the
    same ones for both models.  They are null when a class is missing.

    Rows of equal scores and label are interchangeable, so they are counted once and each
    resample draws the counts: at most ``2 * MOST_LEVELS ** 2`` numbers a pair, however many rows
    there are.
    """
    levelled = scores.join(_levels(scores), ["model", "score"])
    a, b = (levelled.select(F.col("model").alias(f"model_{s}"), key, "label", F.col("level").alias(f"level_{s}"))
            for s in "ab")
    pair = ["model_a", "model_b"]
    cells = (a.join(b.drop("label"), key).where("model_a < model_b")
             .groupBy(*pair, "level_a", "level_b", "label").agg(F.count("*").alias("n")))
    parts = cells.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    moved = parts.groupBy(*pair, "part").applyInPandas(_resampled, "model_a string, model_b string, moved double")
    ends = moved.groupBy(*pair).agg(F.percentile("moved", F.lit(0.025)).alias("down"),
                                    F.percentile("moved", F.lit(0.975)).alias("up"))
    areas = probability_auc(scores, "score", "label", by=("model",)).join(
        scores.groupBy("model").agg(F.count("*").alias("n_rows")), "model")
    first = areas.select(F.col("model").alias("model_a"), F.col("auc").alias("auc_a"), "n_rows")
    second = areas.select(F.col("model").alias("model_b"), F.col("auc").alias("auc_b"))
    # One row per model, so few pairs.
    difference = F.col("auc_a") - F.col("auc_b")
    return first.join(second, F.col("model_a") < F.col("model_b")).join(ends, pair, "left").select(
        *pair, "n_rows", difference.alias("auc_difference"), (difference + F.col("down")).alias("low"),
        (difference + F.col("up")).alias("high"))


def shuffled_columns(rows: DataFrame, key: str, columns: list[str], shuffles: int) -> DataFrame:
    """``rows`` once per column and shuffle, with ``shuffled`` and ``shuffle``: the column named
    there holds other rows' values, each used once.

    Rows stand in the order of a hash of their key, and each takes the value of the next one,
    the last that of the first.  Large tables are dealt into parts by another hash, anew in each
    shuffle, so no task orders all rows and reruns agree.
    """
    parts = -(-max(rows.count(), 1) // SHUFFLED_TOGETHER)
    dealt = rows.withColumn("shuffle", F.explode(F.sequence(F.lit(1), F.lit(shuffles)))).withColumn(
        "part", F.pmod(F.xxhash64(key, "shuffle", F.lit("part")), F.lit(parts)))
    order = Window.partitionBy("shuffle", "part").orderBy(F.xxhash64(key, "shuffle"), key)
    own = F.struct(*columns)
    lent = dealt.withColumn("other", F.coalesce(F.lead(own).over(order), F.first(own).over(order))).drop("part")
    each = lent.withColumn("shuffled", F.explode(F.array(*map(F.lit, columns))))
    return each.withColumns({
        c: F.when(F.col("shuffled") == c, F.col(f"other.{c}")).otherwise(F.col(c)) for c in columns}).drop("other")
