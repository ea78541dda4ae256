"""Evaluation of scored tables: confusion counts, threshold metrics, ROC curve
and ROC areas.

A scored table has a 0/1 ``label``, a 0/1 ``prediction`` and a ``score`` (the
class-1 probability).  Counts are one global aggregate.  The ROC curve needs
running sums in score order; a window over the whole table would put every
distinct score in one task, so scores are first cut into ranges by approximate
quantiles (a bounded list of cut points), running sums are taken inside each
range in parallel, and each range is shifted by the totals of the ranges above
it, a table with one row per range.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.session import run_folder, write_table

CONVENTIONS = ("standard", "legacy")

#: Distinct scores that one task sums up, about, and cut points between tasks at most.
SCORES_PER_RANGE = 200_000
MAX_RANGES = 4096


def confusion(df: DataFrame, label: str = "label", prediction: str = "prediction",
              by=()) -> DataFrame:
    """One row (total, correct, wrong, tp, tn, fp, fn), class 1 positive; one
    row per group when ``by`` names group columns."""
    lab, pred = F.col(label), F.col(prediction)
    aggs = [
        F.count(F.lit(1)).alias("total"),
        F.count_if(lab == pred).alias("correct"),
        F.count_if(~(lab == pred)).alias("wrong"),
        F.count_if((lab == 1) & (pred == 1)).alias("tp"),
        F.count_if((lab == 0) & (pred == 0)).alias("tn"),
        F.count_if((lab == 0) & (pred == 1)).alias("fp"),
        F.count_if((lab == 1) & (pred == 0)).alias("fn"),
    ]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def threshold_sweep(df: DataFrame, thresholds, score: str = "score", label: str = "label") -> DataFrame:
    """Confusion counts and metrics when class 1 is predicted for scores above
    each threshold: (threshold, tp, fp, tn, fn, precision, recall, specificity,
    accuracy).  Every row meets each of the few thresholds once, so the cost is
    one aggregate over len(thresholds) times the rows."""
    cuts = F.array(*[F.lit(float(t)) for t in thresholds])
    long = df.select(F.explode(cuts).alias("threshold"), F.col(label).alias("label"),
                     F.col(score).alias("score"))
    long = long.withColumn("prediction", F.when(F.col("score") > F.col("threshold"), 1.0).otherwise(0.0))
    c = confusion(long, "label", "prediction", by=("threshold",))
    n00, n01, n10, n11 = F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp")
    return c.select("threshold", "tp", "fp", "tn", "fn",
                    _ratio(n11, n11 + n01).alias("precision"), _ratio(n11, n11 + n10).alias("recall"),
                    _ratio(n00, n00 + n01).alias("specificity"),
                    _ratio(n00 + n11, F.col("total")).alias("accuracy"))


def _ratio(num, den):
    return F.try_divide(num.cast(T.DoubleType()), den.cast(T.DoubleType()))


def metrics(df: DataFrame, convention: str = "standard", label: str = "label",
            prediction: str = "prediction") -> DataFrame:
    """Error rate, accuracy, precision, recall, F1, sensitivity and specificity.

    ``standard`` takes class 1 as positive and reports fractions.  ``legacy``
    reproduces an older report that took class 0 as positive for its true counts
    and printed percentages: its precision is really specificity, its recall the
    negative predictive value, its specificity the precision, and its F1 that of
    class 0.  A zero denominator gives null.
    """
    if convention not in CONVENTIONS:
        raise ValueError(f"convention must be one of {CONVENTIONS}")
    c = confusion(df, label, prediction)
    n00, n01, n10, n11 = F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp")
    total = F.col("total")
    common = [_ratio(n01 + n10, total).alias("error_rate"), _ratio(n00 + n11, total).alias("accuracy")]
    if convention == "standard":
        rest = [
            _ratio(n11, n11 + n01).alias("precision"),
            _ratio(n11, n11 + n10).alias("recall"),
            _ratio(2 * n11, 2 * n11 + n01 + n10).alias("f1"),
            _ratio(n11, n11 + n10).alias("sensitivity"),
            _ratio(n00, n00 + n01).alias("specificity"),
        ]
    else:
        rest = [
            _ratio(100 * n00, n00 + n01).alias("precision"),
            _ratio(100 * n00, n00 + n10).alias("recall"),
            _ratio(100 * 2 * n00, 2 * n00 + n01 + n10).alias("f1"),
            _ratio(100 * n00, n00 + n10).alias("sensitivity"),
            _ratio(100 * n11, n11 + n01).alias("specificity"),
        ]
    return c.select(*common, *rest)


def hard_label_auc(df: DataFrame, label: str = "label", prediction: str = "prediction",
                   by=()) -> DataFrame:
    """One row (auc): ROC area of a 0/1 prediction, (TPR + TNR) / 2; null when
    either class is absent."""
    c = confusion(df, label, prediction, by)
    return c.select(*by, balanced_accuracy().alias("auc"))


def balanced_accuracy():
    """(TPR + TNR) / 2 from confusion-count columns; the ROC area of 0/1 predictions."""
    tpr = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    tnr = _ratio(F.col("tn"), F.col("tn") + F.col("fp"))
    return (tpr + tnr) / 2


def score_counts(df: DataFrame, score: str = "score", label: str = "label",
                 positive: float = 1.0, by=()) -> DataFrame:
    """(*by, score, pos, neg): label counts per distinct score (a partial aggregate).

    A row whose score is null or NaN was not scored and is left out."""
    is_pos = F.col(label) == F.lit(positive)
    return (df.where(F.col(score).isNotNull() & ~F.isnan(F.col(score).cast(T.DoubleType()))
                     & F.col(label).isNotNull())
            .groupBy(*by, F.col(score).cast(T.DoubleType()).alias("score"))
            .agg(F.count_if(is_pos).alias("pos"), F.count_if(~is_pos).alias("neg")))


def _cut_points(counts: DataFrame, ranges: int) -> list[float]:
    """Up to ``ranges - 1`` increasing cut points from approximate quantiles of
    the distinct scores; a bounded list whatever the data size."""
    if ranges <= 1:
        return []
    qs = [i / ranges for i in range(1, ranges)]
    row = counts.agg(F.percentile_approx("score", qs, 10 * ranges).alias("q")).first()
    return sorted({float(q) for q in (row["q"] or []) if q is not None})


def roc_table(df: DataFrame, score: str = "score", label: str = "label", positive: float = 1.0,
              ranges: int | None = None, by=()) -> DataFrame:
    """Per distinct score (and group): (*by, score, pos, neg, tp, fp, n_pos, n_neg).

    ``tp``/``fp`` count rows of each class scoring at or above the score.  Counts per
    score are written once; unless given, the number of score ranges that are summed up
    side by side follows from how many there are.
    """
    by = list(by)
    counts = write_table(score_counts(df, score, label, positive, by), run_folder(df.sparkSession, "score_counts"))
    ranges = ranges or max(1, min(MAX_RANGES, counts.count() // SCORES_PER_RANGE))
    # Bucketizer needs at least one inner cut point.
    splits = [float("-inf")] + (_cut_points(counts, ranges) or [0.0]) + [float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="score", outputCol="range",
                          handleInvalid="keep").transform(counts)
    within = Window.partitionBy(*by, "range").orderBy(F.col("score").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = bucketed.withColumns({"cum_pos": F.sum("pos").over(within),
                                    "cum_neg": F.sum("neg").over(within)})
    # One row per range: its totals and the totals of all ranges above it.
    totals = bucketed.groupBy(*by, "range").agg(F.sum("pos").alias("r_pos"), F.sum("neg").alias("r_neg"))
    group = [F.col(c) for c in by] or [F.lit(0)]
    above = Window.partitionBy(*group).orderBy(F.col("range").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    everything = Window.partitionBy(*group)
    offsets = totals.select(
        *by, "range",
        F.coalesce(F.sum("r_pos").over(above), F.lit(0)).alias("off_pos"),
        F.coalesce(F.sum("r_neg").over(above), F.lit(0)).alias("off_neg"),
        F.sum("r_pos").over(everything).alias("n_pos"),
        F.sum("r_neg").over(everything).alias("n_neg"))
    if not by:
        # Without groups ``offsets`` has at most len(splits) rows: a bounded broadcast.
        offsets = F.broadcast(offsets)
    return (running.join(offsets, by + ["range"])
            .select(*by, "score", "pos", "neg",
                    (F.col("off_pos") + F.col("cum_pos")).cast(T.LongType()).alias("tp"),
                    (F.col("off_neg") + F.col("cum_neg")).cast(T.LongType()).alias("fp"),
                    F.col("n_pos").cast(T.LongType()).alias("n_pos"),
                    F.col("n_neg").cast(T.LongType()).alias("n_neg")))


def roc_points(df: DataFrame, score: str = "score", label: str = "label", positive: float = 1.0,
               ranges: int | None = None) -> DataFrame:
    """(threshold, fpr, tpr) at every distinct score, plus (+Infinity, 0, 0).

    Tied scores make one point; collinear points are kept.  ``positive=0``
    draws the curve for class 0.
    """
    table = roc_table(df, score, label, positive, ranges)
    points = table.select(F.col("score").alias("threshold"),
                          _ratio(F.col("fp"), F.col("n_neg")).alias("fpr"),
                          _ratio(F.col("tp"), F.col("n_pos")).alias("tpr"))
    start = df.sparkSession.createDataFrame(
        [(float("inf"), 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return points.unionByName(start)


def _area_terms(table: DataFrame):
    # Trapezoid between the point above (tp - pos, fp - neg) and this one,
    # doubled and kept in exact integers: neg * (2 tp - pos).
    return (F.col("neg").cast(T.DecimalType(38, 0))
            * (2 * F.col("tp") - F.col("pos")).cast(T.DecimalType(38, 0)))


def probability_auc(df: DataFrame, score: str = "score", label: str = "label",
                    ranges: int | None = None, by=()) -> DataFrame:
    """One row (auc): chance a random class-1 row outscores a random class-0 row,
    ties counting one half; null when either class is absent.  One row per
    group when ``by`` names group columns."""
    table = roc_table(df, score, label, 1.0, ranges, by)
    aggs = [F.sum(_area_terms(table)).alias("twice"),
            F.max("n_pos").alias("p"), F.max("n_neg").alias("n")]
    agg = table.groupBy(*by).agg(*aggs) if by else table.agg(*aggs)
    den = (2 * F.col("p") * F.col("n")).cast(T.DoubleType())
    return agg.select(*by, F.when(den > 0, F.col("twice").cast(T.DoubleType()) / den)
                      .cast(T.DoubleType()).alias("auc"))


def trapezoid_area(table: DataFrame) -> DataFrame:
    """One row (area, n_points): trapezoid area under the points of
    ``roc_table`` (plus the start point), ordered by threshold descending.

    Each point keeps its own class counts, so the segment to the previous point
    needs no ordered window: fpr steps by neg / n_neg and tpr averages
    (tp - pos) and tp over n_pos.
    """
    seg = (F.col("neg").cast(T.DoubleType()) / F.col("n_neg")) * \
          ((2 * F.col("tp") - F.col("pos")).cast(T.DoubleType()) / (2 * F.col("n_pos")))
    return table.agg(F.sum(F.when((F.col("n_neg") > 0) & (F.col("n_pos") > 0), seg)).alias("area"),
                     (F.count(F.lit(1)) + 1).alias("n_points"))


def binned_auc(df: DataFrame, score: str = "score", label: str = "label",
               bins: int = 1 << 16) -> DataFrame:
    """One row (auc): ROC area over ``bins`` equal-width score bins.

    Scores sharing a bin count as ties, so the error is at most
    sum(pos_b * neg_b) / (2 P N); memory is bounded by ``bins`` rows whatever
    the number of distinct scores.
    """
    s = F.col(score).cast(T.DoubleType())
    valid = df.where(F.col(score).isNotNull() & ~F.isnan(s) & F.col(label).isNotNull())
    bounds = valid.agg(F.min(s).alias("lo"), F.max(s).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None or hi is None or hi <= lo:
        binned = valid.withColumn("_bin", F.lit(0.0))
    else:
        width = (hi - lo) / bins
        idx = F.least(F.floor((s - F.lit(lo)) / F.lit(width)), F.lit(bins - 1))
        binned = valid.withColumn("_bin", idx.cast(T.DoubleType()))
    return probability_auc(binned.select(F.col("_bin").alias("score"), F.col(label).alias("label")),
                           "score", "label")
