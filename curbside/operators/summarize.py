"""Per-business summaries of the activity tables and the join that attaches them.

Every summary is one ``groupBy(business_id)``.  Sums and counts aggregate
partially inside each task, so a business holding a third of all rows sends one
partial row per task to the shuffle, not its rows.  Exact distinct counts are
planned by Spark as a first aggregate on (business_id, value), which spreads a
hot business over many tasks, followed by a partial count per business.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.functions.columns import binary_flag, quoted
from curbside.sources.tables import FLAG_COLUMNS

KEY = "business_id"


def _keyed(df: DataFrame, key: str) -> DataFrame:
    return df.where(quoted(key).isNotNull())


def checkin_summary(checkin: DataFrame, key: str = KEY) -> DataFrame:
    """(business_id, checkin_count): check-ins with a non-null date per business."""
    return _keyed(checkin, key).groupBy(key).agg(F.count("date").alias("checkin_count"))


def tip_summary(tip: DataFrame, key: str = KEY) -> DataFrame:
    """(business_id, compliment_count, tips_count).

    ``tips_count`` counts distinct tip dates, not tips: tips sharing a date, and
    repeated rows, count once.
    """
    return _keyed(tip, key).groupBy(key).agg(
        F.sum("compliment_count").cast(T.LongType()).alias("compliment_count"),
        F.count_distinct("date").alias("tips_count"))


def flag_summary(flags: DataFrame, columns=FLAG_COLUMNS, key: str = KEY, how: str = "sum") -> DataFrame:
    """One row per business with each 0/1 flag summed (``how="sum"``) or
    maxed (``how="max"``) over its rows."""
    agg = F.sum if how == "sum" else F.max
    return _keyed(flags, key).groupBy(key).agg(*[
        agg(binary_flag(quoted(c))).cast(T.LongType()).alias(c) for c in columns])


def review_summary(review: DataFrame, key: str = KEY) -> DataFrame:
    """Vote totals, mean stars and exact distinct reviewer and review counts."""
    return _keyed(review, key).groupBy(key).agg(
        F.sum("cool").cast(T.LongType()).alias("number_of_cool_votes"),
        F.sum("funny").cast(T.LongType()).alias("number_of_funny_votes"),
        F.sum("useful").cast(T.LongType()).alias("number_of_useful_votes"),
        F.avg("stars").alias("avg_stars"),
        F.count_distinct("user_id").alias("number_user_id"),
        F.count_distinct("review_id").alias("number_reviews"))


def approx_review_reach(review: DataFrame, rsd: float = 0.02, key: str = KEY) -> DataFrame:
    """(business_id, approx_users, approx_reviews) with HyperLogLog++ sketches.

    Each business keeps a fixed-size sketch (about 3 KB at ``rsd=0.02``)
    whatever its row count; repeated values never raise an estimate.
    """
    return _keyed(review, key).groupBy(key).agg(
        F.approx_count_distinct("user_id", rsd).cast(T.LongType()).alias("approx_users"),
        F.approx_count_distinct("review_id", rsd).cast(T.LongType()).alias("approx_reviews"))


def approx_tip_dates(tip: DataFrame, rsd: float = 0.02, key: str = KEY) -> DataFrame:
    """(business_id, approx_tips_count): HyperLogLog++ estimate of distinct tip dates."""
    return _keyed(tip, key).groupBy(key).agg(
        F.approx_count_distinct("date", rsd).cast(T.LongType()).alias("approx_tips_count"))


def attach(entities: DataFrame, summaries, key: str = KEY) -> DataFrame:
    """Left-join each summary (unique on ``key``) onto ``entities``.

    Entities without a summary row get nulls; summary rows naming no entity are
    dropped; ``key`` appears once.  Each summary already comes out of a shuffle
    on ``key``, so the joins reuse that partitioning instead of shuffling again.
    """
    out = entities
    for summary in summaries:
        out = out.join(summary, key, "left")
    return out
