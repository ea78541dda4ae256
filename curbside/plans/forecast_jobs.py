"""Forecast which businesses came to offer delivery or takeout from what was known before
the pandemic.

Text fields become tokens that are hashed into a fixed number of slots, so a city or
category that training never saw can still be scored, and no vocabulary is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.columns import parse_time
from curbside.operators.encode import keyed_split
from curbside.operators.models import binary_target, class1_probability, hashed_logistic
from curbside.operators.nearby import on_earth
from curbside.operators.summarize import attach, flag_summary
from curbside.plans.base_table import clean_business, hours_features
from curbside.session import run_folder, write_table
from curbside.sources.tables import WEEKDAYS, read_table

PANDEMIC_START = "2020-03-01"
_ACTIVITY = ("review", "tip", "checkin")


def activity_before(rows: DataFrame, name: str, day: str = PANDEMIC_START) -> DataFrame:
    """Per business: rows dated before ``day``, those of the last year, and days since the last."""
    when = parse_time(F.col("date"))
    end = F.lit(day).cast("timestamp")
    measures = [F.count("*").alias(f"{name}_rows"), F.count_if(when >= end - F.expr("INTERVAL 1 YEAR")).alias(f"{name}_last_year"),
                F.datediff(end, F.max(when)).alias(f"{name}_days")]
    if "stars" in rows.columns:
        measures.append(F.avg(F.nanvl("stars", F.lit(None))).alias(f"{name}_stars"))
    return rows.where(when < end).groupBy("business_id").agg(*measures)


def category_tokens() -> Column:
    """One token per entry of a business's category list."""
    return F.transform(F.split(F.coalesce("categories", F.lit("")), ","),
                       lambda c: F.concat(F.lit("category "), F.lower(F.regexp_replace(F.trim(c), " +", " "))))


def tokens() -> Column:
    """What a business's text fields say, one token per category, place and opening time."""
    square = F.when(on_earth(F.col("latitude"), F.col("longitude")), F.format_string("square %d %d", F.floor(F.col("latitude") * 5), F.floor(F.col("longitude") * 5)))
    fields = [F.concat(F.lit(f"{c} "), F.lower(F.trim(c))) for c in ("city", "state")]
    return F.array_compact(F.concat(category_tokens(), F.array(square, *fields, *(
        F.concat(F.lit(f"{d} "), f"hours_{d}") for d in WEEKDAYS))))


def known_before(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    """Per base-table business what was known before the pandemic: (business_id, tokens and
    numbers), and the names of the numbers."""
    business = read_table(spark, root, "business")
    kept = hours_features(clean_business(business)).withColumn("tokens", tokens())
    hours = [f"hours_open_{d}" for d in WEEKDAYS] + ["open_days_week"]
    known = attach(kept.select("business_id", "tokens", *hours), [activity_before(read_table(spark, root, t), t) for t in _ACTIVITY])
    numbers = [c for c in known.columns if c not in ("business_id", "tokens")]
    # Counts differ by orders of magnitude; a business without activity is as old as can be.
    return known.select("business_id", "tokens", *(
        F.log1p(F.greatest(F.coalesce(c, F.lit(9999 if c.endswith("_days") else 0)), F.lit(0)).cast("double")).alias(c)
        for c in numbers)), numbers


def pre_pandemic_delivery_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each test business came to offer delivery or takeout:
    (business_id, label, probability, prediction).

    A logistic model is fitted on the training businesses.  Activity since March 2020,
    ratings shown today and service flags are no inputs.  Probabilities are rounded to six
    places, as sums over tasks differ in the last digits between runs.  Without training
    businesses every chance is a half.
    """
    known, numbers = known_before(spark, root)
    flags = flag_summary(read_table(spark, root, "covid_flags")).select("business_id", F.col("delivery_or_takeout").alias("flag"))
    rows = write_table(keyed_split(binary_target(known.join(flags, "business_id", "left"), "flag"), "business_id"),
                       run_folder(spark, "forecast-inputs"))
    train, test = (rows.where(F.col("split") == part) for part in ("train", "test"))
    if train.isEmpty():
        chance = test.withColumn("p1", F.lit(0.5))
    else:
        chance = class1_probability(hashed_logistic("tokens", numbers).fit(train).transform(test))
    probability = F.round("p1", 6)
    return chance.select("business_id", F.col("target").alias("label"), probability.alias("probability"),
                         (probability > 0.5).cast("double").alias("prediction"))
