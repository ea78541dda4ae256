"""Exact quantiles of many columns at once, and the limits they set for extreme values.

A quantile is the value at a known rank.  Each pass cuts the range of values that can still
hold it into buckets, counts the values per bucket, and keeps only the bucket that the rank
falls in, down to the values really found there.  A pass reads the values once for all
columns and shuffles counts alone; a few passes leave a single value whatever the number
of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.columns import quoted

#: Parts that a pass cuts a range of values into.
BUCKETS = 4096
#: A value this near to a limit does not count as beyond it.
TOLERANCE = 1e-9
_RANGES = "column_name string, percent int, place long, low double, high double"


def long_values(df: DataFrame, columns, prefix: str = "") -> DataFrame:
    """(column_name, value): the numbers in ``columns``, null and NaN left out."""
    entries = [F.struct(F.lit(prefix + c).alias("column_name"), quoted(c).cast("double").alias("value")) for c in columns]
    return df.select(F.inline(F.array(*entries))).where(F.col("value").isNotNull() & ~F.isnan("value"))


def exact_quantiles(values: DataFrame, percents) -> DataFrame:
    """(column_name, percent, n_values, quantile) of (column_name, value).

    A quantile is the smallest value that at least ``percent`` percent of the column's
    values do not exceed.  Columns without values give no row.  One row per column and
    percentage passes through the driver.
    """
    spark = values.sparkSession
    finite = F.when(F.abs("value") < float("inf"), F.col("value"))
    found = values.groupBy("column_name").agg(F.count("*").alias("n"), F.min(finite).alias("low"), F.max(finite).alias("high")).collect()
    counts = {row["column_name"]: row["n"] for row in found}
    left = [(row["column_name"], p, max(1, -(-row["n"] * p // 100)), row["low"], row["high"]) for row in found for p in percents]
    done = []
    width = F.col("high") - F.col("low")
    # Halves where the width itself is beyond the largest double.
    part = F.when(width < float("inf"), (F.col("value") - F.col("low")) / width).otherwise(
        (F.col("value") / 2 - F.col("low") / 2) / (F.col("high") / 2 - F.col("low") / 2))
    bucket = (F.when(F.abs("value") == float("inf"), F.signum("value") * BUCKETS)
              .when(width == 0, F.lit(0)).otherwise(F.least(F.floor(part * BUCKETS), F.lit(BUCKETS - 1)))).cast("int")
    running = Window.partitionBy("column_name", "percent").orderBy("bucket")
    first_pass = True
    while left:
        ranges = F.broadcast(spark.createDataFrame(left, _RANGES))
        held = values.join(ranges, "column_name")
        if not first_pass:
            held = held.where("value BETWEEN low AND high")
        rows = (held.groupBy("column_name", "percent", "place", bucket.alias("bucket"))
                .agg(F.count("*").alias("n"), F.min("value").alias("least"), F.max("value").alias("most"))
                .withColumn("upto", F.sum("n").over(running))
                .where("place > upto - n AND place <= upto").collect())
        left = [(r["column_name"], r["percent"], r["place"] - r["upto"] + r["n"], r["least"], r["most"])
                for r in rows if r["least"] < r["most"]]
        done += [(r["column_name"], r["percent"], counts[r["column_name"]], r["least"]) for r in rows if r["least"] == r["most"]]
        first_pass = False
    return spark.createDataFrame(done, "column_name string, percent int, n_values long, quantile double")


def extreme_values(values: DataFrame, columns, reach: float = 1.5) -> DataFrame:
    """Per column in ``columns`` how many values lie beyond its quartiles by more than
    ``reach`` times the distance between them: (column_name, n_values, q1, q3, lower_limit,
    upper_limit, n_low, n_high).

    A column without values has counts of 0 and no limits.
    """
    quartiles = exact_quantiles(values, (25, 75)).groupBy("column_name").agg(
        F.first("n_values").alias("n_values"), F.max(F.when(F.col("percent") == 25, F.col("quantile"))).alias("q1"),
        F.max(F.when(F.col("percent") == 75, F.col("quantile"))).alias("q3"))
    margin = reach * (F.col("q3") - F.col("q1"))
    limits = quartiles.withColumn("lower_limit", F.col("q1") - margin).withColumn("upper_limit", F.col("q3") + margin)
    # One row per column of the tables: a bounded broadcast.
    beyond = values.join(F.broadcast(limits), "column_name").groupBy("column_name").agg(
        F.count_if(F.col("value") < F.col("lower_limit") - TOLERANCE).alias("n_low"),
        F.count_if(F.col("value") > F.col("upper_limit") + TOLERANCE).alias("n_high"))
    names = values.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_values", "n_low", "n_high")]
    return names.join(limits, "column_name", "left").join(beyond, "column_name", "left").select(
        "column_name", counts[0], "q1", "q3", "lower_limit", "upper_limit", *counts[1:])
