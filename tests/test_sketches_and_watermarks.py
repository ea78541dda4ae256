"""Sketch estimates against exact counts, and watermark behaviour of the daily
check-in counts on made-up rows."""

import tempfile

from pyspark.sql import functions as F

from curbside.operators.summarize import approx_review_reach, review_summary
from curbside.sources.tables import read_table
from curbside.streaming.summaries import daily_checkin_counts

from .conftest import data_dir


def test_sketches_stay_within_stated_error(spark):
    review = read_table(spark, data_dir("sf0.01"), "review")
    exact = review_summary(review).select("business_id", "number_user_id", "number_reviews")
    approx = approx_review_reach(review)
    rows = exact.join(approx, "business_id").collect()
    errors = [abs(r.approx_users - r.number_user_id) / max(r.number_user_id, 1) for r in rows] + \
             [abs(r.approx_reviews - r.number_reviews) / max(r.number_reviews, 1) for r in rows]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)
    doubled = approx_review_reach(review.unionByName(review))
    assert sorted(map(tuple, doubled.collect())) == sorted(map(tuple, approx.collect()))


def test_daily_counts_drop_rows_later_than_the_allowance(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up check-ins: the second file moves event time forward by 40 days,
    # the third brings one row for a closed day and one within the allowance.
    parts = [
        [("b1", "2020-01-01 10:00:00"), ("b1", "2020-01-01 11:00:00"), ("b2", "2020-01-02 09:00:00")],
        [("b1", "2020-02-10 10:00:00")],
        [("b1", "2020-01-01 12:00:00"), ("b2", "2020-02-05 08:00:00")],
    ]
    # One file per run, restarting in between: the watermark is kept in the
    # stream's checkpoint, so the restart still knows which days are closed.
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, "business_id string, date string").coalesce(1) \
            .write.parquet(f"{folder}/src/p{i}")
        out = daily_checkin_counts(spark, f"{folder}/src/*", f"{folder}/out", lateness="7 days")
    got = {(r.business_id, str(r.day)): r.checkin_count for r in out.collect()}
    assert got == {("b1", "2020-01-01"): 2, ("b2", "2020-01-02"): 1, ("b1", "2020-02-10"): 1,
                   ("b2", "2020-02-05"): 1}
    assert out.where(F.col("checkin_count") <= 0).count() == 0
