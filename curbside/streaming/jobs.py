"""Stream jobs over the tables folder: each reads one table's Parquet file(s)
as a stream and writes its result below a fresh run folder of the shared
checkpoint folder.  ``max_files_per_trigger`` cuts a folder of many files into
several micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbside.session import run_folder
from curbside.sources.tables import stream_path
from curbside.streaming.ingest import ingest_checkins, ingest_reviews, ingest_tips
from curbside.streaming.silence import FEWEST_DAYS, SILENT_DAYS, SILENT_GAPS, watch_silence
from curbside.streaming.summaries import (
    checkin_counts, daily_checkin_counts, review_summaries, tip_summaries,
)


def review_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Reviews streamed into a table keyed by review_id, latest version kept."""
    return ingest_reviews(spark, stream_path(root, "review"), run_folder(spark, "review_stream"))


def checkin_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Check-ins streamed into a table of distinct (business, time) rows."""
    return ingest_checkins(spark, stream_path(root, "checkin"), run_folder(spark, "checkin_stream"))


def tip_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Tips streamed into a table of distinct valid rows."""
    return ingest_tips(spark, stream_path(root, "tip"), run_folder(spark, "tip_stream"))


def checkin_stream_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running check-in count per business from the check-in stream."""
    return checkin_counts(spark, stream_path(root, "checkin"), run_folder(spark, "checkin_counts"))


def review_stream_business_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-business review summary maintained from the review stream."""
    return review_summaries(spark, stream_path(root, "review"), run_folder(spark, "review_summary_stream"))


def tip_stream_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-business tip summary maintained from the tip stream."""
    return tip_summaries(spark, stream_path(root, "tip"), run_folder(spark, "tip_summary_stream"))


def checkin_daily_watermark_counts(spark: SparkSession, root: str) -> DataFrame:
    """Check-ins per business per day, each day closed 30 days after the
    latest check-in time seen."""
    return daily_checkin_counts(spark, stream_path(root, "checkin"), run_folder(spark, "checkin_daily"))


def silent_business_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Businesses whose check-ins have stopped for unusually long, a sign that they closed."""
    return watch_silence(spark, stream_path(root, "checkin"), run_folder(spark, "silence_watch"))


_TS = "try_strptime(date, '%Y-%m-%d %H:%M:%S')"

REVIEW_STREAM_INGEST_SQL = f"""
WITH v AS (
  SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, {_TS} AS ts FROM review
  WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL
    AND (stars IS NULL OR (stars >= 1 AND stars <= 5)) AND {_TS} IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ts DESC, text DESC,
        user_id DESC NULLS LAST, business_id DESC NULLS LAST, stars DESC NULLS LAST,
        useful DESC NULLS LAST, funny DESC NULLS LAST, cool DESC NULLS LAST) AS rn FROM v)
SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, ts AS date FROM r WHERE rn = 1
"""

CHECKIN_STREAM_INGEST_SQL = f"""
SELECT DISTINCT business_id, {_TS} AS checkin_time FROM checkin
WHERE business_id IS NOT NULL AND {_TS} IS NOT NULL
"""

TIP_STREAM_INGEST_SQL = f"""
SELECT DISTINCT user_id, business_id, text, {_TS} AS tip_time, compliment_count FROM tip
WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND compliment_count >= 0 AND {_TS} IS NOT NULL
"""

CHECKIN_STREAM_COUNTS_SQL = """
SELECT business_id, count(date) AS checkin_count FROM checkin
WHERE business_id IS NOT NULL GROUP BY business_id
"""

REVIEW_STREAM_BUSINESS_SUMMARY_SQL = """
SELECT business_id, sum(cool)::BIGINT AS number_of_cool_votes,
       sum(funny)::BIGINT AS number_of_funny_votes, sum(useful)::BIGINT AS number_of_useful_votes,
       avg(stars) AS avg_stars, count(DISTINCT user_id) AS number_user_id,
       count(DISTINCT review_id) AS number_reviews
FROM review WHERE business_id IS NOT NULL GROUP BY business_id
"""

TIP_STREAM_SUMMARY_SQL = """
SELECT business_id, sum(compliment_count)::BIGINT AS compliment_count,
       count(DISTINCT date) AS tips_count
FROM tip WHERE business_id IS NOT NULL GROUP BY business_id
"""

SILENT_BUSINESS_ALERTS_SQL = f"""
WITH days AS (SELECT DISTINCT business_id, {_TS}::DATE AS day FROM checkin WHERE business_id IS NOT NULL AND {_TS} IS NOT NULL),
gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY business_id ORDER BY day) AS gap FROM days),
rhythms AS (SELECT business_id, max(day) AS last_day, median(gap)::DOUBLE AS usual_gap,
                   ((SELECT max(day) FROM days) - max(day))::INT AS days_silent
            FROM gaps GROUP BY business_id HAVING count(*) >= {FEWEST_DAYS})
SELECT * FROM rhythms WHERE days_silent >= {SILENT_DAYS} AND days_silent > {SILENT_GAPS} * usual_gap
"""
