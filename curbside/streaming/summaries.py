"""Running per-business summaries maintained from activity streams.

* Check-in counts use Structured Streaming's own state: a streaming
  ``groupBy(business_id)`` whose updated totals are upserted each batch.
* Review and tip summaries need exact distinct counts, which streaming
  aggregation does not offer.  The stream's own deduplication state marks the
  first time each (business, value) pair appears; each batch then adds, per
  business, its sums and its count of first-seen pairs to a summed keyed
  table, so a batch costs in proportion to its own rows.
* Daily check-in counts close each day once the event-time watermark passes
  it; rows later than the allowance are dropped by Spark.

Every table is a ``KeyedTable`` (a base plus per-batch deltas merged on read),
so a batch writes only its own rows, a restarted job neither loses nor repeats
a batch, and all merges are associative, so the result does not depend on how
the stream was cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.functions.columns import parse_time
from curbside.streaming.batches import KeyedTable
from curbside.streaming.ingest import StreamJob

KEY = "business_id"


def checkin_counts(spark: SparkSession, source_dir: str, target: str, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Running check-ins with a date per business; returns the counts table."""
    job = StreamJob(spark, target)
    table = KeyedTable(spark, f"{job.target}/checkin_counts", "business_id string, checkin_count bigint",
                       key=[KEY])
    stream = job.source(source_dir, "checkin", file_glob, max_files_per_trigger)
    running = (stream.where(F.col(KEY).isNotNull()).groupBy(KEY)
               .agg(F.count("date").alias("checkin_count")))

    def handle(updated: DataFrame, batch_id: int) -> None:
        table.merge(updated, batch_id)

    query = (running.writeStream.outputMode("update").foreachBatch(handle)
             .option("checkpointLocation", job.checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return table.read()


def _first_seen(rows: DataFrame, value: str, flag: str, columns: dict) -> DataFrame:
    """Rows marking the first time each (business, value) pair is seen.

    ``dropDuplicates`` keeps the pairs seen so far in the stream's state store,
    so a pair counts once however many batches repeat it.
    """
    pairs = rows.where(F.col(value).isNotNull()).dropDuplicates([KEY, value])
    return pairs.select(KEY, *[F.lit(1 if c == flag else None).cast(t).alias(c) for c, t in columns.items()])


def _run_increments(job: StreamJob, increments: DataFrame, totals: KeyedTable) -> None:
    """Sum each batch's increments per business and add them to ``totals``."""
    sums = [c for c in increments.columns if c != KEY]

    def handle(batch: DataFrame, batch_id: int) -> None:
        totals.merge(batch.groupBy(KEY).agg(*[F.sum(c).alias(c) for c in sums]), batch_id)

    query = (increments.writeStream.outputMode("append").foreachBatch(handle)
             .option("checkpointLocation", job.checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


REVIEW_INCREMENTS = {"cool": "bigint", "funny": "bigint", "useful": "bigint", "star_sum": "double",
                     "star_n": "bigint", "new_users": "bigint", "new_reviews": "bigint"}


def review_summaries(spark: SparkSession, source_dir: str, target: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-business vote totals, mean stars and exact distinct reviewer and
    review counts from a review stream; returns the summary table.

    Every row adds its votes and stars; the first row of each (business,
    reviewer) and (business, review) pair adds one to the distinct counts.
    """
    job = StreamJob(spark, target)
    totals = KeyedTable(spark, f"{job.target}/totals",
                        "business_id string, " + ", ".join(f"{c} {t}" for c, t in REVIEW_INCREMENTS.items()),
                        key=[KEY], combine={c: F.sum for c in REVIEW_INCREMENTS})
    rows = job.source(source_dir, "review", file_glob, max_files_per_trigger).where(F.col(KEY).isNotNull())
    votes = rows.select(KEY, F.col("cool").cast("bigint").alias("cool"),
                        F.col("funny").cast("bigint").alias("funny"),
                        F.col("useful").cast("bigint").alias("useful"),
                        F.col("stars").alias("star_sum"),
                        F.when(F.col("stars").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("star_n"),
                        F.lit(0).cast("bigint").alias("new_users"), F.lit(0).cast("bigint").alias("new_reviews"))
    increments = (votes
                  .unionByName(_first_seen(rows, "user_id", "new_users", REVIEW_INCREMENTS))
                  .unionByName(_first_seen(rows, "review_id", "new_reviews", REVIEW_INCREMENTS)))
    _run_increments(job, increments, totals)
    return totals.read().select(
        KEY, F.col("cool").alias("number_of_cool_votes"), F.col("funny").alias("number_of_funny_votes"),
        F.col("useful").alias("number_of_useful_votes"),
        F.try_divide(F.col("star_sum"), F.col("star_n").cast(T.DoubleType())).alias("avg_stars"),
        F.coalesce("new_users", F.lit(0)).cast(T.LongType()).alias("number_user_id"),
        F.coalesce("new_reviews", F.lit(0)).cast(T.LongType()).alias("number_reviews"))


TIP_INCREMENTS = {"compliment_count": "bigint", "new_dates": "bigint"}


def tip_summaries(spark: SparkSession, source_dir: str, target: str, file_glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-business compliment totals and distinct tip dates from a tip
    stream; returns the summary table."""
    job = StreamJob(spark, target)
    totals = KeyedTable(spark, f"{job.target}/totals",
                        "business_id string, compliment_count bigint, new_dates bigint",
                        key=[KEY], combine={c: F.sum for c in TIP_INCREMENTS})
    rows = job.source(source_dir, "tip", file_glob, max_files_per_trigger).where(F.col(KEY).isNotNull())
    compliments = rows.select(KEY, F.col("compliment_count").cast("bigint").alias("compliment_count"),
                              F.lit(0).cast("bigint").alias("new_dates"))
    increments = compliments.unionByName(_first_seen(rows, "date", "new_dates", TIP_INCREMENTS))
    _run_increments(job, increments, totals)
    return totals.read().select(KEY, "compliment_count",
                                F.coalesce("new_dates", F.lit(0)).cast(T.LongType()).alias("tips_count"))


def daily_checkin_counts(spark: SparkSession, source_dir: str, target: str, lateness: str = "30 days",
                         file_glob: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Check-ins per business per UTC day.  A day stays open until the
    watermark (latest check-in time seen minus ``lateness``) passes its end;
    rows for closed days are dropped.  Returns (business_id, day, checkin_count)."""
    job = StreamJob(spark, target)
    table = KeyedTable(spark, f"{job.target}/daily",
                       "business_id string, day date, checkin_count bigint", key=[KEY, "day"])
    stream = job.source(source_dir, "checkin", file_glob, max_files_per_trigger)
    timed = (stream.withColumn("checkin_time", parse_time(F.col("date")))
             .where(F.col(KEY).isNotNull() & F.col("checkin_time").isNotNull()))
    counts = (timed.withWatermark("checkin_time", lateness)
              .groupBy(KEY, F.window("checkin_time", "1 day"))
              .agg(F.count(F.lit(1)).alias("checkin_count"))
              .select(KEY, F.to_date(F.col("window.start")).alias("day"), "checkin_count"))

    def handle(updated: DataFrame, batch_id: int) -> None:
        table.merge(updated, batch_id)

    query = (counts.writeStream.outputMode("update").foreachBatch(handle)
             .option("checkpointLocation", job.checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return table.read()
