"""Stream ingestion of reviews, check-ins and tips into keyed tables.

Each stream reads Parquet files from a folder as they arrive, checks every row,
sends invalid rows with a reason to a quarantine table, and merges valid rows
into its table inside ``foreachBatch``.  The stream's checkpoint records which
files each batch read and the batch log of ``BatchTable`` records which batches
were merged, so a stopped job restarts where it left off: no row is lost and no
row is merged twice.

Tables are ``KeyedTable``s: each batch appends its rows as a delta and reads
merge the deltas per key (latest version of a review, or each distinct row
once), so a batch costs in proportion to its own rows, and the final table is
the same however the input is cut into batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.functions.columns import parse_time
from curbside.sources.tables import SCHEMAS
from curbside.streaming.batches import BatchTable, KeyedTable

REVIEW_COLUMNS = ("review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text", "date")
REVIEW_SCHEMA = ("review_id string, user_id string, business_id string, stars double, useful bigint, "
                 "funny bigint, cool bigint, text string, date timestamp")
CHECKIN_SCHEMA = "business_id string, checkin_time timestamp"
TIP_SCHEMA = ("user_id string, business_id string, text string, tip_time timestamp, "
              "compliment_count bigint")


def _quarantine_schema(table: str) -> T.StructType:
    return T.StructType(SCHEMAS[table].fields + [T.StructField("reason", T.StringType(), True)])


def first_reason(checks: list[tuple[Column, str]]) -> Column:
    """The reason of the first failed check, or null for a valid row."""
    out = F.lit(None).cast(T.StringType())
    for failed, reason in reversed(checks):
        out = F.when(failed, F.lit(reason)).otherwise(out)
    return out


def review_checks(df: DataFrame) -> DataFrame:
    """Raw review rows with ``ts`` (parsed date) and ``reason`` (null when valid)."""
    ts = parse_time(F.col("date"))
    stars = F.col("stars")
    return df.withColumn("ts", ts).withColumn("reason", first_reason([
        (F.col("review_id").isNull(), "null review_id"),
        (F.col("user_id").isNull(), "null user_id"),
        (F.col("business_id").isNull(), "null business_id"),
        (stars.isNotNull() & ~stars.between(1.0, 5.0), "stars out of range"),
        (F.col("ts").isNull(), "unparseable date"),
    ]))


def checkin_checks(df: DataFrame) -> DataFrame:
    return df.withColumn("ts", parse_time(F.col("date"))).withColumn("reason", first_reason([
        (F.col("business_id").isNull(), "null business_id"),
        (F.col("date").isNull(), "null date"),
        (F.col("ts").isNull(), "unparseable date"),
    ]))


def tip_checks(df: DataFrame) -> DataFrame:
    return df.withColumn("ts", parse_time(F.col("date"))).withColumn("reason", first_reason([
        (F.col("user_id").isNull(), "null user_id"),
        (F.col("business_id").isNull(), "null business_id"),
        (F.col("compliment_count").isNull(), "null compliment_count"),
        (F.col("compliment_count") < 0, "negative compliment_count"),
        (F.col("ts").isNull(), "unparseable date"),
    ]))


def latest_per_key(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per ``key``: the greatest by ``order`` then by all other columns.

    A grouped ``max`` of a struct aggregates partially in each task, so a key
    with many versions never gathers them in one place.
    """
    rest = [c for c in rows.columns if c != key and c not in order]
    best = rows.groupBy(key).agg(F.max(F.struct(*order, *rest)).alias("_m"))
    return best.select(key, *[F.col(f"_m.{c}").alias(c) for c in order + rest])


def distinct_table(spark: SparkSession, path: str, schema: str) -> KeyedTable:
    """A table of distinct rows: every column is part of the key."""
    columns = [f.name for f in spark.createDataFrame([], schema).schema.fields]
    return KeyedTable(spark, path, schema, key=columns, combine={})


class StreamJob:
    """Folders of one stream: its table, quarantine and checkpoint."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.target = target.rstrip("/")
        self.checkpoint = f"{self.target}/_checkpoint"

    def source(self, source_dir: str, table: str, file_glob: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
        reader = self.spark.readStream.schema(SCHEMAS[table])
        if file_glob:
            reader = reader.option("pathGlobFilter", file_glob)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(source_dir)

    def run(self, stream: DataFrame, handle_batch, available_now: bool = True):
        """Run ``handle_batch(df, batch_id)`` over the stream; with
        ``available_now`` process what is there and stop."""
        writer = stream.writeStream.foreachBatch(handle_batch).option(
            "checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        query = writer.start()
        if available_now:
            query.awaitTermination()
        return query


def ingest_reviews(spark: SparkSession, source_dir: str, target: str, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge a review stream into a table keyed by review_id, keeping each
    review's latest version (latest date, then greatest text); returns the table."""
    job = StreamJob(spark, target)
    table = KeyedTable(spark, f"{job.target}/review", REVIEW_SCHEMA, key=["review_id"],
                       order=["date", "text", "user_id", "business_id", "stars", "useful", "funny", "cool"])
    quarantine = BatchTable(spark, f"{job.target}/quarantine", _quarantine_schema("review"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = review_checks(batch).persist()
        quarantine.write(checked.where(F.col("reason").isNotNull()), batch_id)
        valid = checked.where(F.col("reason").isNull()).withColumn("date", F.col("ts"))
        latest = latest_per_key(valid.select(*REVIEW_COLUMNS), "review_id", ["date", "text"])
        table.merge(latest, batch_id)
        checked.unpersist()

    job.run(job.source(source_dir, "review", file_glob, max_files_per_trigger), handle)
    return table.read()


def ingest_checkins(spark: SparkSession, source_dir: str, target: str, file_glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Append valid check-ins with parsed times, each distinct (business, time)
    once; returns the table."""
    job = StreamJob(spark, target)
    table = distinct_table(spark, f"{job.target}/checkin", CHECKIN_SCHEMA)
    quarantine = BatchTable(spark, f"{job.target}/quarantine", _quarantine_schema("checkin"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = checkin_checks(batch).persist()
        quarantine.write(checked.where(F.col("reason").isNotNull()), batch_id)
        valid = checked.where(F.col("reason").isNull()).select(
            "business_id", F.col("ts").alias("checkin_time"))
        table.merge(valid.distinct(), batch_id)
        checked.unpersist()

    job.run(job.source(source_dir, "checkin", file_glob, max_files_per_trigger), handle)
    return table.read()


def ingest_tips(spark: SparkSession, source_dir: str, target: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Append valid tips with parsed times, each distinct row once; returns the table."""
    job = StreamJob(spark, target)
    table = distinct_table(spark, f"{job.target}/tip", TIP_SCHEMA)
    quarantine = BatchTable(spark, f"{job.target}/quarantine", _quarantine_schema("tip"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = tip_checks(batch).persist()
        quarantine.write(checked.where(F.col("reason").isNotNull()), batch_id)
        valid = checked.where(F.col("reason").isNull()).select(
            "user_id", "business_id", "text", F.col("ts").alias("tip_time"), "compliment_count")
        table.merge(valid.distinct(), batch_id)
        checked.unpersist()

    job.run(job.source(source_dir, "tip", file_glob, max_files_per_trigger), handle)
    return table.read()
