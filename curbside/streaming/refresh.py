"""Batch-by-batch maintenance of the flags table and the base table.

Arriving activity is merged into keyed tables instead of rebuilding them:

* the flags table keeps one row per business whose 0/1 flags are summed over
  every row merged so far;
* the base table keeps a summed table of per-business partials (sums, counts,
  flags, and one increment per first-seen tip date, reviewer and review); a
  batch adds its own increments and rebuilds only the businesses it touches
  from their partials.  Partials and the history of first-seen values lie in
  buckets by business, and a batch reads only the buckets it touches.

Batches carry ids.  A batch already merged is skipped, so rerunning a merge
changes nothing; merges never delete files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.columns import binary_flag
from curbside.operators.clean import fill_numeric, fit_modes
from curbside.operators.summarize import flag_summary
from curbside.plans.base_table import build_base_table, clean_business, rows_from_summaries
from curbside.session import write_table
from curbside.sources.tables import FLAG_COLUMNS, HOURS_COLUMNS, SCHEMAS
from curbside.streaming.batches import BatchTable, KeyedTable, buckets_with
from curbside.streaming.ingest import StreamJob

KEY = "business_id"
ACTIVITY_TABLES = ("tip", "checkin", "covid_flags", "review")
FLAGS_SCHEMA = "business_id string, " + ", ".join(f"{c} bigint" for c in FLAG_COLUMNS)


def upsert_flags(spark: SparkSession, batches: Iterable[tuple[int, DataFrame]], target: str) -> DataFrame:
    """Merge service-flag batches (raw text rows) into a one-row-per-business
    table of summed 0/1 flags; returns the table after the last batch."""
    table = KeyedTable(spark, f"{target.rstrip('/')}/flags", FLAGS_SCHEMA, key=[KEY],
                       combine={c: F.sum for c in FLAG_COLUMNS})
    for batch_id, rows in batches:
        table.merge(flag_summary(rows), batch_id)
    return table.read()


# Per-business increments carried by the refreshes, all summed.
PARTIALS = {
    "compliment_count": "bigint", "new_tip_dates": "bigint", "checkin_count": "bigint",
    **{c: "bigint" for c in FLAG_COLUMNS},
    "cool": "bigint", "funny": "bigint", "useful": "bigint", "star_sum": "double", "star_n": "bigint",
    "new_users": "bigint", "new_reviews": "bigint",
}


def _increments(rows: DataFrame, values: dict) -> DataFrame:
    """``rows`` as increment rows: the given columns set, every other partial null."""
    return rows.select(KEY, *[(values[c] if c in values else F.lit(None)).cast(t).alias(c)
                              for c, t in PARTIALS.items()])


PARTIALS_SCHEMA = "business_id string, " + ", ".join(f"{c} {t}" for c, t in PARTIALS.items())

# First-seen increments: partial -> (activity table, column whose distinct
# values per business it counts).
FIRST_SEEN = {"new_tip_dates": ("tip", "date"), "new_users": ("review", "user_id"),
              "new_reviews": ("review", "review_id")}
PAIR_KEY = [KEY, "kind", "value"]
PAIRS_SCHEMA = "business_id string, kind string, value string, batch bigint"


def row_increments(table: str, rows: DataFrame) -> DataFrame:
    """One summed increment row per activity row of ``table``, without the
    first-seen counts."""
    if table == "tip":
        return _increments(rows, {"compliment_count": F.col("compliment_count")})
    if table == "checkin":
        return _increments(rows, {
            "checkin_count": F.when(F.col("date").isNotNull(), F.lit(1)).otherwise(F.lit(0))})
    if table == "covid_flags":
        return _increments(rows, {c: binary_flag(F.col(c)) for c in FLAG_COLUMNS})
    return _increments(rows, {
        "cool": F.col("cool"), "funny": F.col("funny"), "useful": F.col("useful"),
        "star_sum": F.col("stars"),
        "star_n": F.when(F.col("stars").isNotNull(), F.lit(1)).otherwise(F.lit(0))})


def distinct_pairs(spark: SparkSession, rows: dict[str, DataFrame]) -> DataFrame:
    """(business_id, kind, value): the distinct values behind each first-seen count."""
    out = spark.createDataFrame([], "business_id string, kind string, value string")
    for kind, (table, column) in FIRST_SEEN.items():
        if table in rows:
            out = out.unionByName(rows[table].where(F.col(column).isNotNull()).select(
                KEY, F.lit(kind).alias("kind"), F.col(column).cast("string").alias("value")))
    return out.distinct()


def summed_increments(rows: dict[str, DataFrame], new_pairs: DataFrame) -> DataFrame:
    """One row of summed partials per business touched by ``rows``; first-seen
    counts come from ``new_pairs``."""
    parts = [row_increments(table, df) for table, df in rows.items()]
    parts.append(_increments(new_pairs, {kind: F.when(F.col("kind") == kind, F.lit(1)).otherwise(F.lit(0))
                                         for kind in FIRST_SEEN}))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.groupBy(KEY).agg(*[F.sum(c).alias(c) for c in PARTIALS])


class BaseTableRefresh:
    """The base table kept current as activity arrives in batches."""

    def __init__(self, spark: SparkSession, business: DataFrame, target: str):
        self.spark = spark
        self.business = business
        self.target = target.rstrip("/")
        self.modes_table = BatchTable(spark, f"{self.target}/hours_modes",
                                      "column_name string, value string")
        self.table = KeyedTable(spark, f"{self.target}/base_table", self._schema(), key=[KEY])
        self.partials = KeyedTable(spark, f"{self.target}/partials", PARTIALS_SCHEMA,
                                   key=[KEY], combine={c: F.sum for c in PARTIALS}, bucketed=True)
        self.seen = BatchTable(spark, f"{self.target}/seen_pairs", PAIRS_SCHEMA, bucket_by=KEY)
        self._modes: dict | None = None

    def _schema(self):
        empty = {t: self.spark.createDataFrame([], SCHEMAS[t]) for t in ACTIVITY_TABLES}
        return build_base_table(self.business.limit(0), empty["tip"], empty["checkin"],
                                empty["covid_flags"], empty["review"],
                                modes={c: None for c in HOURS_COLUMNS}).schema

    def modes(self) -> dict:
        """Weekday modes of all businesses, fitted once and stored with the table."""
        if self._modes is None:
            if not self.modes_table.committed():
                fitted = fit_modes(self.business, HOURS_COLUMNS)
                self.modes_table.write(self.spark.createDataFrame(
                    list(fitted.items()), "column_name string, value string"), 0)
            self._modes = {r["column_name"]: r["value"] for r in self.modes_table.read_snapshot().collect()}
        return self._modes

    def start(self) -> None:
        """The table before any activity: every kept business with zero counts."""
        if 0 in self.table.committed():
            return
        empty = {t: self.spark.createDataFrame([], SCHEMAS[t]) for t in ACTIVITY_TABLES}
        initial = build_base_table(self.business, empty["tip"], empty["checkin"],
                                   empty["covid_flags"], empty["review"], self.modes())
        self.table.merge(initial, 0)

    def _new_pairs(self, batch_id: int, rows: dict[str, DataFrame]) -> DataFrame:
        """The batch's (business, kind, value) pairs not seen in earlier batches.

        The batch's pairs are written first, so the semi join below knows their
        size: a small batch is broadcast against the pair history, of which only
        the buckets of its businesses are scanned, and none shuffled.  Earlier batches
        are those with a smaller id, so a replayed batch finds the same new pairs.
        """
        pairs = distinct_pairs(self.spark, rows)
        pairs = write_table(pairs, f"{self.target}/batch_pairs/b{batch_id:012d}-{uuid.uuid4().hex[:8]}")
        history = self.seen.read_appended(buckets_with(pairs, KEY)).where(F.col("batch") < batch_id)
        known = history.join(pairs, PAIR_KEY, "left_semi")
        return pairs.join(known, PAIR_KEY, "left_anti")

    def merge(self, batch_id: int, batch: dict[str, DataFrame]) -> bool:
        """Merge one batch (activity table name -> rows); ids start at 1.
        Returns False when the batch was merged before."""
        if batch_id < 1:
            raise ValueError("batch ids start at 1; 0 is the table before any activity")
        self.start()
        if batch_id in self.table.committed():
            return False
        rows = {name: df.where(F.col(KEY).isNotNull()) for name, df in batch.items()
                if name in ACTIVITY_TABLES and df is not None}
        # Each step is skipped when a replay finds it committed, and recomputes
        # the same rows otherwise.
        if batch_id not in self.seen.committed():
            self.seen.write(self._new_pairs(batch_id, rows).withColumn("batch", F.lit(batch_id).cast("long")),
                            batch_id)
        if batch_id not in self.partials.committed():
            fresh_pairs = self.seen.read_batch(batch_id)
            self.partials.merge(summed_increments(rows, fresh_pairs), batch_id)
        # The touched keys are the keys of the batch's written partials delta,
        # one row per business: read from files they carry their size, so each
        # semi join below broadcasts them only under
        # spark.sql.autoBroadcastJoinThreshold and otherwise shuffles.
        touched = self.partials.delta(batch_id).select(KEY)
        scoped = self.partials.read(buckets_with(touched, KEY)).join(touched, KEY, "left_semi")
        kept = clean_business(self.business, modes=self.modes()).join(touched, KEY, "left_semi")
        fresh = rows_from_summaries(kept, summaries_from_partials(scoped))
        return self.table.merge(fill_numeric(fresh, 0), batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


def refresh_base_table(spark: SparkSession, business: DataFrame,
                       batches: Iterable[tuple[int, dict[str, DataFrame]]], target: str) -> DataFrame:
    """Merge every batch in order and return the base table after the last one."""
    refresh = BaseTableRefresh(spark, business, target)
    refresh.start()
    for batch_id, batch in batches:
        refresh.merge(batch_id, batch)
    return refresh.read()


def _first_seen(rows: DataFrame, value: str, flag: str) -> DataFrame:
    """One increment of ``flag`` the first time each (business, value) pair
    appears; the stream's deduplication state remembers pairs across batches."""
    pairs = rows.where(F.col(value).isNotNull()).dropDuplicates([KEY, value])
    return _increments(pairs, {flag: F.lit(1)})


def summaries_from_partials(partials: DataFrame) -> list[DataFrame]:
    """The four per-business summaries of the base table, from summed partials."""
    tip = partials.select(KEY, "compliment_count", F.col("new_tip_dates").alias("tips_count"))
    checkin = partials.select(KEY, "checkin_count")
    flags = partials.select(KEY, *[F.col(c).alias("label" if c == "delivery_or_takeout" else c)
                                   for c in FLAG_COLUMNS])
    review = partials.select(
        KEY, F.col("cool").alias("number_of_cool_votes"), F.col("funny").alias("number_of_funny_votes"),
        F.col("useful").alias("number_of_useful_votes"),
        F.try_divide(F.col("star_sum"), F.col("star_n").cast("double")).alias("avg_stars"),
        F.col("new_users").alias("number_user_id"), F.col("new_reviews").alias("number_reviews"))
    return [tip, checkin, flags, review]


def refresh_base_table_stream(spark: SparkSession, business: DataFrame, sources: dict[str, str],
                              target: str) -> DataFrame:
    """Keep the base table current from arriving activity files.

    ``sources`` maps each activity table (tip, checkin, covid_flags, review) to
    a folder or glob of Parquet files; each run merges the files that arrived
    since the last run and stops.  Every activity row becomes a per-business
    increment (sums, counts, flags, and one for each first-seen tip date,
    reviewer and review), increments are added to a summed table of partials,
    and only the businesses a batch touches are rebuilt, from their partials.
    A batch therefore costs in proportion to its rows and the businesses it
    touches, never to the activity merged before it.  Returns the base table.
    """
    job = StreamJob(spark, target)
    refresh = BaseTableRefresh(spark, business, job.target)
    refresh.start()
    partials = refresh.partials
    streams = {t: job.source(path, t).where(F.col(KEY).isNotNull()) for t, path in sources.items()}
    parts = [row_increments(t, rows) for t, rows in streams.items()]
    parts += [_first_seen(streams[table], column, kind)
              for kind, (table, column) in FIRST_SEEN.items() if table in streams]
    increments = parts[0]
    for part in parts[1:]:
        increments = increments.unionByName(part)
    kept = clean_business(business, modes=refresh.modes())

    def handle(batch: DataFrame, batch_id: int) -> None:
        step = batch_id + 1  # batch 0 of the base table is the table before any activity
        if step in refresh.table.committed():
            return
        partials.merge(batch.groupBy(KEY).agg(*[F.sum(c).alias(c) for c in PARTIALS]), step)
        # The written delta holds one row per touched business.
        touched = partials.delta(step).select(KEY)
        scoped = partials.read(buckets_with(touched, KEY)).join(touched, KEY, "left_semi")
        fresh = rows_from_summaries(kept.join(touched, KEY, "left_semi"), summaries_from_partials(scoped))
        refresh.table.merge(fill_numeric(fresh, 0), step)

    query = (increments.writeStream.outputMode("append").foreachBatch(handle)
             .option("checkpointLocation", job.checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return refresh.read()
