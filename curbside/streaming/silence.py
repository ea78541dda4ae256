"""Businesses whose check-ins have stopped, watched as check-ins stream in.

Four kept tables carry the watch from batch to batch:

* ``days``: each business's distinct check-in days, in buckets;
* ``rhythms``: per business its last day, usual gap and the day on which its silence
  becomes unusual.  A batch works these out anew for the businesses it has rows of;
* ``clock``: the latest check-in day of all businesses.  It moves on with any business's
  rows, so a business that sends nothing more is still found silent;
* ``alerts``: a row whenever an alert is raised or withdrawn.

Everything follows from the days seen so far, not from the order in which they came: a late
check-in counts like one in time, and a batch that is played again after a failure changes
nothing that it had written before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.functions.columns import parse_time
from curbside.streaming.batches import BatchTable, KeyedTable, buckets_with
from curbside.streaming.ingest import StreamJob

KEY = "business_id"
#: Check-in days that a business needs before it has a rhythm.
FEWEST_DAYS = 5
#: A silence is unusual from this many days on, if it also exceeds this many usual gaps.
SILENT_DAYS = 30
SILENT_GAPS = 5


def rhythms_of(days: DataFrame) -> DataFrame:
    """Per business of distinct (business_id, day): last day, usual gap and ``alert_day``, the
    first day on which its silence is unusual (null with too few days).

    A business has at most one row per day of the calendar, however busy it is.
    """
    gap = F.datediff("day", F.lag("day").over(Window.partitionBy(KEY).orderBy("day")))
    known = (days.withColumn("gap", gap).groupBy(KEY)
             .agg(F.max("day").alias("last_day"), F.median("gap").alias("usual_gap"), F.count("*").alias("n")))
    wait = F.greatest(F.lit(SILENT_DAYS), F.floor(F.col("usual_gap") * SILENT_GAPS) + 1).cast("int")
    return known.select(KEY, "last_day", "usual_gap",
                        F.when(F.col("n") >= FEWEST_DAYS, F.date_add("last_day", wait)).alias("alert_day"))


class SilenceWatch:
    """The kept tables below ``folder`` and what a batch of check-ins does to them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.days = KeyedTable(spark, f"{folder}/days", "business_id string, day date", key=[KEY, "day"], combine={},
                               bucketed=True)
        self.rhythms = KeyedTable(spark, f"{folder}/rhythms",
                                  "business_id string, last_day date, usual_gap double, alert_day date", key=[KEY])
        self.clock = BatchTable(spark, f"{folder}/clock", "today date")
        self.alerts = KeyedTable(spark, f"{folder}/alerts", "business_id string, silent boolean, today date", key=[KEY])

    def today(self):
        """The latest check-in day so far; None before the first."""
        row = self.clock.read_snapshot().first()
        return row and row["today"]

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Take in check-ins, then raise the alerts that are due and withdraw those that ended."""
        day = F.to_date(parse_time(F.col("date")))
        seen = batch.select(KEY, day.alias("day")).where(F.col(KEY).isNotNull() & F.col("day").isNotNull())
        self.days.merge(seen.distinct(), batch_id)
        # From here on the batch is read as it was written.
        new = self.days.delta(batch_id)
        touched = new.select(KEY).distinct()
        known = self.days.read(buckets_with(touched, KEY)).join(touched, KEY, "left_semi")
        self.rhythms.merge(rhythms_of(known), batch_id)
        self.clock.write(new.agg(F.greatest(F.max("day"), F.lit(self.today()).cast("date")).alias("today")), batch_id)
        self.alerts.merge(self._changes(), batch_id)

    def _changes(self) -> DataFrame:
        """Alerts to raise and to withdraw, as (business_id, silent, today)."""
        today = F.lit(self.today()).cast("date")
        due = self.rhythms.read().where(F.col("alert_day") <= today).select(KEY, F.lit(True).alias("due"))
        raised = self.alerts.read().where("silent").select(KEY, "silent")
        return (due.join(raised, KEY, "full").where("due IS NULL OR silent IS NULL")
                .select(KEY, F.col("due").isNotNull().alias("silent"), today.alias("today")))

    def log(self) -> DataFrame:
        """Every alert raised (``silent``) or withdrawn, with the day on which it was."""
        return self.alerts.deltas.read_appended().select(*self.alerts.columns)

    def silent(self) -> DataFrame:
        """Businesses with an alert now: last check-in day, usual gap and days since."""
        today = F.lit(self.today()).cast("date")
        return (self.alerts.read().where("silent").select(KEY).join(self.rhythms.read(), KEY)
                .select(KEY, "last_day", "usual_gap", F.datediff(today, "last_day").alias("days_silent")))


def watch_silence(spark: SparkSession, source_dir: str, target: str, file_glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Watch a stream of check-ins; returns the businesses that are unusually silent at its end.

    Rows without a business or a real time don't count.
    """
    job = StreamJob(spark, target)
    watch = SilenceWatch(spark, job.target)
    job.run(job.source(source_dir, "checkin", file_glob, max_files_per_trigger), watch.add)
    return watch.silent()
