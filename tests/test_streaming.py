"""Streams over small made-up rows split into several files, with a restart
between files: the final tables must equal the one-shot result."""

import datetime
import re
import tempfile

from pyspark.sql import functions as F

from curbside.operators.summarize import review_summary
from curbside.sources.tables import SCHEMAS
from curbside.streaming.batches import KeyedTable, buckets_with
from curbside.streaming.ingest import ingest_checkins, ingest_reviews
from curbside.streaming.refresh import upsert_flags
from curbside.streaming.summaries import checkin_counts, review_summaries

# Made-up review rows: repeats, an edited review, and invalid rows.
REVIEWS = [
    ("r1", "u1", "b1", 4.0, 1, 0, 0, "good", "2020-01-01 10:00:00"),
    ("r1", "u1", "b1", 4.0, 1, 0, 0, "good", "2020-01-01 10:00:00"),
    ("r2", "u2", "b1", 2.0, 0, 1, 0, "meh", "2020-02-01 10:00:00"),
    ("r2", "u2", "b1", 5.0, 3, 1, 2, "great after all", "2020-03-01 10:00:00"),
    ("r3", "u1", "b2", None, None, 0, 1, "None of it", "2019-05-05 05:05:05"),
    ("r4", None, "b2", 3.0, 0, 0, 0, "no user", "2020-01-01 10:00:00"),
    ("r5", "u3", "b2", 7.0, 0, 0, 0, "bad stars", "2020-01-01 10:00:00"),
    ("r6", "u3", "b3", 1.0, 0, 0, 0, "bad date", "2021-02-30 10:00:00"),
    ("r7", "u3", "b3", 1.0, 0, 0, 0, "", "2021-01-30 10:00:00"),
]
CHECKINS = [("b1", "2020-01-01 10:00:00"), ("b1", "2020-01-01 10:00:00"), ("b1", None),
            ("b2", "unknown"), ("b2", "1970-01-01 00:00:00"), ("b3", "2020-06-06 06:06:06"),
            ("b3", "")]


def write_parts(spark, rows, schema, folder, cuts, first=0):
    """Write ``rows`` cut at ``cuts`` as one file per part; returns a glob
    matching every part folder, which the stream re-evaluates each batch."""
    bounds = [0] + list(cuts) + [len(rows)]
    for i in range(len(bounds) - 1):
        part = rows[bounds[i]:bounds[i + 1]]
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{folder}/part{first + i}")
    return f"{folder}/*"


def test_review_ingest_survives_restart(spark):
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = REVIEWS
    glob = write_parts(spark, rows[:5], SCHEMAS["review"], source, [2, 3])
    ingest_reviews(spark, glob, target, max_files_per_trigger=1)
    write_parts(spark, rows[5:], SCHEMAS["review"], source, [], first=3)
    # The same files are listed again: the checkpoint skips those already merged.
    table = ingest_reviews(spark, glob, target, max_files_per_trigger=1)
    got = {r.review_id: (r.stars, r.text, r.date) for r in table.collect()}
    assert got == {
        "r1": (4.0, "good", datetime.datetime(2020, 1, 1, 10)),
        "r2": (5.0, "great after all", datetime.datetime(2020, 3, 1, 10)),
        "r3": (None, "None of it", datetime.datetime(2019, 5, 5, 5, 5, 5)),
        "r7": (1.0, "", datetime.datetime(2021, 1, 30, 10)),
    }
    quarantine = spark.read.parquet(f"{target}/quarantine/data/*")
    assert sorted(r.reason for r in quarantine.collect()) == [
        "null user_id", "stars out of range", "unparseable date"]


def test_checkin_ingest_and_counts_equal_one_shot(spark):
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = write_parts(spark, CHECKINS, SCHEMAS["checkin"], source, [1, 4])
    table = ingest_checkins(spark, source, tempfile.mkdtemp(prefix="run-", dir="/tmp"),
                            max_files_per_trigger=1)
    assert sorted((r.business_id, str(r.checkin_time)) for r in table.collect()) == [
        ("b1", "2020-01-01 10:00:00"), ("b2", "1970-01-01 00:00:00"), ("b3", "2020-06-06 06:06:06")]
    counts = checkin_counts(spark, source, tempfile.mkdtemp(prefix="run-", dir="/tmp"),
                            max_files_per_trigger=1)
    assert {r.business_id: r.checkin_count for r in counts.collect()} == {"b1": 2, "b2": 2, "b3": 2}


def test_review_summary_stream_equals_batch_summary(spark):
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = write_parts(spark, REVIEWS, SCHEMAS["review"], source, [1, 3, 6])
    streamed = review_summaries(spark, source, tempfile.mkdtemp(prefix="run-", dir="/tmp"),
                                max_files_per_trigger=1)
    batch = review_summary(spark.createDataFrame(REVIEWS, SCHEMAS["review"]))
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_flag_upsert_rerun_is_a_no_op(spark):
    schema = SCHEMAS["covid_flags"]
    rows = [("b1",) + ("FALSE",) * 8, ("b1",) + ("TRUE",) * 8, ("b2",) + (None,) * 8]
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = spark.createDataFrame(rows[:2], schema)
    second = spark.createDataFrame(rows[2:], schema)
    upsert_flags(spark, [(1, first), (2, second)], target)
    again = upsert_flags(spark, [(1, first), (2, second)], target)
    got = {r.business_id: r.delivery_or_takeout for r in again.collect()}
    assert got == {"b1": 1, "b2": 1}
    assert again.where(F.col("business_id") == "b1").first().grubhub_enabled == 1


def test_keyed_table_compaction_and_replays(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sums = KeyedTable(spark, f"{folder}/sums", "k string, n bigint", key=["k"],
                      combine={"n": F.sum}, compact_every=2)
    latest = KeyedTable(spark, f"{folder}/latest", "k string, v string", key=["k"], compact_every=2)
    batches = [[("a", 1), ("b", 2)], [("a", 3)], [("c", 5), ("a", 1)], [("b", 1)], [("a", 2)]]
    for i, rows in enumerate(batches):
        for _ in range(2):  # every batch is delivered twice, as after a failure
            sums.merge(spark.createDataFrame(rows, "k string, n bigint"), i)
            latest.merge(spark.createDataFrame([(k, f"{k}{i}") for k, _ in rows], "k string, v string"), i)
    assert {r.k: r.n for r in sums.read().collect()} == {"a": 7, "b": 3, "c": 5}
    assert {r.k: r.v for r in latest.read().collect()} == {"a": "a4", "b": "b3", "c": "c2"}
    assert len(sums.bases.committed()) == 2
    reopened = KeyedTable(spark, f"{folder}/sums", "k string, n bigint", key=["k"], combine={"n": F.sum})
    assert {r.k: r.n for r in reopened.read().collect()} == {"a": 7, "b": 3, "c": 5}


def test_review_summary_stream_survives_restart(spark):
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    glob = write_parts(spark, REVIEWS[:4], SCHEMAS["review"], source, [2])
    review_summaries(spark, glob, target, max_files_per_trigger=1)
    # Repeats of rows already counted arrive after the restart.
    write_parts(spark, REVIEWS[4:] + REVIEWS[:2], SCHEMAS["review"], source, [3], first=2)
    streamed = review_summaries(spark, glob, target, max_files_per_trigger=1)
    batch = review_summary(spark.createDataFrame(REVIEWS + REVIEWS[:2], SCHEMAS["review"]))
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_bucketed_table_opens_only_the_buckets_asked_for(spark, capsys):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = KeyedTable(spark, folder, "k string, n bigint", ["k"], {"n": F.sum}, compact_every=2, bucketed=True)
    for batch in range(5):
        table.merge(spark.range(200).select(F.concat(F.lit("k"), "id").alias("k"), F.lit(1).alias("n")), batch)
    assert {r.n for r in table.read().collect()} == {5} and table.read().count() == 200
    wanted = spark.createDataFrame([("k7",), ("k8",), ("k7",)], "k string")
    buckets = buckets_with(wanted, "k")
    part = table.read(buckets)
    assert {r.k: r.n for r in part.join(wanted, "k", "left_semi").collect()} == {"k7": 5, "k8": 5}
    part.explain("formatted")
    # Filters on partitions choose files before any is opened.
    chosen = re.findall(r"PartitionFilters: \[key_bucket#[0-9]+ IN \(([0-9,]+)\)\]", capsys.readouterr().out)
    assert chosen and all(sorted(map(int, c.split(","))) == buckets for c in chosen)
    assert table.read(buckets_with(wanted.limit(0), "k")).count() == 0
    table.merge(wanted.limit(0).withColumn("n", F.lit(1)), 5)
    assert table.read().count() == 200
