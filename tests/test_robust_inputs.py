"""Inputs that differ in form or are nearly empty: tables stored as folders, columns with
one value, odd white space, scores that are not numbers.  All rows are made up here."""

import shutil

import pytest
from pyspark.sql import functions as F

from curbside.functions.columns import hour_bounds, hours_well_formed
from curbside.operators.encode import featurizer, slot_names, index_table, vocabulary_sizes
from curbside.operators.evaluate import probability_auc
from curbside.session import run_folder
from curbside.streaming import jobs
from curbside.streaming.batches import KeyedTable
from curbside.streaming.ingest import ingest_checkins
from curbside.sources.tables import SCHEMAS, stream_path, table_path

from .conftest import data_dir

STREAMS = {
    "review": (jobs.review_stream_ingest, jobs.review_stream_business_summary),
    "checkin": (jobs.checkin_stream_ingest, jobs.checkin_stream_counts, jobs.checkin_daily_watermark_counts),
    "tip": (jobs.tip_stream_ingest, jobs.tip_stream_summary),
}


@pytest.mark.parametrize("table", sorted(STREAMS))
def test_streams_read_a_folder_of_files_like_one_file(spark, tmp_path, table):
    whole = data_dir("sf0.001")
    spark.read.parquet(table_path(whole, table)).repartition(3).write.parquet(table_path(str(tmp_path), table))
    for job in STREAMS[table]:
        from_file, from_folder = job(spark, whole), job(spark, str(tmp_path))
        assert from_file.count() == from_folder.count() > 0
        if job is not jobs.checkin_daily_watermark_counts:
            assert from_file.exceptAll(from_folder).isEmpty()


def test_stream_takes_files_added_to_a_folder_between_runs(spark, tmp_path):
    target = run_folder(spark, "growing")
    folder = tmp_path / "checkin.parquet"
    for day in (1, 2):
        part = spark.createDataFrame([("b1", f"2020-01-0{day} 10:00:00")], SCHEMAS["checkin"])
        part.coalesce(1).write.parquet(str(tmp_path / f"part{day}"))
        folder.mkdir(exist_ok=True)
        file = next((tmp_path / f"part{day}").glob("part-*.parquet"))
        shutil.copy(file, folder / f"day{day}.parquet")
        assert ingest_checkins(spark, stream_path(str(tmp_path), "checkin"), target).count() == day


def test_column_with_one_value_gives_no_slots(spark):
    train = spark.createDataFrame([(1.0, "a", "x"), (2.0, "b", "x"), (3.0, "a", "x")], "n double, c string, s string")
    for categorical, width in ((["c", "s"], 2), (["s"], 1)):
        model = featurizer(["n"], categorical).fit(train)
        other = spark.createDataFrame([(1.0, "a", "x"), (1.0, "a", "new")], train.schema)
        rows = model.transform(other).collect()
        assert [r.features.size for r in rows] == [width]
        names = slot_names(index_table(train, categorical), ["n"], categorical, vocabulary_sizes(model, categorical))
        assert names.count() == width


def test_hours_take_any_white_space_and_end_where_they_end(spark):
    df = spark.createDataFrame([("\t8:0-\n17 :0",), ("9:0-17:0\n",), ("9:0-17:0",)], "h string")
    opening, closing = hour_bounds(F.col("h"))
    assert [tuple(r) for r in df.select(opening, closing, hours_well_formed(F.col("h"))).collect()] == [
        (8, 17, False), (9, 17, False), (9, 17, True)]


def test_rows_scored_nan_count_as_not_scored(spark):
    df = spark.createDataFrame([(0.9, 1), (0.1, 0), (float("nan"), 1), (None, 0)], "score double, label int")
    assert probability_auc(df).first().auc == 1.0


def test_kept_table_rewrites_its_base_ever_less_often(spark):
    table = KeyedTable(spark, run_folder(spark, "kept"), "k string, n bigint", ["k"], {"n": F.sum}, compact_every=2)
    for batch in range(9):
        table.merge(spark.createDataFrame([("a", 1), (f"b{batch}", 1)], "k string, n bigint"), batch)
    assert sorted(table.bases.committed()) == [1, 3, 7]
    assert dict(map(tuple, table.read().collect()))["a"] == 9
