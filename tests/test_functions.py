"""Column helpers on small hand-made values, including malformed text."""

import hashlib

import pytest
from pyspark.sql import functions as F

from curbside.functions.columns import (
    FOOD_DRINK_SHOPPING_KEYWORDS, binary_flag, elapsed_hours, hash_bucket, hours_open,
    hours_well_formed, keyword_flag, parse_time,
)

HOURS = [
    # text, hours open (minutes ignored), elapsed hours, strictly well formed
    ("9:0-17:0", 8, 8.0, True),
    ("9:30-17:0", 8, 7.5, True),
    ("18:0-2:0", 16, 8.0, True),
    ("11:0-0:0", 11, 13.0, True),
    ("0:0-0:0", 0, 24.0, True),
    ("10:00 - 18:00", 8, 8.0, False),
    ("closed", None, None, False),
    ("9am-5pm", None, None, False),
    ("8:0-", None, None, False),
    ("24h", None, None, False),
    ("", None, None, False),
    ("24:0-2:0", 22, 2.0, False),
    (None, None, None, None),
]


@pytest.fixture(scope="module")
def hours_df(spark):
    return spark.createDataFrame([(h[0],) for h in HOURS], "h string")


def test_hours_open_elapsed_and_format(hours_df):
    out = hours_df.select("h", hours_open(F.col("h")).alias("open"), elapsed_hours(F.col("h")).alias("el"),
                          hours_well_formed(F.col("h")).alias("ok")).collect()
    got = {r["h"]: (r["open"], r["el"], r["ok"]) for r in out}
    for text, opened, elapsed, ok in HOURS:
        assert got[text] == (opened, elapsed, ok), text


def test_binary_flag(spark):
    values = ["FALSE", "TRUE", "false", "", "NULL", "banner text", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(binary_flag(F.col("v"))).collect()]
    assert got == [0, 1, 1, 1, 1, 1, 1]


def test_keyword_flags_are_case_sensitive_substrings(spark):
    cases = {"Restaurants, Thai": 1, "Sports Teams": 1, "Tea Rooms": 1, "restaurants": 0,
             "Barbers": 0, "Restaurant": 0, None: 0}
    df = spark.createDataFrame([(k,) for k in cases], "c string")
    got = {r["c"]: r["f"] for r in df.select("c", keyword_flag(F.col("c"), FOOD_DRINK_SHOPPING_KEYWORDS)
                                              .alias("f")).collect()}
    assert got == cases


def test_hash_bucket_matches_md5_definition(spark):
    keys = ["a", "b" * 22, "é-ü", "", "x_y-z"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r["k"]: r["b"] for r in df.select("k", hash_bucket(F.col("k"), "42:", 100).alias("b")).collect()}
    for k in keys:
        digest = hashlib.md5(("42:" + k).encode("utf-8")).hexdigest()
        assert got[k] == int(digest[:8], 16) % 100


def test_parse_time_rejects_impossible_dates(spark):
    values = ["2020-01-31 10:00:00", "2021-02-30 10:00:00", "unknown", "", "1970-01-01 00:00:00", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] is not None for r in df.select(parse_time(F.col("v"))).collect()]
    assert got == [True, False, False, False, True, False]
