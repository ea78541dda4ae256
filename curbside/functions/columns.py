"""Column expressions shared by the operators: missing-value tests, flags,
keyword matching, opening-hours parsing, timestamps and key hashing.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Keywords that mark a food, drink or shopping business (case-sensitive
# substrings); 'Coffe' is a deliberate prefix, matching Coffee and Coffeeshops.
FOOD_DRINK_SHOPPING_KEYWORDS = (
    "Restaurants", "Food", "Grocery", "Bars", "Coffe", "Tea", "Bakeries", "Steakhouse",
    "Noodles", "Cafes", "Vegetarian", "Seafood", "Breakfast", "Shopping", "Brunch",
)
# Keywords behind the two category flags of the base table.
FOOD_KEYWORDS = ("Food", "Restaurant")
DRINK_KEYWORDS = ("Coffe", "Tea", "Juice", "Cocktails")
# Text that marks a value as missing in the sentinel profiles.
SENTINEL_TOKENS = ("None", "NULL")

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Names of the zone that the tables' times are in.
UTC_NAMES = ("UTC", "UCT", "GMT", "GMT0", "Greenwich", "Universal", "Zulu", "Z", "+00:00")


def quoted(name: str) -> Column:
    """A column by exact name, even when the name holds dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_missing(name: str, kind: T.DataType) -> Column:
    """Null, or NaN for floating-point columns."""
    c = quoted(name)
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def is_sentinel(name: str, kind: T.DataType, tokens=SENTINEL_TOKENS,
                match: str = "contains") -> Column:
    """Missing, or for text the empty string or a sentinel token.

    ``match="contains"`` counts text that merely contains a token (so prose that
    mentions 'None' counts); ``match="exact"`` needs the whole value to equal one.
    """
    test = is_missing(name, kind)
    if isinstance(kind, T.StringType):
        c = quoted(name)
        hits = [c.contains(t) if match == "contains" else c == F.lit(t) for t in tokens]
        test = test | F.coalesce(reduce(or_, [c == F.lit("")] + hits), F.lit(False))
    return test


def contains_any(c: Column, words) -> Column:
    """True when ``c`` holds any word as a case-sensitive substring; null stays null."""
    return reduce(or_, [c.contains(w) for w in words])


def keyword_flag(c: Column, words) -> Column:
    """1 when ``c`` contains any of ``words``, else 0 (null gives 0)."""
    return F.when(contains_any(c, words), F.lit(1)).otherwise(F.lit(0))


def positive_flag(c: Column) -> Column:
    """1 when ``c`` is above 0, else 0 (null gives 0)."""
    return F.when(c > 0, F.lit(1)).otherwise(F.lit(0))


def row_sum(columns) -> Column:
    """Sum of several columns within one row."""
    return reduce(lambda a, b: a + b, list(columns))


def binary_flag(c: Column, false_value: str = "FALSE", null_as: int = 1) -> Column:
    """0 when the text equals ``false_value`` exactly, else 1; null gives ``null_as``."""
    return (F.when(c.isNull(), F.lit(null_as))
            .when(c == F.lit(false_value), F.lit(0))
            .otherwise(F.lit(1)))


def hour_bounds(c: Column) -> tuple[Column, Column]:
    """Opening and closing hour of an ``H:M-H:M`` text, minutes ignored.

    The text is cut at '-'; each hour is the part before the first ':' read as an
    integer after trimming any white space.  A missing part or non-integer text gives null.
    """
    parts = F.split(c, "-")

    def hour(i: int) -> Column:
        text = F.regexp_replace(F.split(F.get(parts, i), ":").getItem(0), r"^\s+|\s+\z", "")
        return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast(T.IntegerType()))

    return hour(0), hour(1)


def hours_open(c: Column) -> Column:
    """|close hour - open hour|, ignoring minutes and midnight."""
    opening, closing = hour_bounds(c)
    return F.abs(closing - opening).cast(T.IntegerType())


# H:M-H:M with integer parts and optional white space around each number.
_HM_PATTERN = r"^\s*([0-9]+)\s*:\s*([0-9]+)\s*-\s*([0-9]+)\s*:\s*([0-9]+)\s*$"


def elapsed_hours(c: Column) -> Column:
    """True elapsed opening time in hours, wrapping past midnight.

    Equal opening and closing times count as 24 hours; text that is not
    ``H:M-H:M`` gives null.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(c, _HM_PATTERN, i).try_cast(T.LongType())

    start = part(1) * 60 + part(2)
    end = part(3) * 60 + part(4)
    minutes = F.pmod(end - start, F.lit(1440))
    minutes = F.when(minutes == 0, F.lit(1440)).otherwise(minutes)
    return F.when(c.rlike(_HM_PATTERN), (minutes / 60.0).cast(T.DoubleType()))


# Strict opening hours: hours 0-23 and minutes 0-59, one or two ASCII digits, no spaces.
WELL_FORMED_HOURS = r"^([01]?[0-9]|2[0-3]):([0-5]?[0-9])-([01]?[0-9]|2[0-3]):([0-5]?[0-9])\z"


def hours_well_formed(c: Column) -> Column:
    return c.rlike(WELL_FORMED_HOURS)


def parse_time(c: Column) -> Column:
    """Timestamp of a ``yyyy-MM-dd HH:mm:ss`` text in UTC; null when it is not a real time.

    Spark reads and cuts times in the session's zone, so the session must be on UTC.
    """
    zone = SparkSession.active().conf.get("spark.sql.session.timeZone")
    if zone.removeprefix("Etc/") not in UTC_NAMES:
        raise ValueError(f"set spark.sql.session.timeZone to UTC; it is {zone}")
    return F.try_to_timestamp(c, F.lit(TIME_FORMAT))


def hash_bucket(key: Column, salt: str, buckets: int) -> Column:
    """Stable bucket of a text key: the first 8 hex digits of md5('<salt>' + key),
    read as an unsigned integer, modulo ``buckets``.

    It depends only on the key, never on partitioning or row order, so a split
    or fold assignment is the same on every run and after any task retry.
    """
    digest = F.md5(F.concat(F.lit(salt), key))
    value = F.conv(F.substring(digest, 1, 8), 16, 10).cast(T.LongType())
    return F.pmod(value, F.lit(buckets)).cast(T.IntegerType())
