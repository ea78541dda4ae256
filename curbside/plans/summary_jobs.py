"""Activity summaries, the joined business table, the base table and the
reports built on it.

Each job takes a session and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.functions.columns import FOOD_DRINK_SHOPPING_KEYWORDS, parse_time
from curbside.operators.clean import filter_keywords
from curbside.operators.summarize import (
    approx_review_reach, approx_tip_dates, attach, checkin_summary, flag_summary, review_summary,
    tip_summary,
)
from curbside.plans.base_table import (
    BASE_COLUMNS, REVIEW_MEASURES, SERVICE_FLAGS, build_base_table,
)
from curbside.plans.cleaning_jobs import BUSINESS_CLEAN_SQL, CATEGORY_KEYWORD_FLAGS_SQL, HOURS_OPEN_FEATURES_SQL
from curbside.session import run_folder, write_table
from curbside.sources.tables import FLAG_COLUMNS, HOURS_COLUMNS, read_table, read_tables

ACTIVITY = ("business", "tip", "checkin", "covid_flags", "review")


def base_table(spark: SparkSession, root: str) -> DataFrame:
    """The base table, computed from the five tables (not written)."""
    t = read_tables(spark, root, ACTIVITY)
    return build_base_table(t["business"], t["tip"], t["checkin"], t["covid_flags"], t["review"])


def base_table_build(spark: SparkSession, root: str) -> DataFrame:
    """Build the base table and write it, one row per business."""
    return write_table(base_table(spark, root), run_folder(spark, "base_table"))


HOURS_OPEN_AND_FLAGS = set(BASE_COLUMNS[BASE_COLUMNS.index("hours_open_monday"):])


def _zero(c: str, kind: str = "BIGINT") -> str:
    if kind == "DOUBLE":
        return f"(CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END)"
    return f"coalesce({c}, 0)"


def _base_table_sql(fill: bool = True) -> str:
    kept = BUSINESS_CLEAN_SQL.replace("FROM business", "FROM __src_business")
    hours = HOURS_OPEN_FEATURES_SQL.replace("FROM business", "FROM kept")
    flags = CATEGORY_KEYWORD_FLAGS_SQL.replace("FROM business", "FROM kept")
    doubles = {"stars", "avg_stars"}
    strings = {"business_id", "city", "categories", "state"} | set(HOURS_COLUMNS)
    select = []
    for c in BASE_COLUMNS:
        if not fill:
            select.append(c if c in HOURS_OPEN_AND_FLAGS else f"j.{c}")
        elif c in strings:
            select.append(f"j.{c}")
        elif c in doubles:
            select.append(f"{_zero('j.' + c, 'DOUBLE')} AS {c}")
        elif c == "label" or c in SERVICE_FLAGS or c in REVIEW_MEASURES or c in (
                "is_open", "review_count", "compliment_count", "tips_count", "checkin_count"):
            select.append(f"{_zero('j.' + c)}::BIGINT AS {c}")
        else:
            select.append(f"{_zero(c)}::INTEGER AS {c}")
    return f"""
WITH __src_business AS (SELECT * FROM business),
kept AS ({kept}),
t AS ({TIP_SUMMARY_SQL}), c AS ({CHECKIN_SUMMARY_SQL}), f AS ({COVID_FLAG_SUMMARY_SQL}),
r AS ({REVIEW_SUMMARY_SQL}),
hf AS ({hours}), kf AS ({flags}),
j AS (
  SELECT k.business_id, f.delivery_or_takeout AS label, k.city, k.categories,
         {", ".join("k." + h for h in HOURS_COLUMNS)}, k.state, k.is_open, k.review_count, k.stars,
         t.compliment_count, t.tips_count, c.checkin_count,
         {", ".join("f." + s for s in SERVICE_FLAGS)},
         {", ".join("r." + m for m in REVIEW_MEASURES)}
  FROM kept k LEFT JOIN t USING (business_id) LEFT JOIN c USING (business_id)
       LEFT JOIN f USING (business_id) LEFT JOIN r USING (business_id)
)
SELECT {", ".join(select)}
FROM j JOIN hf USING (business_id) JOIN kf USING (business_id)
"""


def checkin_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Check-ins with a date per business, orphans included."""
    return checkin_summary(read_table(spark, root, "checkin"))


CHECKIN_SUMMARY_SQL = """
SELECT business_id, count(date) AS checkin_count FROM checkin
WHERE business_id IS NOT NULL GROUP BY business_id
"""


def tip_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Compliment totals and distinct tip dates per business."""
    return tip_summary(read_table(spark, root, "tip"))


TIP_SUMMARY_SQL = """
SELECT business_id, sum(compliment_count)::BIGINT AS compliment_count,
       count(DISTINCT date) AS tips_count
FROM tip WHERE business_id IS NOT NULL GROUP BY business_id
"""


def covid_flag_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per business with its 0/1 service flags summed over its rows."""
    return flag_summary(read_table(spark, root, "covid_flags"))


COVID_FLAG_SUMMARY_SQL = "SELECT business_id, " + ", ".join(
    f"sum(CASE WHEN {c} = 'FALSE' THEN 0 ELSE 1 END)::BIGINT AS {c}" for c in FLAG_COLUMNS
) + " FROM covid_flags WHERE business_id IS NOT NULL GROUP BY business_id"


def review_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Vote totals, mean rating, distinct reviewers and reviews per business."""
    return review_summary(read_table(spark, root, "review"))


REVIEW_SUMMARY_SQL = """
SELECT business_id, sum(cool)::BIGINT AS number_of_cool_votes,
       sum(funny)::BIGINT AS number_of_funny_votes, sum(useful)::BIGINT AS number_of_useful_votes,
       avg(stars) AS avg_stars, count(DISTINCT user_id) AS number_user_id,
       count(DISTINCT review_id) AS number_reviews
FROM review WHERE business_id IS NOT NULL GROUP BY business_id
"""


def join_business_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Every business with its tip, check-in, flag and review summaries attached."""
    t = read_tables(spark, root, ACTIVITY)
    return attach(t["business"].select("business_id"), [
        tip_summary(t["tip"]), checkin_summary(t["checkin"]), flag_summary(t["covid_flags"]),
        review_summary(t["review"])])


JOIN_BUSINESS_SUMMARIES_SQL = f"""
WITH t AS ({TIP_SUMMARY_SQL}), c AS ({CHECKIN_SUMMARY_SQL}),
     f AS ({COVID_FLAG_SUMMARY_SQL}), r AS ({REVIEW_SUMMARY_SQL})
SELECT b.business_id, t.compliment_count, t.tips_count, c.checkin_count,
       {", ".join(f"f.{c}" for c in FLAG_COLUMNS)},
       r.number_of_cool_votes, r.number_of_funny_votes, r.number_of_useful_votes, r.avg_stars,
       r.number_user_id, r.number_reviews
FROM business b LEFT JOIN t USING (business_id) LEFT JOIN c USING (business_id)
     LEFT JOIN f USING (business_id) LEFT JOIN r USING (business_id)
"""


def review_stats_food_businesses(spark: SparkSession, root: str) -> DataFrame:
    """Review count and mean rating of each food, drink or shopping business."""
    business = filter_keywords(read_table(spark, root, "business").select("business_id", "categories"))
    reviews = review_summary(read_table(spark, root, "review")).select(
        "business_id", "number_reviews", "avg_stars")
    joined = attach(business.select("business_id"), [reviews])
    return joined.select("business_id",
                         F.coalesce("number_reviews", F.lit(0)).cast(T.LongType()).alias("number_reviews"),
                         F.coalesce("avg_stars", F.lit(0.0)).alias("avg_stars"))


_KEYWORD_TEST = " OR ".join(f"contains(b.categories, '{w}')" for w in FOOD_DRINK_SHOPPING_KEYWORDS)

REVIEW_STATS_FOOD_BUSINESSES_SQL = f"""
WITH r AS ({REVIEW_SUMMARY_SQL})
SELECT b.business_id, coalesce(r.number_reviews, 0) AS number_reviews,
       coalesce(r.avg_stars, 0.0) AS avg_stars
FROM business b LEFT JOIN r USING (business_id) WHERE {_KEYWORD_TEST}
"""


def business_activity_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per business: review, tip and check-in rows and first and last activity.

    Each activity table is reduced to one row per business before the joins, so
    the busiest business costs one row per task in the shuffle.
    """
    t = read_tables(spark, root, ("business", "review", "tip", "checkin"))

    def per_business(df: DataFrame, name: str) -> DataFrame:
        ts = parse_time(F.col("date"))
        return (df.where(F.col("business_id").isNotNull()).groupBy("business_id")
                .agg(F.count(F.lit(1)).alias(f"{name}_rows"), F.min(ts).alias(f"{name}_first"),
                     F.max(ts).alias(f"{name}_last")))

    names = ("review", "tip", "checkin")
    joined = attach(t["business"].select("business_id"), [per_business(t[n], n) for n in names])
    return joined.select(
        "business_id",
        *[F.coalesce(f"{n}_rows", F.lit(0)).cast(T.LongType()).alias(f"{n}_rows") for n in names],
        F.least(*[F.col(f"{n}_first") for n in names]).alias("first_activity"),
        F.greatest(*[F.col(f"{n}_last") for n in names]).alias("last_activity"))


def _activity_sql(t: str) -> str:
    return (f"SELECT business_id, count(*) AS n, min(try_strptime(date, '%Y-%m-%d %H:%M:%S')) AS lo, "
            f"max(try_strptime(date, '%Y-%m-%d %H:%M:%S')) AS hi FROM {t} "
            f"WHERE business_id IS NOT NULL GROUP BY business_id")


BUSINESS_ACTIVITY_PROFILE_SQL = f"""
WITH r AS ({_activity_sql('review')}), t AS ({_activity_sql('tip')}), c AS ({_activity_sql('checkin')})
SELECT b.business_id, coalesce(r.n, 0) AS review_rows, coalesce(t.n, 0) AS tip_rows,
       coalesce(c.n, 0) AS checkin_rows,
       least(r.lo, t.lo, c.lo) AS first_activity, greatest(r.hi, t.hi, c.hi) AS last_activity
FROM business b LEFT JOIN r USING (business_id) LEFT JOIN t USING (business_id)
     LEFT JOIN c USING (business_id)
"""


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Base-table businesses per delivery label value and their share."""
    counts = base_table(spark, root).groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    # One row per distinct label value: a handful of rows in one window.
    total = F.sum("n").over(Window.partitionBy(F.lit(0)))
    return counts.select("label", "n", (F.col("n") / total).cast(T.DoubleType()).alias("share"))


def delivery_rate_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Share of base-table businesses offering delivery or takeout per state and city."""
    return _rate(base_table(spark, root).groupBy("state", "city"))


def _rate(grouped) -> DataFrame:
    out = grouped.agg(F.count(F.lit(1)).alias("n_businesses"),
                      F.count_if(F.col("label") > 0).alias("n_delivery"))
    return out.withColumn("rate", F.try_divide(F.col("n_delivery").cast(T.DoubleType()),
                                               F.col("n_businesses").cast(T.DoubleType())))


def delivery_rate_by_keyword(spark: SparkSession, root: str) -> DataFrame:
    """Share of base-table businesses offering delivery or takeout per filter keyword.

    A business counts under every keyword its categories contain; each keyword
    gets a row even when no business matches.
    """
    keywords = list(dict.fromkeys(FOOD_DRINK_SHOPPING_KEYWORDS))
    bt = base_table(spark, root)
    matched = F.filter(F.array(*[F.lit(w) for w in keywords]),
                       lambda w: F.col("categories").contains(w))
    exploded = bt.select(F.explode(matched).alias("keyword"), "label")
    rates = _rate(exploded.groupBy("keyword"))
    all_keywords = spark.createDataFrame([(w,) for w in keywords], "keyword string")
    # The keyword list is fixed (14 rows), so broadcasting it is bounded.
    return (F.broadcast(all_keywords).join(rates, "keyword", "left")
            .select("keyword", F.coalesce("n_businesses", F.lit(0)).cast(T.LongType()).alias("n_businesses"),
                    F.coalesce("n_delivery", F.lit(0)).cast(T.LongType()).alias("n_delivery"), "rate"))


def delivery_rate_by_open_days(spark: SparkSession, root: str) -> DataFrame:
    """Share of base-table businesses offering delivery or takeout per number of
    open days a week, to see whether opening patterns carry the label."""
    return _rate(base_table(spark, root).groupBy("open_days_week"))


def approx_distinct_reviewers(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimates of distinct reviewers and reviews per business."""
    return approx_review_reach(read_table(spark, root, "review"))


def approx_distinct_tip_dates(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimate of distinct tip dates per business."""
    return approx_tip_dates(read_table(spark, root, "tip"))


BASE_TABLE_BUILD_SQL = _base_table_sql()
BASE_TABLE_UNFILLED_SQL = _base_table_sql(fill=False)

LABEL_DISTRIBUTION_SQL = f"""
WITH bt AS ({BASE_TABLE_BUILD_SQL})
SELECT label, count(*) AS n, count(*)::DOUBLE / (SELECT count(*) FROM bt) AS share
FROM bt GROUP BY label
"""

DELIVERY_RATE_BY_CITY_SQL = f"""
WITH bt AS ({BASE_TABLE_BUILD_SQL})
SELECT state, city, count(*) AS n_businesses, count(*) FILTER (WHERE label > 0) AS n_delivery,
       (count(*) FILTER (WHERE label > 0))::DOUBLE / count(*) AS rate
FROM bt GROUP BY state, city
"""

DELIVERY_RATE_BY_KEYWORD_SQL = f"""
WITH bt AS ({BASE_TABLE_BUILD_SQL}),
kw AS (SELECT unnest([{", ".join(f"'{w}'" for w in dict.fromkeys(FOOD_DRINK_SHOPPING_KEYWORDS))}]) AS keyword)
SELECT kw.keyword, count(bt.business_id) AS n_businesses,
       count(bt.business_id) FILTER (WHERE bt.label > 0) AS n_delivery,
       CASE WHEN count(bt.business_id) = 0 THEN NULL
            ELSE (count(bt.business_id) FILTER (WHERE bt.label > 0))::DOUBLE / count(bt.business_id) END AS rate
FROM kw LEFT JOIN bt ON contains(bt.categories, kw.keyword)
GROUP BY kw.keyword
"""

DELIVERY_RATE_BY_OPEN_DAYS_SQL = f"""
WITH bt AS ({BASE_TABLE_BUILD_SQL})
SELECT open_days_week, count(*) AS n_businesses, count(*) FILTER (WHERE label > 0) AS n_delivery,
       (count(*) FILTER (WHERE label > 0))::DOUBLE / count(*) AS rate
FROM bt GROUP BY open_days_week
"""


def reviewer_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """What each reviewer wrote, where, how they rated and when they were active.

    Repeated rows count once, and of a review's versions the latest with a rating counts.
    A reviewer without activity has counts of 0 and no dates.  All grouping is by partial
    aggregates, so the busiest reviewer is no task of its own.
    """
    t = read_tables(spark, root, ("reviewer", "review", "tip"))
    when = parse_time(F.col("date"))
    rated = F.col("stars").isNotNull() & ~F.isnan("stars")
    reviews = (t["review"].groupBy("user_id", "review_id")
               .agg(F.max(F.when(rated, F.struct(when.alias("at"), "stars")))["stars"].alias("stars"))
               .groupBy("user_id").agg(F.count("review_id").alias("reviews_written"),
                                       F.avg(F.when(F.col("review_id").isNotNull(), F.col("stars"))).alias("mean_stars")))
    tips = t["tip"].distinct().groupBy("user_id").agg(F.count("*").alias("tips_written"))
    visits = (t["review"].select("user_id", "business_id", when.alias("at"))
              .unionByName(t["tip"].select("user_id", "business_id", when.alias("at")))
              .groupBy("user_id", "business_id").agg(F.min("at").alias("first"), F.max("at").alias("last"))
              .groupBy("user_id").agg(F.count("business_id").alias("businesses_reached"),
                                      F.min("first").alias("first_activity"), F.max("last").alias("last_activity")))
    joined = t["reviewer"].select("user_id")
    for part in (reviews, tips, visits):
        joined = joined.join(part, "user_id", "left")
    return joined.select(
        "user_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c)
                     for c in ("reviews_written", "tips_written", "businesses_reached")),
        "mean_stars", "first_activity", "last_activity")


REVIEWER_ACTIVITY_SUMMARY_SQL = """
WITH r AS (SELECT *, try_strptime(date, '%Y-%m-%d %H:%M:%S') AS ts FROM review),
latest AS (
  SELECT user_id, review_id, stars FROM r
  WHERE review_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars)
  QUALIFY row_number() OVER (PARTITION BY user_id, review_id ORDER BY ts DESC NULLS LAST, stars DESC) = 1),
visits AS (
  SELECT user_id, business_id, ts FROM r UNION ALL
  SELECT user_id, business_id, try_strptime(date, '%Y-%m-%d %H:%M:%S') FROM tip)
SELECT u.user_id,
  (SELECT count(DISTINCT review_id) FROM r WHERE r.user_id = u.user_id) AS reviews_written,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM tip) t WHERE t.user_id = u.user_id) AS tips_written,
  (SELECT count(DISTINCT business_id) FROM visits v WHERE v.user_id = u.user_id) AS businesses_reached,
  (SELECT avg(stars) FROM latest l WHERE l.user_id = u.user_id) AS mean_stars,
  (SELECT min(ts) FROM visits v WHERE v.user_id = u.user_id) AS first_activity,
  (SELECT max(ts) FROM visits v WHERE v.user_id = u.user_id) AS last_activity
FROM reviewer u
"""
