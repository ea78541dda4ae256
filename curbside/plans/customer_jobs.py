"""How customers find businesses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.columns import parse_time
from curbside.session import run_folder, write_table
from curbside.sources.tables import read_tables


def friendships(reviewer: DataFrame) -> DataFrame:
    """(one, other), one row for each two friends, whoever of them lists the other."""
    listed = reviewer.select("user_id", F.explode("friends").alias("friend")).where("user_id != friend")
    return listed.select(F.least("user_id", "friend").alias("one"), F.greatest("user_id", "friend").alias("other")).distinct()


def met_friends(visits: DataFrame, friends: DataFrame) -> DataFrame:
    """(business_id, user_id, at, friend, friend_at), one row for each business that two friends visited.

    Of two friends, the visits of the one with fewer are looked up among the other's.  So the
    many visits of a very busy customer are never repeated for each of their many friends.
    """
    busy = visits.groupBy("user_id").agg(F.count("*").alias("n"))
    sized = (friends.join(busy.select(F.col("user_id").alias("one"), F.struct("n", "user_id").alias("a")), "one")
             .join(busy.select(F.col("user_id").alias("other"), F.struct("n", "user_id").alias("b")), "other"))
    ordered = sized.select(F.least("a", "b")["user_id"].alias("user_id"), F.greatest("a", "b")["user_id"].alias("friend"))
    theirs = visits.select("business_id", F.col("user_id").alias("friend"), F.col("at").alias("friend_at"))
    return visits.join(ordered, "user_id").join(theirs, ["business_id", "friend"])


def word_of_mouth(spark: SparkSession, root: str) -> DataFrame:
    """Per business, how many customers came after a friend had reviewed it.

    A customer's visit is their first review of the business with a real time.  Friends whose
    first reviews bear the same time don't count as earlier.  Businesses without such reviews
    have counts of 0 and no share.

    Friends are looked up per customer and business, never customer against customer, so a
    business with a tenth of all reviews costs no more per review than any other.
    """
    t = read_tables(spark, root, ("business", "review", "reviewer"))
    times = t["review"].select("business_id", "user_id", parse_time(F.col("date")).alias("at"))
    # Written once, as the visits are met with themselves.
    visits = write_table(times.where("at IS NOT NULL AND user_id IS NOT NULL").groupBy("business_id", "user_id")
                         .agg(F.min("at").alias("at")), run_folder(spark, "first-visits"))
    led = (met_friends(visits, friendships(t["reviewer"])).where("friend_at != at")
           .select("business_id", F.expr("IF(friend_at < at, user_id, friend)").alias("user_id")).distinct())
    counts = (visits.groupBy("business_id").agg(F.count("*").alias("n"))
              .join(led.groupBy("business_id").agg(F.count("*").alias("after")), "business_id", "left"))
    return (t["business"].select("business_id").join(counts, "business_id", "left")
            .select("business_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_customers"),
                    F.coalesce("after", F.lit(0)).cast("long").alias("n_after_friend"))
            .withColumn("share_after_friend", F.try_divide("n_after_friend", "n_customers")))


WORD_OF_MOUTH_SQL = """
WITH visits AS (
    SELECT business_id, user_id, min(try_strptime(date, '%Y-%m-%d %H:%M:%S')) AS came
    FROM review WHERE user_id IS NOT NULL GROUP BY business_id, user_id HAVING came IS NOT NULL),
listed AS (SELECT user_id AS a, unnest(friends) AS b FROM reviewer),
friends AS (SELECT a, b FROM listed WHERE a <> b UNION SELECT b, a FROM listed WHERE a <> b),
judged AS (
    SELECT business_id, EXISTS (SELECT 1 FROM friends JOIN visits f ON f.user_id = b
                                WHERE a = v.user_id AND f.business_id = v.business_id AND f.came < v.came) AS led
    FROM visits v),
counts AS (SELECT business_id, count(*) AS n, count(*) FILTER (led) AS after FROM judged GROUP BY business_id)
SELECT business_id, coalesce(n, 0) AS n_customers, coalesce(after, 0) AS n_after_friend, after::DOUBLE / n AS share_after_friend
FROM business LEFT JOIN counts USING (business_id)
"""
