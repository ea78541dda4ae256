"""Reports on where businesses are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators.nearby import on_earth, sums_nearby
from curbside.plans.base_table import build_base_table
from curbside.plans.summary_jobs import BASE_TABLE_BUILD_SQL
from curbside.session import run_folder, write_table
from curbside.sources.tables import read_tables

NEARBY_KM = 2.0


def nearby_delivery_competition(spark: SparkSession, root: str) -> DataFrame:
    """Per base-table business, how many others lie within 2 km and how many of them offer
    delivery or takeout, to see where customers have a choice.

    Businesses without usable coordinates have no counts; those at the same spot are each
    other's neighbours.
    """
    t = read_tables(spark, root, ("business", "tip", "checkin", "covid_flags", "review"))
    base = build_base_table(t["business"], t["tip"], t["checkin"], t["covid_flags"], t["review"])
    rows = write_table(
        base.select("business_id", F.lit(1).alias("n_nearby"), (F.col("label") > 0).cast("int").alias("n_nearby_delivery"))
        .join(t["business"].select("business_id", "latitude", "longitude"), "business_id")
        .withColumn("located", on_earth(F.col("latitude"), F.col("longitude"))), run_folder(spark, "business-places"))
    sums = ["n_nearby", "n_nearby_delivery"]
    around = sums_nearby(rows, NEARBY_KM, sums).toDF("latitude", "longitude", "all", "all_delivery")
    counted = rows.join(around, ["latitude", "longitude"], "left").select(
        "business_id", *(F.when(F.col("located"), F.col(everyone) - F.col(own)).alias(own)
                         for own, everyone in zip(sums, ("all", "all_delivery"))))
    return counted.withColumn("nearby_delivery_share", F.try_divide("n_nearby_delivery", "n_nearby"))


NEARBY_DELIVERY_COMPETITION_SQL = f"""
WITH bt AS ({BASE_TABLE_BUILD_SQL}),
places AS (
    SELECT bt.business_id, label, radians(latitude) AS lat, radians(longitude) AS lon,
           coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180, false) AS located
    FROM bt JOIN business USING (business_id)),
pairs AS (
    SELECT a.business_id, b.label
    FROM places a JOIN places b ON a.located AND b.located AND a.business_id <> b.business_id
     AND 2 * 6371 * asin(least(1, sqrt(sin((a.lat - b.lat) / 2) ** 2
                                       + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) <= {NEARBY_KM}),
counts AS (SELECT business_id, count(*) AS n, count(*) FILTER (label > 0) AS n_delivery FROM pairs GROUP BY business_id)
SELECT business_id, CASE WHEN located THEN coalesce(n, 0) END AS n_nearby,
       CASE WHEN located THEN coalesce(n_delivery, 0) END AS n_nearby_delivery,
       n_delivery::DOUBLE / n AS nearby_delivery_share
FROM places LEFT JOIN counts USING (business_id)
"""
