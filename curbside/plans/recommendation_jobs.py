"""Places with delivery or takeout that reviewers may like."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.columns import hash_bucket
from curbside.operators.recommend import best_new_items, fit_ratings
from curbside.plans.base_table import build_base_table
from curbside.session import run_folder, write_table
from curbside.sources.tables import read_table, read_tables

PLACES = 10
#: Percent of reviews that measure the rating error and are not learned from.
HELD_OUT = 5


def rated(review: DataFrame) -> DataFrame:
    """(user_id, business_id, stars, held_out) of reviews with stars."""
    pair = F.concat("user_id", F.lit(" "), "business_id")
    return review.where("stars IS NOT NULL AND NOT isnan(stars) AND user_id IS NOT NULL").select(
        "user_id", "business_id", "stars", (hash_bucket(pair, "rating:", 100) < HELD_OUT).alias("held_out"))


def rating_error(model, held_out: DataFrame) -> DataFrame:
    """One row (n_ratings, rmse, rmse_of_mean): the error of predicted ratings, beside that
    of the mean rating for all."""
    def error(guess: Column) -> Column:
        return F.sqrt(F.avg(F.pow(F.col("stars") - guess, 2)))

    return model.predict(held_out, "user_id", "business_id").agg(
        F.count("*").alias("n_ratings"), error(F.col("predicted")).alias("rmse"), error(F.lit(model.mean)).alias("rmse_of_mean"))


def delivery_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten open places with delivery or takeout for each reviewer, none that they have
    reviewed, best predicted rating first: (user_id, position, business_id, predicted_stars).

    Everyone who ever gave stars is served.  The error on held-out reviews is written beside
    the recommendations, below the run's folder.
    """
    t = read_tables(spark, root, ("business", "tip", "checkin", "covid_flags", "review"))
    base = build_base_table(t["business"], t["tip"], t["checkin"], t["covid_flags"], t["review"])
    candidates = write_table(base.where("is_open = 1 AND label > 0 AND avg_stars > 0").select(F.col("business_id").alias("id")),
                             run_folder(spark, "delivery-places"))
    ratings = write_table(rated(read_table(spark, root, "review")), run_folder(spark, "ratings"))
    model = fit_ratings(ratings.where("NOT held_out"), "user_id", "business_id", "stars")
    folder = run_folder(spark, "recommendations")
    write_table(rating_error(model, ratings.where("held_out")), f"{folder}/rating_error")
    users = ratings.select(F.col("user_id").alias("id")).distinct()
    seen = t["review"].select(F.col("user_id").alias("user"), F.col("business_id").alias("item")).distinct()
    best = best_new_items(model, users, candidates, seen, PLACES)
    return write_table(best.toDF("user_id", "position", "business_id", "predicted_stars"), f"{folder}/places")
