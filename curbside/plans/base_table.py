"""The business base table: one row per food, drink or shopping business with
cleaned fields, activity summaries, service flags, opening-hours features and
the delivery label.

Plan shape: the business table is cleaned with projections and one filter
(pipelined with its scan); each activity table is summarised by one
``groupBy(business_id)``; the summaries are left-joined on ``business_id``,
whose shuffle partitioning the joins share; derived features are one
projection.  Only the seven weekday modes (seven strings) reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.functions.columns import (
    DRINK_KEYWORDS, FOOD_DRINK_SHOPPING_KEYWORDS, FOOD_KEYWORDS, elapsed_hours, hours_open,
    keyword_flag, positive_flag, quoted, row_sum,
)
from curbside.operators.clean import (
    fill_constant, fill_modes, fill_numeric, filter_keywords, fit_modes, rename,
)
from curbside.operators.summarize import (
    attach, checkin_summary, flag_summary, review_summary, tip_summary,
)
from curbside.sources.tables import ATTRIBUTE_COLUMNS, HOURS_COLUMNS, WEEKDAYS

CATEGORY_FILL = "Restaurant"
SERVICE_FLAGS = ("call_to_action_enabled", "covid_banner", "grubhub_enabled",
                 "request_a_quote_enabled", "temporary_closed_until",
                 "virtual_services_offered", "highlights")
REVIEW_MEASURES = ("number_of_cool_votes", "number_of_funny_votes", "number_of_useful_votes",
                   "avg_stars", "number_user_id", "number_reviews")
HOURS_OPEN = tuple(f"hours_open_{d}" for d in WEEKDAYS)
IS_OPEN_DAY = tuple(f"is_open_{d}" for d in WEEKDAYS)

# Column order of the finished table.
BASE_COLUMNS = (
    ("business_id", "label", "city", "categories") + HOURS_COLUMNS
    + ("state", "is_open", "review_count", "stars", "compliment_count", "tips_count",
       "checkin_count") + SERVICE_FLAGS + REVIEW_MEASURES + HOURS_OPEN
    + ("is_food_restaurant", "is_drinks_restaurant") + IS_OPEN_DAY + ("open_days_week",)
)
CATEGORICAL_COLUMNS = ("city", "categories") + HOURS_COLUMNS + ("state",)


def clean_business(business: DataFrame, drop=ATTRIBUTE_COLUMNS, category_fill: str = CATEGORY_FILL,
                   keywords=FOOD_DRINK_SHOPPING_KEYWORDS, modes: dict | None = None) -> DataFrame:
    """Drop attribute columns, fill categories and opening hours, keep food,
    drink and shopping businesses.

    Weekday modes come from all businesses before the keyword filter, unless
    ``modes`` is given (for example modes fitted on training businesses only).
    A filled 'Restaurant' does not match 'Restaurants', so those rows drop out.
    """
    df = business.drop(*[c for c in drop if c in business.columns])
    if modes is None:
        modes = fit_modes(business, HOURS_COLUMNS)
    if not any(w in category_fill for w in keywords):
        # The fill value matches no keyword, so filled rows would be dropped
        # anyway: filtering the stored column first is the same and lets the
        # predicate reach the Parquet scan.
        df = filter_keywords(df, "categories", keywords)
        return fill_modes(fill_constant(df, {"categories": category_fill}), modes)
    df = fill_constant(df, {"categories": category_fill})
    return filter_keywords(fill_modes(df, modes), "categories", keywords)


def hours_features(df: DataFrame) -> DataFrame:
    """hours_open_<day> = |close hour - open hour|, is_open_<day> = hours above 0,
    and open_days_week, the number of open days."""
    opened = {f"hours_open_{d}": hours_open(quoted(f"hours_{d}")) for d in WEEKDAYS}
    flags = {f"is_open_{d}": positive_flag(opened[f"hours_open_{d}"]) for d in WEEKDAYS}
    total = row_sum(flags.values()).cast(T.IntegerType())
    return df.withColumns({**opened, **flags, "open_days_week": total})


def elapsed_features(df: DataFrame) -> DataFrame:
    """elapsed_<day>: true opening time in hours, minutes counted and wrapping
    past midnight; equal times mean open all day."""
    return df.withColumns({f"elapsed_{d}": elapsed_hours(quoted(f"hours_{d}")) for d in WEEKDAYS})


def category_flags(df: DataFrame, column: str = "categories") -> DataFrame:
    """is_food_restaurant and is_drinks_restaurant from category keywords."""
    c = quoted(column)
    return df.withColumns({"is_food_restaurant": keyword_flag(c, FOOD_KEYWORDS),
                           "is_drinks_restaurant": keyword_flag(c, DRINK_KEYWORDS)})


def activity_summaries(tip: DataFrame, checkin: DataFrame, covid: DataFrame,
                       review: DataFrame) -> list[DataFrame]:
    """The four per-business summaries, in join order."""
    flags = rename(flag_summary(covid), {"delivery_or_takeout": "label"})
    return [tip_summary(tip), checkin_summary(checkin), flags, review_summary(review)]


KEPT_COLUMNS = ("business_id", "city", "state", "categories") + HOURS_COLUMNS + (
    "stars", "review_count", "is_open")


def rows_from_summaries(kept: DataFrame, summaries) -> DataFrame:
    """Base-table rows (before the zero fill) of cleaned businesses with their
    per-business summaries attached."""
    joined = attach(kept.select(*KEPT_COLUMNS), summaries)
    return category_flags(hours_features(joined)).select(*BASE_COLUMNS)


def base_table_unfilled(business: DataFrame, tip: DataFrame, checkin: DataFrame, covid: DataFrame,
                        review: DataFrame, modes: dict | None = None) -> DataFrame:
    """The base table before its final zero fill: nulls mark businesses
    without activity or flags."""
    kept = clean_business(business, modes=modes)
    return rows_from_summaries(kept, activity_summaries(tip, checkin, covid, review))


def build_base_table(business: DataFrame, tip: DataFrame, checkin: DataFrame, covid: DataFrame,
                     review: DataFrame, modes: dict | None = None) -> DataFrame:
    """One row per kept business; every null or NaN number becomes 0, so a
    business without activity gets 0 counts, avg_stars 0 and label 0.  The label
    is the summed delivery flag and can be 2 for a business with two rows."""
    return fill_numeric(base_table_unfilled(business, tip, checkin, covid, review, modes), 0)
