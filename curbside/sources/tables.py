"""The six directory tables: their declared schemas and how to load them.

Tables live as ``<root>/<name>.parquet`` (a file or a folder of files).  Parquet
scans prune columns and push filters down, so callers select only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")
HOURS_COLUMNS = tuple(f"hours_{day}" for day in WEEKDAYS)

# The 39 attribute columns of the business table, lower case as stored.
ATTRIBUTE_COLUMNS = (
    "attributes_acceptsinsurance",
    "attributes_agesallowed",
    "attributes_alcohol",
    "attributes_ambience",
    "attributes_byob",
    "attributes_byobcorkage",
    "attributes_bestnights",
    "attributes_bikeparking",
    "attributes_businessacceptsbitcoin",
    "attributes_businessacceptscreditcards",
    "attributes_businessparking",
    "attributes_byappointmentonly",
    "attributes_caters",
    "attributes_coatcheck",
    "attributes_corkage",
    "attributes_dietaryrestrictions",
    "attributes_dogsallowed",
    "attributes_drivethru",
    "attributes_goodfordancing",
    "attributes_goodforkids",
    "attributes_goodformeal",
    "attributes_hairspecializesin",
    "attributes_happyhour",
    "attributes_hastv",
    "attributes_music",
    "attributes_noiselevel",
    "attributes_open24hours",
    "attributes_outdoorseating",
    "attributes_restaurantsattire",
    "attributes_restaurantscounterservice",
    "attributes_restaurantsdelivery",
    "attributes_restaurantsgoodforgroups",
    "attributes_restaurantspricerange2",
    "attributes_restaurantsreservations",
    "attributes_restaurantstableservice",
    "attributes_restaurantstakeout",
    "attributes_smoking",
    "attributes_wheelchairaccessible",
    "attributes_wifi",
)

# The eight text service flags of covid_flags, in stored order.
FLAG_COLUMNS = (
    "call_to_action_enabled", "covid_banner", "grubhub_enabled", "request_a_quote_enabled",
    "temporary_closed_until", "virtual_services_offered", "delivery_or_takeout", "highlights",
)

_S, _D, _L = T.StringType(), T.DoubleType(), T.LongType()


def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, T.StructType] = {
    "business": _struct(
        [("business_id", _S), ("name", _S), ("address", _S), ("city", _S), ("state", _S),
         ("postal_code", _S), ("latitude", _D), ("longitude", _D), ("stars", _D),
         ("review_count", _L), ("is_open", _L), ("categories", _S)]
        + [(c, _S) for c in HOURS_COLUMNS]
        + [(c, _S) for c in ATTRIBUTE_COLUMNS]),
    "checkin": _struct([("business_id", _S), ("date", _S)]),
    "covid_flags": _struct([("business_id", _S)] + [(c, _S) for c in FLAG_COLUMNS]),
    "review": _struct(
        [("review_id", _S), ("user_id", _S), ("business_id", _S), ("stars", _D),
         ("useful", _L), ("funny", _L), ("cool", _L), ("text", _S), ("date", _S)]),
    "tip": _struct(
        [("user_id", _S), ("business_id", _S), ("text", _S), ("date", _S),
         ("compliment_count", _L)]),
    "reviewer": _struct(
        [("user_id", _S), ("name", _S), ("review_count", _L), ("member_since", _S),
         ("useful", _L), ("funny", _L), ("cool", _L), ("fans", _L), ("average_stars", _D),
         ("elite", _S), ("friends", T.ArrayType(_S, True))]),
}

TABLE_NAMES = tuple(SCHEMAS)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """The path of table ``name`` as a pattern that only it matches.

    Streams take folders and patterns but no plain file; so a table is read alike whether
    it is one file or a folder of files that may still gain some.
    """
    return f"{root.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load table ``name`` from the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names=TABLE_NAMES) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}
