"""Listings of the same thing under slightly different names at nearly the same place.

Comparing all listings of a town would cost the square of its size, so two listings meet only
where they share both a stretch of land and an uncommon pair of letters:

* Listings with equal names in one small cell are all within reach of each other.  They are
  one *site* from then on, however many there are.
* Names that are few edits apart have most pairs of neighbouring letters in common.  So each
  name is looked up by its rarest pairs alone, just as many as the edits could have altered
  and one more.  Two names that match always share one of these.
* What meets is verified by edit distance and by the distance between the places.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.operators.components import components
from curbside.operators.nearby import EARTH_RADIUS_KM
from curbside.session import run_folder, write_table

#: Letters of the longer name for each edit that is let pass.
LETTERS_PER_EDIT = 5
#: Places are rounded to half a metre, so a site has a bounded number of spots.
SPOTS_PER_KM = 2000
#: Small cells along an edge of the blocks of land in which names are looked up, as a power of two.
BLOCK = 4
_AXES = ("x", "y", "z")


def plain_name(name: Column) -> Column:
    """The name as it is compared: without spaces, A-Z in lower case."""
    return F.translate(name, string.ascii_uppercase + " ", string.ascii_lowercase)


def _rare_pairs(names: DataFrame) -> DataFrame:
    """(name, pair, nth): the letter pairs by which a name is looked up.

    The ends of a name count as letters, and a pair's repetitions as pairs of their own.  An
    edit alters at most two pairs.  The longer of two matching names allows for no more edits
    than one letter more would give the shorter, hence the ``+ 1``.
    """
    ends = F.concat(F.lit("\x02"), F.col("name"), F.lit("\x03"))
    pairs = F.transform(F.sequence(F.lit(1), F.length("name") + 1), lambda i: F.substring(ends, i, F.lit(2)))
    found = (names.select("name", F.explode(pairs).alias("pair")).groupBy("name", "pair").count()
             .select("name", "pair", F.explode(F.sequence(F.lit(1), F.col("count").cast("int"))).alias("nth")))
    common = found.groupBy("pair", "nth").agg(F.count("*").alias("names"))
    place = F.row_number().over(Window.partitionBy("name").orderBy("names", "pair", "nth"))
    needed = 2 * F.floor((F.length("name") + 1) / LETTERS_PER_EDIT) + 1
    return found.join(common, ["pair", "nth"]).withColumn("place", place).where(F.col("place") <= needed).select("name", "pair", "nth")


def _renamed(df: DataFrame, suffix: str, *but: str) -> DataFrame:
    return df.select(*(F.col(c).alias(c if c in but else f"{c}_{suffix}") for c in df.columns))


def duplicate_groups(df: DataFrame, key: str, name: str, latitude: str = "latitude", longitude: str = "longitude",
                     distance_km: float = 0.2) -> DataFrame:
    """(key, group_id, group_size) of every listing in ``df``.

    Two listings match when they lie at most ``distance_km`` apart (to the metre) and their
    names differ by at most one edit for every five letters of the longer one, spaces and the
    case of A-Z aside.  A group is what matches link, directly or not; its id is its smallest
    key.  Listings without a name or with a null or NaN coordinate are alone in their group.
    Keys are unique.
    """
    spark = df.sparkSession
    lat, lon = F.radians(df[latitude]), F.radians(df[longitude])
    on_sphere = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    reach = 2 * EARTH_RADIUS_KM * math.sin(min(distance_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    # No two places in a cell are farther apart than the reach.
    side = reach / math.sqrt(3) * 0.999999
    listings = write_table(
        df.select(df[key].alias("key"), plain_name(df[name]).alias("name"),
                  *(F.round(v * EARTH_RADIUS_KM * SPOTS_PER_KM).alias(a) for a, v in on_sphere.items()))
        .withColumns({f"c{a}": F.when(~F.isnan(a), F.floor(F.col(a) / (side * SPOTS_PER_KM))) for a in _AXES}),
        run_folder(spark, "listings"))
    cell = [f"c{a}" for a in _AXES]
    placed = listings.where(" AND ".join(f"{c} IS NOT NULL" for c in ["name", *cell]))
    sites = write_table(placed.groupBy("name", *cell).agg(F.min("key").alias("site")), run_folder(spark, "sites"))

    keyed = sites.join(_rare_pairs(sites.select("name").distinct()), "name")
    own = {f"b{a}": F.shiftright(f"c{a}", BLOCK) for a in _AXES}
    # Places within reach are at most two cells apart along each axis, so in one block or the next.
    around = {f"b{a}": F.explode(F.array_distinct(F.array(*(F.shiftright(F.col(f"c{a}") + d, BLOCK) for d in (-2, 2)))))
              for a in _AXES}
    looking = keyed
    for block, column in around.items():
        looking = looking.withColumn(block, column)
    shared = ["pair", "nth", *own]
    longer = F.greatest(F.length("name_a"), F.length("name_b"))
    edits = F.levenshtein("name_a", "name_b")
    close = [F.abs(F.col(f"{c}_a") - F.col(f"{c}_b")) <= 2 for c in cell]
    met = _renamed(looking, "a", *shared).join(_renamed(keyed.withColumns(own), "b", *shared), shared).where(
        (F.col("site_a") < F.col("site_b")) & close[0] & close[1] & close[2]
        & (LETTERS_PER_EDIT * F.abs(F.length("name_a") - F.length("name_b")) <= longer))
    same_cell = F.lit(True)
    for c in cell:
        same_cell = same_cell & (F.col(f"{c}_a") == F.col(f"{c}_b"))
    alike = write_table(met.select("site_a", "site_b", "name_a", "name_b", same_cell.alias("near")).distinct()
                        .where(LETTERS_PER_EDIT * edits <= longer).select("site_a", "site_b", "near"), run_folder(spark, "alike"))
    spots = placed.join(sites, ["name", *cell]).select("site", *_AXES).distinct()
    apart = sum((F.pow(F.col(f"{a}_a") - F.col(f"{a}_b"), 2) for a in _AXES), F.lit(0.0))
    neighbours = (alike.where("NOT near").join(_renamed(spots, "a"), "site_a").join(_renamed(spots, "b"), "site_b")
                  .where(apart <= (reach * SPOTS_PER_KM) ** 2))
    links = alike.where("near").select("site_a", "site_b").unionByName(neighbours.select("site_a", "site_b")).toDF("a", "b")
    groups = components(links).toDF("site", "group_id")

    found = (placed.join(sites, ["name", *cell]).join(groups, "site", "left")
             .select("key", F.coalesce("group_id", "site").alias("group_id")))
    alone = listings.where(" OR ".join(f"{c} IS NULL" for c in ["name", *cell])).select("key", F.col("key").alias("group_id"))
    members = write_table(found.unionByName(alone), run_folder(spark, "groups"))
    sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return members.join(sizes, "group_id").select(F.col("key").alias(key), "group_id", "group_size")
