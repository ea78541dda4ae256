"""How much lies within a distance of each place, without listing the pairs.

Places are points on a sphere in three coordinates, so neither the 180th meridian nor the
poles need a case of their own: two places are near when the straight line between them is
short.  Space is cut into cubic cells no smaller than the distance, and each cell looks at
its 27 neighbours.  Of two cells either all, none or some of the places are near each
other; only the last are looked at closer.  Where few places are left they are compared one
by one, and crowded cells are split into smaller ones first, so a city centre costs cells
instead of pairs of places.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.session import run_folder, write_table

EARTH_RADIUS_KM = 6371.0
#: Comparisons of single places that two cells may ask for; beyond, they are split.
FEW = 1024
#: Halvings of the first cells; the last ones are some decimetres wide and no longer split.
SPLITS = 14
_AXES = ("x", "y", "z")


def on_earth(latitude: Column, longitude: Column) -> Column:
    """Whether both coordinates are within their range; null and NaN are not."""
    return F.coalesce(latitude.between(-90, 90) & longitude.between(-180, 180), F.lit(False))


def _cell(level: int) -> Column:
    return F.struct(*(F.shiftright(f"c{a}", SPLITS - level).alias(a) for a in _AXES))


def _cells(places: DataFrame, level: int, sums: list[str]) -> DataFrame:
    """Occupied cells: their number of places, sums and the box that the places take up."""
    return places.groupBy(_cell(level).alias("cell")).agg(
        F.count("*").alias("places"), *(F.sum(c).alias(c) for c in sums),
        *(f(a).alias(f"{a}_{name}") for a in _AXES for name, f in (("min", F.min), ("max", F.max))))


def _renamed(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(*(f"{c}{suffix}" for c in df.columns))


def _square(terms) -> Column:
    return sum((t * t for t in terms), F.lit(0.0))


def sums_nearby(df: DataFrame, distance_km: float, sums: list[str], latitude: str = "latitude",
                longitude: str = "longitude") -> DataFrame:
    """(latitude, longitude, *sums): for each place in ``df``, the sums of the whole-number
    columns ``sums`` over all rows at most ``distance_km`` away, its own rows included.

    Distances are great-circle ones.  Rows off the map are left out.  Places within some
    decimetres of the distance may count either way.
    """
    spark = df.sparkSession
    lat, lon = F.radians("latitude"), F.radians("longitude")
    reach = 2 * EARTH_RADIUS_KM * math.sin(min(distance_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    finest = reach * 1.000001 / (1 << SPLITS)
    places = (df.where(on_earth(df[latitude], df[longitude]))
              # Rows at the same spot are one place, however many they are.
              .groupBy(df[latitude].alias("latitude"), df[longitude].alias("longitude")).agg(*(F.sum(c).alias(c) for c in sums))
              .withColumns({"x": F.cos(lat) * F.cos(lon) * EARTH_RADIUS_KM, "y": F.cos(lat) * F.sin(lon) * EARTH_RADIUS_KM,
                            "z": F.sin(lat) * EARTH_RADIUS_KM})
              .withColumns({f"c{a}": F.floor(F.col(a) / finest) for a in _AXES}))
    places = write_table(places, run_folder(spark, "places"))

    near = _square(F.greatest(F.col(f"{a}_min_a") - F.col(f"{a}_max_b"), F.col(f"{a}_min_b") - F.col(f"{a}_max_a"), F.lit(0.0)) for a in _AXES)
    far = _square(F.greatest(F.col(f"{a}_max_a") - F.col(f"{a}_min_b"), F.col(f"{a}_max_b") - F.col(f"{a}_min_a")) for a in _AXES)
    offsets = F.array(*(F.struct(*(F.lit(d).alias(a) for a, d in zip(_AXES, (i, j, k))))
                        for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)))
    around = F.explode(F.transform(offsets, lambda o: F.struct(*((F.col("cell")[a] + o[a]).alias(a) for a in _AXES))))
    pairs = _cells(places, 0, []).select(F.col("cell").alias("cell_a"), around.alias("cell_b"))
    whole, single = [], []
    for level in range(SPLITS + 1):
        cells = _cells(places, level, sums)
        judged = write_table(
            pairs.join(_renamed(cells, "_a"), "cell_a").join(_renamed(cells, "_b"), "cell_b")
            .where(near <= reach ** 2).withColumn("split", F.col("places_a") * F.col("places_b") > FEW)
            .select("cell_a", "cell_b", *(F.col(f"{c}_b").alias(c) for c in sums), "split",
                    ((far <= reach ** 2) | (F.lit(level == SPLITS) & F.col("split"))).alias("all")),
            run_folder(spark, f"near-cells-{level}"))
        whole.append(judged.where("all").groupBy("cell_a").agg(*(F.sum(c).alias(c) for c in sums))
                     .join(places.select("latitude", "longitude", _cell(level).alias("cell_a")), "cell_a")
                     .select("latitude", "longitude", *sums))
        held = places.select("latitude", "longitude", *_AXES, *sums, _cell(level).alias("cell"))
        apart = _square(F.col(f"{a}_a") - F.col(f"{a}_b") for a in _AXES)
        single.append(judged.where("NOT all AND NOT split").select("cell_a", "cell_b")
                      .join(_renamed(held.drop(*sums), "_a"), "cell_a").join(_renamed(held, "_b"), "cell_b")
                      .where(apart <= reach ** 2)
                      .groupBy(F.col("latitude_a").alias("latitude"), F.col("longitude_a").alias("longitude"))
                      .agg(*(F.sum(f"{c}_b").alias(c) for c in sums)))
        rest = judged.where("NOT all AND split")
        if rest.isEmpty():
            break
        inside = places.select(_cell(level).alias("cell"), _cell(level + 1).alias("part")).distinct()
        pairs = (rest.select("cell_a", "cell_b").join(_renamed(inside, "_a"), "cell_a").join(_renamed(inside, "_b"), "cell_b")
                 .select(F.col("part_a").alias("cell_a"), F.col("part_b").alias("cell_b")))
    found = whole[0]
    for part in whole[1:] + single:
        found = found.unionByName(part)
    return found.groupBy("latitude", "longitude").agg(*(F.sum(c).alias(c) for c in sums))
