"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.session import run_folder, write_table


def _towards_least(neighbours: DataFrame) -> DataFrame:
    """Each node's neighbours beside the least of them all, the node included."""
    least = neighbours.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return neighbours.join(least, "a")


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node in ``edges`` (a, b); the component is its least node.

    Every round first links all larger neighbours of a node to the least one, then does the
    same among smaller ones.  Both keep components whole, and the graph turns into stars
    within a few rounds.  A hub's edges are never gathered: the least neighbour is a partial
    aggregate, joined back.
    """
    spark = edges.sparkSession
    current = write_table(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                          .distinct(), run_folder(spark, "edges"))
    state = None
    while True:
        found = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == state or not found[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = found
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _towards_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _towards_least(large)
        linked = small.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            small.select("a", F.col("least").alias("b"))).where("a != b").distinct()
        current = write_table(linked, run_folder(spark, "edges"))
