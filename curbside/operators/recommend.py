"""Predicted ratings from user and item factors, and each user's best new items.

A rating is the mean, plus how generous the user and how liked the item is, plus what their
factors have in common.  Factors are learned by alternating least squares.

For the best items, candidates are cut into blocks and users into parts.  A task holds one
block and lets its part of the users pass by in slices, so no table of all pairs exists and
neither side has to fit in memory or in a broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.session import run_folder, write_table

RANK, REGULARISATION, ITERATIONS = 8, 0.3, 8
#: Ratings that pull a user's or an item's own level half way from the mean.
PRIOR_RATINGS = 5.0
#: Candidates in a block, and users of a part, about.
BLOCK_ITEMS, PART_USERS = 1 << 16, 200_000
_USERS_AT_ONCE = 128
SEED = 42


def numbered(rows: DataFrame, key: str) -> DataFrame:
    """(key, number): the distinct keys, numbered from 0 without gaps.

    A key's number is its place in its task plus the keys of earlier tasks.
    """
    keys = write_table(rows.select(key).distinct().withColumn("_place", F.monotonically_increasing_id()),
                       run_folder(rows.sparkSession, f"numbered-{key}"))
    task = F.shiftright("_place", 33)
    # One row per task.
    counts = keys.groupBy(task.alias("_task")).agg(F.count("*").alias("_n"), F.min("_place").alias("_first"))
    starts = counts.select("_task", (F.sum("_n").over(Window.orderBy("_task")) - F.col("_n") - F.col("_first")).alias("_shift"))
    return keys.join(F.broadcast(starts), task == F.col("_task")).select(key, (F.col("_place") + F.col("_shift")).alias("number"))


@dataclass
class RatingModel:
    """``users`` and ``items`` are (id, level, factors); ids without a row have level 0 and
    no factors."""

    mean: float
    users: DataFrame
    items: DataFrame

    def predict(self, pairs: DataFrame, user: str, item: str) -> DataFrame:
        """``pairs`` with the ``predicted`` rating."""
        users = self.users.select(F.col("id").alias(user), F.col("level").alias("_u"), F.col("factors").alias("_uf"))
        items = self.items.select(F.col("id").alias(item), F.col("level").alias("_i"), F.col("factors").alias("_if"))
        common = F.aggregate(F.zip_with("_uf", "_if", lambda a, b: a.cast("double") * b), F.lit(0.0), lambda a, b: a + b)
        return pairs.join(users, user, "left").join(items, item, "left").withColumn(
            "predicted", F.lit(self.mean) + sum(F.coalesce(c, F.lit(0.0)) for c in ("_u", "_i", common))).drop("_u", "_i", "_uf", "_if")


def fit_ratings(ratings: DataFrame, user: str, item: str, rating: str) -> RatingModel:
    """Learn from one rating per row; repeated pairs weigh as often as they come."""
    spark = ratings.sparkSession
    mean = ratings.agg(F.avg(rating)).first()[0] or 0.0

    def level(rest: Column) -> Column:
        return F.sum(rest) / (F.count("*") + PRIOR_RATINGS)

    liked = ratings.groupBy(item).agg(level(F.col(rating) - mean).alias("item_level"))
    with_items = ratings.join(liked, item).withColumn("rest", F.col(rating) - mean - F.col("item_level"))
    generous = with_items.groupBy(user).agg(level(F.col("rest")).alias("user_level"))
    users, items = numbered(ratings, user), numbered(ratings, item)
    rest = write_table(
        with_items.join(generous.join(users.withColumnRenamed("number", "user_number"), user), user)
        .join(items.withColumnRenamed("number", "item_number"), item)
        .select(F.col("user_number").cast("int"), F.col("item_number").cast("int"),
                (F.col("rest") - F.col("user_level")).cast("float").alias("rest")), run_folder(spark, "rating-rests"))
    if rest.isEmpty():
        empty = spark.createDataFrame([], "id string, level double, factors array<float>")
        return RatingModel(mean, empty, empty)
    model = ALS(rank=RANK, regParam=REGULARISATION, maxIter=ITERATIONS, seed=SEED, userCol="user_number",
                itemCol="item_number", ratingCol="rest").fit(rest)

    def known(ids: DataFrame, key: str, levels: DataFrame, column: str, factors: DataFrame) -> DataFrame:
        return write_table(
            ids.join(levels, key).join(factors, F.col("number") == factors["id"], "left")
            .select(F.col(key).alias("id"), F.col(column).alias("level"), F.col("features").alias("factors")),
            run_folder(spark, f"rating-{column}"))

    return RatingModel(mean, known(users, user, generous, "user_level", model.userFactors),
                       known(items, item, liked, "item_level", model.itemFactors))


def _factors(column: pa.Array) -> np.ndarray:
    """Factors as rows; ids without any have zeros."""
    out = np.zeros((len(column), RANK))
    out[column.is_valid().to_numpy(zero_copy_only=False)] = column.drop_null().flatten().to_numpy().reshape(-1, RANK)
    return out


def _best(k: int):
    """Rows come by cell, its items before its users: (cell, asks, id, level, factors, seen)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held, items = None, [], None
        for batch in batches:
            cells, asks = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            edges = np.flatnonzero(np.concatenate([[True], (cells[1:] != cells[:-1]) | (asks[1:] != asks[:-1]), [True]]))
            for begin, end in zip(edges[:-1], edges[1:]):
                rows = batch.slice(begin, end - begin)
                if cells[begin] != cell:
                    cell, held, items = cells[begin], [], None
                if not asks[begin]:
                    held.append(rows)
                    continue
                if not held:
                    continue
                if items is None:
                    # In order of id, so that the first of equal scores has the smallest one.
                    table = pa.Table.from_batches(held).sort_by("id").combine_chunks()
                    items = table["id"].combine_chunks(), table["level"].to_numpy(), _factors(table["factors"].combine_chunks())
                    place = {name: i for i, name in enumerate(items[0].to_pylist())}
                ids, levels, factors = items
                for at in range(0, len(rows), _USERS_AT_ONCE):
                    part = rows.slice(at, _USERS_AT_ONCE)
                    scores = np.round(part.column(3).to_numpy()[:, None] + levels + _factors(part.column(4)) @ factors.T, 6)
                    for i, seen in enumerate(part.column(5).to_pylist()):
                        scores[i, [place[name] for name in seen or () if name in place]] = -np.inf
                    if scores.shape[1] > k:
                        least = np.partition(scores, -k, axis=1)[:, -k]
                        user, item = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
                    else:
                        user, item = np.nonzero(scores > -np.inf)
                    order = np.lexsort((item, -scores[user, item], user))
                    user, item = user[order], item[order]
                    top = np.arange(len(user)) - np.searchsorted(user, user) < k
                    user, item = user[top], item[top]
                    yield pa.RecordBatch.from_arrays(
                        [part.column(2).take(pa.array(user)), ids.take(pa.array(item)), pa.array(scores[user, item])],
                        names=["user", "item", "score"])
    return run


def best_new_items(model: RatingModel, users: DataFrame, candidates: DataFrame, seen: DataFrame, k: int) -> DataFrame:
    """(user, position, item, score): for each of ``users`` (id) the ``k`` of ``candidates``
    (id) with the best predicted rating, without those in ``seen`` (user, item).

    Equal ratings go by item.  Users get fewer items only when fewer are left.
    """
    spark = users.sparkSession
    n_items, n_users = candidates.count(), users.count()
    blocks, parts = -(-n_items // BLOCK_ITEMS) or 1, max(spark.sparkContext.defaultParallelism, -(-n_users // PART_USERS))

    def deal(column: str, n: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(n)).cast("int")

    def known(ids: DataFrame, of: DataFrame) -> DataFrame:
        return ids.join(of, "id", "left").withColumn("level", F.coalesce("level", F.lit(0.0)))

    none = F.lit(None).cast("array<string>")
    held = known(candidates, model.items).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).select(
        (deal("id", blocks) * parts + F.col("part")).alias("cell"), F.lit(False).alias("asks"), "id", "level", "factors", none.alias("seen"))
    # At most the items of a block come together for one user.
    known_items = (seen.join(candidates.withColumnRenamed("id", "item"), "item").withColumn("block", deal("item", blocks))
                   .groupBy(F.col("user").alias("id"), "block").agg(F.collect_set("item").alias("seen")))
    asking = (known(users, model.users).withColumn("level", F.col("level") + model.mean)
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
              .join(known_items, ["id", "block"], "left")
              .select((F.col("block") * parts + deal("id", parts)).alias("cell"), F.lit(True).alias("asks"), "id", "level", "factors", "seen"))
    found = (held.unionByName(asking).repartitionById(blocks * parts, F.col("cell")).sortWithinPartitions("cell", "asks")
             .mapInArrow(_best(k), "user string, item string, score double"))
    position = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("score"), "item"))
    return found.withColumn("position", position).where(F.col("position") <= k).select("user", "position", "item", "score")
