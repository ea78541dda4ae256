"""Exact search for the vectors of largest inner product.

Vectors are dealt to shards by a hash of their id, and every shard is a ball tree: each node
bounds the inner product that a query can reach below it by that with its centre plus the
query's length times its radius.  A query visits leaves from the highest bound down, and
stops when no bound reaches the k-th best score it knows.

Queries first visit one shard, then 16 times as many in each further round.  They carry the
k-th score of all shards visited so far, which lets later ones skip most of their nodes.  In
a shard, queries stream past the tree, so their number has no bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.session import run_folder, write_table
from curbside.sources.tables import read_table

TOP = 10
#: Components are multiplied by this and rounded down before anything else.
SCALE = 1024
SHARD_VECTORS, LEAF_VECTORS = 4096, 32
#: Rounds visit so many times the shards of all earlier ones.
WIDENING = 16
#: Scaled components of greater size do not fit exact arithmetic.
LARGEST = 1 << 52
#: One query in so many rows of the embeddings table.
QUERY_EVERY = 100
_QUERIES_AT_ONCE = 2048
_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Lists of numbers as rows of equal length, filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy()
    widest = int(lengths.max(initial=0))
    if len(lengths) and (lengths == widest).all():
        out = values.reshape(len(lengths), widest)
    else:
        out = np.zeros((len(lengths), widest), np.int64)
        out[np.arange(widest) < lengths[:, None]] = values
    if width is None or width == widest:
        return out
    return np.pad(out, ((0, 0), (0, max(0, width - widest))))[:, :width]


def best_of(found: np.ndarray, k: int) -> np.ndarray:
    """The k best rows of each query among rows of (query, score, id), equal scores by id."""
    found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
    first = np.searchsorted(found[:, 0], found[:, 0])
    return found[np.arange(len(found)) - first < k]


class BallTree:
    """Vectors in a balanced tree whose leaves all lie at the same depth."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        depth = max(0, (max(1, len(ids)) - 1) // LEAF_VECTORS).bit_length()
        order, edges = np.arange(len(ids)), np.array([0, len(ids)])
        points = vectors.astype(np.float64)
        self.levels = [self._balls(points, order, edges)]
        for _ in range(depth):
            middles = []
            for begin, end in zip(edges[:-1], edges[1:]):
                here, middle = order[begin:end], (begin + end) // 2
                if end - begin > 1:
                    # The line through two points far apart tells most about the ball.
                    one = points[here[np.argmax(((points[here] - points[here].mean(axis=0)) ** 2).sum(axis=1))]]
                    other = points[here[np.argmax(((points[here] - one) ** 2).sum(axis=1))]]
                    order[begin:end] = here[np.argpartition(points[here] @ (other - one), middle - begin)]
                middles.append(middle)
            edges = np.insert(edges, np.arange(1, len(edges)), middles)
            self.levels.append(self._balls(points, order, edges))
        self.edges, self.ids, self.vectors = edges, ids[order], vectors[order]
        self.greatest = int(np.abs(vectors).max(initial=0))

    @staticmethod
    def _balls(points: np.ndarray, order: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Centres and radii; the radius also covers rounding."""
        centres = np.zeros((len(edges) - 1, points.shape[1]))
        radii = np.zeros(len(edges) - 1)
        for i, (begin, end) in enumerate(zip(edges[:-1], edges[1:])):
            if end > begin:
                held = points[order[begin:end]]
                centres[i] = held.mean(axis=0)
                radii[i] = np.sqrt(((held - centres[i]) ** 2).sum(axis=1).max())
                radii[i] += 1e-9 * (radii[i] + np.sqrt((centres[i] ** 2).sum())) + 1e-6
        return centres, radii

    def search(self, queries: np.ndarray, query_ids: np.ndarray, floor: np.ndarray, k: int) -> np.ndarray:
        """Rows of (query number, score, id): each query's k best with a score of ``floor``
        or more, its own id left out."""
        exact = self.greatest * int(np.abs(queries).max(initial=0)) * queries.shape[1] < 1 << 53
        # Whole numbers of this size multiply exactly, and much faster, as doubles.
        vectors, asked = (x.astype(np.float64 if exact else np.int64) for x in (self.vectors, queries))
        points = queries.astype(np.float64)
        lengths = np.sqrt((points ** 2).sum(axis=1))
        floor = floor.copy()
        open_ = np.ones((len(queries), 1), bool)
        for level, (centres, radii) in enumerate(self.levels):
            open_ = np.repeat(open_, 2 if level else 1, axis=1)
            rows = np.flatnonzero(open_.any(axis=1))
            bounds = np.full(open_.shape, -np.inf)
            bounds[rows] = np.where(open_[rows], points[rows] @ centres.T + np.outer(lengths[rows], radii), -np.inf)
            open_ = bounds >= floor[:, None]
        visits = np.argsort(-bounds, axis=1)
        best, at, wave = np.empty((0, 3), np.int64), 0, 1
        while at < visits.shape[1]:
            leaves = visits[:, at:at + wave]
            query, place = np.nonzero(np.take_along_axis(bounds, leaves, axis=1) >= floor[:, None])
            if not len(query):
                break
            leaf = leaves[query, place]
            order = np.argsort(leaf, kind="stable")
            query, leaf = query[order], leaf[order]
            found = [best]
            for begin, end in zip(*self._runs(leaf)):
                who, held = query[begin:end], slice(*self.edges[leaf[begin]:leaf[begin] + 2])
                scores = (asked[who] @ vectors[held].T).astype(np.int64)
                row, column = np.nonzero((scores >= floor[who, None]) & (self.ids[held] != query_ids[who, None]))
                found.append(np.stack([who[row], scores[row, column], self.ids[held][column]], axis=1))
            best = best_of(np.concatenate(found), k)
            full = np.flatnonzero(np.bincount(best[:, 0], minlength=len(queries)) == k)
            last = np.searchsorted(best[:, 0], full, "right") - 1
            floor[full] = np.maximum(floor[full], best[last, 1])
            at, wave = at + wave, 2 * wave
        return best

    @staticmethod
    def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        begins = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
        return begins, np.append(begins[1:], len(values))


def _visit(k: int):
    """Rows come by shard, its vectors before its queries: (shard, asks, id, floor, vector)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        tree, shard = None, None
        for batch in batches:
            shards, asks = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            for begin, end in zip(*BallTree._runs(2 * shards.astype(np.int64) + asks)):
                rows = batch.slice(begin, end - begin)
                if shards[begin] != shard:
                    held, tree, shard = [], None, shards[begin]
                if not asks[begin]:
                    held.append(rows)
                    continue
                if not held:
                    continue
                if tree is None:
                    table = pa.Table.from_batches(held)
                    tree = BallTree(table["id"].to_numpy(), matrix(table["vector"].combine_chunks()))
                for at in range(0, len(rows), _QUERIES_AT_ONCE):
                    part = rows.slice(at, _QUERIES_AT_ONCE)
                    ids = part.column(2).to_numpy()
                    best = tree.search(matrix(part.column(4), tree.vectors.shape[1]), ids, part.column(3).to_numpy(), k)
                    yield pa.RecordBatch.from_arrays([pa.array(ids[best[:, 0]]), pa.array(best[:, 2]), pa.array(best[:, 1])],
                                                     schema=_FOUND)
    return run


def scaled(vector: Column) -> Column:
    """Components times ``SCALE``, rounded down; null where one is null, not finite or too large."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * SCALE) < LARGEST, F.lit(False)))
    return F.when(fits, whole)


def exact_top(vectors: DataFrame, queries: DataFrame, k: int = TOP, id_col: str = "vec_id",
              vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors of largest inner product for each query: (query_id, rank, vec_id,
    score); ranks count from 1, equal scores by the smaller id.

    Both tables have the same columns and ids.  A query's own id is never found.  Components
    are scaled and rounded down to whole numbers, so scores are exact.  Null ids, and vectors
    that are null or hold null, NaN, infinite or very large components (2^42 and more), take
    no part.  Vectors of different length compare as if filled up with zeros.  Rows that
    repeat an id are found each; as queries, they count once, with their smallest vector.
    """
    spark = vectors.sparkSession

    def whole(table: DataFrame) -> DataFrame:
        return table.select(table[id_col].cast("long").alias("id"), scaled(table[vector_col]).alias("vector")).where(
            "id IS NOT NULL AND vector IS NOT NULL")

    candidates = whole(vectors)
    asked = whole(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    shards = max(1, -(-candidates.count() // SHARD_VECTORS))

    def shard(seed: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(shards)).cast("int")

    no_floor = F.lit(-(1 << 63)).cast("long")
    trees = candidates.select(shard(0).alias("shard"), F.lit(False).alias("asks"), "id", no_floor.alias("floor"), "vector")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best, begin, end = None, 0, 1
    while begin < shards:
        visits = asked.withColumn("floor", no_floor)
        if best is not None:
            known = best.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("known"))
            visits = asked.join(known, "id", "left").withColumn("floor", F.coalesce("known", no_floor))
        turns = F.explode(F.sequence(F.lit(begin), F.lit(min(end, shards) - 1)))
        visits = visits.withColumn("turn", turns).select(
            ((shard(1) + F.col("turn")) % shards).alias("shard"), F.lit(True).alias("asks"), "id", "floor", "vector")
        found = (trees.unionByName(visits).repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "asks")
                 .mapInArrow(_visit(k), "query_id long, vec_id long, score long"))
        if best is not None:
            found = found.unionByName(best.drop("rank"))
        best = write_table(found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k),
                           run_folder(spark, "best-scores"))
        begin, end = end, end * (1 + WIDENING)
    return best.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The best matches of every hundredth vector of the embeddings table among all others."""
    vectors = read_table(spark, root, "embeddings")
    return exact_top(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
