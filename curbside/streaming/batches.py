"""Tables written by micro-batches, with a log of committed batches.

``foreachBatch`` sinks are at-least-once: after a failure Spark replays the
last batch.  Each batch therefore writes its rows to a fresh folder and then
appends one row (batch id, folder) to the table's batch log; a batch already in
the log is skipped when replayed, and readers only see folders named in the
log.  Nothing is overwritten or deleted, so a crash at any point leaves the
table as of the last committed batch.

Two layouts are used:

* append tables: every committed folder holds new rows; the table is their union;
* snapshot tables: every committed folder holds the whole table after that batch;
  the table is the folder of the highest committed batch.

Either can be laid out in buckets by a hash of its key.  A reader that knows its keys then
opens the files of their buckets alone.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_SCHEMA = "batch_id bigint, folder string"
BUCKETS = 32
BUCKET = "key_bucket"


def bucket_of(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def buckets_with(keys: DataFrame, key: str) -> list[int]:
    """The buckets that hold ``keys``; at most ``BUCKETS`` numbers."""
    return sorted(r[0] for r in keys.select(bucket_of(key)).distinct().collect())


class BatchTable:
    """A table at ``path`` built from committed micro-batches, in buckets of column
    ``bucket_by`` if given."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | str, bucket_by: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema if isinstance(schema, T.StructType) \
            else spark.createDataFrame([], schema).schema
        self.bucket_by = bucket_by
        self.log_path = f"{self.path}/_batches"
        self._known: dict[int, str] | None = None

    def _log(self) -> list[tuple[int, str]]:
        """Committed (batch id, folder) pairs, read once per instance and kept
        current by ``write``; one small row per batch."""
        if self._known is None:
            try:
                rows = self.spark.read.schema(_LOG_SCHEMA).parquet(self.log_path).collect()
            except AnalysisException:
                rows = []
            self._known = {}
            for r in sorted(rows, key=lambda r: (r["batch_id"], r["folder"])):
                self._known.setdefault(r["batch_id"], r["folder"])
        return sorted(self._known.items())

    def committed(self) -> set[int]:
        return {b for b, _ in self._log()}

    def write(self, df: DataFrame, batch_id: int) -> bool:
        """Write ``df`` as batch ``batch_id`` unless that batch is committed.

        Returns False when the batch was already committed (a replay).
        """
        if batch_id in self.committed():
            return False
        # Spark reads bucketed folders together when their names too have the form of a partition.
        folder = f"{self.path}/data/{'written=' if self.bucket_by else ''}b{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        rows = df.select([f.name for f in self.schema.fields])
        if self.bucket_by:
            # Rebalancing gives a bucket few files, and a large one several tasks.
            rows.withColumn(BUCKET, bucket_of(self.bucket_by)).hint("rebalance", BUCKET) \
                .write.partitionBy(BUCKET).parquet(folder)
        else:
            rows.write.parquet(folder)
        self.spark.createDataFrame([(int(batch_id), folder)], _LOG_SCHEMA) \
            .coalesce(1).write.mode("append").parquet(self.log_path)
        self._known[int(batch_id)] = folder
        return True

    def empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema)

    def read_folders(self, folders: list[str], buckets: list[int] | None = None) -> DataFrame:
        """The rows in ``folders``, all of them or those of some buckets."""
        if not folders:
            return self.empty()
        if not self.bucket_by:
            return self.spark.read.schema(self.schema).parquet(*folders)
        stored = T.StructType([*self.schema.fields, T.StructField(BUCKET, T.IntegerType())])
        rows = self.spark.read.schema(stored).option("basePath", f"{self.path}/data").parquet(*folders)
        return (rows if buckets is None else rows.where(F.col(BUCKET).isin(buckets))).drop(BUCKET, "written")

    def read_appended(self, buckets: list[int] | None = None) -> DataFrame:
        """Union of all committed batches."""
        return self.read_folders([f for _, f in self._log()], buckets)

    def read_batch(self, batch_id: int) -> DataFrame:
        """The rows written as batch ``batch_id``, which must be committed."""
        return self.read_folders([dict(self._log())[batch_id]])

    def read_snapshot(self, buckets: list[int] | None = None) -> DataFrame:
        """The table as written by the highest committed batch."""
        return self.read_folders([f for _, f in self._log()[-1:]], buckets)


class KeyedTable:
    """A keyed table maintained by micro-batches as a base plus deltas.

    Each batch appends its update rows as a delta, so a batch costs in
    proportion to its own rows, not to the table.  Reading merges the latest
    base with the deltas written after it, per key: with ``combine`` (column ->
    aggregate, which must be associative) the rows of a key are aggregated;
    without it the row of the latest batch wins.  Once the deltas
    after a base are as many as the batches in it, and ``compact_every`` at least, the
    merged table is written as a new base.  So each row is rewritten a number of
    times that grows with the logarithm of the batches, and a read merges at most as
    many deltas as its base holds.  Replayed batches are skipped; nothing is overwritten or deleted.

    A ``bucketed`` table lies in buckets of its first key column.
    """

    BATCH = "_batch"

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | str, key: list[str],
                 combine: dict | None = None, order: list[str] | None = None, compact_every: int = 8,
                 bucketed: bool = False):
        self.spark = spark
        self.key = list(key)
        self.combine = combine
        self.order = list(order) if order else []
        self.compact_every = compact_every
        base_schema = schema if isinstance(schema, T.StructType) \
            else spark.createDataFrame([], schema).schema
        self.columns = [f.name for f in base_schema.fields]
        stored = T.StructType(base_schema.fields + [T.StructField(self.BATCH, T.LongType(), True)])
        self.deltas = BatchTable(spark, f"{path.rstrip('/')}/deltas", stored, self.key[0] if bucketed else None)
        self.bases = BatchTable(spark, f"{path.rstrip('/')}/bases", stored, self.key[0] if bucketed else None)

    def committed(self) -> set[int]:
        return self.deltas.committed()

    def merge(self, updates: DataFrame, batch_id: int) -> bool:
        """Add ``updates`` as batch ``batch_id``; False when it was merged before."""
        if batch_id in self.committed():
            return False
        self.deltas.write(updates.select(*self.columns).withColumn(self.BATCH, F.lit(batch_id).cast("long")),
                          batch_id)
        base_id = max(self.bases.committed(), default=-1)
        committed = self.deltas.committed()
        in_base = sum(1 for b in committed if b <= base_id)
        if len(committed) - in_base >= max(self.compact_every, in_base):
            self.bases.write(self._merged(), batch_id)
        return True

    def delta(self, batch_id: int) -> DataFrame:
        """The update rows merged as batch ``batch_id``."""
        return self.deltas.read_batch(batch_id).select(*self.columns)

    def _merged(self, buckets: list[int] | None = None) -> DataFrame:
        base_id = max(self.bases.committed(), default=-1)
        folders = [f for b, f in self.deltas._log() if b > base_id]
        parts = self.bases.read_snapshot(buckets)
        if folders:
            parts = parts.unionByName(self.deltas.read_folders(folders, buckets))
        rest = [c for c in self.columns if c not in self.key]
        if self.combine is None:
            # The greatest row by ``order`` (by default the latest batch) wins;
            # a grouped max of a struct aggregates partially in each task.
            first = self.order or [self.BATCH]
            ranked = first + [c for c in rest + [self.BATCH] if c not in first]
            best = parts.groupBy(*self.key).agg(F.max(F.struct(*ranked)).alias("_m"))
            return best.select(*self.key, *[F.col(f"_m.{c}").alias(c) for c in rest + [self.BATCH]])
        aggs = [self.combine[c](F.col(c)).cast(self.deltas.schema[c].dataType).alias(c) for c in rest]
        return parts.groupBy(*self.key).agg(*aggs, F.max(self.BATCH).alias(self.BATCH))

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """The table as of the last merged batch; with ``buckets``, only the keys in those."""
        return self._merged(buckets).select(*self.columns)
