"""Reproducible splits and the feature encoding of the base table.

Splits and folds hash the entity key, so a business lands in the same part on
every run, under any partitioning, and after any task retry (``randomSplit``
changes with partitioning even at a fixed seed).

The encoder is a ``pyspark.ml`` pipeline: a ``TableIndexer`` (most frequent
value first, ties alphabetical, null or unseen values drop the row), one
``OneHotEncoder`` (m values give m - 1 slots) and a ``VectorAssembler``: numeric
columns first, then one one-hot block per categorical column.  The vocabulary is
a written table that rows are joined with, so it never passes through the driver,
and the vector's width has a bound whatever the number of values.
"""

from __future__ import annotations

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.functions.columns import hash_bucket, quoted
from curbside.operators.profile import value_counts
from curbside.session import run_folder, write_table

SEED = 42
#: Values of a column, most frequent first, that get a slot of their own.
OWN_SLOTS = 1 << 16
#: Slots that the values beyond those share, by hash.
SHARED_SLOTS = 1 << 10
INDEX_SCHEMA = "column_name string, value string, n bigint, idx int"


def keyed_split(df: DataFrame, key: str, seed: int = SEED, test_percent: int = 20) -> DataFrame:
    """Add ``bucket`` (0-99 from md5('<seed>:' + key)) and ``split``: 'test'
    when the bucket is below ``test_percent``, else 'train'."""
    bucket = hash_bucket(quoted(key), f"{seed}:", 100)
    return (df.withColumn("bucket", bucket)
            .withColumn("split", F.when(F.col("bucket") < test_percent, F.lit("test"))
                        .otherwise(F.lit("train"))))


def fold_of(key: str, k: int, seed: int = SEED):
    """Cross-validation fold 0..k-1 of a key, from md5('fold:<seed>:' + key)."""
    return hash_bucket(quoted(key), f"fold:{seed}:", k)


def index_table(train: DataFrame, columns) -> DataFrame:
    """(column_name, value, n, idx): the string index of each column, learned
    from ``train``; idx counts from 0 by n descending, ties by value."""
    return ranked_values(value_counts(train, columns))


def fold_index_tables(folded: DataFrame, columns, k: int) -> DataFrame:
    """(fold, column_name, value, n, idx): for each fold 0..k-1 the string index of the rows
    outside it.

    Rows are counted once, by fold; a value's count outside a fold is its total less its
    count there.
    """
    counts = (value_counts(folded, columns, by=("fold",)).groupBy("column_name", "value")
              .agg(F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("fold", "n"))).alias("inside")))
    outside = counts.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1)))).select(
        "fold", "column_name", "value",
        (F.col("total") - F.coalesce(F.try_element_at("inside", "fold"), F.lit(0))).alias("n"))
    return ranked_values(outside.where("n > 0"), by=("fold",))


def ranked_values(counts: DataFrame, by=()) -> DataFrame:
    """Add ``idx`` to (*by, column_name, value, n): the place of a value in its column, from 0,
    by n descending, ties by value.

    A vocabulary that grows with the data (whole category lists) is never ranked in
    one task: the distinct values are sorted with range partitioning over all tasks,
    and a value's index is its place in its task plus the values of its column in
    earlier tasks.
    """
    group = [*by, "column_name"]
    order = [*map(F.col, group), F.col("n").desc(), F.col("value").asc()]
    positioned = (counts.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("pos", F.monotonically_increasing_id()))
    # Written once, so the positions stay fixed when a task is retried.
    positioned = write_table(positioned, run_folder(counts.sparkSession, "string_index"))
    # monotonically_increasing_id keeps the task number above bit 33.
    positioned = positioned.withColumn("task", F.shiftright(F.col("pos"), 33))
    runs = positioned.groupBy(*group, "task").agg(
        F.min("pos").alias("first_pos"), F.count(F.lit(1)).alias("values"))
    earlier = Window.partitionBy(*group).orderBy("task").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = runs.select(*group, "task", "first_pos",
                          F.coalesce(F.sum("values").over(earlier), F.lit(0)).alias("before"))
    # A column's values are contiguous in the sort, so there are at most
    # (tasks + columns) runs: a bounded broadcast.
    return (positioned.join(F.broadcast(offsets), [*group, "task"])
            .select(*group, "value", "n",
                    (F.col("before") + F.col("pos") - F.col("first_pos")).cast(T.IntegerType()).alias("idx")))


class TableIndexer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``<column>_index`` per column by joining rows with a written index table.

    Spark broadcasts the values of a column where they are few and shuffles where they are
    many.  Rows with a null or unseen value are dropped.  A column with more than
    ``ownSlots + sharedSlots`` values gives its ``ownSlots`` most frequent ones an index each;
    the others share ``sharedSlots`` indices by hash.

    A saved indexer names the folder of its table and needs it to stay there.
    """

    columns = Param(Params._dummy(), "columns", "columns to index", TypeConverters.toListString)
    counts = Param(Params._dummy(), "counts", "values per column", TypeConverters.toListInt)
    path = Param(Params._dummy(), "path", "folder of the index table", TypeConverters.toString)
    ownSlots = Param(Params._dummy(), "ownSlots", "values with an index of their own", TypeConverters.toInt)
    sharedSlots = Param(Params._dummy(), "sharedSlots", "indices for all other values", TypeConverters.toInt)

    @classmethod
    def over(cls, spark: SparkSession, path: str, columns, own_slots: int = OWN_SLOTS,
             shared_slots: int = SHARED_SLOTS) -> TableIndexer:
        """The indexer of the table at ``path``; only one count per column is read here."""
        found = {r["column_name"]: r["n"] for r in spark.read.schema(INDEX_SCHEMA).parquet(path)
                 .groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}
        indexer = cls()
        indexer._set(columns=list(columns), counts=[found.get(c, 0) for c in columns], path=path,
                     ownSlots=own_slots, sharedSlots=shared_slots)
        return indexer

    def _shares(self, count: int) -> bool:
        return count > self.getOrDefault("ownSlots") + self.getOrDefault("sharedSlots")

    def sizes(self) -> dict[str, int]:
        """Number of indices per column; the last one gets no slot."""
        # Where values share indices, one more is set aside, so that no value goes without a slot.
        most = self.getOrDefault("ownSlots") + self.getOrDefault("sharedSlots") + 1
        return {c: most if self._shares(n) else n
                for c, n in zip(self.getOrDefault("columns"), self.getOrDefault("counts"))}

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(INDEX_SCHEMA).parquet(self.getOrDefault("path"))

    def slots(self, spark: SparkSession) -> DataFrame:
        """(column_name, value, idx), one row per index; shared ones are called 'other <number>'."""
        own, shared = self.getOrDefault("ownSlots"), self.getOrDefault("sharedSlots")
        sharing = [c for c, n in zip(self.getOrDefault("columns"), self.getOrDefault("counts")) if self._shares(n)]
        values = self.table(spark).select("column_name", "value", "idx")
        if not sharing:
            return values
        others = spark.range(shared).select(
            F.explode(F.lit(sharing)).alias("column_name"), F.concat(F.lit("other "), F.col("id")).alias("value"),
            (F.col("id") + own).cast(T.IntegerType()).alias("idx"))
        return values.where(~F.col("column_name").isin(sharing) | (F.col("idx") < own)).unionByName(others)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        own, shared = self.getOrDefault("ownSlots"), self.getOrDefault("sharedSlots")
        table = self.table(dataset.sparkSession)
        for c, count in zip(self.getOrDefault("columns"), self.getOrDefault("counts")):
            idx = F.col("idx")
            if self._shares(count):
                idx = F.when(idx < own, idx).otherwise(own + F.pmod(F.xxhash64("value"), F.lit(shared)).cast("int"))
            codes = table.where(F.col("column_name") == c).select(
                F.col("value").alias(f"{c}__value"), idx.alias(f"{c}_index"))
            dataset = dataset.join(codes, quoted(c).cast("string") == quoted(f"{c}__value")).drop(f"{c}__value")
        return dataset


class Featurizer(Estimator):
    """Index, one-hot encode and assemble: numeric columns, then one block
    ``<column>_v`` per categorical column.

    A column with m indexed values gives m - 1 slots, so one with a single value gives
    none; rows with another value there are still dropped, as in any column.
    """

    def __init__(self, numeric, categorical, own_slots: int = OWN_SLOTS, shared_slots: int = SHARED_SLOTS):
        super().__init__()
        self.numeric, self.categorical = list(numeric), list(categorical)
        self.own_slots, self.shared_slots = own_slots, shared_slots

    def over(self, spark: SparkSession, path: str) -> TableIndexer:
        """The indexer of an index table that is already written."""
        return TableIndexer.over(spark, path, self.categorical, self.own_slots, self.shared_slots)

    def fit_index(self, dataset: DataFrame) -> TableIndexer:
        path = run_folder(dataset.sparkSession, "vocabulary")
        write_table(index_table(dataset, self.categorical), path)
        return self.over(dataset.sparkSession, path)

    def with_index(self, spark: SparkSession, indexer: TableIndexer) -> PipelineModel:
        """The whole encoder on top of a fitted indexer; reads no rows."""
        varied = {c: n for c, n in indexer.sizes().items() if n > 1}
        stages = [indexer]
        if varied:
            # The encoder takes the number of values from the greatest index of each column.
            greatest = spark.range(1).select(*(F.lit(float(n - 1)).alias(f"{c}_index") for c, n in varied.items()))
            stages.append(OneHotEncoder(
                inputCols=[f"{c}_index" for c in varied], outputCols=[f"{c}_v" for c in varied],
                dropLast=True).fit(greatest))
        stages.append(VectorAssembler(inputCols=self.numeric + [f"{c}_v" for c in varied], outputCol="features"))
        return PipelineModel(stages=stages)

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        return self.with_index(dataset.sparkSession, self.fit_index(dataset))


def featurizer(numeric, categorical, own_slots: int = OWN_SLOTS, shared_slots: int = SHARED_SLOTS) -> Featurizer:
    return Featurizer(numeric, categorical, own_slots, shared_slots)


def indexing_stages(model: PipelineModel) -> PipelineModel:
    """The stage of a fitted featurizer that adds the ``<column>_index`` columns."""
    return PipelineModel(stages=model.stages[:1])


def vocabulary_sizes(model: PipelineModel, categorical) -> dict[str, int]:
    """Number of indices per categorical column of a fitted featurizer."""
    sizes = model.stages[0].sizes()
    return {c: sizes[c] for c in categorical}


def slot_offsets(numeric, categorical, sizes: dict[str, int]) -> dict[str, int]:
    """First slot of each one-hot block; a column with m values takes m - 1 slots."""
    offsets, at = {}, len(numeric)
    for c in categorical:
        offsets[c] = at
        at += max(sizes[c] - 1, 0)
    return offsets


def slot_names(index: DataFrame, numeric, categorical, sizes: dict[str, int]) -> DataFrame:
    """(slot, source_column, name) for every slot of the assembled vector.

    Numeric slots carry the column name; the slot of value v of column c is
    named ``c_v_<v>``.  Built from the distributed index table, so a large
    vocabulary never passes through the driver.
    """
    spark = index.sparkSession
    offsets = slot_offsets(numeric, categorical, sizes)
    numeric_df = spark.createDataFrame([(i, c, c) for i, c in enumerate(numeric)],
                                       "slot int, source_column string, name string")
    offset_df = spark.createDataFrame([(c, offsets[c], sizes[c]) for c in categorical],
                                      "column_name string, offset int, size int")
    onehot = (index.join(F.broadcast(offset_df), "column_name")
              .where(F.col("idx") < F.col("size") - 1)
              .select((F.col("offset") + F.col("idx")).cast(T.IntegerType()).alias("slot"),
                      F.col("column_name").alias("source_column"),
                      F.concat(F.col("column_name"), F.lit("_v_"), F.col("value")).alias("name")))
    return numeric_df.unionByName(onehot)


def hot_slots(numeric, categorical, sizes: dict[str, int]) -> Column:
    """The one-hot slots that hold a 1, from the string-index columns of a row."""
    offsets = slot_offsets(numeric, categorical, sizes)
    index = {c: F.col(f"{c}_index").cast(T.IntegerType()) for c in categorical}
    return F.array_compact(F.array(*(F.when(i < sizes[c] - 1, F.lit(offsets[c]) + i) for c, i in index.items())))


def flatten_features(indexed: DataFrame, key: str, numeric, categorical,
                     sizes: dict[str, int]) -> DataFrame:
    """(key, slot, value) for the non-zero slots of each row's feature vector.

    Works from the numeric columns and the string-index columns of a fitted
    featurizer, so sparse one-hot blocks are never expanded to dense arrays.
    """
    offsets = slot_offsets(numeric, categorical, sizes)
    entries = [F.struct(F.lit(i).alias("slot"), quoted(c).cast(T.DoubleType()).alias("value"))
               for i, c in enumerate(numeric)]
    for c in categorical:
        idx = F.col(f"{c}_index").cast(T.IntegerType())
        entries.append(F.struct(
            F.when(idx < sizes[c] - 1, F.lit(offsets[c]) + idx).alias("slot"),
            F.lit(1.0).alias("value")))
    long = indexed.select(quoted(key), F.inline(F.array(*entries)))
    return long.where(F.col("slot").isNotNull() & (F.col("value") != 0)).select(
        key, F.col("slot").cast(T.IntegerType()).alias("slot"), "value")
