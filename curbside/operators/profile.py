"""Data-quality profiles: missing values, sentinels, repeats, orphans and modes.

Per-column profiles are global aggregates of ``count_if`` expressions, which
Spark computes as partial counts per task and a tiny final merge; columns are
taken in groups small enough to keep each aggregate code-generated, and each
group's Parquet scan reads only its own columns.  Grouped profiles (repeats,
orphans, modes) aggregate per key before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.functions.columns import (
    hours_well_formed, is_missing, is_sentinel, quoted,
)


# Most aggregate outputs per pass: Spark stops generating code for operators
# with more than 100 fields (spark.sql.codegen.maxFields), which makes a wide
# aggregate several times slower per row.
MAX_AGGREGATES_PER_PASS = 60


def _per_column(df: DataFrame, measures: dict[str, callable], extra: dict[str, Column] | None = None,
                columns=None) -> DataFrame:
    """Per-column counts, then one output row per column.

    ``measures`` maps an output name to ``fn(name, type) -> Column`` giving a
    per-row boolean; each is counted with ``count_if``.  ``extra`` holds
    table-wide aggregates repeated on every row.  Columns are taken in groups
    small enough to keep each aggregate code-generated; each group's scan reads
    only that group's columns, so the table's bytes are still read once.
    """
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    extra = extra or {}
    per_pass = max(1, (MAX_AGGREGATES_PER_PASS - len(extra)) // max(1, len(measures)))
    parts = []
    for start in range(0, len(fields), per_pass):
        group = fields[start:start + per_pass]
        aggs, slots = [], []
        for i, field in enumerate(group):
            names = {}
            for out, fn in measures.items():
                alias = f"m{i}_{out}"
                aggs.append(F.count_if(fn(field.name, field.dataType)).alias(alias))
                names[out] = alias
            slots.append((field.name, names))
        aggs += [expr.alias(f"x_{name}") for name, expr in extra.items()]
        wide = df.agg(*aggs)
        rows = F.array(*[
            F.struct(F.lit(name).alias("column_name"),
                     *[F.col(alias).cast(T.LongType()).alias(out) for out, alias in names.items()])
            for name, names in slots
        ])
        parts.append(wide.select(F.inline(rows), *[F.col(f"x_{name}").alias(name) for name in extra]))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def null_profile(df: DataFrame, columns=None) -> DataFrame:
    """Rows (column_name, n_rows, n_missing): nulls, plus NaN in float columns."""
    out = _per_column(df, {"n_missing": is_missing}, {"n_rows": F.count(F.lit(1))}, columns)
    return out.select("column_name", "n_rows", "n_missing")


def missing_report(df: DataFrame, table_name: str) -> DataFrame:
    """Rows (table_name, column_name, n_rows, n_missing, n_sentinel, missing_ratio).

    ``n_sentinel`` also counts empty text and text containing 'None' or 'NULL'.
    """
    out = _per_column(df, {"n_missing": is_missing, "n_sentinel": is_sentinel},
                      {"n_rows": F.count(F.lit(1))})
    return out.select(
        F.lit(table_name).alias("table_name"), "column_name", "n_rows", "n_missing",
        "n_sentinel",
        F.try_divide(F.col("n_missing"), F.col("n_rows")).cast(T.DoubleType()).alias("missing_ratio"))


def sentinel_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows (table_name, column_name, n_contains, n_exact): sentinel counts by
    substring match and by exact match."""
    out = _per_column(df, {
        "n_contains": lambda n, k: is_sentinel(n, k, match="contains"),
        "n_exact": lambda n, k: is_sentinel(n, k, match="exact"),
    })
    return out.select(F.lit(table_name).alias("table_name"), "column_name", "n_contains", "n_exact")


def missing_row_ratio(df: DataFrame) -> DataFrame:
    """One row (n_rows, n_missing_rows, ratio): rows with any sentinel-missing value."""
    any_missing = F.lit(False)
    for field in df.schema.fields:
        any_missing = any_missing | is_sentinel(field.name, field.dataType)
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(any_missing).alias("n_missing_rows"),
    ).select("n_rows", "n_missing_rows",
             F.try_divide(F.col("n_missing_rows"), F.col("n_rows")).cast(T.DoubleType()).alias("ratio"))


def distinct_keys(df: DataFrame, table_name: str, key: str = "business_id") -> DataFrame:
    """One row (table_name, n_rows, n_distinct_keys); distinct keys are exact."""
    per_key = df.groupBy(quoted(key).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.sum("n").cast(T.LongType()).alias("n_rows"),
        F.count("k").alias("n_distinct_keys"),
    ).select(F.lit(table_name).alias("table_name"),
             F.coalesce("n_rows", F.lit(0)).cast(T.LongType()).alias("n_rows"),
             "n_distinct_keys")


def duplicate_rows(df: DataFrame, table_name: str) -> DataFrame:
    """One row (table_name, n_rows, n_distinct_rows, n_repeated_keys).

    Rows are grouped on every column (null equals null, NaN equals NaN), so each
    distinct row is counted once however often it repeats; the same grouped
    table gives the repeated first-column keys without another scan.
    """
    key = df.columns[0]
    per_row = df.groupBy(*[quoted(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(quoted(key).alias("k")).agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
    return per_key.agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast(T.LongType()).alias("n_rows"),
        F.coalesce(F.sum("n_distinct"), F.lit(0)).cast(T.LongType()).alias("n_distinct_rows"),
        F.count_if(F.col("k").isNotNull() & (F.col("n_rows") > 1)).alias("n_repeated_keys"),
    ).select(F.lit(table_name).alias("table_name"), "n_rows", "n_distinct_rows", "n_repeated_keys")


def orphan_key_counts(rows: DataFrame, reference: DataFrame, key: str, reference_key: str) -> DataFrame:
    """(key, n): each non-null ``key`` of ``rows`` that matches no
    ``reference_key``, with its row count.

    Rows are first counted per key, so a key holding a third of the table
    becomes one row before the shuffle of the anti join.
    """
    per_key = (rows.where(quoted(key).isNotNull())
               .groupBy(quoted(key).alias(key)).agg(F.count(F.lit(1)).alias("n")))
    known = reference.select(quoted(reference_key).alias(key)).where(F.col(key).isNotNull()).distinct()
    return per_key.join(known, key, "left_anti")


def orphan_stats(key_counts: DataFrame, key: str, table_name: str) -> DataFrame:
    """One row (table_name, key_column, n_orphan_rows, n_orphan_keys) from
    ``orphan_key_counts``."""
    return key_counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast(T.LongType()).alias("n_orphan_rows"),
        F.count(F.lit(1)).alias("n_orphan_keys"),
    ).select(F.lit(table_name).alias("table_name"), F.lit(key).alias("key_column"),
             "n_orphan_rows", "n_orphan_keys")


def orphan_rows(rows: DataFrame, reference: DataFrame, key: str, reference_key: str,
                key_counts: DataFrame | None = None) -> DataFrame:
    """The rows whose non-null ``key`` matches no ``reference_key``.

    The orphan keys are found from per-key counts (one row per key), and the
    rows are then filtered by that key set, broadcast when it is small, so the
    rows themselves are only shuffled when orphans are many.  ``key_counts``
    may be a written ``orphan_key_counts`` table, whose file size the planner
    uses for that decision.
    """
    if key_counts is None:
        key_counts = orphan_key_counts(rows, reference, key, reference_key)
    # A key table read from files carries its size, so the planner broadcasts it
    # only under spark.sql.autoBroadcastJoinThreshold and otherwise shuffles.
    return rows.join(key_counts.select(key), key, "left_semi")


def value_counts(df: DataFrame, columns, by=()) -> DataFrame:
    """Rows (*by, column_name, value, n) over the non-null values of ``columns``."""
    long = df.select(*by, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), quoted(c).cast(T.StringType()).alias("value"))
        for c in columns])))
    return (long.where(F.col("value").isNotNull())
            .groupBy(*by, "column_name", "value").agg(F.count(F.lit(1)).alias("n")))


def most_frequent(df: DataFrame, columns) -> DataFrame:
    """Rows (column_name, value, n): each column's most common non-null value.

    Ties go to the smallest value; an all-null column gives value null and n 0.
    Counting is a partial aggregate, so a very common value never gathers its
    rows in one task.
    """
    counts = value_counts(df, columns)
    best = counts.groupBy("column_name").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("value"))).alias("top"))
    spark = df.sparkSession
    names = spark.createDataFrame([(c,) for c in columns], "column_name string")
    return (names.join(best, "column_name", "left")
            .select("column_name", F.col("top.value").alias("value"),
                    F.coalesce(-F.col("top.neg_n"), F.lit(0)).cast(T.LongType()).alias("n")))


def malformed_hours(df: DataFrame, columns) -> DataFrame:
    """Rows (column_name, value, n) for non-null opening hours that are not
    strictly ``H:M-H:M`` with hours 0-23 and minutes 0-59."""
    counts = value_counts(df, columns)
    return counts.where(~hours_well_formed(F.col("value")))


def flag_conflicts(flags: DataFrame, label: str = "delivery_or_takeout",
                   key: str = "business_id") -> DataFrame:
    """Keys with two or more rows: rows, distinct rows, label sum and whether the
    rows disagree.

    Rows are grouped on all columns first (one row per distinct row with its
    count), so repeats collapse before the per-key shuffle.
    """
    per_row = flags.groupBy(*[quoted(c) for c in flags.columns]).agg(F.count(F.lit(1)).alias("_n"))
    label_flag = F.when(quoted(label) == F.lit("FALSE"), F.lit(0)).otherwise(F.lit(1))
    out = (per_row.where(quoted(key).isNotNull())
           .groupBy(quoted(key).alias(key))
           .agg(F.sum("_n").cast(T.LongType()).alias("n_rows"),
                F.count(F.lit(1)).alias("n_distinct_rows"),
                F.sum(label_flag * F.col("_n")).cast(T.LongType()).alias("label_sum")))
    return (out.where(F.col("n_rows") >= 2)
            .withColumn("conflicting", F.col("n_distinct_rows") > 1))
