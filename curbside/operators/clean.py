"""Cleaning operators: renaming, sparse-column detection, fills, keyword
filtering and flag binarisation.

All are projections or filters, pipelined with the scan.  The only operators
that need data before they can apply are ``sparse_columns`` and ``fit_modes``;
each runs one aggregate and brings back one small value per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.functions.columns import (
    FOOD_DRINK_SHOPPING_KEYWORDS, binary_flag, contains_any, quoted,
)
from curbside.operators.profile import most_frequent, null_profile

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def dots_to_underscores(name: str) -> str:
    return name.replace(".", "_")


def rename_all(df: DataFrame, fn=dots_to_underscores) -> DataFrame:
    """Apply ``fn`` to every column name; positions, types and values stay."""
    return df.toDF(*[fn(c) for c in df.columns])


def rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns; names that are not present are ignored."""
    return df.withColumnsRenamed({old: new for old, new in mapping.items() if old in df.columns})


def sparse_columns(df: DataFrame, max_ratio: float = 0.3) -> DataFrame:
    """Rows (column_name, null_ratio, dropped): ``dropped`` when the share of
    null (or NaN) values exceeds ``max_ratio``; exactly ``max_ratio`` is kept."""
    prof = null_profile(df)
    ratio = F.try_divide(F.col("n_missing"), F.col("n_rows")).cast(T.DoubleType())
    return prof.select(
        "column_name", ratio.alias("null_ratio"),
        F.coalesce(ratio > F.lit(max_ratio), F.lit(False)).alias("dropped"))


def fill_constant(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Fill nulls of the named columns with the given literals."""
    return df.withColumns({c: F.coalesce(quoted(c), F.lit(v)) for c, v in values.items()})


def fit_modes(df: DataFrame, columns) -> dict[str, str | None]:
    """Most frequent non-null value of each column (ties to the smallest value).

    One aggregate over all columns; one value per column reaches the driver.
    """
    rows = most_frequent(df, columns).collect()
    return {r["column_name"]: r["value"] for r in rows}


def fill_modes(df: DataFrame, modes: dict[str, str | None]) -> DataFrame:
    """Fill nulls with fitted modes; a column whose mode is null stays as it is."""
    return df.withColumns({c: F.coalesce(quoted(c), F.lit(v).cast(df.schema[c].dataType))
                           for c, v in modes.items() if v is not None})


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in set(exclude)]


def fill_numeric(df: DataFrame, value=0, exclude=()) -> DataFrame:
    """Replace null, and NaN in float columns, by ``value`` in every numeric
    column; text, list and other columns are left alone."""
    out = {}
    for f in df.schema.fields:
        if f.name in set(exclude) or not isinstance(f.dataType, NUMERIC_TYPES):
            continue
        c = quoted(f.name)
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            c = F.when(F.isnan(c), F.lit(value)).otherwise(c)
        out[f.name] = F.coalesce(c, F.lit(value)).cast(f.dataType)
    return df.withColumns(out)


def filter_keywords(df: DataFrame, column: str = "categories",
                    words=FOOD_DRINK_SHOPPING_KEYWORDS) -> DataFrame:
    """Keep rows whose ``column`` contains any word (case-sensitive substring).

    Null values are dropped.  The filter is a plain predicate, so Spark evaluates
    it in the scan's code-generated stage.
    """
    return df.where(contains_any(quoted(column), words))


def binarize(df: DataFrame, columns, false_value: str = "FALSE", null_as: int = 1) -> DataFrame:
    """Turn text flags into 0/1 integers: exactly ``false_value`` gives 0, any
    other text 1, and null ``null_as``."""
    return df.withColumns({c: binary_flag(quoted(c), false_value, null_as) for c in columns})
