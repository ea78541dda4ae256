"""Data-quality jobs over the directory tables: missing-value profiles,
sentinels, repeats, orphans, opening-hours audits and modes.

Each job takes a session and the folder holding the tables and returns a
DataFrame.  Jobs whose result is kept (profiles, quarantines) write it below
the shared checkpoint folder and return the written table.  The SQL constants
state the same results in plain SQL over tables registered under their names;
the tests compare the two.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.functions.columns import hours_well_formed, quoted
from curbside.operators.clean import rename_all, sparse_columns
from curbside.operators.profile import (
    distinct_keys, duplicate_rows, flag_conflicts, malformed_hours, missing_report,
    missing_row_ratio, most_frequent, null_profile, orphan_key_counts, orphan_rows, orphan_stats,
    sentinel_profile,
)
from curbside.operators.quantiles import extreme_values, long_values
from curbside.plans.base_table import base_table_unfilled
from curbside.session import run_folder, write_table
from curbside.sources.tables import FLAG_COLUMNS, HOURS_COLUMNS, SCHEMAS, read_table, read_tables


def _union(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def normalize_column_names(spark: SparkSession, root: str) -> DataFrame:
    """Business with every '.' in a column name turned into '_'."""
    return rename_all(read_table(spark, root, "business"))


def drop_sparse_columns(spark: SparkSession, root: str) -> DataFrame:
    """Which business columns are more than 30% null; writes the business table
    without them and returns the decision per column."""
    business = rename_all(read_table(spark, root, "business"))
    decision = write_table(sparse_columns(business, 0.3), run_folder(spark, "sparse_columns"))
    dropped = [r["column_name"] for r in decision.where("dropped").select("column_name").collect()]
    business.drop(*dropped).write.parquet(run_folder(spark, "business_dense"))
    return decision


def _null_test_sql(name, kind) -> str:
    if isinstance(kind, T.DoubleType):
        return f"({name} IS NULL OR isnan({name}))"
    return f"{name} IS NULL"


DROP_SPARSE_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT '{f.name}' AS column_name,
        CASE WHEN count(*) = 0 THEN NULL ELSE
          (count(*) FILTER (WHERE {_null_test_sql(f.name, f.dataType)}))::DOUBLE / count(*) END AS null_ratio,
        coalesce((count(*) FILTER (WHERE {_null_test_sql(f.name, f.dataType)}))::DOUBLE
          / nullif(count(*), 0) > 0.3, false) AS dropped
    FROM business"""
    for f in SCHEMAS["business"].fields)


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Nulls, NaN and sentinel text per column of all six tables; written as a table."""
    tables = read_tables(spark, root)
    report = _union([missing_report(df, name) for name, df in tables.items()])
    return write_table(report, run_folder(spark, "data_quality_report"))


def sentinel_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Sentinel counts by substring and by exact match in covid_flags and review."""
    return _union([sentinel_profile(read_table(spark, root, t), t) for t in ("covid_flags", "review")])


def missing_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Share of service-flag rows with at least one missing or sentinel value."""
    return missing_row_ratio(read_table(spark, root, "covid_flags"))


_ANY_FLAG_MISSING = " OR ".join(
    f"{c} IS NULL OR {c} = '' OR contains({c}, 'None') OR contains({c}, 'NULL')"
    for c in ("business_id",) + FLAG_COLUMNS)

MISSING_RATIO_SQL = f"""
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE {_ANY_FLAG_MISSING}) AS n_missing_rows,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE {_ANY_FLAG_MISSING}))::DOUBLE / count(*) END AS ratio
FROM covid_flags
"""


def distinct_key_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows against distinct business ids in each of the five business-keyed tables."""
    names = ("business", "checkin", "covid_flags", "review", "tip")
    return _union([distinct_keys(read_table(spark, root, t), t) for t in names])


DISTINCT_KEY_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows, count(DISTINCT business_id) AS n_distinct_keys FROM {t}"
    for t in ("business", "checkin", "covid_flags", "review", "tip"))


def duplicate_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated rows and repeated first-column keys per table."""
    return _union([duplicate_rows(df, name) for name, df in read_tables(spark, root).items()])


ORPHAN_PAIRS = (("checkin", "business_id"), ("covid_flags", "business_id"),
                ("review", "business_id"), ("tip", "business_id"),
                ("review", "user_id"), ("tip", "user_id"))


def orphan_activity_keys(spark: SparkSession, root: str) -> DataFrame:
    """Activity rows whose business or reviewer is unknown: counts per table and
    key; the orphan rows themselves are written to a quarantine table."""
    tables = read_tables(spark, root)
    quarantine = run_folder(spark, "orphan_quarantine")

    def check(pair) -> DataFrame:
        table, key = pair
        ref, ref_key = (tables["business"], "business_id") if key == "business_id" \
            else (tables["reviewer"], "user_id")
        rows = tables[table]
        # The orphan keys of a pair are found once and written; both the counts
        # and the quarantine of rows read that small table.
        keys = write_table(orphan_key_counts(rows, ref, key, ref_key), f"{quarantine}/_keys/{table}__{key}")
        orphan_rows(rows, ref, key, ref_key, keys).write.parquet(f"{quarantine}/{table}__{key}")
        return orphan_stats(keys, key, table)

    # The pairs are independent distributed jobs; submitted together, they
    # share the executors instead of waiting on each other's last tasks.
    with ThreadPoolExecutor(max_workers=len(ORPHAN_PAIRS)) as pool:
        stats = list(pool.map(check, ORPHAN_PAIRS))
    return _union(stats)


ORPHAN_ACTIVITY_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{k}' AS key_column, count(*) AS n_orphan_rows,
           count(DISTINCT a.{k}) AS n_orphan_keys
    FROM {t} a WHERE a.{k} IS NOT NULL AND a.{k} NOT IN (SELECT {k if k == 'user_id' else 'business_id'}
        FROM {'reviewer' if k == 'user_id' else 'business'} WHERE {k if k == 'user_id' else 'business_id'} IS NOT NULL)"""
    for t, k in ORPHAN_PAIRS)


def most_frequent_hours(spark: SparkSession, root: str) -> DataFrame:
    """The most common opening-hours value of each weekday (ties to the smallest)."""
    return most_frequent(read_table(spark, root, "business"), HOURS_COLUMNS)


MOST_FREQUENT_HOURS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name,
        (SELECT {c} FROM business WHERE {c} IS NOT NULL GROUP BY {c}
         ORDER BY count(*) DESC, {c} ASC LIMIT 1) AS value,
        coalesce((SELECT count(*) FROM business WHERE {c} IS NOT NULL GROUP BY {c}
         ORDER BY count(*) DESC, {c} ASC LIMIT 1), 0) AS n"""
    for c in HOURS_COLUMNS)


def hours_format_audit(spark: SparkSession, root: str) -> DataFrame:
    """Malformed opening-hours values per weekday column; businesses holding any
    are written to a quarantine table."""
    business = read_table(spark, root, "business")
    bad = reduce(lambda a, b: a | b,
                 [quoted(c).isNotNull() & ~hours_well_formed(quoted(c)) for c in HOURS_COLUMNS])
    business.where(bad).write.parquet(run_folder(spark, "hours_quarantine"))
    return malformed_hours(business, HOURS_COLUMNS)


HOURS_FORMAT_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, {c} AS value, count(*) AS n FROM business
    WHERE {c} IS NOT NULL AND NOT regexp_full_match({c},
        '([01]?[0-9]|2[0-3]):([0-5]?[0-9])-([01]?[0-9]|2[0-3]):([0-5]?[0-9])')
    GROUP BY {c}"""
    for c in HOURS_COLUMNS)


#: Numbers whose extreme values matter; ``is_open`` is a 0/1 flag.
MEASURED_COLUMNS = {
    "business": ("latitude", "longitude", "stars", "review_count"),
    "review": ("stars", "useful", "funny", "cool"),
    "tip": ("compliment_count",),
    "reviewer": ("review_count", "useful", "funny", "cool", "fans", "average_stars"),
}


def outlier_report(spark: SparkSession, root: str) -> DataFrame:
    """How many extreme values each numeric column of the raw tables holds, and the limits
    beyond which a value counts as extreme: 1.5 times the distance between the quartiles
    away from them.  All 15 columns are listed, also those without values."""
    values = _union(long_values(read_table(spark, root, t), columns, f"{t}.") for t, columns in MEASURED_COLUMNS.items())
    report = extreme_values(values, [f"{t}.{c}" for t, columns in MEASURED_COLUMNS.items() for c in columns])
    name = F.split("column_name", r"\.")
    return report.select(name[0].alias("table_name"), name[1].alias("column_name"), *report.columns[1:])


OUTLIER_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, n AS n_values, q1, q3, low AS lower_limit, high AS upper_limit,
        (SELECT count(*) FILTER ({c} < low - 1e-9) FROM {t} WHERE NOT coalesce(isnan({c}::DOUBLE), true)) AS n_low,
        (SELECT count(*) FILTER ({c} > high + 1e-9) FROM {t} WHERE NOT coalesce(isnan({c}::DOUBLE), true)) AS n_high
    FROM (SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM (
        SELECT count(*) AS n, quantile_disc({c}::DOUBLE, 0.25) AS q1, quantile_disc({c}::DOUBLE, 0.75) AS q3
        FROM {t} WHERE NOT coalesce(isnan({c}::DOUBLE), true)))"""
    for t, columns in MEASURED_COLUMNS.items() for c in columns)


def covid_flag_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Businesses with several service-flag rows: exact repeats or conflicts."""
    return flag_conflicts(read_table(spark, root, "covid_flags"))


COVID_FLAG_CONFLICTS_SQL = """
WITH per_row AS (
  SELECT business_id, call_to_action_enabled, covid_banner, grubhub_enabled,
         request_a_quote_enabled, temporary_closed_until, virtual_services_offered,
         delivery_or_takeout, highlights, count(*) AS c
  FROM covid_flags WHERE business_id IS NOT NULL
  GROUP BY ALL
)
SELECT business_id, sum(c)::BIGINT AS n_rows, count(*)::BIGINT AS n_distinct_rows,
       sum(CASE WHEN delivery_or_takeout IS NOT DISTINCT FROM 'FALSE' THEN 0 ELSE 1 END * c)::BIGINT AS label_sum,
       count(*) > 1 AS conflicting
FROM per_row GROUP BY business_id HAVING sum(c) >= 2
"""


def base_table_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per base-table column just before the final zero fill."""
    t = read_tables(spark, root, ("business", "tip", "checkin", "covid_flags", "review"))
    unfilled = base_table_unfilled(t["business"], t["tip"], t["checkin"], t["covid_flags"], t["review"])
    return null_profile(unfilled)



def _missing_sql(name: str, kind) -> str:
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        return f"({name} IS NULL OR isnan({name}))"
    return f"({name} IS NULL)"


def _sentinel_sql(name: str, kind, match: str = "contains") -> str:
    test = _missing_sql(name, kind)
    if isinstance(kind, T.StringType):
        hits = (f"contains({name}, 'None') OR contains({name}, 'NULL')" if match == "contains"
                else f"{name} = 'None' OR {name} = 'NULL'")
        test = f"({test} OR {name} = '' OR {hits})"
    return test


DATA_QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(*) AS n_rows,
        count(*) FILTER (WHERE {_missing_sql(f.name, f.dataType)}) AS n_missing,
        count(*) FILTER (WHERE {_sentinel_sql(f.name, f.dataType)}) AS n_sentinel,
        CASE WHEN count(*) = 0 THEN NULL ELSE
          (count(*) FILTER (WHERE {_missing_sql(f.name, f.dataType)}))::DOUBLE / count(*) END AS missing_ratio
    FROM {t}"""
    for t, schema in SCHEMAS.items() for f in schema.fields)

SENTINEL_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{f.name}' AS column_name,
        count(*) FILTER (WHERE {_sentinel_sql(f.name, f.dataType, 'contains')}) AS n_contains,
        count(*) FILTER (WHERE {_sentinel_sql(f.name, f.dataType, 'exact')}) AS n_exact
    FROM {t}"""
    for t in ("covid_flags", "review") for f in SCHEMAS[t].fields)

DUPLICATE_ROW_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_distinct_rows,
        (SELECT count(*) FROM (SELECT {schema.fields[0].name} FROM {t}
           WHERE {schema.fields[0].name} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS n_repeated_keys"""
    for t, schema in SCHEMAS.items())


def _base_null_profile_sql() -> str:
    from curbside.plans.base_table import BASE_COLUMNS
    from curbside.plans.summary_jobs import BASE_TABLE_UNFILLED_SQL
    doubles = {"stars", "avg_stars"}
    parts = [f"""SELECT '{c}' AS column_name, count(*) AS n_rows,
        count(*) FILTER (WHERE {c} IS NULL{f' OR isnan({c})' if c in doubles else ''}) AS n_missing FROM bt"""
             for c in BASE_COLUMNS]
    return f"WITH bt AS ({BASE_TABLE_UNFILLED_SQL}) " + " UNION ALL ".join(parts)


BASE_TABLE_NULL_PROFILE_SQL = _base_null_profile_sql()
