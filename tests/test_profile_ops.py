"""Profiles on made-up rows: orphans, repeats and flag conflicts."""

from curbside.operators.profile import (
    duplicate_rows, flag_conflicts, orphan_key_counts, orphan_rows, orphan_stats,
)


def test_orphan_rows_and_counts(spark):
    business = spark.createDataFrame([("b1",), ("b2",), (None,)], "business_id string")
    # A hot known key, repeated orphans and a null key.
    rows = [("b1", i) for i in range(50)] + [("x", 1), ("x", 1), ("y", 2), (None, 3), ("b2", 4)]
    activity = spark.createDataFrame(rows, "business_id string, v int")
    got = sorted(map(tuple, orphan_rows(activity, business, "business_id", "business_id").collect()))
    assert got == [("x", 1), ("x", 1), ("y", 2)]
    stats = orphan_stats(orphan_key_counts(activity, business, "business_id", "business_id"), "business_id", "t").first()
    assert (stats.n_orphan_rows, stats.n_orphan_keys) == (3, 2)


def test_duplicate_rows_and_conflicts(spark):
    rows = [("b1", "FALSE", float("nan")), ("b1", "FALSE", float("nan")), ("b1", "TRUE", 1.0),
            ("b2", None, None), ("b2", None, None), ("b3", "FALSE", 2.0), (None, "x", 0.0)]
    df = spark.createDataFrame(rows, "business_id string, delivery_or_takeout string, d double")
    rep = duplicate_rows(df, "t").first()
    assert (rep.n_rows, rep.n_distinct_rows, rep.n_repeated_keys) == (7, 5, 2)
    got = {r.business_id: (r.n_rows, r.n_distinct_rows, r.label_sum, r.conflicting)
           for r in flag_conflicts(df).collect()}
    assert got == {"b1": (3, 2, 1, True), "b2": (2, 1, 2, False)}
