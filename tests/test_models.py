"""Keyed splits, encoders and classifiers on small built tables."""

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from curbside.operators.encode import (
    featurizer, flatten_features, fold_index_tables, hot_slots, index_table, indexing_stages, keyed_split, slot_names,
    vocabulary_sizes,
)
from curbside.operators.models import (
    class1_probability, fit_reduced, logistic, split_importances, split_slots, tree,
)


def test_keyed_split_ignores_partitioning(spark):
    df = spark.range(2000).select(F.concat(F.lit("id-"), F.col("id").cast("string")).alias("k"))
    a = {r.k: r.split for r in keyed_split(df, "k").collect()}
    b = {r.k: r.split for r in keyed_split(df.repartition(7).orderBy(F.rand(3)), "k").collect()}
    assert a == b
    share = sum(v == "test" for v in a.values()) / len(a)
    assert 0.15 < share < 0.25


def test_single_binary_feature_reproduces_group_means(spark):
    rows = [(float(x), float(y)) for x, y, n in [(0, 0, 30), (0, 1, 10), (1, 0, 5), (1, 1, 15)]
            for _ in range(n)]
    df = spark.createDataFrame(rows, "x double, target double")
    df = VectorAssembler(inputCols=["x"], outputCol="features").transform(df)
    for estimator in (tree(1, 32), logistic()):
        scored = class1_probability(estimator.fit(df).transform(df))
        got = {r.x: r.p1 for r in scored.select("x", "p1").distinct().collect()}
        assert got[0.0] == pytest.approx(0.25, abs=1e-6) and got[1.0] == pytest.approx(0.75, abs=1e-6)


def test_a_tree_on_the_slots_it_splits_on_equals_the_tree_on_all(spark):
    rows = [(i, float(i % 7), f"v{i * i % 61}", f"w{i % 5}", float(i * i % 61 in (4, 9, 16) or (i % 5 == 2 and i % 7 > 3)))
            for i in range(900)]
    df = spark.createDataFrame(rows, "id int, n double, c string, s string, target double")
    model = featurizer(["n"], ["c", "s"]).fit(df)
    hot = hot_slots(["n"], ["c", "s"], vocabulary_sizes(model, ["c", "s"]))
    encoded = model.transform(df).select("id", "target", "features", hot.alias("hot")).cache()
    width = encoded.first().features.size
    slots = split_slots(encoded, 1, max_depth=4)
    assert len(slots) < width / 2
    few, every = (fit_reduced(encoded, of, max_depth=4) for of in (slots, list(range(width))))
    assert split_importances(few) == pytest.approx(split_importances(every))
    assert len(split_importances(few)) > 2
    a, b = ({r.id: r.p1 for r in class1_probability(m.transform(encoded)).select("id", "p1").collect()} for m in (few, every))
    assert a == b
    encoded.unpersist()


def test_flattened_vectors_and_slot_names_match_assembled_vectors(spark):
    rows = [("k%d" % i, float(i % 3), "c%d" % (i % 4), "s%d" % (i % 2), float(i % 2)) for i in range(40)]
    rows.append(("odd", 1.0, "unseen", "s0", 1.0))
    rows += [("e%d" % i, 0.0, "", "s1", 0.0) for i in range(3)]
    df = spark.createDataFrame(rows, "key string, n double, c string, s string, target double")
    train = df.where(F.col("key") != "odd")
    model = featurizer(["n"], ["c", "s"]).fit(train)
    sizes = vocabulary_sizes(model, ["c", "s"])
    assert sizes == {"c": 5, "s": 2}
    dense = (model.transform(df).select("key", F.posexplode(vector_to_array("features")).alias("slot", "value"))
             .where("value != 0"))
    flat = flatten_features(indexing_stages(model).transform(df), "key", ["n"], ["c", "s"], sizes)
    assert sorted(map(tuple, dense.collect())) == sorted(map(tuple, flat.collect()))
    assert flat.where("key = 'odd'").count() == 0
    names = {r.slot: r.name for r in slot_names(index_table(train, ["c", "s"]), ["n"], ["c", "s"], sizes).collect()}
    assert sorted(names) == list(range(model.transform(train).first().features.size))
    # Each row sets the slots that bear its values' names; the least frequent value of a column has none.
    set_slots = {}
    for r in flat.where("slot > 0").collect():
        set_slots.setdefault(r.key, set()).add(names[r.slot])
    for r in train.collect():
        assert set_slots.get(r.key, set()) == {f"c_v_{r.c}", f"s_v_{r.s}"} & set(names.values())
    assert {f"c_v_{v}" for v in ("c0", "c1", "c2", "c3", "")} - set(names.values()) == {"c_v_"}


def test_rare_values_share_slots_in_a_vector_of_bounded_width(spark):
    # Value v<i> comes 41 - i times, so v0 and v1 are the most frequent ones.
    rows = [(f"v{i}", 1.0) for i in range(40) for _ in range(41 - i)]
    df = spark.createDataFrame(rows, "c string, n double")
    model = featurizer(["n"], ["c"], own_slots=2, shared_slots=5).fit(df)
    slots = {r.c: r.features.indices.tolist()[1:] for r in model.transform(df).distinct().collect()}
    assert len(slots) == 40 and all(len(s) == 1 for s in slots.values())
    assert slots["v0"] == [1] and slots["v1"] == [2]
    assert {s[0] for v, s in slots.items() if v not in ("v0", "v1")} == {3, 4, 5, 6, 7}
    names = slot_names(model.stages[0].slots(spark), ["n"], ["c"], vocabulary_sizes(model, ["c"]))
    assert {r.slot: r.name for r in names.collect()} == {
        0: "n", 1: "c_v_v0", 2: "c_v_v1", **{3 + i: f"c_v_other {i}" for i in range(5)}}


def test_fold_indices_leave_out_the_fold(spark):
    rows = [(i % 3, "v%d" % (i * i % 11), "only in fold 1" if i == 1 else "x") for i in range(60)]
    df = spark.createDataFrame(rows, "fold int, a string, b string")
    got = sorted(map(tuple, fold_index_tables(df, ["a", "b"], 3).select("fold", "column_name", "value", "n", "idx").collect()))
    want = sorted((f, *r) for f in range(3) for r in index_table(df.where(F.col("fold") != f), ["a", "b"]).collect())
    assert got == want


def test_index_table_ranks_across_many_tasks_like_a_full_sort(spark):
    # Many tied counts and an empty string, spread over several range partitions.
    rows = [("v%03d" % (i % 97), "w%d" % (i % 5) if i % 11 else "", None if i % 13 == 0 else "x")
            for i in range(1500)]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    saved = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions",
                                            "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {(r.column_name, r.value): (r.n, r.idx) for r in index_table(df, ["a", "b", "c"]).collect()}
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    want = {}
    for col in range(3):
        counts = {}
        for r in rows:
            if r[col] is not None:
                counts[r[col]] = counts.get(r[col], 0) + 1
        for idx, (value, n) in enumerate(sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))):
            want[("abc"[col], value)] = (n, idx)
    assert got == want
