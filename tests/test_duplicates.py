"""Groups of duplicate listings against a comparison of all pairs, at made-up names and places."""

import collections
import math
import random

import pytest

from curbside.operators.duplicates import duplicate_groups


def plain(name):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in name if c != " ")


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def metres(a, b):
    (lat, lon), (other, far) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat - other) / 2) ** 2 + math.cos(lat) * math.cos(other) * math.sin((lon - far) / 2) ** 2
    return 2 * 6371000 * math.asin(min(1.0, math.sqrt(h)))


def groups_of_all_pairs(rows, limit):
    """{key: smallest key of its group}, with matches up to ``limit`` metres apart."""
    group = {r[0]: r[0] for r in rows}

    def top(k):
        while group[k] != k:
            k = group[k]
        return k

    usable = [(k, plain(n), (lat, lon)) for k, n, lat, lon in rows
              if n is not None and lat is not None and lon is not None and not math.isnan(lat + lon)]
    for i, (k, n, p) in enumerate(usable):
        for other, m, q in usable[:i]:
            if metres(p, q) <= limit and 5 * edits(n, m) <= max(len(n), len(m)):
                low, high = sorted((top(k), top(other)))
                group[high] = low
    return {k: top(k) for k in group}


def made_up(rng):
    """Variants of a few names, of lengths around multiples of five, in small crowded towns."""
    letters = "abcé ß"
    bases = ["".join(rng.choice(letters) for _ in range(n)) for n in (0, 1, 4, 5, 6, 9, 10, 11, 14, 15, 19, 20, 24, 31)]
    rows = []
    for i in range(420):
        name = list(rng.choice(bases))
        for _ in range(rng.randrange(0, 5)):
            at = rng.randrange(len(name) + 1)
            name[at:at + rng.randrange(2)] = rng.choice(["", "A", "b", "ß", " "])
        lat, lon = rng.choice([(48.1, 11.5), (-17.0, 180.0), (89.9999, 30.0), (0.0, 0.0)])
        rows.append((f"k{i:03}", "".join(name), lat + rng.uniform(-0.004, 0.004) * (lat < 89), lon + rng.choice((0, 0.001, -360))))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_match_a_comparison_of_all_pairs(spark, seed):
    rows = made_up(random.Random(seed))
    rows += [("n1", None, 48.1, 11.5), ("n2", None, 48.1, 11.5), ("n3", "abc", None, 11.5), ("n4", "abc", None, 11.5),
             ("n5", "abc", float("nan"), 11.5), ("n6", "abc", float("nan"), 11.5)]
    df = spark.createDataFrame(rows, "id string, name string, latitude double, longitude double")
    found = duplicate_groups(df, "id", "name").collect()
    got = {r.id: r.group_id for r in found}
    assert len(found) == len(rows)
    # Distances hold to the metre, so the groups lie between those of a little less and a little more.
    less, more = groups_of_all_pairs(rows, 199), groups_of_all_pairs(rows, 201)
    assert seed != 2 or got == less == more
    assert all(got[k] == got[less[k]] and more[k] == more[got[k]] and got[k] <= k for k in less)
    sizes = collections.Counter(got.values())
    assert all(r.group_size == sizes[r.group_id] for r in found) and max(sizes.values()) > 5


def test_many_listings_of_one_name_and_none_at_all(spark):
    df = spark.range(20000).selectExpr("lpad(id, 5, '0') AS id", "'Corner Shop' AS name", "48 + id * 1e-8 AS latitude",
                                       "11D AS longitude")
    groups = duplicate_groups(df, "id", "name").select("group_id", "group_size").distinct().collect()
    assert [tuple(r) for r in groups] == [("00000", 20000)]
    assert duplicate_groups(df.limit(0), "id", "name").collect() == []
