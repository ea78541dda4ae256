"""Sums over nearby places against a comparison of all pairs, at made-up places."""

import math
import random

import pytest

from curbside.operators import nearby


def apart(a, b):
    (lat, lon), (other, far) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat - other) / 2) ** 2 + math.cos(lat) * math.cos(other) * math.sin((lon - far) / 2) ** 2
    return 2 * nearby.EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))


def made_up():
    """Towns, a crowded one among them, both poles, both sides of the 180th meridian."""
    rng = random.Random(8)
    places = [(48.1 + rng.gauss(0, 0.012), 11.5 + rng.gauss(0, 0.02)) for _ in range(350)]
    places += [(-17 + rng.gauss(0, 0.01), rng.choice((-1, 1)) * (180 - abs(rng.gauss(0, 0.01)))) for _ in range(40)]
    places += [(s * (90 - abs(rng.gauss(0, 0.01))), rng.uniform(-180, 180)) for s in (1, -1) for _ in range(20)]
    return places + [(0.0, 0.0), (-0.0, -0.0), (90.0, 5.0), (90.0, -5.0)] + [(50.0, 8.0)] * 200


@pytest.mark.parametrize("few", [1024, 4])
def test_sums_match_a_comparison_of_all_pairs(spark, monkeypatch, few):
    monkeypatch.setattr(nearby, "FEW", few)
    places = made_up()
    rows = [(*p, 1, i % 3) for i, p in enumerate(places)]
    odd = [(None, 1.0, 1, 1), (float("nan"), 1.0, 1, 1), (91.0, 1.0, 1, 1), (1.0, -180.5, 1, 1)]
    df = spark.createDataFrame(rows + odd, "latitude double, longitude double, n int, v int")
    got = {(r.latitude, r.longitude): (r.n, r.v) for r in nearby.sums_nearby(df, 2.0, ["n", "v"]).collect()}
    want = {p: [0, 0] for p in places}
    for p, total in want.items():
        for lat, lon, n, v in rows:
            if apart(p, (lat, lon)) <= 2.0:
                total[0] += n
                total[1] += v
    assert got == {p: tuple(total) for p, total in want.items()}


def test_no_places(spark):
    df = spark.createDataFrame([(None, 1.0, 1)], "latitude double, longitude double, n int")
    assert nearby.sums_nearby(df, 2.0, ["n"]).collect() == []
