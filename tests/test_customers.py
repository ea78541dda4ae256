"""Friends who visit the same businesses."""

from curbside.plans.customer_jobs import friendships, met_friends


def test_visits_of_a_busy_customer_are_not_repeated_for_each_friend(spark):
    # Made up for the test: one customer with 300 visits and 200 friends, who have a visit each.
    visits = spark.createDataFrame(
        [(f"b{i}", "busy", i) for i in range(300)] + [(f"b{i}", f"u{i}", 2 * i - 100) for i in range(200)],
        "business_id string, user_id string, at long").cache()
    reviewer = spark.createDataFrame([("busy", [f"u{i}" for i in range(200)] + [None, "busy", "nobody"]), ("u7", ["busy"])],
                                     "user_id string, friends array<string>")
    met = met_friends(visits, friendships(reviewer))
    assert {(r.business_id, r.user_id, r.at, r.friend, r.friend_at) for r in met.collect()} == {
        (f"b{i}", f"u{i}", 2 * i - 100, "busy", i) for i in range(200)}
    # Before the last join there is one row for each friend, not 300.
    looked_up = visits.join(met.select("user_id").distinct(), "user_id")
    assert looked_up.count() == met.count() == 200
