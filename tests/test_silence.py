"""Alerts on silent businesses, with check-ins arriving late, in any order and across restarts."""

import datetime
import random
import tempfile

from curbside.sources.tables import SCHEMAS
from curbside.streaming.silence import SilenceWatch, watch_silence


def at(day: int) -> str:
    return f"{datetime.date(2020, 1, 1) + datetime.timedelta(days=day)} 12:00:00"


def rows(spark, *found):
    """Made-up check-ins of (business, days)."""
    return spark.createDataFrame([(b, at(d)) for b, days in found for d in days], SCHEMAS["checkin"])


def changes(watch):
    return sorted((str(r.today), r.business_id, r.silent) for r in watch.log().collect())


def test_alerts_rise_with_the_clock_and_fall_with_late_rows(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    SilenceWatch(spark, folder).add(rows(spark, ("weekly", range(0, 35, 7)), ("few", (0, 1, 2, 3))), 0)
    # Another business alone moves the clock to 35 days, then 36, after the last weekly check-in.
    SilenceWatch(spark, folder).add(rows(spark, ("other", [63])), 1)
    assert changes(SilenceWatch(spark, folder)) == []
    batch = rows(spark, ("other", [64]))
    SilenceWatch(spark, folder).add(batch, 2)
    SilenceWatch(spark, folder).add(batch, 2)
    raised = (at(64)[:10], "weekly", True)
    assert changes(SilenceWatch(spark, folder)) == [raised]
    (found,) = SilenceWatch(spark, folder).silent().collect()
    assert (found.business_id, str(found.last_day), found.usual_gap, found.days_silent) == ("weekly", at(28)[:10], 7.0, 36)
    # A check-in of day 40 arrives late and ends the silence.
    SilenceWatch(spark, folder).add(rows(spark, ("weekly", [40])), 3)
    assert changes(SilenceWatch(spark, folder)) == sorted([raised, (at(64)[:10], "weekly", False)])
    assert SilenceWatch(spark, folder).silent().count() == 0


def test_a_batch_cut_short_is_finished_when_played_again(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    batch = rows(spark, ("daily", range(6)), ("other", [90]))
    watch = SilenceWatch(spark, folder)
    watch._changes = lambda: 1 / 0
    try:
        watch.add(batch, 0)
    except ZeroDivisionError:
        pass
    assert changes(SilenceWatch(spark, folder)) == []
    SilenceWatch(spark, folder).add(batch, 0)
    assert changes(SilenceWatch(spark, folder)) == [(at(90)[:10], "daily", True)]


def test_order_and_restarts_change_nothing(spark):
    rng = random.Random(5)
    found = [(f"b{i}", at(d)) for i in range(12) for d in rng.sample(range(20 * (i + 1)), 8)] + [("b0", None), (None, at(9999)), ("b1", "soon")]
    results = []
    for cuts in (1, 4):
        rng.shuffle(found)
        source, target = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
        for i in range(cuts):
            spark.createDataFrame(found[i::cuts], SCHEMAS["checkin"]).coalesce(1).write.parquet(f"{source}/part{i}")
            # Every arrival starts the stream anew.
            silent = watch_silence(spark, f"{source}/*", target)
        results.append(sorted(map(tuple, silent.collect())))
    assert results[0] == results[1] and results[0]
