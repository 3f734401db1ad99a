"""The activity reports' parameters and their independence from the session time zone."""

from __future__ import annotations

import datetime as dt

from featherlens.operators import activity
from tests.fixtures import day, edge_tables


def test_stale_feeds_with_explicit_cutoff(spark):
    t = edge_tables(spark)
    rows = activity.stale_feeds(t, days=5, as_of=day(9)).collect()
    got = {r.feed_id: r.latest_published_at for r in rows}
    # Newest entries: 100 and 101 on day 3, 102 undated, 200 on day 8, 900 on day 2.
    assert set(got) == {100, 101, 102, 900}
    assert got[102] is None
    assert activity.stale_feeds(t, days=0, as_of=day(1)).count() == 1  # only the undated feed


def test_months_are_utc_whatever_the_session_zone(spark):
    t = edge_tables(spark)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        shifted = sorted(map(tuple, activity.feed_activity_by_month(t).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    plain = sorted(map(tuple, activity.feed_activity_by_month(t).collect()), key=repr)
    assert shifted == plain
    months = {r[1] for r in plain}
    assert months == {dt.date(2024, 1, 1), None}
