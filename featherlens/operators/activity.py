"""Reading-activity reports: monthly activity per reader, stars per category, stale feeds.

All three count per feed first (map-side partial aggregation collapses the busiest feed), attach
the few feed columns they need, and aggregate again: no entry row crosses a join.
Months are UTC calendar months, computed from epoch microseconds so that the session time zone
does not matter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featherlens.sources.tables import ReaderTables

_MICROS_PER_DAY = 86_400_000_000


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of a timestamp, as a date; NULL stays NULL."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))
    return F.trunc(day, "month")


def feed_activity_by_month(t: ReaderTables) -> DataFrame:
    """Entries published and starred per reader and UTC month, over the feeds each reader owns.

    ``user_id`` is the feed's owner id; entries whose feed is missing are left out, and entries
    without ``published_at`` count under a NULL month. Columns: ``user_id, month, entries,
    starred``.
    """
    per_feed = t.entries.groupBy("feed_id", utc_month(F.col("published_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("entries"), F.count_if(F.col("starred")).alias("starred")
    )
    owners = t.feeds.select(F.col("id").alias("feed_id"), "user_id")
    return (
        per_feed.join(owners, "feed_id")
        .groupBy("user_id", "month")
        .agg(
            F.sum("entries").cast("bigint").alias("entries"),
            F.sum("starred").cast("bigint").alias("starred"),
        )
    )


def category_stars(t: ReaderTables) -> DataFrame:
    """Starred entries per reader and category title, as the site's category sections group them.

    ``user_id`` is the feed's owner id and ``title`` the title of the category the feed points to
    (NULL without one); categories with one title merge, as on the site. Only groups with at
    least one star appear. Columns: ``user_id, title, stars``.
    """
    per_feed = (
        t.entries.filter(F.col("starred")).groupBy("feed_id").agg(F.count(F.lit(1)).alias("n"))
    )
    feeds = t.feeds.select(F.col("id").alias("feed_id"), "user_id", "category_id")
    titles = t.categories.select(F.col("id").alias("category_id"), "title")
    return (
        per_feed.join(feeds, "feed_id")
        .join(titles, "category_id", "left")
        .groupBy("user_id", "title")
        .agg(F.sum("n").cast("bigint").alias("stars"))
    )


def stale_feeds(
    t: ReaderTables, days: int = 180, as_of: dt.datetime | None = None
) -> DataFrame:
    """Feeds with no entry published in the ``days`` before ``as_of``.

    ``as_of`` defaults to the newest ``published_at`` of the whole entries table (one scalar
    aggregate). A feed with no dated entry is stale too, with a NULL ``latest_published_at``.
    Columns: ``feed_id, user_id, feed_url, latest_published_at``.
    """
    if isinstance(days, bool) or not isinstance(days, int) or days < 0:
        raise ValueError(f"days must be an integer >= 0, got {days!r}")
    if as_of is None:
        as_of = t.entries.agg(F.max("published_at")).first()[0]
    latest = t.entries.groupBy("feed_id").agg(F.max("published_at").alias("latest_published_at"))
    feeds = t.feeds.select(F.col("id").alias("feed_id"), "user_id", "feed_url")
    rows = feeds.join(latest, "feed_id", "left")
    if as_of is None:
        return rows
    cutoff = F.lit(as_of).cast("timestamp") - F.make_dt_interval(F.lit(days))
    return rows.filter(
        F.col("latest_published_at").isNull() | (F.col("latest_published_at") < cutoff)
    )


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests as an independent check.
FEED_ACTIVITY_BY_MONTH_SQL = """
SELECT f.user_id, CAST(date_trunc('month', timezone('UTC', e.published_at)) AS DATE) AS month,
       count(*) AS entries, count(*) FILTER (WHERE e.starred) AS starred
FROM entries e JOIN feeds f ON e.feed_id = f.id
GROUP BY 1, 2
"""

CATEGORY_STARS_SQL = """
SELECT f.user_id, c.title, count(*) AS stars
FROM entries e JOIN feeds f ON e.feed_id = f.id LEFT JOIN categories c ON f.category_id = c.id
WHERE e.starred
GROUP BY 1, 2
"""

STALE_FEEDS_SQL = """
SELECT f.id AS feed_id, f.user_id, f.feed_url, m.latest_published_at
FROM feeds f
LEFT JOIN (SELECT feed_id, max(published_at) AS latest_published_at FROM entries GROUP BY 1) m
  ON f.id = m.feed_id
WHERE m.latest_published_at IS NULL
   OR m.latest_published_at < (SELECT max(published_at) FROM entries) - INTERVAL 180 DAY
"""
