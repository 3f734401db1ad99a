"""Counting reports: per-reader summary, stars per feed and subscribers per feed address.

Every count is pre-aggregated per source table before any join. Joining users to feeds, starred
entries and categories first and then counting distinct ids would build about
feeds × stars × categories rows per reader; aggregating each table on its own key keeps every
shuffle proportional to the table and lets map-side partial aggregation collapse hot keys (the
busiest feed, the busiest reader) before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featherlens.sources.tables import ReaderTables

# log2 of the number of HLL buckets used by the approximate counts. 2^14 buckets give a relative
# standard error of about 0.8 %; small groups stay in the sketch's exact list mode.
HLL_LG_K = 14


def stars_per_feed(entries: DataFrame, feeds: DataFrame) -> DataFrame:
    """Starred-entry count and latest publication time per feed with at least one star.

    Feeds that are missing from ``feeds`` (dangling ids) are kept with a NULL ``user_id``.
    Columns: ``feed_id, user_id, stars, latest_published_at``.
    """
    per_feed = (
        entries.filter(F.col("starred"))
        .groupBy("feed_id")
        .agg(F.count(F.lit(1)).alias("stars"), F.max("published_at").alias("latest_published_at"))
    )
    owners = feeds.select(F.col("id").alias("feed_id"), "user_id")
    return per_feed.join(owners, "feed_id", "left").select(
        "feed_id", "user_id", "stars", "latest_published_at"
    )


def _starred_per_user(t: ReaderTables) -> DataFrame:
    # Stars are counted per feed first (the hot feed collapses to one row per map task), then
    # the per-feed counts are attributed to the feed's owner.
    per_feed = t.stars.per_feed()
    owners = t.feeds.select(F.col("id").alias("feed_id"), "user_id")
    return (
        per_feed.join(owners, "feed_id")
        .groupBy("user_id")
        .agg(F.sum("n").alias("starred_count"))
    )


def user_summary(t: ReaderTables) -> DataFrame:
    """Feed, star and category counts of every reader who owns at least one feed.

    ``feeds_count``: feeds the reader owns. ``starred_count``: starred entries (NULL is not
    starred) of those feeds, 0 when none. ``category_count``: categories the reader owns, empty
    ones included. Rows of feeds, entries or categories that point to no users row count for
    nobody. Entry and feed ids are unique, so counting rows counts distinct ids.
    Columns: ``user_id, user_name, feeds_count, starred_count, category_count``.
    """
    feeds_per_user = t.feeds.groupBy("user_id").agg(F.count(F.lit(1)).alias("feeds_count"))
    categories_per_user = t.categories.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("category_count")
    )
    users = t.users.select(F.col("id").alias("user_id"), F.col("username").alias("user_name"))
    return (
        users.join(feeds_per_user, "user_id")
        .join(_starred_per_user(t), "user_id", "left")
        .join(categories_per_user, "user_id", "left")
        .select(
            "user_id",
            "user_name",
            "feeds_count",
            F.coalesce("starred_count", F.lit(0)).cast("bigint").alias("starred_count"),
            F.coalesce("category_count", F.lit(0)).cast("bigint").alias("category_count"),
        )
    )


def feed_url_subscribers(feeds: DataFrame) -> DataFrame:
    """Readers and subscriptions per exact feed address.

    ``subscribers``: distinct ``user_id`` among the feeds with that address (owners missing from
    users count too); ``feeds``: number of such feeds. Addresses compare exactly.
    """
    return feeds.groupBy("feed_url").agg(
        F.count_distinct("user_id").alias("subscribers"), F.count(F.lit(1)).alias("feeds")
    )


def _approx_distinct(col: str) -> F.Column:
    # A mergeable HLL sketch: partial sketches are merged map-side, so a hot group costs one
    # sketch per task instead of one row per value.
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), HLL_LG_K)).cast("double")


def approx_feed_url_subscribers(feeds: DataFrame) -> DataFrame:
    """Like :func:`feed_url_subscribers`, with the reader count estimated by an HLL sketch."""
    return feeds.groupBy("feed_url").agg(
        _approx_distinct("user_id").alias("subscribers_approx"), F.count(F.lit(1)).alias("feeds")
    )


def approx_user_summary(t: ReaderTables) -> DataFrame:
    """Like :func:`user_summary`, with each count estimated by an HLL sketch of the ids.

    The starred entries are sketched per feed first and the per-feed sketches are merged per
    owner, so no entry row crosses the join to feeds.
    """
    feeds = t.feeds.groupBy("user_id").agg(_approx_distinct("id").alias("feeds_count"))
    categories = t.categories.groupBy("user_id").agg(_approx_distinct("id").alias("category_count"))
    star_sketches = (
        t.entries.filter(F.col("starred"))
        .groupBy("feed_id")
        .agg(F.hll_sketch_agg("id", HLL_LG_K).alias("sketch"))
    )
    owners = t.feeds.select(F.col("id").alias("feed_id"), "user_id")
    stars = (
        star_sketches.join(owners, "feed_id")
        .groupBy("user_id")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("starred_count")
        )
    )
    users = t.users.select(F.col("id").alias("user_id"), F.col("username").alias("user_name"))
    return (
        users.join(feeds, "user_id")
        .join(stars, "user_id", "left")
        .join(categories, "user_id", "left")
        .select(
            "user_id",
            "user_name",
            "feeds_count",
            F.coalesce("starred_count", F.lit(0.0)).alias("starred_count"),
            F.coalesce("category_count", F.lit(0.0)).alias("category_count"),
        )
    )


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests as an independent check.
STARS_PER_FEED_SQL = """
SELECT s.feed_id, f.user_id, s.stars, s.latest_published_at
FROM (SELECT feed_id, count(*) AS stars, max(published_at) AS latest_published_at
      FROM entries WHERE starred = true GROUP BY feed_id) s
LEFT JOIN feeds f ON s.feed_id = f.id
"""

FEED_URL_SUBSCRIBERS_SQL = """
SELECT feed_url, count(DISTINCT user_id) AS subscribers, count(*) AS feeds
FROM feeds GROUP BY feed_url
"""
