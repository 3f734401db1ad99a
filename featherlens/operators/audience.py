"""What readers have in common: shared subscriptions, shared stars, and how their number grows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featherlens.operators.activity import utc_month
from featherlens.operators.ranking import check_limit

_SPACE = "\t\n\x0b\x0c\r "
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def feed_address(url: Column) -> Column:
    """A feed URL without what its spellings differ in.

    White space around it, the case of A to Z, the http or https scheme and ``utm_`` parameters go.
    """
    text = F.translate(F.btrim(url, F.lit(_SPACE)), _UPPER, _LOWER)
    text = F.regexp_replace(text, r"\Ahttps?://", "")
    base = F.substring_index(text, "?", 1)
    rest = F.substr(text, F.length(base) + 2)
    query = F.substring_index(rest, "#", 1)
    fragment = F.substr(rest, F.length(query) + 1)
    kept = F.array_join(F.filter(F.split(query, "&"), lambda p: ~p.startswith("utm_")), "&")
    return F.concat(base, F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise(""), fragment)


def normalized_feed_url_subscribers(feeds: DataFrame) -> DataFrame:
    """Readers, subscriptions and spellings per :func:`feed_address`."""
    return feeds.groupBy(feed_address(F.col("feed_url")).alias("feed_address")).agg(
        F.count_distinct("user_id").alias("subscribers"),
        F.count("*").alias("feeds"),
        F.count_distinct("feed_url").alias("spellings"),
    )


def related_feeds(feeds: DataFrame, n: int = 10) -> DataFrame:
    """For each feed address, the ``n`` others with the most readers in common.

    Ties go to the lower address. Addresses with exactly the same readers are counted as one, so a reader
    with thousands of feeds nobody else has adds one pair and not millions. Of such a group only the ``n + 1``
    lowest addresses can rank anywhere. Columns: ``feed_url, position, related_feed_url, common_subscribers``.
    """
    check_limit(n, "n")
    held = feeds.filter("user_id IS NOT NULL AND feed_url IS NOT NULL").select("feed_url", "user_id").distinct()
    readers = F.struct(
        F.count("*").alias("readers"),
        F.bit_xor(F.xxhash64("user_id")).alias("one"),
        F.bit_xor(F.xxhash64("user_id", F.lit(1))).alias("other"),
    )
    addresses = held.groupBy("feed_url").agg(readers.alias("group"))
    by_address = Window.partitionBy("group").orderBy("feed_url")
    lowest = addresses.withColumn("place", F.row_number().over(by_address)).filter(F.col("place") <= n + 1)
    # One address stands for its group: it has the same readers as the rest.
    members = held.join(lowest.filter("place = 1"), "feed_url").select("user_id", "group")
    pairs = members.join(members.withColumnRenamed("group", "related"), "user_id").filter("group <= related")
    common = pairs.groupBy("group", "related").agg(F.count("*").alias("common_subscribers"))
    both = F.array_distinct(F.array(F.struct("group", "related"), F.struct(F.col("related").alias("group"), F.col("group").alias("related"))))
    common = common.select(F.explode(both).alias("pair"), "common_subscribers").select("pair.*", "common_subscribers")
    named = common.join(lowest.select(F.col("group").alias("related"), F.col("feed_url").alias("related_feed_url")), "related")
    best = Window.partitionBy("group").orderBy(F.desc("common_subscribers"), "related_feed_url")
    top = (
        named.withColumn("place", F.row_number().over(best))
        .filter(F.col("place") <= n + 1)
        .groupBy("group")
        .agg(F.array_sort(F.collect_list(F.struct("place", "related_feed_url", "common_subscribers"))).alias("top"))
    )
    others = F.slice(F.filter("top", lambda r: r["related_feed_url"] != F.col("feed_url")), 1, n)
    return (
        addresses.join(top, "group")
        .select("feed_url", F.posexplode(others).alias("at", "found"))
        .select(
            "feed_url",
            (F.col("at") + 1).cast("bigint").alias("position"),
            "found.related_feed_url",
            "found.common_subscribers",
        )
    )


def shared_stars(entries: DataFrame, feeds: DataFrame) -> DataFrame:
    """Articles, by exact url, that at least two readers starred.

    Stars without a url or an existing feed don't count. Stars are counted per feed and url before they meet
    the feeds. Columns: ``url, title, readers, stars, latest_changed_at``.
    """
    starred = entries.filter(F.col("starred") & F.col("url").isNotNull())
    per_feed = starred.groupBy("feed_id", "url").agg(
        F.count("*").alias("stars"), F.max("changed_at").alias("changed_at"), F.max("title").alias("title")
    )
    owners = feeds.select(F.col("id").alias("feed_id"), "user_id")
    return (
        per_feed.join(owners, "feed_id")
        .groupBy("url")
        .agg(
            F.max("title").alias("title"),
            F.count_distinct("user_id").alias("readers"),
            F.sum("stars").alias("stars"),
            F.max("changed_at").alias("latest_changed_at"),
        )
        .filter("readers >= 2")
    )


def reader_growth(signups: DataFrame, feeds: DataFrame) -> DataFrame:
    """New accounts per UTC month, how many of them have a feed, and both running totals.

    Months without sign-ups between the first and the last are included.
    """
    subscribed = feeds.select("user_id", F.lit(1).alias("subscribed")).distinct()
    opened = signups.filter("created_at IS NOT NULL").select("user_id", utc_month(F.col("created_at")).alias("month"))
    counts = (
        opened.join(subscribed, "user_id", "left")
        .groupBy("month")
        .agg(F.count("*").alias("signups"), F.count("subscribed").alias("subscribed"))
    )
    after = F.lead("month", 1).over(Window.orderBy("month"))
    # Each month also stands for the empty ones up to the next; there are only as many rows as months.
    until = F.coalesce(F.add_months(after, -1), "month")
    months = counts.withColumn("until", until).withColumn(
        "each", F.explode(F.sequence("month", "until", F.expr("interval 1 month")))
    )
    own, so_far = F.col("each") == F.col("month"), Window.orderBy("month")
    return months.select(
        F.col("each").alias("month"),
        F.when(own, F.col("signups")).otherwise(0).alias("signups"),
        F.when(own, F.col("subscribed")).otherwise(0).alias("subscribed"),
    ).select(
        "*",
        F.sum("signups").over(so_far).alias("total_signups"),
        F.sum("subscribed").over(so_far).alias("total_subscribed"),
    )


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests as an independent check.
NORMALIZED_FEED_URL_SUBSCRIBERS_SQL = r"""
WITH plain AS (
  SELECT user_id, feed_url, regexp_replace(translate(trim(feed_url, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||' '),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '^https?://', '') AS a
  FROM feeds
), parts AS (
  SELECT *, regexp_extract(a, '(?s)^([^?]*)(\?([^#]*))?(.*)$', ['base', 'mark', 'query', 'rest']) AS p FROM plain
), named AS (
  SELECT *, array_to_string(list_filter(string_split(p.query, '&'), lambda x: NOT starts_with(x, 'utm_')), '&') AS q
  FROM parts
)
SELECT p.base || CASE WHEN q = '' THEN '' ELSE '?' || q END || p.rest AS feed_address,
       count(DISTINCT user_id) AS subscribers, count(*) AS feeds, count(DISTINCT feed_url) AS spellings
FROM named GROUP BY 1
"""

RELATED_FEEDS_SQL = """
WITH held AS (SELECT DISTINCT feed_url, user_id FROM feeds)
SELECT a.feed_url, row_number() OVER (PARTITION BY a.feed_url ORDER BY count(*) DESC, b.feed_url) AS position,
       b.feed_url AS related_feed_url, count(*) AS common_subscribers
FROM held a JOIN held b ON a.user_id = b.user_id AND a.feed_url != b.feed_url
GROUP BY a.feed_url, b.feed_url
QUALIFY position <= 10
"""

SHARED_STARS_SQL = """
SELECT url, max(title) AS title, count(DISTINCT user_id) AS readers, count(*) AS stars,
       max(changed_at) AS latest_changed_at
FROM (SELECT * FROM entries UNION ALL SELECT * FROM fresh_entries) e
JOIN (SELECT id AS owned, user_id FROM feeds) f ON e.feed_id = f.owned
WHERE starred AND url IS NOT NULL
GROUP BY url HAVING count(DISTINCT user_id) >= 2
"""

READER_GROWTH_SQL = """
WITH opened AS (
  SELECT user_id, CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month
  FROM user_signups WHERE created_at IS NOT NULL
), months AS (
  SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM opened
), counts AS (
  SELECT m.month, count(o.user_id) AS signups,
         count(o.user_id) FILTER (WHERE o.user_id IN (SELECT user_id FROM feeds)) AS subscribed
  FROM months m LEFT JOIN opened o ON m.month = o.month GROUP BY 1
)
SELECT month, signups, subscribed, CAST(sum(signups) OVER (ORDER BY month) AS BIGINT) AS total_signups,
       CAST(sum(subscribed) OVER (ORDER BY month) AS BIGINT) AS total_subscribed
FROM counts
"""
