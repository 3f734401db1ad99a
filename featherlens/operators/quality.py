"""Data-quality checks of the reader tables: key validity, dangling references, merging titles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featherlens.sources.tables import ReaderTables

# Tables whose rows are identified by a single ``id`` column.
KEYED_TABLES = ("users", "categories", "feeds", "entries", "icons")


def _link_counts(
    link: str, source: DataFrame, ref: str, target_ids: DataFrame
) -> DataFrame:
    """``(link, rows, nulls, dangling)`` for one reference column.

    The source is first counted per reference value, so a hot value (the busiest feed) is one row
    per map task before the join to the target keys.
    """
    per_value = source.groupBy(F.col(ref).alias("ref")).agg(F.count(F.lit(1)).alias("n"))
    targets = target_ids.select(F.col("id").alias("target")).distinct()
    joined = per_value.join(targets, per_value.ref == targets.target, "left")
    return joined.agg(
        F.lit(link).alias("link"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("ref").isNull(), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("nulls"),
        F.coalesce(
            F.sum(F.when(F.col("ref").isNotNull() & F.col("target").isNull(), F.col("n"))),
            F.lit(0),
        )
        .cast("bigint")
        .alias("dangling"),
    )


def _category_owner_counts(t: ReaderTables) -> DataFrame:
    """Feeds whose existing category belongs to another reader."""
    per_pair = t.feeds.groupBy("category_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    owners = t.categories.select(F.col("id").alias("cid"), F.col("user_id").alias("cat_owner"))
    joined = per_pair.join(owners, per_pair.category_id == owners.cid, "left")
    foreign = F.col("cid").isNotNull() & ~F.col("cat_owner").eqNullSafe(F.col("user_id"))
    return joined.agg(
        F.lit("feeds.category_id->categories_of_owner").alias("link"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("category_id").isNull(), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("nulls"),
        F.coalesce(F.sum(F.when(foreign, F.col("n"))), F.lit(0)).cast("bigint").alias("dangling"),
    )


def orphan_references(t: ReaderTables) -> DataFrame:
    """Rows, NULL references and dangling references for each link between reader tables.

    ``dangling`` counts rows whose non-NULL reference matches no id of the target table; for
    ``feeds.category_id->categories_of_owner`` it counts feeds whose category exists but belongs
    to another reader. Columns: ``link, rows, nulls, dangling``.
    """
    parts = [
        _link_counts("categories.user_id->users", t.categories, "user_id", t.users),
        _link_counts("feeds.user_id->users", t.feeds, "user_id", t.users),
        _link_counts("feeds.category_id->categories", t.feeds, "category_id", t.categories),
        _category_owner_counts(t),
        _link_counts("feed_icons.feed_id->feeds", t.feed_icons, "feed_id", t.feeds),
        _link_counts("feed_icons.icon_id->icons", t.feed_icons, "icon_id", t.icons),
        _link_counts("entries.feed_id->feeds", t.entries, "feed_id", t.feeds),
    ]
    # Every part has the same columns in the same order.
    return reduce(DataFrame.union, parts)


def merged_category_titles(categories: DataFrame) -> DataFrame:
    """Titles that two or more of one reader's categories share, and so merge on the site.

    Titles compare exactly; NULL titles form one value. Columns: ``user_id, title,
    category_ids`` (ascending).
    """
    return (
        categories.groupBy("user_id", "title")
        .agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("id")).alias("category_ids"))
        .filter(F.col("n") >= 2)
        .select("user_id", "title", "category_ids")
    )


def duplicate_entry_urls(entries: DataFrame) -> DataFrame:
    """Articles one feed holds more than once: entries of a feed that share a non-NULL url.

    One row per ``(feed_id, url)`` held by two or more entries, with their count and the lowest
    and highest entry id (ids are summarized, not listed, so a url repeated a million times is
    still one small row). Columns: ``feed_id, url, entries, first_id, last_id``.
    """
    return (
        entries.filter(F.col("url").isNotNull())
        .groupBy("feed_id", "url")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
        .filter(F.col("entries") >= 2)
    )


def with_rejection_reason(table_name: str, df: DataFrame) -> DataFrame:
    """The rows plus ``_reason``: why an imported row is rejected, or NULL when it is kept.

    In keyed tables a row is rejected when its ``id`` is NULL or occurs in more than one row
    (every such row); in the bridge table when either reference is NULL. Repeated ids are counted
    from the id column alone and joined back, so whole rows need no shuffle while such ids are few.
    """
    if table_name in KEYED_TABLES:
        repeated = (
            df.filter(F.col("id").isNotNull())
            .groupBy("id")
            .agg(F.count(F.lit(1)).alias("_copies"))
            .filter(F.col("_copies") > 1)
        )
        reason = F.when(F.col("id").isNull(), F.lit("null_key")).when(
            F.col("_copies").isNotNull(), F.lit("duplicate_key")
        )
        return df.join(repeated, "id", "left").select(*df.columns, reason.alias("_reason"))
    if table_name == "feed_icons":
        missing = F.col("feed_id").isNull() | F.col("icon_id").isNull()
        return df.withColumn("_reason", F.when(missing, F.lit("null_reference")))
    raise ValueError(f"unknown reader table {table_name!r}")


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests as an independent check.
ORPHAN_REFERENCES_SQL = """
SELECT 'categories.user_id->users' AS link, count(*) AS rows, count(*) FILTER (WHERE c.user_id IS NULL) AS nulls,
       count(*) FILTER (WHERE c.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = c.user_id)) AS dangling
FROM categories c
UNION ALL
SELECT 'feeds.user_id->users', count(*), count(*) FILTER (WHERE f.user_id IS NULL),
       count(*) FILTER (WHERE f.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = f.user_id))
FROM feeds f
UNION ALL
SELECT 'feeds.category_id->categories', count(*), count(*) FILTER (WHERE f.category_id IS NULL),
       count(*) FILTER (WHERE f.category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM categories c WHERE c.id = f.category_id))
FROM feeds f
UNION ALL
SELECT 'feeds.category_id->categories_of_owner', count(*), count(*) FILTER (WHERE f.category_id IS NULL),
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM categories c WHERE c.id = f.category_id
                                      AND c.user_id IS DISTINCT FROM f.user_id))
FROM feeds f
UNION ALL
SELECT 'feed_icons.feed_id->feeds', count(*), count(*) FILTER (WHERE fi.feed_id IS NULL),
       count(*) FILTER (WHERE fi.feed_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM feeds f WHERE f.id = fi.feed_id))
FROM feed_icons fi
UNION ALL
SELECT 'feed_icons.icon_id->icons', count(*), count(*) FILTER (WHERE fi.icon_id IS NULL),
       count(*) FILTER (WHERE fi.icon_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM icons i WHERE i.id = fi.icon_id))
FROM feed_icons fi
UNION ALL
SELECT 'entries.feed_id->feeds', count(*), count(*) FILTER (WHERE e.feed_id IS NULL),
       count(*) FILTER (WHERE e.feed_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM feeds f WHERE f.id = e.feed_id))
FROM entries e
"""

MERGED_CATEGORY_TITLES_SQL = """
SELECT user_id, title, list_sort(list(id)) AS category_ids
FROM categories GROUP BY user_id, title HAVING count(*) >= 2
"""

DUPLICATE_ENTRY_URLS_SQL = """
SELECT feed_id, url, count(*) AS entries, min(id) AS first_id, max(id) AS last_id
FROM entries WHERE url IS NOT NULL GROUP BY feed_id, url HAVING count(*) >= 2
"""
