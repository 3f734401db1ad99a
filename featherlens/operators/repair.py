"""Making the reader tables fit for a database with foreign keys.

Rows that point to a missing row are removed, and with them what depended on them; a feed whose category is missing keeps
its row without one. Only ids are shuffled to find broken references.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featherlens.sources.tables import ReaderTables


def _check(rows: DataFrame, column: str, table: DataFrame, flag: str) -> DataFrame:
    """``rows`` with ``flag``: whether ``column`` names a row of ``table``."""
    known = table.select(F.col("id").alias(column)).distinct().withColumn(flag, F.lit(True))
    return rows.join(known, column, "left").withColumn(flag, F.coalesce(flag, F.lit(False)))


def find_broken_rows(t: ReaderTables) -> dict[str, DataFrame]:
    """The rows of each table that have to be removed or mended: their columns, ``action`` and ``missing``.

    ``missing`` is the table that the broken reference points to. A category of another existing user is no fault.
    """
    removed = F.lit("removed").alias("action")

    def without(rows: DataFrame, column: str, table: DataFrame, missing: str) -> DataFrame:
        return _check(rows, column, table, "known").filter("NOT known").select(*rows.columns, removed, F.lit(missing).alias("missing"))

    categories = without(t.categories, "user_id", t.users, "users")
    feeds = without(t.feeds, "user_id", t.users, "users")
    kept_categories = t.categories.join(t.users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    kept_feeds = t.feeds.join(t.users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    mended = _check(kept_feeds.filter("category_id IS NOT NULL"), "category_id", kept_categories, "known").filter("NOT known")
    mended = mended.select(*t.feeds.columns, F.lit("mended").alias("action"), F.lit("categories").alias("missing"))
    links = _check(_check(t.feed_icons, "feed_id", kept_feeds, "feed"), "icon_id", t.icons, "icon")
    missing = F.when(~F.col("feed"), "feeds").otherwise("icons").alias("missing")
    return {
        "categories": categories,
        "feeds": feeds.unionByName(mended),
        "entries": without(t.entries, "feed_id", kept_feeds, "feeds"),
        "feed_icons": links.filter("NOT (feed AND icon)").select(*t.feed_icons.columns, removed, missing),
    }


def repaired_tables(t: ReaderTables, broken: dict[str, DataFrame]) -> ReaderTables:
    """The tables without the removed rows, and with the mended ones. ``broken`` is :func:`find_broken_rows`."""
    tables = t.as_dict()
    for name, rows in broken.items():
        keys = ["feed_id", "icon_id"] if name == "feed_icons" else ["id"]
        columns = tables[name].columns
        marked = tables[name].join(rows.select(*keys, "action").distinct(), keys, "left")
        kept = marked.filter(F.col("action").isNull() | (F.col("action") == "mended"))
        if name == "feeds":
            kept = kept.withColumn("category_id", F.when(F.col("action").isNull(), F.col("category_id")))
        tables[name] = kept.select(*columns)
    return ReaderTables(**tables)


def repair_report(broken: dict[str, DataFrame]) -> DataFrame:
    """One row per removed or mended row: ``(table_name, id, icon_id, action, missing)``."""

    def rows(name: str, df: DataFrame) -> DataFrame:
        link = name == "feed_icons"
        icon: Column = F.col("icon_id") if link else F.lit(None).cast("bigint")
        id = F.col("feed_id" if link else "id")
        return df.select(F.lit(name).alias("table_name"), id.alias("id"), icon.alias("icon_id"), "action", "missing")

    return reduce(DataFrame.unionByName, [rows(name, df) for name, df in broken.items()])
