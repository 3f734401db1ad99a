"""Top-k reports: newest feeds, most recently changed stars, and each reader's latest stars.

The three meanings of "recent" are kept apart: feeds by highest id, site-wide stars by
``changed_at``, per-reader stars by ``published_at``. Descending orders put NULL first (a NULL
time counts as newest); ties go to the higher entry id, and icon fan-out rows of one feed or
entry are ordered by ``icon_id``.

Every entry or feed yields at least one row after icon fan-out, so the first ``n`` rows come
from the first ``n`` entries (or feeds). Each report therefore ranks the narrow key columns first
(a per-partition top-k, no full sort), fans out only the survivors, re-ranks, and only then joins
the descriptive columns and the icon content for the rows it keeps. The kept rows (at most ``n``)
are materialized once in the checkpoint folder, so the key sets that filter each dimension table
come from one small stable result instead of re-running the ranking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featherlens.functions.icons import DEFAULT_ICON
from featherlens.operators.catalog import (
    FEED_ROW_COLUMNS,
    STAR_ROW_COLUMNS,
    attach_icons,
    starred_entry_facts,
)
from featherlens.operators.ordering import with_global_position
from featherlens.sources.tables import ReaderTables
from featherlens.workdir import materialize

# Key sets up to this many rows are broadcast to filter the large tables; their size is bounded
# by the report's ``n``. Larger key sets are joined with a regular shuffle join.
BROADCAST_KEYS_LIMIT = 100_000


def check_limit(n, name: str = "n") -> int:
    """Validate a report limit: an integer of at least 0 (booleans are rejected)."""
    if isinstance(n, bool) or not isinstance(n, int) or n < 0:
        raise ValueError(f"{name} must be an integer >= 0, got {n!r}")
    return n


def _restrict(table: DataFrame, table_key: str, keys: DataFrame, key: str, bound: int) -> DataFrame:
    """Rows of ``table`` whose ``table_key`` occurs among ``keys[key]`` (at most ``bound`` keys).

    The key set is broadcast only when its size is bounded by a small ``bound``; beyond that the
    table is returned whole and the following join does the matching.
    """
    if bound > BROADCAST_KEYS_LIMIT:
        return table
    wanted = keys.select(F.col(key).alias(table_key)).distinct()
    return table.join(F.broadcast(wanted), table_key, "left_semi")


def _feed_facts(feeds: DataFrame) -> DataFrame:
    return feeds.select(
        F.col("id").alias("feed_id"),
        F.col("user_id").alias("owner_id"),
        "category_id",
        F.col("title").alias("feed_title"),
        "feed_url",
        "site_url",
    )


def _owner_and_category(
    t: ReaderTables, rows: DataFrame, bound: int, owner_from_users: bool
) -> DataFrame:
    """Join owner name and category onto rows carrying ``owner_id`` and ``category_id``.

    ``user_id`` becomes the users row's id when ``owner_from_users`` (NULL for a missing owner),
    else the feed's own ``owner_id``.
    """
    users = _restrict(t.users, "id", rows, "owner_id", bound).select(
        F.col("id").alias("users_id"), F.col("username").alias("user_name")
    )
    categories = _restrict(t.categories, "id", rows, "category_id", bound).select(
        F.col("id").alias("feed_category_id"), F.col("title").alias("feed_category")
    )
    return (
        rows.join(users, rows.owner_id == users.users_id, "left")
        .join(categories, rows.category_id == categories.feed_category_id, "left")
        .withColumn("user_id", F.col("users_id") if owner_from_users else F.col("owner_id"))
        .drop("users_id", "owner_id", "category_id")
    )


def _feed_columns(t: ReaderTables, rows: DataFrame, bound: int, owner_from_users: bool) -> DataFrame:
    """Join feed, owner and category columns onto rows keyed by ``feed_id``."""
    feeds = _feed_facts(_restrict(t.feeds, "id", rows, "feed_id", bound))
    return _owner_and_category(t, rows.join(feeds, "feed_id", "left"), bound, owner_from_users)


def _icons_for(t: ReaderTables, rows: DataFrame, bound: int, default_icon: str) -> DataFrame:
    icons = _restrict(t.icons, "id", rows, "icon_id", bound)
    return attach_icons(rows, icons, default_icon)


def _links_for(t: ReaderTables, rows: DataFrame, bound: int, since: int | None = None) -> DataFrame:
    """Icon links of the existing feeds in ``rows``: a row per link, a NULL ``icon_id`` without one.

    ``since`` is the lowest feed id among ``rows``, if known.
    """
    links = t.feed_icons if since is None else t.feed_icons.filter(F.col("feed_id") >= since)
    links = _restrict(links, "feed_id", rows, "feed_id", bound).select("feed_id", "icon_id")
    feeds = _restrict(t.feeds, "id", rows, "feed_id", bound).select(F.col("id").alias("feed_id"))
    links = links.join(feeds, "feed_id", "left_semi")
    return rows.join(links, "feed_id", "left")


def _with_position(rows: DataFrame, order: list[Column], columns: list[str], n: int) -> DataFrame:
    """``columns`` plus ``position`` in ``order``. Up to the broadcast bound the rows are few and a
    single window numbers them; above it, positions come from a distributed sort."""
    if n <= BROADCAST_KEYS_LIMIT:
        position = F.row_number().over(Window.orderBy(*order)).cast("bigint")
        return rows.select(*columns, position.alias("position"))
    return with_global_position(rows, order).select(*columns, "position")


def recent_feeds(t: ReaderTables, n: int = 20, default_icon: str = DEFAULT_ICON) -> DataFrame:
    """The ``n`` catalog rows with the highest feed ids, with ``position`` 1 to ``n``.

    Icon fan-out rows each take a place and are ordered by ``icon_id``; feeds whose owner is
    missing are included. Columns: the catalog columns plus ``position``.
    """
    n = check_limit(n)
    order = [F.col("feed_id").desc(), F.col("icon_id").asc_nulls_first()]
    # Ids are never NULL. A lower bound on them reaches the scans of feeds and icon links.
    newest = t.feeds.select(F.col("id").alias("feed_id")).orderBy(F.col("feed_id").desc()).limit(n)
    since = newest.agg(F.min("feed_id")).first()[0]
    t = t.with_feeds(t.feeds.filter(F.col("id") >= F.lit(since).cast("bigint")))
    ranked = _links_for(t, t.feeds.select(F.col("id").alias("feed_id")), n, since)
    ranked = materialize(ranked.orderBy(*order).limit(n))
    rows = _feed_columns(t, ranked, n, owner_from_users=True)
    rows = _icons_for(t, rows, n, default_icon)
    return _with_position(rows, order, FEED_ROW_COLUMNS, n)


def recent_stars(t: ReaderTables, n: int = 20, default_icon: str = DEFAULT_ICON) -> DataFrame:
    """The ``n`` starred rows most recently changed, site-wide, with ``position`` 1 to ``n``.

    Order: ``entry_changed_at`` descending with NULL first, entry id descending, ``icon_id``
    ascending. Columns: the starred-entry columns plus ``position``.
    """
    n = check_limit(n)
    entry_order = [F.col("entry_changed_at").desc_nulls_first(), F.col("entry_id").desc()]
    order = entry_order + [F.col("icon_id").asc_nulls_first()]
    newest = materialize(starred_entry_facts(t.stars.newest_changed(n)).orderBy(*entry_order).limit(n))
    ranked = materialize(_links_for(t, newest, n).orderBy(*order).limit(n))
    rows = _feed_columns(t, ranked, n, owner_from_users=False)
    rows = _icons_for(t, rows, n, default_icon)
    return _with_position(rows, order, STAR_ROW_COLUMNS, n)


def user_recent_stars(
    t: ReaderTables, n: int = 10, default_icon: str = DEFAULT_ICON, keep_keys: bool = False
) -> DataFrame:
    """Each reader's ``n`` most recently published starred rows, numbered by ``starred_order``.

    Readers are the feeds' ``user_id`` values; rows whose feed is missing share one NULL reader.
    Order within a reader: ``entry_published_at`` descending with NULL first, entry id
    descending, ``icon_id`` ascending; each icon fan-out row takes a rank of its own.

    Plan: a per-feed top ``n`` first (pre-shuffle partial limits shrink the busiest feed to ``n``
    rows per task), then the owner of each surviving entry, a per-reader top ``n`` of entries, the
    icon fan-out of those, and the final per-reader ranking.
    """
    n = check_limit(n)
    entry_order = [F.col("entry_published_at").desc_nulls_first(), F.col("entry_id").desc()]
    row_order = entry_order + [F.col("icon_id").asc_nulls_first()]
    facts = starred_entry_facts(t.stars.newest_published(n))
    per_feed = facts.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("feed_id").orderBy(*entry_order))
    ).filter(F.col("_rank") <= n)
    per_user = (
        per_feed.drop("_rank")
        .join(_feed_facts(t.feeds), "feed_id", "left")
        .withColumn("_owner", F.col("owner_id"))
        .withColumn(
            "_rank", F.row_number().over(Window.partitionBy("_owner").orderBy(*entry_order))
        )
        .filter(F.col("_rank") <= n)
        .drop("_rank")
    )
    feed_ids = t.feeds.select(F.col("id").alias("feed_id"))
    links = t.feed_icons.select("feed_id", "icon_id").join(feed_ids, "feed_id", "left_semi")
    ranked = (
        per_user.join(links, "feed_id", "left")
        .withColumn(
            "starred_order",
            F.row_number().over(Window.partitionBy("_owner").orderBy(*row_order)).cast("bigint"),
        )
        .filter(F.col("starred_order") <= n)
        .drop("_owner")
    )
    # The kept rows grow with the number of readers, so the dimensions are joined whole.
    rows = _owner_and_category(t, ranked, BROADCAST_KEYS_LIMIT + 1, owner_from_users=False)
    rows = attach_icons(rows, t.icons, default_icon)
    cols = STAR_ROW_COLUMNS + ["starred_order"] + (["entry_id", "icon_id"] if keep_keys else [])
    return rows.select(*cols)
