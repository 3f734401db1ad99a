"""The enriched feed catalog and starred-article list.

Both reports join a fact side (feed subscriptions, or starred entries) to the same dimensions:
owner, category and icon. The dimensions are joined once into a per-feed view keyed by
``feed_id``; the starred list then needs a single shuffle of the entries on ``feed_id``.

Icons are the wide column (favicons of up to tens of KB). Each stored icon is encoded once
(:func:`icon_data_uris`) and joined by ``icon_id`` last, after all other joins, so the encoded text
is never carried through an earlier shuffle. Top-k reports rank on ``icon_id`` and join the icon
only for the rows they keep (see :mod:`featherlens.operators.ranking`).

Skew: one feed can hold a large share of all entries, one reader many feeds, and one site's icon
is shared by many feeds. Lookups whose two inputs are fresh shuffles (owner, category, icon) are
left to adaptive execution, which splits an oversized partition at run time. The entries-to-feed
join is different: the feed side is already partitioned by ``feed_id`` from its own joins, so
adaptive execution cannot split it, and it is salted explicitly
(:func:`featherlens.operators.skew.skew_join`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featherlens.functions.icons import DEFAULT_ICON, icon_data_uri
from featherlens.operators.ordering import DICTIONARY, text_keys, with_global_position
from featherlens.operators.skew import key_counts, skew_join
from featherlens.sources.tables import ReaderTables

FEED_ROW_COLUMNS = [
    "user_id",
    "user_name",
    "feed_id",
    "feed_title",
    "feed_url",
    "site_url",
    "feed_category_id",
    "feed_category",
    "feed_icon",
    "feed_icon_mime",
]

STAR_ROW_COLUMNS = [
    "user_id",
    "user_name",
    "feed_url",
    "feed_title",
    "feed_icon",
    "feed_icon_mime",
    "feed_category_id",
    "feed_category",
    "site_url",
    "entry_author",
    "entry_title",
    "entry_url",
    "entry_published_at",
    "entry_changed_at",
]


def icon_data_uris(icons: DataFrame, default_icon: str = DEFAULT_ICON) -> DataFrame:
    """Every stored icon encoded once as a ``data:`` URI: ``(icon_id, icon_uri)``."""
    return icons.select(
        F.col("id").alias("icon_id"),
        icon_data_uri(F.col("content"), F.col("mime_type"), default_icon).alias("icon_uri"),
    )


def encode_icons(icons: DataFrame, default_icon: str = DEFAULT_ICON) -> DataFrame:
    """The icons table with content replaced by its encoding: ``(id, feed_icon, feed_icon_mime)``.

    Jobs that need icons in several reports encode them once with this and pass the result in
    place of the icons table; :func:`attach_icons` accepts either form.
    """
    return icons.select(
        "id",
        icon_data_uri(F.col("content"), F.col("mime_type"), default_icon).alias("feed_icon"),
        F.col("mime_type").alias("feed_icon_mime"),
    )


def icon_lookup(icons: DataFrame, default_icon: str = DEFAULT_ICON) -> DataFrame:
    """``(icon_id, feed_icon, feed_icon_mime)`` for joining icons onto feed or star rows."""
    if "feed_icon" in icons.columns:
        return icons.select(F.col("id").alias("icon_id"), "feed_icon", "feed_icon_mime")
    return icons.select(
        F.col("id").alias("icon_id"),
        icon_data_uri(F.col("content"), F.col("mime_type"), default_icon).alias("feed_icon"),
        F.col("mime_type").alias("feed_icon_mime"),
    )


def attach_icons(
    rows: DataFrame,
    icons: DataFrame,
    default_icon: str = DEFAULT_ICON,
    icon_counts: DataFrame | None = None,
) -> DataFrame:
    """Add ``feed_icon`` and ``feed_icon_mime`` to rows carrying ``icon_id``.

    Rows without a link, or whose link points to no icon, get ``default_icon`` and a NULL type.
    Without ``icon_counts`` it is a plain join: both inputs are fresh shuffles on ``icon_id``, so
    adaptive execution splits a hot icon's partition. With ``icon_counts`` (rows per ``icon_id``
    among ``rows``) hot icons are salted explicitly (:func:`featherlens.operators.skew.skew_join`).
    """
    lookup = icon_lookup(icons, default_icon)
    if icon_counts is None:
        joined = rows.join(lookup, "icon_id", "left")
    else:
        joined = skew_join(rows, lookup, "icon_id", "left", counts=icon_counts)
    return joined.withColumn("feed_icon", F.coalesce("feed_icon", F.lit(default_icon)))


def feed_dimensions(t: ReaderTables) -> DataFrame:
    """One row per feed and icon link, with owner and category, without the icon content.

    Columns: ``feed_id, owner_id`` (the feed's own ``user_id``), ``user_id`` (the matching users
    row's id, NULL when the owner is missing), ``user_name, feed_title, feed_url, site_url,
    feed_category_id, feed_category, icon_id`` (NULL for a feed without icon links). A feed with
    two icon links gives two rows: nothing is deduplicated.
    """
    feeds = t.feeds.select(
        F.col("id").alias("feed_id"),
        F.col("user_id").alias("owner_id"),
        F.col("category_id"),
        F.col("title").alias("feed_title"),
        "feed_url",
        "site_url",
    )
    users = t.users.select(
        F.col("id").alias("owner_id"),
        F.col("id").alias("user_id"),
        F.col("username").alias("user_name"),
    )
    categories = t.categories.select(
        F.col("id").alias("category_id"),
        F.col("id").alias("feed_category_id"),
        F.col("title").alias("feed_category"),
    )
    links = t.feed_icons.select("feed_id", "icon_id")
    # Each lookup is a join of two fresh shuffles, so adaptive execution can split a hot owner's
    # or category's partition at run time.
    with_owner = feeds.join(users, "owner_id", "left")
    with_category = with_owner.join(categories, "category_id", "left").drop("category_id")
    return with_category.join(links, "feed_id", "left")


def feed_catalog(
    t: ReaderTables, default_icon: str = DEFAULT_ICON, keep_icon_id: bool = False
) -> DataFrame:
    """Every subscription with its owner, category and icon, one row per icon link.

    ``user_id`` and ``user_name`` come from the users table (both NULL when the owner is missing);
    category id and title from the categories row the feed points to, whoever owns it. With
    ``keep_icon_id`` the link's ``icon_id`` is kept as a last column, for ordering fan-out rows.
    """
    rows = attach_icons(feed_dimensions(t), t.icons, default_icon)
    cols = FEED_ROW_COLUMNS + (["icon_id"] if keep_icon_id else [])
    return rows.select(*cols)


def listing_order(t: ReaderTables, collation: str | None = DICTIONARY) -> DataFrame:
    """Every feed's place in the site's listing: by owner, category and title, each NULL last, then by id.

    Names sort as in a dictionary, or by another of Spark's collations, or by code point with None. Icons play no part, so
    there is one row per feed. Columns: ``position, feed_id, user_name, feed_category, feed_title``.
    """
    users = t.users.select(F.col("id").alias("user_id"), F.col("username").alias("user_name"))
    categories = t.categories.select(F.col("id").alias("category_id"), F.col("title").alias("feed_category"))
    feeds = t.feeds.select(F.col("id").alias("feed_id"), "user_id", "category_id", F.col("title").alias("feed_title"))
    names = ["user_name", "feed_category", "feed_title"]
    rows = feeds.join(users, "user_id", "left").join(categories, "category_id", "left").select("feed_id", *names)
    order = [key for name in names for key in text_keys(F.col(name), collation)]
    return with_global_position(rows, [*order, F.col("feed_id")]).select("position", "feed_id", *names)


def starred_entry_facts(entries: DataFrame) -> DataFrame:
    """Entries with ``starred`` true (NULL is not true), with entry columns renamed for reports."""
    return entries.filter(F.col("starred")).select(
        F.col("id").alias("entry_id"),
        "feed_id",
        F.col("author").alias("entry_author"),
        F.col("title").alias("entry_title"),
        F.col("url").alias("entry_url"),
        F.col("published_at").alias("entry_published_at"),
        F.col("changed_at").alias("entry_changed_at"),
    )


def starred_with_feeds(t: ReaderTables) -> DataFrame:
    """Starred entries joined to the per-feed dimensions, still without icon content.

    ``user_id`` here is the feed's own ``user_id``, kept even when no users row has it. A starred
    entry whose feed is missing keeps one row with every feed column NULL.
    """
    dims = feed_dimensions(t).drop("user_id").withColumnRenamed("owner_id", "user_id")
    facts = starred_entry_facts(t.entries)
    counts = key_counts(facts.select("feed_id"), "feed_id")
    return skew_join(facts, dims, "feed_id", "left", counts=counts)


def starred_entries(
    t: ReaderTables, default_icon: str = DEFAULT_ICON, keep_keys: bool = False
) -> DataFrame:
    """Every starred article with its feed, owner, category and icon.

    One row per starred entry and icon link of its feed. With ``keep_keys`` the ``entry_id`` and
    ``icon_id`` are kept as last columns, for ordering ties.
    """
    rows = attach_icons(starred_with_feeds(t), t.icons, default_icon)
    cols = STAR_ROW_COLUMNS + (["entry_id", "icon_id"] if keep_keys else [])
    return rows.select(*cols)


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests as an independent check.
# ``{default_icon}`` is filled with the icon literal.
_ICON_URI_SQL = (
    "CASE WHEN octet_length({t}.content) > 0 THEN 'data:' || coalesce({t}.mime_type, 'None')"
    " || ';base64,' || base64({t}.content) ELSE '{default_icon}' END"
)

ICON_DATA_URIS_SQL = f"""
SELECT i.id AS icon_id, {_ICON_URI_SQL.format(t='i', default_icon=DEFAULT_ICON)} AS icon_uri
FROM icons i
"""
