"""Nested per-reader documents: feeds grouped by category, and the profile the site publishes.

Catalog order is ``user_name, feed_category, feed_title`` ascending with NULL last (by code point
unless a collation is given), then ``feed_id`` and the link's ``icon_id``. Lists keep that order. Spark
sorts structs field by field with NULL first, so every nullable sort key is preceded by an
``IS NULL`` flag, which puts NULLs last.

Grouping is two-level: catalog rows are grouped per (reader, category title) first, and only the
per-category results are grouped per reader. A reader's document necessarily holds all of that
reader's feeds, so its size is bounded by the reader's own subscriptions, never by the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featherlens.functions.icons import DEFAULT_ICON
from featherlens.functions.timefmt import utc_text
from featherlens.operators.catalog import FEED_ROW_COLUMNS, STAR_ROW_COLUMNS, feed_catalog
from featherlens.operators.ordering import text_keys
from featherlens.operators.ranking import user_recent_stars
from featherlens.sources.tables import ReaderTables

_JSON_OPTIONS = {"ignoreNullFields": "false"}


def _sorted_values(sort_keys: list[Column], value: Column) -> Column:
    """``collect_list`` of ``value`` ordered by ``sort_keys`` (NULL-aware struct sort)."""
    keyed = F.struct(*[k.alias(f"k{i}") for i, k in enumerate(sort_keys)], value.alias("v"))
    return F.transform(F.array_sort(F.collect_list(keyed)), lambda x: x["v"])


def with_reader_key(df: DataFrame) -> DataFrame:
    """Add the null-safe reader key ``(_k, _knull)``: equal exactly when ``user_id`` is equal
    or both are NULL, so plain equality joins and grouping treat the NULL reader as one key."""
    return df.withColumns(
        {"_k": F.coalesce(F.col("user_id"), F.lit(0)), "_knull": F.col("user_id").isNull()}
    )


def _reader_key_columns(df: DataFrame) -> list[str]:
    return ["_k", "_knull"] if "_k" in df.columns else []


def user_categories(catalog: DataFrame, collation: str | None = None) -> DataFrame:
    """Each reader's catalog rows grouped by category title.

    ``catalog`` is :func:`feed_catalog` with ``keep_icon_id``. One row per distinct
    ``(user_id, feed_category)``; NULL reader and NULL title are group values of their own, and two
    categories of one reader with the same title merge. ``feeds`` lists the group's catalog rows in
    catalog order; ``user_name`` and ``id`` come from the group's last row. Categories without
    feeds do not appear. ``collation`` sets how titles sort
    (:func:`featherlens.operators.ordering.text_keys`). Columns: ``user_id, user_name, title, id, feeds``.
    """
    row = F.struct(*[F.col(c) for c in FEED_ROW_COLUMNS])
    order = text_keys(F.col("feed_title"), collation) + [F.col("feed_id"), F.col("icon_id").isNull(), F.col("icon_id")]
    keys = _reader_key_columns(catalog)
    grouped = catalog.groupBy(*keys, "user_id", "feed_category").agg(
        _sorted_values(order, row).alias("feeds")
    )
    last = F.element_at(F.col("feeds"), -1)
    return grouped.select(
        *keys,
        "user_id",
        last["user_name"].alias("user_name"),
        F.col("feed_category").alias("title"),
        last["feed_category_id"].alias("id"),
        "feeds",
    )


def category_ids(t: ReaderTables) -> DataFrame:
    """``(user_id, title, id)`` of each group of :func:`user_categories`, without its feeds and icons."""
    owners = t.users.select(F.col("id").alias("owner"))
    categories = t.categories.select(F.col("id").alias("category_id"), F.col("title").alias("category"), F.col("id").alias("known"))
    feeds = t.feeds.join(owners, F.col("user_id") == F.col("owner"), "left")
    place = F.struct(F.col("title").isNull(), F.col("title"), F.col("id"))
    named = feeds.select("owner", "category_id", place.alias("place")).join(categories, "category_id", "left")
    groups = named.groupBy(F.col("owner").alias("user_id"), F.col("category").alias("title"))
    return groups.agg(F.max_by("known", "place").alias("id"))


def _star_struct(with_text_times: bool) -> Column:
    cols = []
    for c in STAR_ROW_COLUMNS + ["starred_order"]:
        if with_text_times and c in ("entry_published_at", "entry_changed_at"):
            cols.append(utc_text(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return F.struct(*cols)


def user_profiles(
    categories: DataFrame, stars: DataFrame, text_times: bool = False, collation: str | None = None
) -> DataFrame:
    """One nested profile per reader key: ``(user_id, name, feed_categories, stars)``.

    ``categories`` is :func:`user_categories`; ``stars`` is
    :func:`featherlens.operators.ranking.user_recent_stars`. A reader appears when it has a
    catalog row or a ranked star; the missing side is an empty list. The NULL key collects feeds
    whose owner is missing and stars whose feed is missing. ``feed_categories`` is ordered by
    title (NULL last); ``stars`` by ``starred_order``. With ``text_times`` the star timestamps are
    rendered as UTC text, ready for JSON.
    """
    cat_value = F.struct(F.col("title"), F.col("id"), F.col("feeds"))
    if not _reader_key_columns(categories):
        categories = with_reader_key(categories)
    by_reader = categories.groupBy("_k", "_knull").agg(
        _sorted_values(text_keys(F.col("title"), collation), cat_value).alias("feed_categories"),
        F.max_by("user_name", F.struct(F.col("title").isNull(), F.col("title"))).alias("name"),
    )
    star_lists = with_reader_key(stars).groupBy("_k", "_knull").agg(
        _sorted_values([F.col("starred_order")], _star_struct(text_times)).alias("stars")
    )
    # Both sides are grouped by the null-safe key, so the full join reuses their partitioning.
    joined = by_reader.join(star_lists, ["_k", "_knull"], "full")
    return joined.select(
        F.when(~F.col("_knull"), F.col("_k")).alias("user_id"),
        F.col("name"),
        F.coalesce(F.col("feed_categories"), F.array()).alias("feed_categories"),
        F.coalesce(F.col("stars"), F.array()).alias("stars"),
    )


def json_scalar(col: Column) -> Column:
    """A scalar value as JSON text, ``null`` for NULL."""
    text = F.to_json(F.array(col), _JSON_OPTIONS)
    return F.substring(text, F.lit(2), F.char_length(text) - 2)


def profile_json(profiles: DataFrame) -> DataFrame:
    """Profiles as the JSON text the published data file holds: ``(user_key, profile)``.

    ``user_key`` is the reader id in decimal, or ``null`` for the NULL key. The profile is
    ``{"name", "feed_categories": {title: {"id", "feeds"}}, "stars"}``, with NULL values written as
    ``null`` and a NULL category title as the key ``"null"``; category keys keep the profile's
    order. ``profiles`` must carry text timestamps (``user_profiles(..., text_times=True)``).
    """
    def category_member(c: Column) -> Column:
        key = F.when(c["title"].isNull(), F.lit('"null"')).otherwise(json_scalar(c["title"]))
        value = F.to_json(F.struct(c["id"].alias("id"), c["feeds"].alias("feeds")), _JSON_OPTIONS)
        return F.concat(key, F.lit(":"), value)

    categories_text = F.concat(
        F.lit("{"), F.array_join(F.transform("feed_categories", category_member), ","), F.lit("}")
    )
    text = F.concat(
        F.lit('{"name":'),
        json_scalar(F.col("name")),
        F.lit(',"feed_categories":'),
        categories_text,
        F.lit(',"stars":'),
        F.to_json(F.col("stars"), _JSON_OPTIONS),
        F.lit("}"),
    )
    return profiles.select(
        F.coalesce(F.col("user_id").cast("string"), F.lit("null")).alias("user_key"),
        text.alias("profile"),
    )


def build_profiles(
    t: ReaderTables,
    n_user_stars: int = 10,
    default_icon: str = DEFAULT_ICON,
    text_times: bool = True,
    collation: str | None = None,
) -> DataFrame:
    """:func:`user_profiles` computed from the reader tables.

    The catalog is shuffled once, by reader: a reader's categories and then its profile are both
    grouped within that partitioning, and the join with the star lists reuses it.
    """
    catalog = with_reader_key(feed_catalog(t, default_icon, keep_icon_id=True))
    categories = user_categories(catalog.repartition("_k", "_knull"), collation)
    stars = user_recent_stars(t, n_user_stars, default_icon)
    return user_profiles(categories, stars, text_times, collation)
