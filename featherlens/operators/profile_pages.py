"""Reader profiles cut into numbered pages of a fixed number of records.

A profile holds all feeds of its reader, and the one of feeds without an owner grows with the table. Pages keep
every published object small. A record's place in its profile comes from one distributed sort of narrow
keys, so a reader with very many feeds is spread over tasks; icons are joined afterwards, and each page is
put together on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featherlens.functions.icons import DEFAULT_ICON
from featherlens.functions.timefmt import utc_text
from featherlens.operators.catalog import FEED_ROW_COLUMNS, STAR_ROW_COLUMNS, attach_icons, feed_dimensions
from featherlens.operators.ordering import with_global_position
from featherlens.operators.profiles import json_scalar, with_reader_key
from featherlens.operators.ranking import user_recent_stars
from featherlens.sources.tables import ReaderTables

PAGE_RECORDS = 100

_KEY = ["_k", "_knull"]
_JSON_OPTIONS = {"ignoreNullFields": "false"}


def _record_text(columns: list[str]) -> Column:
    times = ("entry_published_at", "entry_changed_at")
    return F.to_json(F.struct(*[utc_text(F.col(c)).alias(c) if c in times else F.col(c) for c in columns]), _JSON_OPTIONS)


def profile_pages(
    t: ReaderTables, size: int = PAGE_RECORDS, n_user_stars: int = 10, default_icon: str = DEFAULT_ICON
) -> DataFrame:
    """One row per page: ``(user_key, page, pages, content)``.

    A profile's records are its feeds in profile order (category, title, id), then its stars by
    ``starred_order``. Pages hold ``size`` records, only the last may have fewer. ``content`` is the JSON object
    ``{name, feeds, stars}`` with the page's records in order. ``user_key`` is the reader's id, or ``null`` for feeds
    without an owner and stars without a feed; ``pages`` is the number of pages of the profile.
    """
    if isinstance(size, bool) or not isinstance(size, int) or size < 1:
        raise ValueError(f"size must be an integer >= 1, got {size!r}")
    order = ["user_id", "feed_category", "feed_title", "feed_id", "icon_id"]
    feeds = with_reader_key(
        with_global_position(feed_dimensions(t).drop("owner_id"), [F.col(c).asc_nulls_last() for c in order])
    )
    stars = with_reader_key(user_recent_stars(t, n_user_stars, default_icon))
    owned = feeds.groupBy(*_KEY).agg(
        F.min("position").alias("first"), F.count("*").alias("n_feeds"), F.max("user_name").alias("name")
    )
    readers = owned.join(stars.groupBy(*_KEY).agg(F.count("*").alias("n_stars")), _KEY, "full").select(
        *_KEY,
        "first",
        "name",
        F.coalesce("n_feeds", F.lit(0)).alias("n_feeds"),
        F.ceil((F.coalesce("n_feeds", F.lit(0)) + F.coalesce("n_stars", F.lit(0))) / size).alias("pages"),
    )
    info = ["name", "pages"]
    feed_places = feeds.join(readers, _KEY).withColumn("place", F.col("position") - F.col("first"))
    feed_records = attach_icons(feed_places.drop("position", "first"), t.icons, default_icon).select(
        *_KEY, *info, "place", F.lit(False).alias("star"), _record_text(FEED_ROW_COLUMNS).alias("record")
    )
    star_records = stars.join(readers, _KEY).select(
        *_KEY,
        *info,
        (F.col("n_feeds") + F.col("starred_order") - 1).alias("place"),
        F.lit(True).alias("star"),
        _record_text([*STAR_ROW_COLUMNS, "starred_order"]).alias("record"),
    )
    page = (F.floor(F.col("place") / size) + 1).alias("page")
    pages = feed_records.unionByName(star_records).groupBy(*_KEY, *info, page).agg(
        F.array_sort(F.collect_list(F.struct("place", "star", "record"))).alias("records")
    )

    def texts(wanted: Column) -> Column:
        chosen = F.filter("records", lambda r: r["star"] == wanted)
        return F.array_join(F.transform(chosen, lambda r: r["record"]), ",")

    content = F.concat(
        F.lit('{"name":'), json_scalar(F.col("name")), F.lit(',"feeds":['), texts(F.lit(False)),
        F.lit('],"stars":['), texts(F.lit(True)), F.lit("]}"),
    )
    key = F.when(F.col("_knull"), "null").otherwise(F.col("_k").cast("string"))
    return pages.select(key.alias("user_key"), "page", "pages", content.alias("content"))
