"""Report rows with the display strings of the published site added.

These columns are what the site's pages print for each row; computing them here keeps the page
rendering a plain template fill and lets the strings be checked as data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featherlens.functions import display as D
from featherlens.functions.icons import text_or_none


def feed_display_columns(catalog: DataFrame, app_url: str | None) -> DataFrame:
    """Catalog rows plus ``short_title``, ``subscribe_url`` and ``user_anchor``."""
    return catalog.select(
        "*",
        D.short_title(F.col("feed_title")).alias("short_title"),
        D.subscribe_url(app_url, F.col("feed_url")).alias("subscribe_url"),
        D.user_anchor(F.col("user_name")).alias("user_anchor"),
    )


def star_display_columns(stars: DataFrame) -> DataFrame:
    """Starred rows plus ``entry_label``, ``user_anchor`` and ``stars_anchor``."""
    return stars.select(
        "*",
        D.entry_label(F.col("entry_title"), F.col("entry_author")).alias("entry_label"),
        D.user_anchor(F.col("user_name")).alias("user_anchor"),
        D.stars_anchor(F.col("user_name")).alias("stars_anchor"),
    )


def user_nav_labels(summary: DataFrame) -> DataFrame:
    """The reader index: ``(user_id, label, anchor)`` from the summary counts."""
    return summary.select(
        "user_id",
        D.user_label(
            F.col("user_name"), F.col("feeds_count"), F.col("category_count"), F.col("starred_count")
        ).alias("label"),
        D.user_anchor(F.col("user_name")).alias("anchor"),
    )


def category_headings(categories: DataFrame) -> DataFrame:
    """Heading text and anchor of each category section: ``(user_id, title, heading, anchor)``."""
    return categories.select(
        "user_id",
        "title",
        text_or_none(F.col("title")).alias("heading"),
        D.category_anchor(F.col("id")).alias("anchor"),
    )
