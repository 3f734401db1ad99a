"""Display strings of the published site, as column expressions.

Text is used as stored: no trimming, escaping or case change. A NULL part is written as the text
``None``, which is how the site's templates print a missing value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from featherlens.functions.icons import text_or_none

# Separators of the site's labels: an en dash (U+2013) between article title and author, and a
# bullet (U+2022) between the counts of the reader index, whose counts are marked with emoji.
EN_DASH = "–"
BULLET = "•"
FEEDS_MARK = "\U0001f4f0"
CATEGORIES_MARK = "\U0001f640"
STARS_MARK = "⭐"

SHORT_TITLE_LENGTH = 50


def short_title(title: Column, max_chars: int = SHORT_TITLE_LENGTH) -> Column:
    """The first ``max_chars`` code points followed by ``...`` when longer; NULL stays NULL."""
    return F.when(
        F.char_length(title) > max_chars,
        F.concat(F.substring(title, 1, max_chars), F.lit("...")),
    ).otherwise(title)


def subscribe_url(app_url: str | None, feed_url: Column) -> Column:
    """Link that subscribes the reader application to a feed address, not URL-encoded."""
    app = "None" if app_url is None else app_url
    return F.concat(F.lit(app), F.lit("/bookmarklet?uri="), text_or_none(feed_url))


def user_anchor(user_name: Column) -> Column:
    """Anchor of a reader's section: ``user-<name>``."""
    return F.concat(F.lit("user-"), text_or_none(user_name))


def stars_anchor(user_name: Column) -> Column:
    """Anchor of a reader's starred list: ``user-stars-<name>``."""
    return F.concat(F.lit("user-stars-"), text_or_none(user_name))


def category_anchor(category_id: Column) -> Column:
    """Anchor of a category section: ``user-category-<id>``."""
    return F.concat(F.lit("user-category-"), text_or_none(category_id))


def entry_label(title: Column, author: Column) -> Column:
    """``<title> – <author>`` for an article link."""
    return F.concat(text_or_none(title), F.lit(f" {EN_DASH} "), text_or_none(author))


def user_label(user_name: Column, feeds: Column, categories: Column, stars: Column) -> Column:
    """Reader index entry: the name, then feed, category and star counts."""
    return F.concat(
        text_or_none(user_name),
        F.lit(" ("),
        text_or_none(feeds),
        F.lit(f" {FEEDS_MARK} {BULLET} "),
        text_or_none(categories),
        F.lit(f" {CATEGORIES_MARK} {BULLET} "),
        text_or_none(stars),
        F.lit(f" {STARS_MARK})"),
    )
