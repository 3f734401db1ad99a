"""Subscriptions as OPML documents, the format in which feed readers exchange them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featherlens.sources.tables import ReaderTables

#: Characters with a meaning in attributes; white space would be read back as plain spaces.
_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "\t": "&#9;", "\n": "&#10;", "\r": "&#13;"}
_FORBIDDEN = r"[\x00-\x08\x0B\x0C\x0E-\x1F￾￿]"


def xml_text(text: Column) -> Column:
    """Text for an XML element or attribute, without the characters that XML 1.0 forbids."""
    text = F.regexp_replace(text, _FORBIDDEN, "")
    for character, escaped in _ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(escaped))
    return text


def _attribute(name: str, value: Column) -> Column:
    """`` name="value"``, or nothing for NULL."""
    return F.coalesce(F.concat(F.lit(f' {name}="'), xml_text(value), F.lit('"')), F.lit(""))


def export_opml(t: ReaderTables) -> DataFrame:
    """One OPML 2.0 document per reader who owns a feed: ``(user_id, user_name, opml)``.

    Feeds stand in an outline per category title, ordered by title and then by feed title and id, as on
    the site; those without a category title come last. A document holds all feeds of its reader.
    """
    title = F.coalesce("title", "feed_url")
    outline = F.concat(
        F.lit('<outline type="rss"'),
        _attribute("text", title),
        _attribute("title", title),
        _attribute("xmlUrl", F.col("feed_url")),
        _attribute("htmlUrl", F.col("site_url")),
        F.lit("/>"),
    )
    place = F.struct(F.col("title").isNull().alias("untitled"), "title", "id", outline.alias("outline"))
    categories = t.categories.select(F.col("id").alias("category_id"), F.col("title").alias("category"))
    feeds = t.feeds.select("user_id", "category_id", place.alias("feed")).join(categories, "category_id", "left")
    inside = F.array_join(F.transform(F.array_sort(F.collect_list("feed")), lambda f: f["outline"]), "")
    groups = feeds.groupBy("user_id", "category").agg(inside.alias("inside"))
    section = F.when(F.col("category").isNull(), F.col("inside")).otherwise(
        F.concat(F.lit("<outline"), _attribute("text", F.col("category")), F.lit(">"), "inside", F.lit("</outline>"))
    )
    ordered = F.struct(F.col("category").isNull().alias("none"), "category", section.alias("section"))
    body = F.array_join(F.transform(F.array_sort(F.collect_list(ordered)), lambda s: s["section"]), "")
    bodies = groups.groupBy("user_id").agg(body.alias("body"))
    users = t.users.select(F.col("id").alias("user_id"), F.col("username").alias("user_name"))
    document = F.concat(
        F.lit('<?xml version="1.0" encoding="UTF-8"?><opml version="2.0"><head><title>'),
        F.coalesce(xml_text(F.col("user_name")), F.lit("")),
        F.lit("</title></head><body>"),
        "body",
        F.lit("</body></opml>"),
    )
    return users.join(bodies, "user_id").select("user_id", "user_name", document.alias("opml"))
