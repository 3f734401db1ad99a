"""Declared schemas of the reader database tables, the change log and the site sync inputs.

Every source is read with one of these schemas, never with inference, so a column that
changes type upstream fails loudly at read time instead of silently changing results.
Timestamps are instants (``TimestampType``); they are read and written as UTC.
"""

from __future__ import annotations

from pyspark.sql import types as T

USERS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("username", T.StringType()),
    ]
)

CATEGORIES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("title", T.StringType()),
    ]
)

FEEDS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("feed_url", T.StringType()),
        T.StructField("site_url", T.StringType()),
    ]
)

ICONS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("mime_type", T.StringType()),
    ]
)

FEED_ICONS = T.StructType(
    [
        T.StructField("feed_id", T.LongType()),
        T.StructField("icon_id", T.LongType()),
    ]
)

ENTRIES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("feed_id", T.LongType()),
        T.StructField("starred", T.BooleanType()),
        T.StructField("author", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("changed_at", T.TimestampType()),
    ]
)

ENTRY_CHANGES = T.StructType(ENTRIES.fields + [T.StructField("lsn", T.LongType())])

ENTRY_DELETIONS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("deleted_at", T.TimestampType()),
    ]
)

USER_SIGNUPS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

SITE_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("content", T.BinaryType()),
    ]
)

BUCKET_OBJECTS = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("etag", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("last_modified", T.TimestampType()),
    ]
)

# The six tables of the reader database, by table name.
READER_TABLES = {
    "users": USERS,
    "categories": CATEGORIES,
    "feeds": FEEDS,
    "entries": ENTRIES,
    "feed_icons": FEED_ICONS,
    "icons": ICONS,
}

ALL_TABLES = {
    **READER_TABLES,
    "entry_changes": ENTRY_CHANGES,
    "entry_deletions": ENTRY_DELETIONS,
    "fresh_entries": ENTRIES,
    "user_signups": USER_SIGNUPS,
    "site_files": SITE_FILES,
    "bucket_objects": BUCKET_OBJECTS,
}

ENTRY_COLUMNS = [f.name for f in ENTRIES.fields]
