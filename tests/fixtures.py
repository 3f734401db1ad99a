"""Small hand-built reader tables with known answers (all rows are made up for the tests).

Covers readers without feeds, empty and same-titled categories, feeds without a category or an
owner, stars whose feed is missing, empty and missing icons, icon fan-out, NULL and tied times.
"""

from __future__ import annotations

import datetime as dt

from featherlens import schemas
from featherlens.sources.tables import ReaderTables


def day(n: int | None) -> dt.datetime | None:
    return None if n is None else dt.datetime(2024, 1, n, tzinfo=dt.timezone.utc)


def edge_tables(spark) -> ReaderTables:
    users = [(1, "ana"), (2, "bo"), (3, "cy")]
    categories = [(10, 1, "News"), (11, 1, "News"), (12, 1, "Empty"), (20, 2, "Tech"), (30, 3, "Solo")]
    feeds = [
        (100, 1, 10, "A", "https://a.example/rss", "https://a.example/"),
        (101, 1, 11, "B", "https://b.example/rss", "https://b.example/"),
        (102, 1, None, "C", "https://c.example/rss", None),
        (200, 2, 20, "D", "https://d.example/rss", "https://d.example/"),
        (900, 9, None, "E", "https://e.example/rss", "https://e.example/"),
    ]
    icons = [(1, b"abc", "image/png"), (2, b"", "image/png")]
    feed_icons = [(100, 1), (101, 2), (200, 1), (200, 2)]
    entries = [
        (1, 100, True, "x", "t1", "u1", day(1), day(9)),
        (2, 100, True, "x", "t2", "u2", day(3), day(4)),
        (3, 101, True, None, "t3", "u3", day(3), day(5)),
        (4, 102, True, "y", "t4", "u4", None, day(2)),
        (5, 200, False, "z", "t5", "u5", day(8), day(8)),
        (6, 200, None, "z", "t6", "u6", day(8), day(8)),
        (7, 900, True, "w", "t7", "u7", day(2), day(3)),
        (8, 777, True, "v", "t8", "u8", day(2), day(1)),
    ]
    return ReaderTables(
        users=spark.createDataFrame(users, schemas.USERS),
        categories=spark.createDataFrame(categories, schemas.CATEGORIES),
        feeds=spark.createDataFrame(feeds, schemas.FEEDS),
        entries=spark.createDataFrame(entries, schemas.ENTRIES),
        feed_icons=spark.createDataFrame(feed_icons, schemas.FEED_ICONS),
        icons=spark.createDataFrame(icons, schemas.ICONS),
    )
