"""Shared subscriptions, feed addresses, reader growth, OPML documents and versions, on made-up rows."""

from __future__ import annotations

import datetime as dt
import os
from xml.etree import ElementTree

import duckdb
import pytest
from pyspark.sql import functions as F

from featherlens import schemas
from featherlens.operators import audience, changes, opml
from featherlens.plans import reports
from featherlens.sources.tables import ReaderTables
from tests.fixtures import day, edge_tables
from tests.helpers import rows_of_spark


@pytest.mark.parametrize(
    "url, address",
    [
        (" \tHTTPS://A.example/Feed\n", "a.example/feed"),
        ("http://https://a.example", "https://a.example"),
        ("a.example/?utm_source=x", "a.example/"),
        ("a.example/?b=1&utm_x=2&a=3#top", "a.example/?b=1&a=3#top"),
        ("a.example/?utm_x#top", "a.example/#top"),
        ("a.example/?&", "a.example/?&"),
        ("a.example/#x?utm_a=1&b", "a.example/#x?b"),
        ("a.example/?", "a.example/"),
        ("", ""),
    ],
)
def test_feed_address(spark, url, address):
    row = spark.createDataFrame([(url,)], "url string").select(audience.feed_address(F.col("url")))
    assert row.first()[0] == address


def _feeds(spark, held):
    rows = [(i, user, None, None, url, None) for i, (user, url) in enumerate(held)]
    return spark.createDataFrame(rows, schemas.FEEDS)


def test_related_feeds_of_one_reader_with_many(spark):
    feeds = _feeds(spark, [(1, f"u{i:03}") for i in range(300)] + [(1, "a"), (2, "a"), (2, "b"), (2, "b"), (3, "c")])
    found = {(r[0], r[1]): (r[2], r[3]) for r in audience.related_feeds(feeds, 2).collect()}
    assert found["a", 1] == ("b", 1) and found["a", 2] == ("u000", 1)
    assert found["b", 1] == ("a", 1) and ("b", 2) not in found
    assert found["u000", 1] == ("a", 1) and found["u000", 2] == ("u001", 1)
    assert found["u299", 2] == ("u000", 1)
    assert len(found) == 301 * 2 + 1
    assert audience.related_feeds(feeds, 0).isEmpty()


def test_growth_fills_empty_months(spark):
    utc = dt.timezone.utc
    times = [dt.datetime(2024, 3, 1, tzinfo=utc), dt.datetime(2024, 2, 29, 23, 59, 59, 999999, tzinfo=utc), None]
    times.append(dt.datetime(2024, 6, 5, tzinfo=utc))
    signups = spark.createDataFrame(list(enumerate(times)), schemas.USER_SIGNUPS)
    rows = sorted(rows_of_spark(audience.reader_growth(signups, _feeds(spark, [(1, "a"), (1, "b"), (2, "a")]))))
    assert [(r[0].month, *r[1:]) for r in rows] == [
        (2, 1, 1, 1, 1), (3, 1, 0, 2, 1), (4, 0, 0, 2, 1), (5, 0, 0, 2, 1), (6, 1, 0, 3, 1)
    ]
    assert audience.reader_growth(signups.limit(0), _feeds(spark, [(1, "a")])).isEmpty()


def test_opml_of_edge_tables(spark):
    documents = {r.user_id: ElementTree.fromstring(r.opml) for r in opml.export_opml(edge_tables(spark)).collect()}
    assert set(documents) == {1, 2}
    body = documents[1].find("body")
    assert [o.get("text") for o in body] == ["News", "C"]
    assert [o.get("text") for o in body[0]] == ["A", "B"]
    assert body[1].get("htmlUrl") is None and body[1].get("xmlUrl") == "https://c.example/rss"


def test_opml_keeps_every_text(spark):
    odd = " a&amp;<b>\"'\t\r\n ü🙂 "
    tables = ReaderTables(
        users=spark.createDataFrame([(1, odd), (2, None)], schemas.USERS),
        categories=spark.createDataFrame([(5, 9, odd)], schemas.CATEGORIES),
        feeds=spark.createDataFrame(
            [(1, 1, 5, odd + "\x00\x1f￿", odd, odd), (2, 2, 5, None, "url", None)], schemas.FEEDS
        ),
        entries=spark.createDataFrame([], schemas.ENTRIES),
        feed_icons=spark.createDataFrame([], schemas.FEED_ICONS),
        icons=spark.createDataFrame([], schemas.ICONS),
    )
    first, second = [ElementTree.fromstring(r.opml) for r in opml.export_opml(tables).orderBy("user_id").collect()]
    assert first.find("head/title").text == odd and not second.find("head/title").text
    feed = first.find("body/outline/outline")
    assert first.find("body/outline").get("text") == odd
    assert feed.attrib == {"type": "rss", "text": odd, "title": odd, "xmlUrl": odd, "htmlUrl": odd}
    assert second.find("body/outline/outline").attrib == {"type": "rss", "text": "url", "title": "url", "xmlUrl": "url"}


def test_opml_holds_every_feed(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    found = reports.run_export_opml(spark, tables_dir).collect()
    urls = {r.user_id: sorted(o.get("xmlUrl") for o in ElementTree.fromstring(r.opml).iter("outline") if o.get("type")) for r in found}
    sql = f"""SELECT u.id, list_sort(list(f.feed_url)) FROM '{tables_dir}/users.parquet' u
              JOIN '{tables_dir}/feeds.parquet' f ON u.id = f.user_id GROUP BY 1"""
    assert urls == {user: sorted(held) for user, held in duckdb.sql(sql).fetchall()}


def test_changes_merge_alike_in_any_split(spark):
    def version(title, lsn, changed):
        return (1, 1, True, None, title, None, None, day(changed), lsn)

    log = [version("low", 1, 5), version("high", 2, 5), version("old", 3, 4)]
    entries = spark.createDataFrame([version("table", None, 5)[:-1]], schemas.ENTRIES)
    for order in ([0, 1, 2], [1, 0, 2], [2, 1, 0, 1]):
        table = entries
        for i in order:
            table = changes.merge_entry_changes(table, spark.createDataFrame([log[i]], schemas.ENTRY_CHANGES))
        assert [(r.title, r.lsn) for r in table.collect()] == [("high", 2)]
