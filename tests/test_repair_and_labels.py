"""Repaired reader tables, and the texts of labels, headings and anchors. All rows are made up for the tests."""

from __future__ import annotations

import os

import pytest

from featherlens import schemas
from featherlens.operators import display, repair
from featherlens.sources.tables import ReaderTables, read_tables


def test_broken_references_are_removed_or_mended(spark):
    rows = {
        "users": [(1, "a")],
        "categories": [(1, 1, "x"), (2, 9, "no user")],
        "feeds": [(1, 1, 1, "ok", "u", None), (2, 9, 1, "no user", "u", None), (3, 1, 2, "no category", "u", None)]
        + [(4, 1, 77, "no category", "u", None), (5, 1, None, "ok", "u", None)],
        "entries": [(i, feed, True, None, None, None, None, None) for i, feed in enumerate([1, 2, 3, 8])],
        "feed_icons": [(1, 1), (1, 5), (2, 1), (8, 8)],
        "icons": [(1, None, None)],
    }
    t = ReaderTables(**{n: spark.createDataFrame(rows[n], s) for n, s in schemas.READER_TABLES.items()})
    broken = repair.find_broken_rows(t)
    assert {tuple(r) for r in repair.repair_report(broken).collect()} == {
        ("categories", 2, None, "removed", "users"),
        ("feeds", 2, None, "removed", "users"),
        ("feeds", 3, None, "mended", "categories"),
        ("feeds", 4, None, "mended", "categories"),
        ("entries", 1, None, "removed", "feeds"),
        ("entries", 3, None, "removed", "feeds"),
        ("feed_icons", 1, 5, "removed", "icons"),
        ("feed_icons", 2, 1, "removed", "feeds"),
        ("feed_icons", 8, 8, "removed", "feeds"),
    }
    fixed = repair.repaired_tables(t, broken)
    assert {r.id: r.category_id for r in fixed.feeds.collect()} == {1: 1, 3: None, 4: None, 5: None}
    assert [tuple(r) for r in fixed.feed_icons.collect()] == [(1, 1)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_repaired_tables_need_no_repair(spark, data_root, scale):
    t = read_tables(spark, os.path.join(data_root, scale))
    broken = repair.find_broken_rows(t)
    assert repair.repair_report(broken).count() > 0
    assert repair.repair_report(repair.find_broken_rows(repair.repaired_tables(t, broken))).count() == 0


def test_labels_headings_and_anchors(spark):
    summary = [(1, "ana", 2, 30, 4), (2, None, 1, 0, 0)]
    columns = "user_id bigint, user_name string, feeds_count bigint, starred_count bigint, category_count bigint"
    labels = display.user_nav_labels(spark.createDataFrame(summary, columns)).collect()
    assert [tuple(r) for r in labels] == [
        (1, "ana (2 📰 • 4 🙀 • 30 ⭐)", "user-ana"),
        (2, "None (1 📰 • 0 🙀 • 0 ⭐)", "user-None"),
    ]
    categories = spark.createDataFrame([(1, "Tech", 7), (None, None, None)], "user_id bigint, title string, id bigint")
    assert [tuple(r) for r in display.category_headings(categories).collect()] == [
        (1, "Tech", "Tech", "user-category-7"),
        (None, None, "None", "user-category-None"),
    ]
    stars = spark.createDataFrame([("t", None, "ana")], "entry_title string, entry_author string, user_name string")
    (row,) = display.star_display_columns(stars).collect()
    assert tuple(row)[3:] == ("t – None", "user-ana", "user-stars-ana")
