"""Names in dictionary order, and star periods. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from featherlens import schemas
from featherlens.operators import catalog, changes
from featherlens.operators.ordering import DICTIONARY
from featherlens.operators.profiles import build_profiles, profile_json
from featherlens.plans.build import list_sections
from featherlens.sources.tables import ReaderTables, read_table, read_tables


def tables(spark, users, categories=(), feeds=()) -> ReaderTables:
    given = {"users": users, "categories": categories, "feeds": feeds}
    frames = {n: spark.createDataFrame(list(given.get(n, [])), s) for n, s in schemas.READER_TABLES.items()}
    return ReaderTables(**frames)


NAMES = ["Bert", "Émile", "Anna", None, "emil", "Emilia", "anna", "a b", "ab", "Ab", "Zoë", "zebra"]
SORTED = ["a b", "ab", "Ab", "anna", "Anna", "Bert", "emil", "Émile", "Emilia", "zebra", "Zoë", None]


def test_names_sort_as_in_a_dictionary(spark):
    users = list(enumerate(NAMES))
    feeds = [(i, i, None, "t", "u", None) for i in range(len(NAMES))] + [(99, 77, None, "no owner", "u", None)]
    t = tables(spark, users, feeds=feeds)
    rows = catalog.listing_order(t).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, 14))
    assert [r.user_name for r in rows] == [*SORTED, None]
    assert [r.feed_title for r in rows[-2:]] == ["no owner", "t"]
    plain = catalog.listing_order(t, None).orderBy("position").collect()
    assert [r.user_name for r in plain] == sorted(NAMES, key=lambda n: (n is None, n)) + [None]

    listed = list_sections(t, collation=DICTIONARY).filter("section = 'users'").orderBy("position").collect()
    assert [json.loads(r.record)["user_name"] for r in listed] == SORTED


def test_nested_lists_sort_alike(spark):
    categories = [(i, 1, name) for i, name in enumerate(NAMES)]
    feeds = [(i, 1, i, "x", "u", None) for i in range(len(NAMES))]
    feeds += [(100 + i, 1, 0, name, "u", None) for i, name in enumerate(NAMES)]
    t = tables(spark, [(1, "u")], categories, feeds)
    (row,) = profile_json(build_profiles(t, collation=DICTIONARY)).collect()
    groups = json.loads(row.profile)["feed_categories"]
    assert list(groups) == [n or "null" for n in SORTED]
    assert [f["feed_title"] for f in groups["Bert"]["feeds"] if f["feed_title"] != "x"] == SORTED


def day(n: int | None):
    return None if n is None else dt.datetime(2024, 1, n)


def test_star_periods_of_made_up_versions(spark):
    def version(id, starred, at, title="t"):
        return id, 1, starred, None, title, None, None, day(at)

    entries = [version(1, True, 1), version(2, None, 1), version(3, True, None), version(4, False, 1)]
    log = [(*version(1, True, 2, "new title"), 1), (*version(1, False, 3), 2), (*version(1, True, 5), 3)]
    log += [log[0], (*version(3, True, 4), 4), (*version(5, True, 7), 5), (*version(5, True, 8), 6)]
    gone = [(3, day(9)), (5, None)]
    history = changes.entry_history(
        spark.createDataFrame(entries, schemas.ENTRIES),
        spark.createDataFrame(log, schemas.ENTRY_CHANGES),
        spark.createDataFrame(gone, schemas.ENTRY_DELETIONS),
    )
    assert sorted(tuple(r) for r in changes.star_periods(history).collect()) == [
        (1, 1, day(1), day(3), False, 2),
        (1, 2, day(5), None, True, 1),
        (3, 1, None, day(9), False, 2),
        (5, 1, day(7), None, False, 2),
    ]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_star_periods_equal_a_walk_over_versions(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    t = read_tables(spark, folder)
    history = changes.entry_history(
        t.entries, read_table(spark, folder, "entry_changes"), read_table(spark, folder, "entry_deletions")
    )
    wanted, last = [], None
    for r in sorted(history.collect(), key=lambda r: (r.id, r.version)):
        if r.starred:
            goes_on = last is not None and last.id == r.id and last.starred
            before = wanted[-1] if wanted and wanted[-1][0] == r.id else None
            if goes_on:
                wanted[-1] = (*before[:3], r.valid_to, r.is_current, before[5] + 1)
            else:
                wanted.append((r.id, before[1] + 1 if before else 1, r.valid_from, r.valid_to, r.is_current, 1))
        last = r
    assert sorted(map(tuple, changes.star_periods(history).collect()), key=str) == sorted(wanted, key=str)
