"""Reports over the hand-built edge tables, against answers derived by hand."""

from __future__ import annotations

import json


from featherlens.functions.icons import DEFAULT_ICON
from featherlens.operators import catalog, profiles, ranking, summary
from featherlens.sources.tables import ReaderTables
from tests.fixtures import edge_tables


def test_user_summary_counts(spark):
    rows = summary.user_summary(edge_tables(spark)).collect()
    got = {r.user_name: (r.feeds_count, r.starred_count, r.category_count) for r in rows}
    assert got == {"ana": (3, 4, 3), "bo": (1, 0, 1)}


def test_catalog_fan_out_and_missing_owner(spark):
    rows = catalog.feed_catalog(edge_tables(spark)).collect()
    assert sorted(r.feed_id for r in rows) == [100, 101, 102, 200, 200, 900]
    orphan = [r for r in rows if r.feed_id == 900][0]
    assert orphan.user_id is None and orphan.user_name is None
    icons = {(r.feed_id, r.feed_icon) for r in rows}
    assert (100, "data:image/png;base64,YWJj") in icons
    assert (101, DEFAULT_ICON) in icons and (102, DEFAULT_ICON) in icons
    mime = {r.feed_id: r.feed_icon_mime for r in rows if r.feed_id in (101, 102)}
    assert mime == {101: "image/png", 102: None}


def test_recent_feeds_order(spark):
    rows = ranking.recent_feeds(edge_tables(spark), 3).orderBy("position").collect()
    assert [r.feed_id for r in rows] == [900, 200, 200]
    assert [r.position for r in rows] == [1, 2, 3]


def test_starred_entries_rows(spark):
    rows = catalog.starred_entries(edge_tables(spark), keep_keys=True).collect()
    assert sorted(r.entry_id for r in rows) == [1, 2, 3, 4, 7, 8]
    missing_feed = [r for r in rows if r.entry_id == 8][0]
    assert missing_feed.user_id is None and missing_feed.feed_icon == DEFAULT_ICON
    dangling_owner = [r for r in rows if r.entry_id == 7][0]
    assert dangling_owner.user_id == 9 and dangling_owner.user_name is None


def test_recent_stars_by_change_time(spark):
    rows = ranking.recent_stars(edge_tables(spark), 2).orderBy("position").collect()
    assert [r.entry_title for r in rows] == ["t1", "t3"]


def test_user_recent_stars_per_reader(spark):
    rows = ranking.user_recent_stars(edge_tables(spark), 2, keep_keys=True).collect()
    got = {}
    for r in sorted(rows, key=lambda r: (str(r.user_id), r.starred_order)):
        got.setdefault(r.user_id, []).append(r.entry_id)
    assert got == {1: [4, 3], 9: [7], None: [8]}


def test_user_categories_merge_titles(spark):
    t = edge_tables(spark)
    rows = profiles.user_categories(catalog.feed_catalog(t, keep_icon_id=True)).collect()
    ana = {r.title: r for r in rows if r.user_id == 1}
    assert set(ana) == {"News", None}
    assert ana["News"].id == 11
    assert [f.feed_id for f in ana["News"].feeds] == [100, 101]
    assert [f.feed_id for f in ana[None].feeds] == [102]


def test_profile_keys_and_json(spark):
    t = edge_tables(spark)
    docs = profiles.profile_json(profiles.build_profiles(t, 10)).collect()
    parsed = {r.user_key: json.loads(r.profile) for r in docs}
    assert set(parsed) == {"1", "2", "9", "null"}
    assert parsed["2"]["stars"] == []
    assert parsed["9"]["name"] is None and parsed["9"]["feed_categories"] == {}
    assert list(parsed["1"]["feed_categories"]) == ["News", "null"]
    assert [s["entry_title"] for s in parsed["1"]["stars"]] == ["t4", "t3", "t2", "t1"]
    star = parsed["1"]["stars"][1]
    assert star["entry_published_at"] == "2024-01-03 00:00:00+00:00"
    assert star["entry_author"] is None and "entry_author" in star
    assert [f["feed_id"] for f in parsed["null"]["feed_categories"]["null"]["feeds"]] == [900]
    assert [s["entry_title"] for s in parsed["null"]["stars"]] == ["t8"]


def test_limits_are_validated(spark):
    t = edge_tables(spark)
    for bad in (-1, 1.5, True, "3"):
        try:
            ranking.recent_stars(t, bad)
        except ValueError:
            continue
        raise AssertionError(f"limit {bad!r} accepted")
    assert ranking.recent_stars(t, 0).count() == 0


def test_icon_uri_round_trip(spark):
    import base64

    t = edge_tables(spark)
    for size in (57, 58, 1000):
        content = (bytes(range(256)) * 4)[:size]
        df = spark.createDataFrame([(1, content, "image/png")], "id bigint, content binary, mime_type string")
        uri = catalog.icon_data_uris(df).first().icon_uri
        assert uri.startswith("data:image/png;base64,") and "\n" not in uri and "\r" not in uri
        assert base64.b64decode(uri.split(",", 1)[1]) == content
    df = spark.createDataFrame([(1, None, None), (2, b"a", None)], "id bigint, content binary, mime_type string")
    uris = {r.icon_id: r.icon_uri for r in catalog.icon_data_uris(df, "DEFAULT").collect()}
    assert uris == {1: "DEFAULT", 2: "data:None;base64,YQ=="}
    assert t.icons.count() == 2


def test_large_limits_number_rows_without_one_window(spark):
    t = edge_tables(spark)
    big = ranking.BROADCAST_KEYS_LIMIT + 1
    small = ranking.recent_stars(t, 50).orderBy("position").collect()
    large = ranking.recent_stars(t, big).orderBy("position").collect()
    assert [tuple(r) for r in small] == [tuple(r) for r in large]
    feeds = ranking.recent_feeds(t, big).orderBy("position").collect()
    assert [r.position for r in feeds] == list(range(1, 7))
    assert [r.feed_id for r in feeds] == [900, 200, 200, 102, 101, 100]


def test_links_of_a_missing_feed_give_its_stars_no_icon(spark):
    t = edge_tables(spark)
    links = t.feed_icons.union(spark.createDataFrame([(777, 1), (777, 2)], t.feed_icons.schema))
    t = ReaderTables(t.users, t.categories, t.feeds, t.entries, links, t.icons)
    for report in (catalog.starred_entries, ranking.recent_stars, ranking.user_recent_stars):
        (row,) = report(t).where("entry_title = 't8'").collect()
        assert (row.feed_icon, row.feed_icon_mime) == (DEFAULT_ICON, None)


def test_category_ids_follow_the_last_feed_of_each_title(spark):
    got = {(r.user_id, r.title): r.id for r in profiles.category_ids(edge_tables(spark)).collect()}
    assert got == {(1, "News"): 11, (1, None): None, (2, "Tech"): 20, (None, None): None}
