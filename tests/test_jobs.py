"""Build and import jobs, the approximate counts, and the nested profile against its parts."""

from __future__ import annotations

import json
import os

import pytest

from featherlens.operators import catalog, profiles, ranking, summary
from featherlens.plans import build, importer
from featherlens.sources.tables import read_table, read_tables
from tests.helpers import duck


def _as_record(row: dict) -> dict:
    out = {}
    for k, v in row.items():
        if hasattr(v, "isoformat"):
            v = utc_value(v)
        out[k] = v
    return out


def utc_value(ts) -> str:
    import datetime as dt

    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return str(ts.astimezone(dt.timezone.utc))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_build_snapshot_sections(spark, data_root, scratch, scale):
    tables_dir = os.path.join(data_root, scale)
    t = read_tables(spark, tables_dir)
    snap = build.build_site_snapshot(spark, t, os.path.join(scratch, "site"))
    rows = snap.collect()
    by_section = {}
    for r in rows:
        by_section.setdefault(r.section, []).append(r)
    assert set(by_section) == set(build.SECTIONS)

    users = sorted(by_section["users"], key=lambda r: r.position)
    assert [r.position for r in users] == list(range(1, len(users) + 1))
    expected = sorted(
        (r.asDict() for r in summary.user_summary(t).collect()),
        key=lambda d: (d["user_name"] is None, d["user_name"] or "", d["user_id"]),
    )
    assert [json.loads(r.record) for r in users] == expected

    feeds = sorted(by_section["new_feeds"], key=lambda r: r.position)
    want = [
        {k: v for k, v in r.asDict().items() if k != "position"}
        for r in ranking.recent_feeds(t).orderBy("position").collect()
    ]
    assert [json.loads(r.record) for r in feeds] == want

    stars = sorted(by_section["new_stars"], key=lambda r: r.position)
    want = [
        _as_record({k: v for k, v in r.asDict().items() if k != "position"})
        for r in ranking.recent_stars(t).orderBy("position").collect()
    ]
    assert [json.loads(r.record) for r in stars] == want

    docs = {r.user_key: json.loads(r.record) for r in by_section["user_data"]}
    want = {
        r.user_key: json.loads(r.profile)
        for r in profiles.profile_json(profiles.build_profiles(t)).collect()
    }
    assert docs == want
    assert all(r.position is None for r in by_section["user_data"])
    assert all(r.user_key is None for s in ("users", "new_feeds", "new_stars") for r in by_section[s])
    written = [n for n in os.listdir(os.path.join(scratch, "site")) if n.startswith("section=")]
    assert sorted(written) == sorted(f"section={s}" for s in build.SECTIONS)


def test_build_rejects_bad_limits(spark, data_root, scratch):
    t = read_tables(spark, os.path.join(data_root, "sf0.001"))
    with pytest.raises(ValueError):
        build.build_site_snapshot(spark, t, os.path.join(scratch, "x"), n_stars=-1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profiles_explode_back_to_categories_and_stars(spark, data_root, scale):
    t = read_tables(spark, os.path.join(data_root, scale))
    cats = {
        (r.user_id, r.title): r
        for r in profiles.user_categories(catalog.feed_catalog(t, keep_icon_id=True)).collect()
    }
    stars = {}
    for r in ranking.user_recent_stars(t).collect():
        stars.setdefault(r.user_id, []).append(r)
    docs = {r.user_key: json.loads(r.profile) for r in profiles.profile_json(profiles.build_profiles(t)).collect()}
    keys = {k for k, _ in cats} | set(stars)
    assert set(docs) == {"null" if k is None else str(k) for k in keys}
    for key in keys:
        doc = docs["null" if key is None else str(key)]
        mine = sorted((t_ for (u, t_) in cats if u == key), key=lambda x: (x is None, x or ""))
        assert list(doc["feed_categories"]) == ["null" if x is None else x for x in mine]
        for title in mine:
            cat = doc["feed_categories"]["null" if title is None else title]
            row = cats[(key, title)]
            assert cat["id"] == row.id
            assert cat["feeds"] == [f.asDict() for f in row.feeds]
        got_stars = doc["stars"]
        want = sorted(stars.get(key, []), key=lambda r: r.starred_order)
        assert [s["starred_order"] for s in got_stars] == [r.starred_order for r in want]
        assert got_stars == [_as_record(r.asDict()) for r in want]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_counts_within_five_percent(spark, data_root, scale):
    tables_dir = os.path.join(data_root, scale)
    t = read_tables(spark, tables_dir)
    exact = {r.feed_url: r for r in summary.feed_url_subscribers(t.feeds).collect()}
    approx = {r.feed_url: r for r in summary.approx_feed_url_subscribers(t.feeds).collect()}
    assert set(exact) == set(approx)
    for url, e in exact.items():
        a = approx[url]
        assert a.feeds == e.feeds
        assert abs(a.subscribers_approx - e.subscribers) <= 0.05 * e.subscribers
    exact = {r.user_id: r for r in summary.user_summary(t).collect()}
    approx = {r.user_id: r for r in summary.approx_user_summary(t).collect()}
    assert set(exact) == set(approx)
    for uid, e in exact.items():
        a = approx[uid]
        assert a.user_name == e.user_name
        for c in ("feeds_count", "starred_count", "category_count"):
            ev, av = getattr(e, c), getattr(a, c)
            assert (av == 0) if ev == 0 else abs(av - ev) <= 0.05 * ev, (uid, c, ev, av)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_import_counts_and_outputs(spark, data_root, scratch, scale):
    tables_dir = os.path.join(data_root, scale)
    tables = {n: read_table(spark, tables_dir, n) for n in importer.schemas.READER_TABLES}
    out = os.path.join(scratch, "import")
    counts = {r.table_name: r for r in importer.import_reader_tables(spark, tables, out).collect()}
    con = duck(tables_dir)
    for name in importer.schemas.READER_TABLES:
        if name == "feed_icons":
            bad = "feed_id IS NULL OR icon_id IS NULL"
        else:
            bad = f"id IS NULL OR id IN (SELECT id FROM {name} GROUP BY id HAVING count(*) > 1)"
        total, rejected = con.execute(
            f"SELECT count(*), count(*) FILTER (WHERE {bad}) FROM {name}"
        ).fetchone()
        r = counts[name]
        assert (r.rows_read, r.rows_rejected, r.rows_written) == (total, rejected, total - rejected)
        written = spark.read.parquet(os.path.join(out, name))
        assert written.schema == importer.schemas.READER_TABLES[name]
        assert written.count() == total - rejected


def test_import_quarantines_bad_keys(spark, scratch):
    from featherlens import schemas

    # Made-up rows: a NULL id, a repeated id and a link without its icon.
    users = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, "d")], schemas.USERS)
    links = spark.createDataFrame([(1, None), (1, 2), (1, 2)], schemas.FEED_ICONS)
    empty = {n: spark.createDataFrame([], s) for n, s in schemas.READER_TABLES.items()}
    tables = {**empty, "users": users, "feed_icons": links}
    out = os.path.join(scratch, "import")
    counts = {r.table_name: r for r in importer.import_reader_tables(spark, tables, out).collect()}
    assert (counts["users"].rows_rejected, counts["users"].rows_written) == (3, 1)
    assert (counts["feed_icons"].rows_rejected, counts["feed_icons"].rows_written) == (1, 2)
    quarantine = spark.read.parquet(os.path.join(out, importer.QUARANTINE))
    reasons = sorted((r.table_name, r.reason) for r in quarantine.collect())
    assert reasons == [
        ("feed_icons", "null_reference"),
        ("users", "duplicate_key"),
        ("users", "duplicate_key"),
        ("users", "null_key"),
    ]
