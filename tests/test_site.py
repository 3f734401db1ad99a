"""Building and publishing the site end to end, read back from the bucket; profiles in pages."""

from __future__ import annotations

import json
import os
from collections import defaultdict

import pytest

from featherlens.operators.profile_pages import profile_pages
from featherlens.operators.profiles import build_profiles, profile_json
from featherlens.plans import build, site, site_data
from featherlens.plans.build import snapshot_sections
from featherlens.sources.object_store import FolderStore
from featherlens.sources.tables import read_table, read_tables


def parsed(rows):
    return {(r.section, r.position, r.user_key): json.loads(r.record) for r in rows}


def stored_keys(root: str) -> set[str]:
    return {os.path.relpath(os.path.join(d, f), root) for d, _, names in os.walk(root) for f in names}


class LoggedStore(FolderStore):
    """Notes every call in a file next to the bucket."""

    def note(self, line: str) -> None:
        with open(self.root + ".log", "a") as out:
            out.write(line + "\n")

    def put_object(self, key, body, content_type, cache_control, acl=None):
        super().put_object(key, body, content_type, cache_control, acl)
        self.note(f"put {key}")

    def delete_objects(self, keys):
        super().delete_objects(keys)
        self.note(f"delete {len(keys)}")

    def calls(self) -> list[str]:
        with open(self.root + ".log") as log:
            return log.read().splitlines()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_visitors_read_the_whole_snapshot(spark, data_root, scratch, scale):
    tables = os.path.join(data_root, scale)
    t, files = read_tables(spark, tables), read_table(spark, tables, "site_files")
    store = LoggedStore(os.path.join(scratch, "bucket"))
    result = site.build_and_publish(t, files, read_table(spark, tables, "bucket_objects"), store)
    read = site_data.read_site_data(spark, store).collect()
    assert parsed(read) == parsed(snapshot_sections(t).collect())
    assert len(read) == len(parsed(read))
    keys = stored_keys(store.root)
    assert {r.object_key for r in read} <= keys

    calls = store.calls()
    puts = [c for c in calls if c.startswith("put")]
    assert puts[-1] == "put site/data.json" and calls[: len(puts)] == puts and len(calls) > len(puts)
    assert result.summary.first().uploaded == len(puts)

    again = site.build_and_publish(t, files, result.bucket, store)
    counts = again.summary.first()
    assert (counts.uploaded, counts.deleted) == (0, 0)
    assert store.calls() == calls


def test_index_grows_in_levels(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.01")
    t = build.read_inputs_once(read_tables(spark, tables))
    files = site_data.site_data_files(t, index_entries=4)
    store = FolderStore(scratch)
    for r in files.collect():
        store.put_object(f"s/{r.path}", bytes(r.content), "application/json", "no-cache")
    top = json.loads(store.get_object("s/data.json"))
    assert top["levels"] >= 2 and len(top["entries"]) <= 4
    assert parsed(site_data.read_site_data(spark, store, "s").collect()) == parsed(snapshot_sections(t).collect())


def test_new_data_replaces_the_old(spark):
    old = [("data.json", b"old"), ("site-data/1.json", b"old"), ("Data.JSON", b"kept"), ("index.html", b"kept")]
    new = [("data.json", b"new"), ("site-data/2.json", b"new")]
    schema = "path string, content binary"
    files = site_data.with_data_files(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema))
    assert {(r.path, bytes(r.content)) for r in files.collect()} == {*old[2:], *new}


def test_a_failed_build_leaves_the_bucket_alone(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    t = read_tables(spark, tables)
    broken = t.with_entries(t.entries.selectExpr("*", "1").withColumn("starred", t.entries.starred & (t.entries.id / 0 > 1)))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        site.build_and_publish(broken, read_table(spark, tables, "site_files"), read_table(spark, tables, "bucket_objects"), FolderStore(scratch))
    assert stored_keys(scratch) == set()


def test_a_file_changed_while_publishing_is_sent_with_its_own_digest(spark, scratch):
    """Made-up files: one is read with another body the second time, one is gone."""
    from featherlens.plans import publish

    schema = "path string, content binary"
    planned = spark.createDataFrame([("a", b"1"), ("b", b"1"), ("c", b"1")], schema)
    now = spark.createDataFrame([("a", b"2"), ("b", b"1")], schema)
    inventory = spark.createDataFrame([("site/old", "x")], "key string, etag string")
    plan = publish.S.sync_plan(publish.S.file_manifest(planned), inventory)
    staged = publish.stage_uploads(plan, now)
    sent = {r.key: (r.action, r.md5) for r in publish.staged_plan(plan, staged).collect()}
    assert sent == {
        "site/a": ("upload", "c81e728d9d4c2f636f067f89cc14862c"),
        "site/b": ("upload", "c4ca4238a0b923820dcc509a6f75849b"),
        "site/old": ("delete", None),
    }


@pytest.mark.parametrize("scale, size", [("sf0.01", 100), ("odd", 3), ("sf0.001", 1)])
def test_pages_hold_every_record_once(spark, data_root, scale, size):
    t = read_tables(spark, os.path.join(data_root, scale))
    pages = defaultdict(dict)
    for r in profile_pages(t, size).collect():
        pages[r.user_key][r.page] = (r.pages, json.loads(r.content))
    profiles = {r.user_key: json.loads(r.profile) for r in profile_json(build_profiles(t)).collect()}
    assert set(pages) == set(profiles)
    for key, profile in profiles.items():
        own = [pages[key][n] for n in range(1, len(pages[key]) + 1)]
        assert {p for p, _ in own} == {len(own)}
        assert {c["name"] for _, c in own} == {profile["name"]}
        feeds = [f for c in profile["feed_categories"].values() for f in c["feeds"]]
        assert [f for _, c in own for f in c["feeds"]] == feeds
        assert [s for _, c in own for s in c["stars"]] == profile["stars"]
        sizes = [len(c["feeds"]) + len(c["stars"]) for _, c in own]
        assert all(n == size for n in sizes[:-1]) and 0 < sizes[-1] <= size


@pytest.mark.parametrize("size", [0, -1, True, 1.5])
def test_page_size_must_be_positive(spark, data_root, size):
    with pytest.raises(ValueError, match="size"):
        profile_pages(read_tables(spark, os.path.join(data_root, "sf0.001")), size)


def test_data_objects_are_stored_once_and_read_without_a_shuffle(spark, scratch, monkeypatch):
    from pyspark.sql import functions as F

    from featherlens.plans import publish

    texts = []

    def noted(df, **options):
        kept = materialize(df, **options)
        texts.extend(kept.agg(F.sum(F.length(c))).first()[0] or 0 for c in {"text", "content"} & set(kept.columns))
        return kept

    materialize = site_data.materialize
    monkeypatch.setattr(site_data, "materialize", noted)
    monkeypatch.setattr(publish, "materialize", noted)
    page = '"page":{"name":"' + "x" * 5000 + '","feeds":[],"stars":[]}'
    pages = [("user_data", str(i // 2), i % 2 + 1, page) for i in range(40)]
    files = site_data.indexed_files(spark.createDataFrame(pages, "section string, user_key string, part bigint, data string"))
    site_files = spark.createDataFrame([("index.html", b"x")], "path string, content binary")
    inventory, store = spark.createDataFrame([], "key string, etag string"), FolderStore(scratch)
    result = publish.publish_site(site_files, inventory, store=store, entry_files=("data.json",), stored_files=files)
    assert result.summary.first().uploaded == len(stored_keys(scratch)) == 42
    assert 200_000 < sum(texts) < 300_000
    read = site_data.read_site_data(spark, store)
    assert {r.user_key for r in read.collect()} == {str(i) for i in range(20)}
    plan = read._jdf.queryExecution().executedPlan().toString()
    # Only names are shuffled, never a text that was fetched.
    assert "Exchange" in plan
    assert not [line for line in plan.splitlines() if "Exchange" in line and ("text#" in line or "page#" in line)]
