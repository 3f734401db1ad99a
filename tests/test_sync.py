"""Site sync: manifest and plan against a plain-Python reading of the rules, publish, scan."""

from __future__ import annotations

import hashlib
import json
import mimetypes
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from featherlens.functions import paths as P
from featherlens.operators import sync
from featherlens.plans import publish
from featherlens.sources.site_files import _read_contents, scan_site_files
from featherlens.sources.tables import read_table


def _excluded(path: str) -> bool:
    parts = path.split("/")
    return bool(set(parts[:-1]) & {".git", "__pycache__"}) or parts[-1] in (".DS_Store", "Thumbs.db")


def _manifest_by_hand(tables_dir: str, prefix: str = "site") -> dict[str, tuple]:
    rows = pq.read_table(os.path.join(tables_dir, "site_files.parquet")).to_pylist()
    out = {}
    for r in rows:
        path = r["path"]
        if _excluded(path):
            continue
        ext = os.path.splitext(path)[1].lower()
        ctype = P.CONTENT_TYPES.get(ext) or mimetypes.guess_type(path)[0] or "application/octet-stream"
        cache = "public, max-age=300" if ext in (".html", ".json") else "public, max-age=3600"
        key = f"{prefix}/{path}" if prefix else path
        out[key] = (path, hashlib.md5(r["content"]).hexdigest(), ctype, cache)
    return out


def _listing_by_hand(tables_dir: str, prefix: str = "site") -> dict[str, str]:
    rows = pq.read_table(os.path.join(tables_dir, "bucket_objects.parquet")).to_pylist()
    return {
        r["key"]: r["etag"].strip('"')
        for r in rows
        if not prefix or r["key"].startswith(prefix + "/")
    }


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("prefix", ["site", ""])
def test_manifest_and_plan_match_rules(spark, data_root, scale, prefix):
    tables_dir = os.path.join(data_root, scale)
    files = read_table(spark, tables_dir, "site_files")
    objects = read_table(spark, tables_dir, "bucket_objects")
    manifest = sync.file_manifest(files, prefix)
    got = {r.key: (r.path, r.md5, r.content_type, r.cache_control) for r in manifest.collect()}
    expected = _manifest_by_hand(tables_dir, prefix)
    assert got == expected
    listing = _listing_by_hand(tables_dir, prefix)
    assert {r.key: r.etag for r in sync.object_listing(objects, prefix).collect()} == listing
    for delete_orphans in (True, False):
        plan = sync.sync_plan(manifest, sync.object_listing(objects, prefix), delete_orphans)
        got_plan = {r.key: r.action for r in plan.collect()}
        want = {}
        for key, (_, md5, _, _) in expected.items():
            want[key] = "skip" if listing.get(key) == md5 else "upload"
        if delete_orphans:
            for key in listing.keys() - expected.keys():
                want[key] = "delete"
        assert got_plan == want


def test_delete_batches_of_2001_orphans(spark):
    keys = [f"site/old/{i:05d}.html" for i in range(2001)]
    plan = spark.createDataFrame([(k, "delete") for k in reversed(keys)], "key string, action string")
    plan = plan.repartition(7)
    rows = sorted(sync.delete_batches(plan).collect(), key=lambda r: r.batch)
    assert [r.batch for r in rows] == [0, 1, 2]
    assert [len(r.keys) for r in rows] == [1000, 1000, 1]
    assert [k for r in rows for k in r.keys] == sorted(keys)
    empty = spark.createDataFrame([], "key string, action string")
    assert sync.delete_batches(empty).count() == 0


def test_empty_site_is_rejected(spark, data_root):
    files = spark.createDataFrame([(".git/HEAD", b"x")], "path string, content binary")
    objects = read_table(spark, os.path.join(data_root, "sf0.01"), "bucket_objects")
    with pytest.raises(sync.EmptySiteError):
        publish.publish_site(files, objects)


class RecordingStore:
    """Records each call as a JSON line in a folder, so calls from executors can be inspected."""

    def __init__(self, folder: str):
        self.folder = folder

    def _log(self, record: dict) -> None:
        import time
        import uuid

        record["at"] = time.time()
        with open(os.path.join(self.folder, uuid.uuid4().hex + ".json"), "w") as f:
            json.dump(record, f)

    def put_object(self, key, body, content_type, cache_control, acl=None):
        self._log({"op": "put", "key": key, "md5": hashlib.md5(body).hexdigest(),
                   "type": content_type, "cache": cache_control, "acl": acl})

    def delete_objects(self, keys):
        self._log({"op": "delete", "keys": list(keys)})

    def calls(self) -> list[dict]:
        out = []
        for name in os.listdir(self.folder):
            with open(os.path.join(self.folder, name)) as f:
                out.append(json.load(f))
        return sorted(out, key=lambda c: c["at"])


@pytest.mark.parametrize("acl", [None, "public-read"])
def test_publish_applies_plan_then_second_run_only_skips(spark, data_root, scratch, acl):
    tables_dir = os.path.join(data_root, "odd")
    files = read_table(spark, tables_dir, "site_files")
    objects = read_table(spark, tables_dir, "bucket_objects")
    store = RecordingStore(scratch)
    result = publish.publish_site(files, objects, acl=acl, store=store)
    summary = result.summary.first()
    plan = {r.key: r for r in result.plan.collect()}
    calls = store.calls()
    puts = [c for c in calls if c["op"] == "put"]
    deletes = [c for c in calls if c["op"] == "delete"]
    assert len(puts) == summary.uploaded
    assert sum(len(c["keys"]) for c in deletes) == summary.deleted
    if puts and deletes:
        assert max(c["at"] for c in puts) <= min(c["at"] for c in deletes)
    for c in puts:
        row = plan[c["key"]]
        assert row.action == "upload" and c["md5"] == row.md5
        assert (c["type"], c["cache"], c["acl"]) == (row.content_type, row.cache_control, acl)
    for c in deletes:
        assert c["keys"] == sorted(c["keys"]) and len(c["keys"]) <= 1000
    bucket = result.bucket
    assert bucket.filter(bucket.etag.contains('"')).count() == 0
    again = publish.publish_site(files, bucket)
    counts = again.summary.first()
    assert (counts.uploaded, counts.deleted) == (0, 0)
    assert counts.skipped == result.plan.filter("action != 'delete'").count()
    assert sorted(again.bucket.select("key", "etag").collect()) == sorted(
        bucket.select("key", "etag").collect()
    )


def test_bucket_after_publish_keeps_outside_objects(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    objects = read_table(spark, tables_dir, "bucket_objects")
    result = publish.publish_site(read_table(spark, tables_dir, "site_files"), objects)
    after = {r.key: r for r in result.bucket.collect()}
    before = {r.key: r.etag.strip('"') for r in objects.collect()}
    plan = {r.key: r for r in result.plan.collect()}
    for key, etag in before.items():
        if not key.startswith("site/"):
            assert after[key].etag == etag and after[key].content_type is None
    for key, row in plan.items():
        if row.action == "delete":
            assert key not in after
        elif row.action == "upload":
            assert (after[key].etag, after[key].content_type) == (row.md5, row.content_type)
        else:
            assert after[key].etag == before[key] and after[key].cache_control is None


def test_scan_keeps_hidden_empty_and_underscore_files(spark, scratch):
    # Made-up site files for the test.
    files = {
        "index.html": b"<html></html>",
        ".well-known/security.txt": b"contact",
        "_redirects": b"/a /b",
        "empty.txt": b"",
        ".git/HEAD": b"ref",
        "a/b/__pycache__/x.pyc": b"\x00\x01",
        "archive.tar.gz": b"\x1f\x8b not really gzip",
        "img/ñandú.png": b"\x89PNG",
    }
    root = os.path.join(scratch, "site")
    for rel, body in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(body)
    got = {r.path: (bytes(r.content), r.length) for r in scan_site_files(spark, root).collect()}
    assert got == {k: (v, len(v)) for k, v in files.items()}


def test_scan_hands_on_files_in_bounded_batches(scratch):
    for i in range(10):
        with open(os.path.join(scratch, f"{i}.bin"), "wb") as f:
            f.write(b"x" * 40)
    paths = pd.DataFrame({"path": [f"{i}.bin" for i in range(10)]})
    batches = list(_read_contents(scratch, batch_bytes=100)(iter([paths[:7], paths[7:]])))
    assert [len(b) for b in batches] == [2] * 5
    assert sorted(p for b in batches for p in b["path"]) == list(paths["path"])
