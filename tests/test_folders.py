"""Folder digests against a recursive reading of the rule, and syncs that pass over unchanged folders."""

from __future__ import annotations

import hashlib
import os

import pytest

from featherlens.operators import folders, sync
from featherlens.sources.tables import read_table
from tests.helpers import rows_of_spark, same_rows


def plain_digests(objects: dict[str, str]) -> dict[str, str]:
    """The digest of every folder from ``site/`` on, one folder at a time."""
    found = {}

    def digest(folder: str) -> str:
        parts = {}
        for key, own in objects.items():
            if key.startswith(folder):
                rest = key[len(folder) :]
                name, slash, _ = rest.partition("/")
                parts[name + slash] = None if slash else own
        lines = [f"{p}\t{digest(folder + p) if own is None else own}\n" for p, own in sorted(parts.items())]
        found[folder] = hashlib.md5("".join(lines).encode()).hexdigest()
        return found[folder]

    if objects:
        digest("site/")
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_digests_and_plan_of_the_exported_site(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    manifest = sync.file_manifest(read_table(spark, tables, "site_files"))
    listing = sync.object_listing(read_table(spark, tables, "bucket_objects"))
    compared = folders.compare_folders(manifest, listing)
    site = plain_digests({r.key: r.md5 for r in manifest.collect()})
    bucket = plain_digests({r.key: r.etag for r in listing.collect()})
    got = {r.folder: (r.site_digest, r.bucket_digest, r.unchanged) for r in compared.collect()}
    assert got == {f: (site.get(f), bucket.get(f), site.get(f) == bucket.get(f)) for f in site.keys() | bucket.keys()}
    assert any(unchanged for *_, unchanged in got.values())
    plan = folders.plan_changed_folders(manifest, listing, compared)
    ok, report = same_rows(rows_of_spark(plan), rows_of_spark(sync.sync_plan(manifest, listing)))
    assert ok, report


def test_folder_markers_and_odd_keys(spark):
    objects = {"site/": "0", "site/a": "1", "site/a/": "2", "site/a/b//c": "3", "site/a\nb/é": "4", "site/z/y/x/w": "5"}
    df = spark.createDataFrame(list(objects.items()), "key string, digest string")
    assert {r.folder: r.digest for r in folders.folder_digests(df).collect()} == plain_digests(objects)
    assert folders.folder_digests(df.limit(0)).collect() == []
