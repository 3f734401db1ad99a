"""The command line runs the jobs end to end on the exported tables."""

from __future__ import annotations

import json
import os
import shutil

from featherlens.__main__ import main


def test_build_report_and_refresh(spark, data_root, scratch, capsys):
    tables = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "site")
    assert main(["build", "--tables", tables, "--out", out], spark) == 0
    printed = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert set(printed["records"]) == {"users", "new_feeds", "new_stars", "user_data"}

    report = os.path.join(scratch, "summary")
    assert main(["report", "user_summary", "--tables", tables, "--out", report], spark) == 0
    assert spark.read.parquet(report).count() > 0

    changes = os.path.join(scratch, "changes")
    os.makedirs(changes)
    shutil.copy(os.path.join(tables, "entry_changes.parquet"), changes)
    work = os.path.join(scratch, "work")
    assert main(["refresh", "--tables", tables, "--changes", changes, "--work", work, "--once"], spark) == 0
    assert os.listdir(os.path.join(work, "outputs", "site"))


def test_publish_plans_a_scanned_site(spark, data_root, scratch, capsys):
    site = os.path.join(scratch, "site")
    os.makedirs(os.path.join(site, "css"))
    # Made-up site files and bucket inventory for the test.
    for rel, body in {"index.html": b"<html>", "css/a.css": b"a{}", ".keep": b""}.items():
        with open(os.path.join(site, rel), "wb") as f:
            f.write(body)
    inventory = os.path.join(scratch, "inventory")
    spark.createDataFrame(
        [("site/old.html", '"0"'), ("site/index.html", '"x"'), ("other/a", "y")], "key string, etag string"
    ).write.parquet(inventory)
    out = os.path.join(scratch, "out")
    assert main(["publish", "--site", site, "--inventory", inventory, "--out", out], spark) == 0
    counts = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert counts == {"uploaded": 3, "skipped": 0, "deleted": 1}
    keys = sorted(r.key for r in spark.read.parquet(os.path.join(out, "bucket")).collect())
    assert keys == ["other/a", "site/.keep", "site/css/a.css", "site/index.html"]


def test_site_is_built_and_published(spark, data_root, scratch, capsys):
    tables = os.path.join(data_root, "sf0.001")
    site, bucket, inventory = (os.path.join(scratch, x) for x in ("site", "bucket", "inventory"))
    os.makedirs(site)
    # Made-up site folder for the test.
    for name in ("index.html", "data.json"):
        with open(os.path.join(site, name), "w") as f:
            f.write("old")
    spark.createDataFrame([], "key string, etag string").write.parquet(inventory)
    args = ["site", "--tables", tables, "--site", site, "--bucket", bucket, "--prefix", "s"]
    assert main([*args, "--inventory", inventory, "--out", os.path.join(scratch, "1")], spark) == 0
    first = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert first["uploaded"] > 2 and first["skipped"] == first["deleted"] == 0
    with open(os.path.join(bucket, "s", "data.json")) as f:
        assert json.load(f)["entries"]
    again = ["--inventory", os.path.join(scratch, "1", "bucket"), "--out", os.path.join(scratch, "2")]
    assert main([*args, *again], spark) == 0
    second = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert second == {"uploaded": 0, "skipped": first["uploaded"], "deleted": 0}
