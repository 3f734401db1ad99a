"""Streams equal batch: after all change files are consumed, across a stop and restart.

The change log of the ``odd`` tables (repeats, late rows, NULL times) is split into four files.
The first two are consumed, the stream stops, the last two arrive, and the stream restarts from its
checkpoint. The final outputs must equal the batch reports over the current entries.
"""

from __future__ import annotations

import hashlib
import json
import os
import shutil

import pyarrow.parquet as pq
import pytest

from featherlens.operators import catalog, changes, ranking, summary
from featherlens.plans import build
from featherlens.plans.site_data import read_site_data
from featherlens.sources.object_store import FolderStore
from featherlens.sources.tables import read_table, read_tables
from featherlens.streaming import jobs
from featherlens.streaming.entry_table import EntryTable
from featherlens.streaming.ingest import ChangeTable, change_stream, ingest_entry_changes
from featherlens.streaming.versions import RunVersions, committed_versions, version_path
from featherlens.workdir import shared_dir
from tests.helpers import duck, rows_of_duck, rows_of_spark, same_rows


def split_changes(tables_dir: str, folder: str, parts: int = 4) -> list[str]:
    table = pq.read_table(os.path.join(tables_dir, "entry_changes.parquet"))
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"changes-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


@pytest.fixture()
def change_files(data_root, scratch):
    tables_dir = os.path.join(data_root, "odd")
    staged = os.path.join(scratch, "staged")
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(staged)
    os.makedirs(incoming)
    return tables_dir, split_changes(tables_dir, staged), incoming


def _arrive(paths, incoming):
    for p in paths:
        shutil.copy(p, os.path.join(incoming, os.path.basename(p)))


def test_ingest_keeps_one_row_per_lsn_across_restart(spark, change_files, scratch):
    tables_dir, files, incoming = change_files
    table = ChangeTable(os.path.join(scratch, "changes"))
    checkpoint = os.path.join(scratch, "checkpoint")
    _arrive(files[:2], incoming)
    ingest_entry_changes(
        change_stream(spark, incoming, max_files_per_trigger=1), table, checkpoint, True
    ).awaitTermination()
    _arrive(files[2:], incoming)
    ingest_entry_changes(
        change_stream(spark, incoming, max_files_per_trigger=1), table, checkpoint, True
    ).awaitTermination()
    con = duck(tables_dir)
    got = rows_of_spark(table.accepted(spark))
    ok, report = same_rows(got, rows_of_duck(con, jobs.INGEST_ENTRY_CHANGES_SQL))
    assert ok, report
    invalid = con.execute(
        "SELECT count(*) FROM entry_changes WHERE id IS NULL OR changed_at IS NULL OR lsn IS NULL"
    ).fetchone()[0]
    assert table.quarantined(spark).count() == invalid


def test_refresh_reports_equal_batch_after_restart(spark, change_files, scratch):
    tables_dir, files, incoming = change_files
    work = os.path.join(scratch, "refresh")
    reports = {
        "user_summary": summary.user_summary,
        "starred_entries": catalog.starred_entries,
        "recent_stars": ranking.recent_stars,
        "user_recent_stars": ranking.user_recent_stars,
    }

    def run():
        jobs.start_refresh(
            change_stream(spark, incoming, max_files_per_trigger=1),
            lambda: read_tables(spark, tables_dir),
            work,
            reports,
            available_now=True,
            width=700,
        ).awaitTermination()

    _arrive(files[:2], incoming)
    run()
    _arrive(files[2:], incoming)
    run()
    t = read_tables(spark, tables_dir)
    log = read_table(spark, tables_dir, "entry_changes")
    fresh = t.with_entries(changes.apply_entry_changes(t.entries, log))
    kept = EntryTable(work, lambda: None).entries(spark)
    ok, differences = same_rows(rows_of_spark(kept), rows_of_spark(fresh.entries))
    assert ok, differences
    for name, report in reports.items():
        result, expected = jobs.latest_output(spark, work, name), report(fresh)
        assert result.columns == expected.columns, name
        ok, differences = same_rows(rows_of_spark(result), rows_of_spark(expected))
        assert ok, f"{name}: {differences}"


@pytest.mark.parametrize("form", ["file", "folder"])
def test_the_whole_change_log_is_read(spark, data_root, scratch, form):
    source = os.path.join(data_root, "sf0.001", "entry_changes.parquet")
    log = spark.read.parquet(source)
    if form == "file":
        shutil.copy(source, scratch)
    else:
        log.repartition(3).write.parquet(os.path.join(scratch, "entry_changes.parquet"))
    valid = log.where("changed_at IS NOT NULL").select("lsn").distinct().count()
    assert jobs.run_ingest_entry_changes(spark, scratch).count() == valid > 0


def test_a_storage_error_is_no_empty_state(scratch):
    assert committed_versions(os.path.join(scratch, "none")) == []
    # Listing below a file fails in another way than a missing folder does.
    plain = os.path.join(scratch, "file")
    with open(plain, "w") as out:
        out.write("x")
    with pytest.raises(OSError):
        committed_versions(plain)


def _stage_folders(spark) -> set[str]:
    folder = os.path.join(shared_dir(spark).removeprefix("file:"), "featherlens")
    return {n for n in os.listdir(folder) if n.startswith("stage-")} if os.path.isdir(folder) else set()


def test_a_run_keeps_its_newest_two_versions(spark, scratch):
    earlier, own = os.path.join(scratch, "out"), RunVersions()
    spark.range(1).write.parquet(version_path(earlier, 0))
    for batch_id in range(1, 6):
        spark.range(batch_id).write.parquet(version_path(earlier, batch_id))
        own.finish(batch_id, [earlier])
    assert committed_versions(earlier) == [0, 4, 5]
    assert sorted(os.listdir(earlier)) == ["batch_id=0", "batch_id=4", "batch_id=5"]


def test_site_refresh_equals_fresh_build_after_restart(spark, change_files, scratch):
    tables_dir, files, incoming = change_files
    work = os.path.join(scratch, "site-refresh")
    stages_before = _stage_folders(spark)
    store = FolderStore(os.path.join(scratch, "store"))

    def run():
        jobs.start_site_refresh(
            change_stream(spark, incoming, max_files_per_trigger=2),
            lambda: read_tables(spark, tables_dir),
            lambda: read_table(spark, tables_dir, "site_files"),
            read_table(spark, tables_dir, "bucket_objects"),
            work,
            available_now=True,
            store=store,
        ).awaitTermination()

    _arrive(files[:2], incoming)
    run()
    _arrive(files[2:], incoming)
    run()
    assert _stage_folders(spark) == stages_before

    t = read_tables(spark, tables_dir)
    log = read_table(spark, tables_dir, "entry_changes")
    fresh = build.snapshot_sections(t.with_entries(changes.apply_entry_changes(t.entries, log)))

    def parsed(df):
        return sorted(
            (r.section, r.position, r.user_key, json.dumps(json.loads(r.record), sort_keys=True))
            for r in df.collect()
        )

    assert parsed(read_site_data(spark, store)) == parsed(fresh)
    bucket = {r.key: r for r in jobs.latest_output(spark, work, "bucket").collect()}
    assert "site/index.html" in bucket
    assert bucket["site/data.json"].etag == hashlib.md5(store.get_object("site/data.json")).hexdigest()
    assert all('"' not in r.etag for r in bucket.values())
    assert not any(k.startswith("site/") and k.endswith("/") for k in bucket)
