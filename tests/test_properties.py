"""Results do not depend on how the input is partitioned; the stream scenario of un-starring."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from featherlens import schemas
from featherlens.operators import changes, ranking, summary, sync
from featherlens.sources.tables import ReaderTables, read_table, read_tables
from featherlens.streaming import jobs
from featherlens.streaming.ingest import change_stream
from tests.fixtures import day, edge_tables
from tests.helpers import rows_of_spark, same_rows


def _reshuffled(t: ReaderTables, n: int) -> ReaderTables:
    return ReaderTables(**{k: v.repartition(n) for k, v in t.as_dict().items()})


def test_reports_do_not_depend_on_partitioning(spark, data_root):
    t = read_tables(spark, os.path.join(data_root, "odd"))
    changes_df = read_table(spark, os.path.join(data_root, "odd"), "entry_changes")
    for n in (1, 13):
        r = _reshuffled(t, n)
        for f in (summary.user_summary, ranking.user_recent_stars, ranking.recent_stars):
            ok, report = same_rows(rows_of_spark(f(t)), rows_of_spark(f(r)))
            assert ok, (f.__name__, n, report)
        ok, report = same_rows(
            rows_of_spark(changes.apply_entry_changes(t.entries, changes_df)),
            rows_of_spark(changes.apply_entry_changes(r.entries, changes_df.repartition(n))),
        )
        assert ok, report
    plan = spark.createDataFrame(
        [(f"site/k{i:04d}", "delete") for i in range(2500)], "key string, action string"
    )
    a = sorted(map(tuple, sync.delete_batches(plan.repartition(1)).collect()))
    b = sorted(map(tuple, sync.delete_batches(plan.repartition(17)).collect()))
    assert a == b


def _write_changes(folder: str, name: str, rows: list[tuple]) -> None:
    names = [f.name for f in schemas.ENTRY_CHANGES.fields]
    cols = list(zip(*rows))
    arrow_schema = pa.schema(
        [
            ("id", pa.int64()), ("feed_id", pa.int64()), ("starred", pa.bool_()),
            ("author", pa.string()), ("title", pa.string()), ("url", pa.string()),
            ("published_at", pa.timestamp("us", tz="UTC")), ("changed_at", pa.timestamp("us", tz="UTC")),
            ("lsn", pa.int64()),
        ]
    )
    table = pa.table({n: list(c) for n, c in zip(names, cols)}, schema=arrow_schema)
    pq.write_table(table, os.path.join(folder, name))


def test_unstar_late_version_and_restart(spark, scratch):
    t = edge_tables(spark)
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    work = os.path.join(scratch, "work")
    reports = {
        "user_summary": summary.user_summary,
        "user_recent_stars": lambda current: ranking.user_recent_stars(current, 2),
    }

    def run():
        jobs.start_refresh(
            change_stream(spark, incoming, max_files_per_trigger=1),
            lambda: t,
            work,
            reports,
            available_now=True,
        ).awaitTermination()

    def stars_of(user_id):
        rows = jobs.latest_output(spark, work, "user_recent_stars").filter(f"user_id = {user_id}")
        return [r.entry_title for r in rows.orderBy("starred_order").collect()]

    def summary_of(name):
        rows = jobs.latest_output(spark, work, "user_summary").filter(f"user_name = '{name}'")
        return rows.first().starred_count

    # Made-up change rows: entry 4 un-starred on day 10, a late starred copy of it from day 6.
    _write_changes(incoming, "c1.parquet", [(4, 102, False, "y", "t4", "u4", None, day(10), 1)])
    run()
    assert stars_of(1) == ["t3", "t2"] and summary_of("ana") == 3
    _write_changes(incoming, "c2.parquet", [(4, 102, True, "y", "t4", "u4", None, day(6), 2)])
    run()
    assert stars_of(1) == ["t3", "t2"] and summary_of("ana") == 3
    # After the restart: entry 5 starred on day 11; its feed has two icon links.
    _write_changes(incoming, "c3.parquet", [(5, 200, True, "z", "t5", "u5", day(8), day(11), 3)])
    run()
    assert summary_of("bo") == 1
    assert stars_of(2) == ["t5", "t5"]


def test_apply_is_idempotent_and_order_free(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    entries = read_table(spark, tables_dir, "entries")
    log = read_table(spark, tables_dir, "entry_changes")
    once = changes.apply_entry_changes(entries, log)
    twice = changes.apply_entry_changes(once, log)
    ok, report = same_rows(rows_of_spark(once), rows_of_spark(twice))
    assert ok, report
    shuffled = log.unionByName(log.limit(50)).orderBy((log.lsn * 7919) % 1009)
    ok, report = same_rows(
        rows_of_spark(once), rows_of_spark(changes.apply_entry_changes(entries, shuffled))
    )
    assert ok, report


def test_latest_change_ignores_repeats_and_order(spark, data_root):
    log = read_table(spark, os.path.join(data_root, "odd"), "entry_changes")
    base = rows_of_spark(changes.latest_change_per_entry(log))
    again = rows_of_spark(changes.latest_change_per_entry(log.unionByName(log).repartition(5)))
    ok, report = same_rows(base, again)
    assert ok, report
