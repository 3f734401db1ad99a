"""The stream's entries table and its stored stars, after many small batches of made-up changes."""

from __future__ import annotations

import datetime as dt
import os
import random

from featherlens import schemas
from featherlens.operators.changes import apply_entry_changes
from featherlens.sources.tables import EntryStars
from featherlens.streaming.buckets import BucketTable
from featherlens.streaming.entry_table import EntryTable
from featherlens.streaming.stars import StarStore
from tests.helpers import rows_of_spark, same_rows

DAY = dt.datetime(2024, 1, 1)


def time(rng: random.Random) -> dt.datetime | None:
    return None if rng.random() < 0.1 else DAY + dt.timedelta(days=rng.randint(0, 40))


def entry(rng: random.Random, id: int, changed_at) -> tuple:
    starred = rng.choice([True, True, False, None])
    return id, rng.choice([1, 1, 1, 2, 3, 70_000]), starred, "a", f"t{rng.randint(0, 9)}", "u", time(rng), changed_at


def stored(spark, tmp_path, rows, width=10):
    entries = spark.createDataFrame(rows, schemas.ENTRIES)
    return entries, EntryTable(str(tmp_path), lambda: entries, width)


def test_one_change_writes_one_bucket(spark, tmp_path):
    rng = random.Random(1)
    entries, table = stored(spark, tmp_path, [entry(rng, i, DAY) for i in range(95)])
    none = spark.createDataFrame([], schemas.ENTRY_CHANGES)
    assert table.update(none, 0) is None
    change = spark.createDataFrame([(*entry(rng, 42, DAY + dt.timedelta(1)), 7)], schemas.ENTRY_CHANGES)
    table.update(change, 1)
    data = os.path.join(tmp_path, "entries", "data")
    assert [n for n in os.listdir(os.path.join(data, "batch_id=1")) if "=" in n] == ["bucket=4"]
    want = rows_of_spark(apply_entry_changes(entries, change))
    ok, report = same_rows(rows_of_spark(table.entries(spark)), want)
    assert ok, report
    table.update(change, 1)  # the same batch again, as after a stop
    assert same_rows(rows_of_spark(table.entries(spark)), want)[0]
    # Buckets that the last two versions don't name are gone.
    table.update(change, 2)
    table.update(change, 3)
    assert "bucket=4" not in os.listdir(os.path.join(data, "batch_id=0"))
    assert same_rows(rows_of_spark(table.entries(spark)), want)[0]


def test_a_late_version_of_a_deleted_entry_stays_out(spark, tmp_path):
    rng = random.Random(2)
    _, table = stored(spark, tmp_path, [entry(rng, i, DAY) for i in range(20)])
    none = spark.createDataFrame([], schemas.ENTRY_CHANGES)
    table.update(none, 0)
    gone = spark.createDataFrame([(3, True), (99, True)], "id bigint, deleted boolean")
    table.update(none.selectExpr("*", "false deleted").unionByName(gone, allowMissingColumns=True), 1)
    late = [(*entry(rng, i, DAY + dt.timedelta(9)), i) for i in (3, 99, 100)]
    table.update(spark.createDataFrame(late, schemas.ENTRY_CHANGES), 2)
    assert {r.id for r in table.entries(spark).collect()} == {*range(20), 100} - {3}


def top(rows, group, time, n):
    """The ``n`` newest stars of each group, in plain Python."""
    groups = {}
    for r in rows:
        if r.starred:
            groups.setdefault(group(r), []).append(((r[time] is None, r[time] or DAY, r.id), r))
    return {g: [r for _, r in sorted(own, key=lambda x: x[0], reverse=True)[:n]] for g, own in groups.items()}


def test_stored_stars_equal_those_of_all_entries(spark, tmp_path):
    rng = random.Random(3)
    _, table = stored(spark, tmp_path, [entry(rng, i, DAY) for i in range(80)], width=30)
    store = StarStore(str(tmp_path / "stars"), n_stars=3, n_user_stars=2)
    lsn, reserve = 0, []
    for batch_id in range(5):
        changes = []
        # The third batch withdraws all stored stars, so that they have to be found anew.
        for id in reserve if batch_id == 2 else [rng.randint(0, 90) for _ in range([0, 30, 0, 1, 30][batch_id])]:
            lsn += 1
            row = entry(rng, id, DAY + dt.timedelta(days=lsn))
            changes.append((*row[:2], row[2] if batch_id != 2 else False, *row[3:], lsn))
        changed = table.update(spark.createDataFrame(changes, schemas.ENTRY_CHANGES), batch_id)
        if batch_id == 3:
            assert store.changed.refilled == 1
            store = StarStore(str(tmp_path / "stars"), n_stars=3, n_user_stars=2)  # as after a restart
        entries = table.entries(spark)
        stars = store.after(changed, batch_id, entries)
        rows = entries.collect()
        counts = {}
        for r in rows:
            if r.starred:
                counts[r.feed_id] = counts.get(r.feed_id, 0) + 1
        assert {r.feed_id: r.n for r in stars.per_feed().collect()} == counts
        assert top(stars.newest_changed(3).collect(), lambda r: 0, "changed_at", 3) == top(rows, lambda r: 0, "changed_at", 3)
        assert top(stars.newest_published(2).collect(), lambda r: r.feed_id, "published_at", 2) == top(rows, lambda r: r.feed_id, "published_at", 2)
        reserve = [r.id for r in stars.newest_changed(3).collect()]
        assert len(reserve) <= 15
        assert stars.newest_changed(500).filter("starred").count() == sum(counts.values())
    assert store.changed.refilled == 0


def test_the_newest_stars_are_read_by_a_pushed_filter(spark, tmp_path):
    rng = random.Random(6)
    rows = [entry(rng, i, time(rng)) for i in range(200)]
    spark.createDataFrame(rows, schemas.ENTRIES).write.parquet(str(tmp_path / "e"))
    entries = spark.read.schema(schemas.ENTRIES).parquet(str(tmp_path / "e"))
    all_rows = entries.collect()
    undated = sum(1 for r in all_rows if r.starred and r.changed_at is None)
    for n in (0, 1, undated, undated + 1, undated + 7, 1000):
        few = EntryStars(entries).newest_changed(n)
        assert top(few.collect(), lambda r: 0, "changed_at", n).get(0, []) == top(all_rows, lambda r: 0, "changed_at", n).get(0, [])
    plan = EntryStars(entries).newest_changed(undated + 7)._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(changed_at" in plan


def test_an_empty_table_of_buckets(spark, tmp_path):
    table = BucketTable(str(tmp_path), "id bigint, x string", width=3)
    assert table.version() is None and table.read(spark).collect() == []
    table.write(spark.createDataFrame([(1, "a"), (7, "b")], "id bigint, x string"), 0)
    table.write(table.read(spark).filter("id < 0"), 1, [0])
    assert [tuple(r) for r in table.read(spark).collect()] == [(7, "b")]


def test_the_table_is_shuffled_once_per_batch(spark, tmp_path, monkeypatch):
    rng = random.Random(8)
    _, table = stored(spark, tmp_path, [entry(rng, i, DAY) for i in range(50)])
    plans, write = [], BucketTable.write

    def noted(self, rows, *args):
        plans.append(rows)
        return write(self, rows, *args)

    monkeypatch.setattr(BucketTable, "write", noted)
    changes = [(*entry(rng, i, DAY + dt.timedelta(1)), i) for i in range(40, 60)]
    table.update(spark.createDataFrame(changes, schemas.ENTRY_CHANGES), 0)
    plan = plans[0]._jdf.queryExecution().executedPlan().toString()
    assert "bucket" in plans[0].columns and plan.count("Exchange") == 1


def test_the_best_version_wins_whatever_the_order(spark, tmp_path):
    """Repeated rows of the table, ties with it and among changes, and entries without a time."""
    rng = random.Random(9)
    rows = [entry(rng, i % 30, time(rng)) for i in range(40)]
    entries, table = stored(spark, tmp_path, rows)
    logs = [[(*entry(rng, rng.randint(0, 40), DAY + dt.timedelta(rng.randint(0, 40))), 100 * b + i) for i in range(60)] for b in (1, 0)]
    for batch_id, log in enumerate(logs):
        table.update(spark.createDataFrame(log, schemas.ENTRY_CHANGES), batch_id)
    want = apply_entry_changes(entries, spark.createDataFrame(logs[0] + logs[1], schemas.ENTRY_CHANGES))
    ok, report = same_rows(rows_of_spark(table.entries(spark)), rows_of_spark(want))
    assert ok, report
