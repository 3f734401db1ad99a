"""The mirrored entries table, in one go and with both logs arriving in parts over several runs."""

from __future__ import annotations

import os

import pytest

from featherlens.sources.tables import read_table
from featherlens.streaming import mirror
from featherlens.streaming.ingest import change_stream
from tests.helpers import duck, duck_columns, rows_of_duck, rows_of_spark, same_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_mirror_equals_its_sql(spark, data_root, scale):
    tables_dir = os.path.join(data_root, scale)
    con = duck(tables_dir)
    result = mirror.run_mirror_entries_stream(spark, tables_dir)
    assert result.columns == duck_columns(con, mirror.MIRRORED_ENTRIES_SQL)
    ok, report = same_rows(rows_of_spark(result), rows_of_duck(con, mirror.MIRRORED_ENTRIES_SQL))
    assert ok, report


@pytest.mark.parametrize("deletions_first", [True, False])
def test_mirror_goes_on_after_a_stop(spark, data_root, tmp_path, deletions_first):
    tables_dir = os.path.join(data_root, "sf0.001")
    changes, deletions = (read_table(spark, tables_dir, f"entry_{x}") for x in ("changes", "deletions"))
    folders = {"changes": str(tmp_path / "changes"), "deletions": str(tmp_path / "deletions")}
    changes.limit(0).write.parquet(folders["changes"])
    deletions.limit(0).write.parquet(folders["deletions"])
    steps = [("deletions", deletions)] + [("changes", changes.filter(f"lsn % 3 = {i}")) for i in (2, 0, 1)]
    for name, rows in steps if deletions_first else reversed(steps):
        rows.write.mode("append").parquet(folders[name])
        mirror.start_mirror(
            change_stream(spark, folders["changes"]),
            mirror.deletion_stream(spark, folders["deletions"]),
            lambda: read_table(spark, tables_dir, "entries"),
            str(tmp_path / "work"),
            available_now=True,
        ).awaitTermination()
    found = rows_of_spark(mirror.mirrored_entries(spark, str(tmp_path / "work")))
    ok, report = same_rows(found, rows_of_duck(duck(tables_dir), mirror.MIRRORED_ENTRIES_SQL))
    assert ok, report
