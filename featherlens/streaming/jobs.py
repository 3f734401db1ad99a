"""Refresh streams: keep reports equal to a fresh batch run as entry changes arrive.

Each trigger of a refresh stream

1. merges the micro-batch's valid change rows into the entries table that the stream keeps, and rewrites
   only the buckets that hold changed entries (:mod:`featherlens.streaming.entry_table`);
2. reads the other reader tables once, as they are now;
3. computes each report and writes it to a folder named after the batch id. Star counts and lists of newest stars
   come from stored results that follow the changes (:mod:`featherlens.streaming.stars`), so only a
   report of all starred entries reads them.

Merging keeps the greatest ``(changed_at, lsn)`` per entry, so late rows, redeliveries and un-stars need no
special path: an un-starred current version simply drops out of every star count and list. A replayed batch
starts from the state before it and rewrites its own folders, so a stop and restart at any point gives the
same final output. There is no watermark, since any old entry can change at any time.

A report's current value is the output of the latest batch (:func:`latest_output`). A run keeps its
newest two versions of state and outputs and removes its older ones.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from featherlens.functions.icons import DEFAULT_ICON
from featherlens.operators import catalog, ranking, summary
from featherlens.plans import publish
from featherlens.plans.site import build_and_publish
from featherlens.sources.tables import ReaderTables, read_tables
from featherlens.streaming.buckets import DEFAULT_WIDTH
from featherlens.streaming.entry_table import EntryTable
from featherlens.streaming.ingest import ChangeTable, change_stream, ingest_entry_changes
from featherlens.streaming.stars import StarStore
from featherlens.streaming.versions import RunVersions, latest_version, version_path
from featherlens.workdir import new_run_dir, temporary_stages

DEFAULT_REFRESH_SECONDS = 3600
# The change log in an export folder. As a pattern it matches a single file and a folder of part files;
# a plain path would only do for the folder.
CHANGE_LOG = "entry_changes.parque[t]"

Report = Callable[[ReaderTables], DataFrame]


def _output_path(work_dir: str, name: str) -> str:
    return os.path.join(work_dir, "outputs", name)


def latest_output(spark: SparkSession, work_dir: str, name: str) -> DataFrame:
    """The output of report ``name`` written by the latest committed batch."""
    path = _output_path(work_dir, name)
    out = latest_version(spark, path)
    if out is None:
        raise FileNotFoundError(f"no committed output below {path}")
    return out


def _start(
    source: DataFrame,
    load_tables: Callable[[], ReaderTables],
    work_dir: str,
    outputs: list[str],
    refresh: Callable[[ReaderTables, int], None],
    available_now: bool,
    interval_seconds: int,
    n_stars: int,
    n_user_stars: int,
    width: int = DEFAULT_WIDTH,
):
    """Start a stream that calls ``refresh`` with the current tables after merging each batch."""
    entries = EntryTable(work_dir, lambda: load_tables().entries, width)
    stars = StarStore(os.path.join(work_dir, "stars"), n_stars, n_user_stars)
    versions = RunVersions()

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        with temporary_stages():
            changed = entries.update(batch, batch_id)
            current = entries.entries(batch.sparkSession)
            t = load_tables()
            refresh(t.with_entries(current, stars.after(changed, batch_id, current)), batch_id)
        versions.finish(batch_id, [_output_path(work_dir, name) for name in outputs])

    writer = source.writeStream.foreachBatch(run_batch).option(
        "checkpointLocation", os.path.join(work_dir, "checkpoint")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{interval_seconds} seconds")
    return writer.start()


def start_refresh(
    source: DataFrame,
    load_tables: Callable[[], ReaderTables],
    work_dir: str,
    reports: dict[str, Report],
    available_now: bool = False,
    interval_seconds: int = DEFAULT_REFRESH_SECONDS,
    n_stars: int = 20,
    n_user_stars: int = 10,
    width: int = DEFAULT_WIDTH,
):
    """Start a refresh stream that keeps ``reports`` current; returns the ``StreamingQuery``.

    ``load_tables`` is called on every trigger, so changes to the other reader tables are picked up too; its
    entries are read by the first one only and follow the changes from then on. Reports of up to ``n_stars`` stars
    in all or ``n_user_stars`` per reader are served from stored lists. ``width`` is the number of entry ids per
    bucket.
    """

    def refresh(current: ReaderTables, batch_id: int) -> None:
        for name, report in reports.items():
            report(current).write.mode("overwrite").parquet(version_path(_output_path(work_dir, name), batch_id))

    return _start(
        source, load_tables, work_dir, list(reports), refresh, available_now, interval_seconds, n_stars, n_user_stars, width
    )


def _run_to_end(spark: SparkSession, tables_dir: str, name: str, report: Report) -> DataFrame:
    work = new_run_dir(spark, f"stream-{name}")
    query = start_refresh(
        change_stream(spark, os.path.join(tables_dir, CHANGE_LOG)),
        lambda: read_tables(spark, tables_dir),
        work,
        {name: report},
        available_now=True,
    )
    query.awaitTermination()
    return latest_output(spark, work, name)


def run_stream_user_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_to_end(spark, tables_dir, "user_summary", summary.user_summary)


def run_stream_starred_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_to_end(spark, tables_dir, "starred_entries", catalog.starred_entries)


def run_stream_recent_stars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_to_end(spark, tables_dir, "recent_stars", ranking.recent_stars)


def run_stream_user_recent_stars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_to_end(spark, tables_dir, "user_recent_stars", ranking.user_recent_stars)


def run_ingest_entry_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_run_dir(spark, "ingest")
    table = ChangeTable(os.path.join(work, "changes"))
    query = ingest_entry_changes(
        change_stream(spark, os.path.join(tables_dir, CHANGE_LOG)),
        table,
        os.path.join(work, "checkpoint"),
        available_now=True,
    )
    query.awaitTermination()
    return table.accepted(spark)


def start_site_refresh(
    source: DataFrame,
    load_tables: Callable[[], ReaderTables],
    load_static_files: Callable[[], DataFrame],
    initial_bucket: DataFrame,
    work_dir: str,
    default_icon: str = DEFAULT_ICON,
    n_feeds: int = 20,
    n_stars: int = 20,
    n_user_stars: int = 10,
    available_now: bool = False,
    interval_seconds: int = DEFAULT_REFRESH_SECONDS,
    prefix: str = "site",
    store: publish.ObjectStore | None = None,
):
    """Start the site refresh: build and publish the site after every trigger.

    The site data is built from the current entries and published with the static files
    (:func:`featherlens.plans.site.build_and_publish`) against the bucket inventory left by the previous
    batch, or ``initial_bucket``. Each batch's inventory is written to ``work_dir/outputs/bucket/batch_id=<n>``.
    With ``store``, each batch's plan is also applied to that object store client.
    """
    spark = source.sparkSession
    bucket_path = _output_path(work_dir, "bucket")
    for name, n in (("n_feeds", n_feeds), ("n_stars", n_stars), ("n_user_stars", n_user_stars)):
        ranking.check_limit(n, name)

    def refresh(current: ReaderTables, batch_id: int) -> None:
        earlier = latest_version(spark, bucket_path, before=batch_id)
        inventory = initial_bucket if earlier is None else earlier
        limits = default_icon, n_feeds, n_stars, n_user_stars
        result = build_and_publish(current, load_static_files(), inventory, store, *limits, prefix=prefix)
        result.bucket.write.mode("overwrite").parquet(version_path(bucket_path, batch_id))

    return _start(
        source, load_tables, work_dir, ["bucket"], refresh, available_now, interval_seconds, n_stars, n_user_stars
    )


# Reference SQL (DuckDB dialect) over the change log, used by the tests.
INGEST_ENTRY_CHANGES_SQL = """
SELECT DISTINCT * FROM entry_changes
WHERE id IS NOT NULL AND changed_at IS NOT NULL AND lsn IS NOT NULL
"""
