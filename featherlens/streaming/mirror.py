"""A copy of the entries table that follows its change log and its deletion log.

Both logs are read by one stream. Each trigger merges the new changes into the copy and takes out every
entry deleted so far, so a version that arrives after its entry's deletion brings nothing back. The copy keeps
the ``lsn`` of merged rows, which makes the result independent of how the logs interleave. Only the buckets that
hold changed or deleted entries are read and written (:mod:`featherlens.streaming.entry_table`).
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featherlens import schemas
from featherlens.sources.tables import read_table
from featherlens.streaming.buckets import DEFAULT_WIDTH
from featherlens.streaming.entry_table import EntryTable
from featherlens.streaming.ingest import change_stream
from featherlens.streaming.jobs import CHANGE_LOG
from featherlens.workdir import new_run_dir, temporary_stages

DEFAULT_MIRROR_SECONDS = 60
# As a pattern, so that it matches a single file as well as a folder of part files.
DELETION_LOG = "entry_deletions.parque[t]"


def deletion_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The deletion log files in ``folder`` as a stream with the declared schema."""
    return spark.readStream.schema(schemas.ENTRY_DELETIONS).parquet(folder)


def start_mirror(
    changes: DataFrame,
    deletions: DataFrame,
    load_entries: Callable[[], DataFrame],
    work_dir: str,
    available_now: bool = False,
    interval_seconds: int = DEFAULT_MIRROR_SECONDS,
    width: int = DEFAULT_WIDTH,
):
    """Start the mirror; returns the ``StreamingQuery``. See :func:`mirrored_entries` for its result.

    ``load_entries`` gives the table to start from and is only used until a first batch is written below
    ``work_dir``. A query started again with the same ``work_dir`` goes on where the last one stopped.
    ``width`` is the number of entry ids per bucket.
    """
    copy = EntryTable(work_dir, load_entries, width)

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        with temporary_stages():
            copy.update(batch, batch_id)

    log = changes.withColumn("deleted", F.lit(False)).unionByName(
        deletions.select("id", F.lit(True).alias("deleted")), allowMissingColumns=True
    )
    writer = log.writeStream.foreachBatch(run_batch).option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{interval_seconds} seconds")
    return writer.start()


def mirrored_entries(spark: SparkSession, work_dir: str) -> DataFrame | None:
    """The copy after the latest finished batch, with the columns of entries; None before the first."""
    return EntryTable(work_dir, lambda: None).entries(spark)


def run_mirror_entries_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The entries table after both logs were read to their end."""
    work = new_run_dir(spark, "mirror")
    entries = read_table(spark, tables_dir, "entries")
    query = start_mirror(
        change_stream(spark, os.path.join(tables_dir, CHANGE_LOG)),
        deletion_stream(spark, os.path.join(tables_dir, DELETION_LOG)),
        lambda: entries,
        work,
        available_now=True,
    )
    query.awaitTermination()
    copy = mirrored_entries(spark, work)
    return entries if copy is None else copy


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests as an independent check.
MIRRORED_ENTRIES_SQL = """
SELECT id, feed_id, starred, author, title, url, published_at, changed_at FROM (
  SELECT *, -1 AS lsn FROM entries UNION ALL SELECT * FROM entry_changes WHERE changed_at IS NOT NULL
)
WHERE id NOT IN (SELECT id FROM entry_deletions)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC NULLS LAST, lsn DESC) = 1
"""
