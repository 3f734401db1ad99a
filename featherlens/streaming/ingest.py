"""Ingesting the entry change log from a stream of files into a change table.

The change log arrives as Parquet files and is read with a declared schema. Each micro-batch:

* rows with a NULL ``id``, ``changed_at`` or ``lsn`` go to the quarantine;
* valid rows are reduced to one per ``lsn`` (rows sharing an ``lsn`` are copies of one change), and
  ``lsn`` values already accepted by an earlier batch are dropped, so a redelivery in a later file
  is not stored twice;
* both outputs are written to a folder named after the batch id, replacing whatever a failed
  attempt of the same batch left there.

Together with the stream checkpoint this makes every batch idempotent: after a restart, Spark
replays the unfinished batch with the same files and the same id, and it rewrites the same
folders. A restart therefore neither loses nor repeats rows.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featherlens import schemas
from featherlens.streaming.versions import committed_versions, version_path



def is_valid() -> Column:
    """A change row is usable when it has an id, a change time and a log position."""
    return F.col("id").isNotNull() & F.col("changed_at").isNotNull() & F.col("lsn").isNotNull()

CHANGE_COLUMNS = [f.name for f in schemas.ENTRY_CHANGES.fields]


def change_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The change log files in ``folder`` as a stream with the declared schema.

    ``file_glob`` restricts the files read (e.g. ``entry_changes*.parquet`` in a folder that also
    holds other tables); new files matching it are picked up as they arrive.
    """
    reader = spark.readStream.schema(schemas.ENTRY_CHANGES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


class ChangeTable:
    """Accepted and quarantined change rows below ``root``, one folder per micro-batch."""

    def __init__(self, root: str):
        self.root = root
        self.accepted_path = os.path.join(root, "accepted")
        self.quarantine_path = os.path.join(root, "quarantine")

    def _committed(self, spark: SparkSession, path: str, before: int | None) -> DataFrame:
        ids = [v for v in committed_versions(path) if before is None or v < before]
        if not ids:
            return spark.createDataFrame([], schemas.ENTRY_CHANGES)
        folders = [version_path(path, v) for v in ids]
        return spark.read.schema(schemas.ENTRY_CHANGES).parquet(*folders).select(*CHANGE_COLUMNS)

    def accepted(self, spark: SparkSession, before_batch: int | None = None) -> DataFrame:
        """Accepted change rows of all committed batches (or only those before ``before_batch``)."""
        return self._committed(spark, self.accepted_path, before_batch)

    def quarantined(self, spark: SparkSession) -> DataFrame:
        """Rejected change rows of all committed batches."""
        return self._committed(spark, self.quarantine_path, None)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store one micro-batch of change rows; safe to repeat for the same ``batch_id``."""
        spark = batch.sparkSession
        rows = batch.select(*CHANGE_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._write(spark, rows, batch_id)
        finally:
            rows.unpersist()

    def _write(self, spark: SparkSession, rows: DataFrame, batch_id: int) -> None:
        fresh = rows.filter(is_valid()).dropDuplicates(["lsn"])
        bounds = fresh.agg(F.min("lsn"), F.max("lsn")).first()
        if bounds is not None and bounds[0] is not None:
            # Only earlier batches' lsn values in this batch's range can collide; the range test
            # is pushed into the Parquet scan and skips row groups outside it.
            earlier = (
                self.accepted(spark, before_batch=batch_id)
                .filter(F.col("lsn").between(bounds[0], bounds[1]))
                .select("lsn")
            )
            fresh = fresh.join(earlier, "lsn", "left_anti").select(*CHANGE_COLUMNS)
        rows.filter(~is_valid()).write.mode("overwrite").parquet(
            version_path(self.quarantine_path, batch_id)
        )
        fresh.write.mode("overwrite").parquet(version_path(self.accepted_path, batch_id))


def ingest_entry_changes(
    source: DataFrame,
    table: ChangeTable,
    checkpoint: str,
    available_now: bool = False,
    interval_seconds: int = 60,
):
    """Start the ingest stream from ``source`` (see :func:`change_stream`) into ``table``."""
    writer = source.writeStream.foreachBatch(table.write_batch).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{interval_seconds} seconds")
    return writer.start()
