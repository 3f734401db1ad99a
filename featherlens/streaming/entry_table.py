"""The entries table as a stream keeps it: every entry at its current version, in buckets of ids.

A batch of changes and deletions reads and rewrites only the buckets that hold its ids. A deleted entry stays as
a row without content, so that a version that arrives late brings nothing back. Besides the new table, each batch
yields the starred versions that it took away and brought, from which counts and lists of stars are kept up to date
without reading the table again.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featherlens import schemas
from featherlens.operators.changes import CHANGE_COLUMNS, supersedes
from featherlens.schemas import ENTRY_COLUMNS
from featherlens.streaming.buckets import DEFAULT_WIDTH, BucketTable
from featherlens.streaming.ingest import is_valid
from featherlens.streaming.versions import version_path
from featherlens.workdir import materialize

_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.ENTRY_CHANGES.fields) + ", deleted boolean"


class EntryTable:
    """Current entries below ``root``, started from the table that ``load_entries`` gives."""

    def __init__(self, root: str, load_entries: Callable[[], DataFrame], width: int = DEFAULT_WIDTH):
        self.table = BucketTable(os.path.join(root, "entries"), _SCHEMA, "id", width)
        self.quarantine_path = os.path.join(root, "quarantine")
        self._load_entries = load_entries

    def entries(self, spark: SparkSession) -> DataFrame | None:
        """The entries after the latest committed batch; None before the first."""
        if self.table.version() is None:
            return None
        return self.table.read(spark).filter("NOT deleted").select(*ENTRY_COLUMNS)

    def update(self, batch: DataFrame, batch_id: int) -> DataFrame | None:
        """Merge change rows, and deletions where ``batch`` has a true ``deleted``, into the table.

        Unusable change rows go to the quarantine. Returns the starred versions taken away (``sign`` -1) and
        brought (1), with the entry columns; None when the table was loaded by this batch, so that all of it is new.
        """
        spark = batch.sparkSession
        if "deleted" not in batch.columns:
            batch = batch.withColumn("deleted", F.lit(False))
        batch = materialize(batch.select(*CHANGE_COLUMNS, "deleted"))
        changes = batch.filter("NOT deleted")
        changes.filter(~is_valid()).write.mode("overwrite").parquet(version_path(self.quarantine_path, batch_id))
        ids = batch.filter(F.col("deleted") | is_valid()).select("id")
        first = self.table.version(batch_id) is None
        if first:
            buckets, old = None, self._load_entries().select(*ENTRY_COLUMNS, F.lit(None).cast("bigint").alias("lsn"), F.lit(False).alias("deleted"))
        else:
            buckets = self.table.buckets_of(ids)
            old = self.table.read(spark, batch_id, buckets)
        usable = batch.filter(F.col("deleted") | is_valid())
        versions = old.withColumn("logged", F.lit(False)).unionByName(usable.withColumn("logged", F.lit(True)))
        rows = _current(self.table.placed(versions))
        self.table.write(rows, batch_id, buckets)
        if first:
            return None
        ids = ids.distinct()
        new = self.table.read(spark, batch_id + 1, buckets)
        signed = [
            rows.filter("starred").join(ids, "id", "left_semi").select(*ENTRY_COLUMNS, F.lit(sign).alias("sign"))
            for rows, sign in ((old.filter("NOT deleted"), -1), (new.filter("NOT deleted"), 1))
        ]
        return materialize(signed[0].unionByName(signed[1]))


def _current(versions: DataFrame) -> DataFrame:
    """The rows to keep of stored and ``logged`` versions and deletions, by the rules of
    :func:`featherlens.operators.changes.merge_entry_changes`.

    ``versions`` come by bucket and stay so: the whole table is shuffled once, not for the merge and again to be written.
    """
    own = Window.partitionBy("bucket", "id").orderBy("logged")
    every = own.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    row, change = F.struct(*CHANGE_COLUMNS), F.col("logged") & ~F.col("deleted")
    newest = F.max_by(F.when(change, row), F.when(change, F.struct("changed_at", "lsn")))
    versions = versions.withColumns(
        {"newest": newest.over(every), "gone": F.max("deleted").over(every), "place": F.row_number().over(own)}
    )
    # An entry that is gone or new has one row, whatever the number of its versions.
    kept = versions.filter((F.col("place") == 1) | ~(F.col("gone") | F.col("logged")))
    replaced = F.col("logged") | supersedes(lambda c: F.col("newest")[c], F.col)
    current = F.when(~F.col("gone"), F.when(replaced, F.col("newest")).otherwise(row))
    return kept.withColumn("current", current).select(
        "id", *[F.col("current")[c].alias(c) for c in CHANGE_COLUMNS if c != "id"], F.col("gone").alias("deleted"), "bucket"
    )
