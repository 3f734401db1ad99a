"""Star counts and lists of the newest stars, kept current from the stars that each batch takes away and brings.

Counts are stored per feed, and differences added to them. Of the newest stars, per feed and in all, more are
stored than a report shows. A withdrawn star is taken out of such a reserve and the next one moves up. Only when
a reserve runs out though more stars exist is it filled again from the entries. A new star enters a reserve
that isn't complete only if it is newer than the last star there, so that the reserve always is the top of the whole list.

Each kind is updated only if a report asks for it, and computed from the entries when it missed a batch.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featherlens import schemas
from featherlens.schemas import ENTRY_COLUMNS
from featherlens.sources.tables import EntryStars
from featherlens.streaming.buckets import BucketTable
from featherlens.workdir import materialize

#: A reserve holds so many times the stars that a report shows.
RESERVE = 5
FEED_WIDTH = 1 << 16

_ENTRY_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.READER_TABLES["entries"].fields)


def newness(time: str) -> Column:
    """Greater for newer rows: by ``time``, with none as newest, then by id."""
    return F.struct(F.col(time).isNull().alias("undated"), F.col(time).alias("time"), F.col("id").alias("id"))


class StarCounts:
    """Stars per group (``grp``), for groups that have any."""

    def __init__(self, root: str, group: Column):
        self.group = group
        self.table = BucketTable(root, "grp bigint, stars bigint", "grp", FEED_WIDTH)

    def update(self, changed: DataFrame | None, batch_id: int, entries: DataFrame) -> None:
        if changed is None or self.table.version(batch_id) != batch_id - 1:
            counts = entries.filter("starred").groupBy(self.group.alias("grp")).agg(F.count("*").alias("stars"))
            self.table.write(counts, batch_id)
            return
        change = changed.groupBy(self.group.alias("grp")).agg(F.sum("sign").alias("stars"))
        buckets = self.table.buckets_of(change)
        sums = self.table.read(entries.sparkSession, batch_id, buckets).unionByName(change)
        self.table.write(sums.groupBy("grp").agg(F.sum("stars").alias("stars")).filter("stars > 0"), batch_id, buckets)


class NewestStars:
    """The newest stars of each group by column ``time``, at least ``n`` if the group has as many."""

    def __init__(self, root: str, group: Column, time: str, n: int):
        self.counts = StarCounts(os.path.join(root, "counts"), group)
        self.table = BucketTable(os.path.join(root, "newest"), f"grp bigint, {_ENTRY_SCHEMA}", "grp", FEED_WIDTH)
        self.group, self.time, self.n = group, time, n
        self.refilled = 0

    def _top(self, rows: DataFrame) -> DataFrame:
        order = Window.partitionBy("grp").orderBy(newness(self.time).desc())
        return rows.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= RESERVE * self.n).drop("place")

    def _stars(self, rows: DataFrame) -> DataFrame:
        return rows.filter("starred").select(self.group.alias("grp"), *ENTRY_COLUMNS)

    def update(self, changed: DataFrame | None, batch_id: int, entries: DataFrame) -> None:
        spark = entries.sparkSession
        missed = self.table.version(batch_id) != batch_id - 1
        self.counts.update(changed, batch_id, entries)
        if changed is None or missed:
            self.table.write(self._top(self._stars(entries)), batch_id)
            return
        brought = self._stars(changed.filter("sign = 1"))
        buckets = self.table.buckets_of(changed.select(self.group.alias("grp")))
        old = self.table.read(spark, batch_id, buckets)
        had = self.counts.table.read(spark, batch_id, buckets)
        last = old.groupBy("grp").agg(F.count("*").alias("kept"), F.min(newness(self.time)).alias("last"))
        last = last.join(had, "grp").filter("kept < stars").select("grp", "last")
        fits = F.col("last").isNull() | (newness(self.time) > F.col("last"))
        brought = brought.join(last, "grp", "left").filter(fits).drop("last")
        new = materialize(self._top(old.join(changed.select("id").distinct(), "id", "left_anti").unionByName(brought)))
        has = self.counts.table.read(spark, batch_id + 1, buckets)
        short = has.join(new.groupBy("grp").agg(F.count("*").alias("kept")), "grp", "left").filter(
            F.coalesce("kept", F.lit(0)) < F.least("stars", F.lit(self.n))
        )
        short = materialize(short.select("grp"))
        if not short.isEmpty():
            self.refilled += 1
            again = self._top(self._stars(entries).join(short, "grp", "left_semi"))
            new = new.join(short, "grp", "left_anti").unionByName(again)
        self.table.write(new, batch_id, buckets)


class StoredStars(EntryStars):
    """What reports need of the stars after one batch, from stored counts and reserves where they suffice."""

    def __init__(self, kept: StarStore, changed: DataFrame | None, batch_id: int, entries: DataFrame):
        super().__init__(entries)
        self._kept, self._batch = kept, (changed, batch_id, entries)

    def _updated(self, part: StarCounts | NewestStars) -> DataFrame:
        part.update(*self._batch)
        return part.table.read(self.entries.sparkSession)

    @cached_property
    def _counts(self) -> DataFrame:
        return self._updated(self._kept.counts).select(F.col("grp").alias("feed_id"), F.col("stars").alias("n"))

    @cached_property
    def _changed(self) -> DataFrame:
        return self._updated(self._kept.changed).select(*ENTRY_COLUMNS)

    @cached_property
    def _published(self) -> DataFrame:
        return self._updated(self._kept.published).select(*ENTRY_COLUMNS)

    def per_feed(self) -> DataFrame:
        return self._counts

    def newest_changed(self, n: int) -> DataFrame:
        return self._changed if n <= self._kept.changed.n else super().newest_changed(n)

    def newest_published(self, n: int) -> DataFrame:
        return self._published if n <= self._kept.published.n else super().newest_published(n)


class StarStore:
    """Counts and reserves below ``root``, for reports of up to ``n_stars`` stars in all and ``n_user_stars`` per reader."""

    def __init__(self, root: str, n_stars: int = 20, n_user_stars: int = 10):
        feed, everything = F.col("feed_id"), F.lit(0).cast("bigint")
        self.counts = StarCounts(os.path.join(root, "per_feed"), feed)
        self.changed = NewestStars(os.path.join(root, "changed"), everything, "changed_at", n_stars)
        self.published = NewestStars(os.path.join(root, "published"), feed, "published_at", n_user_stars)

    def after(self, changed: DataFrame | None, batch_id: int, entries: DataFrame) -> StoredStars:
        """The stars after batch ``batch_id``, which changed them by ``changed`` and left ``entries``."""
        return StoredStars(self, changed, batch_id, entries)
