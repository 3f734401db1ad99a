"""Readers for the reader database tables.

Two sources are supported: a folder of Parquet exports (one ``<table>.parquet`` per table) and a
live database over JDBC. Both apply the declared schemas of :mod:`featherlens.schemas`, so the
operators downstream see the same types whatever the source.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featherlens import schemas


class EntryStars:
    """What star reports read of the entries. Streams give stored results in its place."""

    def __init__(self, entries: DataFrame):
        self.entries = entries

    def per_feed(self) -> DataFrame:
        """Starred entries per feed that has any: ``(feed_id, n)``."""
        return self.entries.filter(F.col("starred")).groupBy("feed_id").agg(F.count(F.lit(1)).alias("n"))

    def newest_changed(self, n: int) -> DataFrame:
        """Entries among which are the ``n`` stars changed last, those without ``changed_at`` included.

        A first pass over that column alone finds how old the last of them is. The filter on it
        reaches the scan, which then passes over files and row groups that hold older changes only.
        """
        stars = self.entries.filter(F.col("starred"))
        if n == 0:
            return stars.limit(0)
        time = F.col("changed_at")
        last = stars.select(time).orderBy(time.desc_nulls_first()).limit(n)
        found = last.agg(F.min(F.unix_micros(time)).alias("since"), F.count(F.lit(1)).alias("n")).first()
        if found.n < n:
            return stars
        if found.since is None:
            return stars.filter(time.isNull())
        return stars.filter(time.isNull() | (time >= F.timestamp_micros(F.lit(found.since))))

    def newest_published(self, n: int) -> DataFrame:
        """Entries among which are the ``n`` stars of each feed published last."""
        return self.entries


class ReaderTables:
    """The six tables of the reader database as lazy DataFrames.

    Tables can be given directly, or come from a ``loader`` called with the table name the first
    time an operator touches that table, so a report that needs two tables resolves only two.
    Nothing is scanned until a result is evaluated, and Catalyst prunes every column an operator
    does not use.
    """

    NAMES = tuple(schemas.READER_TABLES)

    def __init__(
        self,
        users: DataFrame | None = None,
        categories: DataFrame | None = None,
        feeds: DataFrame | None = None,
        entries: DataFrame | None = None,
        feed_icons: DataFrame | None = None,
        icons: DataFrame | None = None,
        loader: Callable[[str], DataFrame] | None = None,
        stars: EntryStars | None = None,
    ):
        given = dict(
            users=users,
            categories=categories,
            feeds=feeds,
            entries=entries,
            feed_icons=feed_icons,
            icons=icons,
        )
        self._frames = {k: v for k, v in given.items() if v is not None}
        self._loader = loader
        self.stored_stars = stars
        missing = [n for n in self.NAMES if n not in self._frames]
        if missing and loader is None:
            raise ValueError(f"tables missing and no loader given: {missing}")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self.NAMES:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = self._loader(name)
        return self._frames[name]

    @property
    def stars(self) -> EntryStars:
        """The stars of the entries, from stored results where a stream keeps them."""
        return self.stored_stars or EntryStars(self.entries)

    def with_entries(self, entries: DataFrame, stars: EntryStars | None = None) -> "ReaderTables":
        """The same tables with ``entries`` replaced, e.g. by the current entry versions."""
        return ReaderTables(loader=self._loader, stars=stars, **{**self._frames, "entries": entries})

    def with_feeds(self, feeds: DataFrame) -> "ReaderTables":
        """The same tables with only some of the feeds."""
        return ReaderTables(loader=self._loader, stars=self.stored_stars, **{**self._frames, "feeds": feeds})

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in self.NAMES}


def table_path(root: str, name: str) -> str:
    """Location of one exported table below ``root``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one exported table with its declared schema (no schema inference)."""
    return spark.read.schema(schemas.ALL_TABLES[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str) -> ReaderTables:
    """The six reader tables exported as Parquet below ``root``, each read on first use."""
    return ReaderTables(loader=lambda name: read_table(spark, root, name))


def _select_declared(df: DataFrame, schema) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    properties: dict[str, str] | None = None,
    num_partitions: int = 1,
    partition_column: str | None = None,
) -> DataFrame:
    """Read one reader table from a database over JDBC with its declared schema.

    With ``num_partitions > 1`` the read is split into ranges of ``partition_column`` (by default
    ``id``, or ``feed_id`` for the bridge table), whose bounds come from one small aggregate query,
    so that every executor reads a slice of the table in parallel.
    """
    schema = schemas.ALL_TABLES[name]
    props = dict(properties or {})
    columns = ", ".join(f.name for f in schema.fields)
    source = f"(SELECT {columns} FROM {name}) src"
    if num_partitions <= 1:
        df = spark.read.jdbc(url, source, properties=props)
        return _select_declared(df, schema)
    column = partition_column or ("feed_id" if name == "feed_icons" else "id")
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({column}) lo, MAX({column}) hi FROM {name}) b", properties=props
    ).first()
    if bounds is None or bounds[0] is None:
        df = spark.read.jdbc(url, source, properties=props)
        return _select_declared(df, schema)
    df = spark.read.jdbc(
        url,
        source,
        column=column,
        lowerBound=int(bounds[0]),
        upperBound=int(bounds[1]) + 1,
        numPartitions=num_partitions,
        properties=props,
    )
    return _select_declared(df, schema)


def read_jdbc_tables(
    spark: SparkSession,
    url: str,
    properties: dict[str, str] | None = None,
    num_partitions: int = 1,
) -> ReaderTables:
    """The six reader tables of a live database over JDBC, each read on first use."""
    return ReaderTables(
        loader=lambda name: read_jdbc_table(spark, url, name, properties, num_partitions)
    )
