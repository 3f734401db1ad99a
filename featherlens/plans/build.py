"""The build job: read the reader tables once and write the site's four data sections.

Sections: ``users`` (the reader summary, ordered by name), ``new_feeds`` (newest subscriptions),
``new_stars`` (most recently changed stars) and ``user_data`` (one JSON profile per reader).

* Each input table is read from its source once and kept for all sections; entries are narrowed
  to starred ones first, since every section only looks at stars.
* Each icon is encoded once and shared by all sections.
* All four sections are written by one job as JSON Lines, one folder per section; each line is
  ``{"position": ..., "user_key": ..., "record": {...}}``. The result returned is read back from
  what was written, so every section reflects the same reading of the inputs.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featherlens.functions.icons import DEFAULT_ICON
from featherlens.functions.timefmt import utc_text
from featherlens.operators.catalog import encode_icons
from featherlens.operators.ordering import text_keys, with_global_position
from featherlens.operators.profiles import build_profiles, json_scalar, profile_json
from featherlens.operators.ranking import check_limit, recent_feeds, recent_stars
from featherlens.operators.summary import user_summary
from featherlens.sources.tables import ReaderTables
from featherlens.workdir import materialize

SECTIONS = ("users", "new_feeds", "new_stars", "user_data")
SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("section", T.StringType()),
        T.StructField("position", T.LongType()),
        T.StructField("user_key", T.StringType()),
        T.StructField("record", T.StringType()),
    ]
)
_JSON_OPTIONS = {"ignoreNullFields": "false"}


def record_json(df: DataFrame, exclude: tuple[str, ...] = ("position",)) -> Column:
    """A row as a JSON object: column names as keys, NULLs as ``null``, timestamps as UTC text."""
    fields = []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        col = F.col(f.name)
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            col = utc_text(col)
        fields.append(col.alias(f.name))
    return F.to_json(F.struct(*fields), _JSON_OPTIONS)


def list_sections(
    t: ReaderTables,
    default_icon: str = DEFAULT_ICON,
    n_feeds: int = 20,
    n_stars: int = 20,
    collation: str | None = None,
) -> DataFrame:
    """The numbered sections ``users``, ``new_feeds`` and ``new_stars`` as ``(section, position, record)`` rows."""
    users = with_global_position(
        user_summary(t), [*text_keys(F.col("user_name"), collation), F.col("user_id")]
    )
    sections = {
        "users": users,
        "new_feeds": recent_feeds(t, n_feeds, default_icon),
        "new_stars": recent_stars(t, n_stars, default_icon),
    }
    rows = [
        df.select(F.lit(name).alias("section"), "position", record_json(df).alias("record"))
        for name, df in sections.items()
    ]
    return reduce(DataFrame.unionByName, rows)


def snapshot_sections(
    t: ReaderTables,
    default_icon: str = DEFAULT_ICON,
    n_feeds: int = 20,
    n_stars: int = 20,
    n_user_stars: int = 10,
    collation: str | None = None,
) -> DataFrame:
    """All four sections as ``(section, position, user_key, record)`` rows, not yet written.

    ``collation`` sets how names and titles sort; by code point without one.
    """
    lists = list_sections(t, default_icon, n_feeds, n_stars, collation)
    profiles = profile_json(build_profiles(t, n_user_stars, default_icon, collation=collation))
    return lists.select(
        "section", "position", F.lit(None).cast("string").alias("user_key"), "record"
    ).unionByName(
        profiles.select(
            F.lit("user_data").alias("section"),
            F.lit(None).cast("bigint").alias("position"),
            "user_key",
            F.col("profile").alias("record"),
        )
    )


def read_inputs_once(t: ReaderTables, default_icon: str = DEFAULT_ICON) -> ReaderTables:
    """The tables as they are now, stored with what site data needs: starred entries and encoded icons.

    A job that computes several sections from the result sees one state of a live database in all of them, also
    when executors are lost on the way. Entries that a stream keeps are stored already.
    """
    return ReaderTables(
        users=materialize(t.users),
        categories=materialize(t.categories),
        feeds=materialize(t.feeds),
        entries=t.entries if t.stored_stars else materialize(t.entries.filter(F.col("starred"))),
        stars=t.stored_stars,
        feed_icons=materialize(t.feed_icons),
        icons=materialize(encode_icons(t.icons, default_icon)),
    )


def _line(sections: DataFrame) -> Column:
    return F.concat(
        F.lit('{"position":'),
        json_scalar(F.col("position")),
        F.lit(',"user_key":'),
        json_scalar(F.col("user_key")),
        F.lit(',"record":'),
        F.col("record"),
        F.lit("}"),
    )


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a written snapshot back as ``(section, position, user_key, record)``."""
    lines = spark.read.text(path)
    return lines.select(
        F.col("section").cast("string").alias("section"),
        F.get_json_object("value", "$.position").cast("bigint").alias("position"),
        F.get_json_object("value", "$.user_key").alias("user_key"),
        F.get_json_object("value", "$.record").alias("record"),
    )


def build_site_snapshot(
    spark: SparkSession,
    t: ReaderTables,
    out_dir: str,
    default_icon: str = DEFAULT_ICON,
    n_feeds: int = 20,
    n_stars: int = 20,
    n_user_stars: int = 10,
) -> DataFrame:
    """Build the site data from the reader tables and write it below ``out_dir``.

    Limits must be integers of at least 0. Writes ``out_dir/section=<name>/`` JSON Lines and
    returns the written snapshot.
    """
    for name, n in (("n_feeds", n_feeds), ("n_stars", n_stars), ("n_user_stars", n_user_stars)):
        check_limit(n, name)
    kept = [
        t.users,
        t.categories,
        t.feeds,
        t.entries.filter(F.col("starred")),
        t.feed_icons,
        encode_icons(t.icons, default_icon),
    ]
    kept = [df.persist(StorageLevel.MEMORY_AND_DISK) for df in kept]
    once = ReaderTables(*kept)
    try:
        sections = snapshot_sections(once, default_icon, n_feeds, n_stars, n_user_stars)
        (
            sections.select("section", _line(sections).alias("value"))
            .write.mode("errorifexists")
            .partitionBy("section")
            .text(out_dir)
        )
    finally:
        for df in kept:
            df.unpersist()
    return read_snapshot(spark, out_dir)
