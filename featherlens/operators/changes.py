"""Merging the entry change log into the entries table.

An entry's current version is the version with the greatest ``changed_at`` among its entries row
and its change-log rows with a non-NULL ``changed_at``. Ties go to a change row over the table
row, then to the greater ``lsn``. Change rows with one ``lsn`` are copies of one change
(redeliveries), so they count once. An un-star is an ordinary version.

Every rule is an order on ``(changed_at, from_change, lsn)``, so merging is a ``max_by`` per id:
associative and commutative, hence independent of row order, batching and repeats. The change
log is reduced per id first (map-side partial aggregation collapses an entry's many versions),
and only one row per changed id meets the entries table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featherlens.schemas import ENTRY_COLUMNS

CHANGE_COLUMNS = ENTRY_COLUMNS + ["lsn"]


def latest_change_per_entry(changes: DataFrame) -> DataFrame:
    """Each entry's newest logged version, from the change log alone.

    Rows with a NULL ``changed_at`` are ignored; ties on ``changed_at`` go to the greater ``lsn``.
    Columns: the entry columns plus ``lsn``, values unchanged.
    """
    row = F.struct(*[F.col(c) for c in CHANGE_COLUMNS])
    order = F.struct(F.col("changed_at"), F.col("lsn"))
    return (
        changes.filter(F.col("changed_at").isNotNull())
        .groupBy("id")
        .agg(F.max_by(row, order).alias("v"))
        .select(*[F.col("v")[c].alias(c) for c in CHANGE_COLUMNS])
    )


def supersedes(change: Callable[[str], Column], row: Callable[[str], Column]) -> Column:
    """If a logged version replaces a row of the table: it is later, or as late and not logged before that row.

    Both give their columns by name.
    """
    later = change("changed_at") > row("changed_at")
    tie = change("changed_at") == row("changed_at")
    not_before = row("lsn").isNull() | (change("lsn") >= row("lsn"))
    return change("id").isNotNull() & (row("changed_at").isNull() | later | (tie & not_before))


def merge_entry_changes(entries: DataFrame, changes: DataFrame) -> DataFrame:
    """The entries table with every entry at its current version, and the ``lsn`` of that version.

    ``lsn`` is NULL for rows that come from the original table. A table merged earlier can be given as
    ``entries``: its ``lsn`` then counts in ties, so changes may be applied again, or in any order or split.
    Entries without changes come out unchanged, a change older than the table row changes
    nothing, and ids that only occur in the change log (with a non-NULL ``changed_at``) appear.
    Every join has the changed ids on one side, so few changes are broadcast and entries stay in place.
    """
    latest = latest_change_per_entry(changes)
    lsn = F.col("lsn") if "lsn" in entries.columns else F.lit(None).cast("bigint").alias("lsn")
    table = entries.select(*ENTRY_COLUMNS, lsn)
    joined = table.alias("t").join(latest.alias("c"), F.col("t.id") == F.col("c.id"), "left")
    change_wins = supersedes(lambda c: F.col(f"c.{c}"), lambda c: F.col(f"t.{c}"))
    merged = joined.select(
        *[F.when(change_wins, F.col(f"c.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in CHANGE_COLUMNS]
    )
    known = table.select("id").join(latest.select("id"), "id", "left_semi")
    return merged.unionByName(latest.join(known, "id", "left_anti"))


def apply_entry_changes(entries: DataFrame, changes: DataFrame) -> DataFrame:
    """:func:`merge_entry_changes` with the columns of the entries table only."""
    return merge_entry_changes(entries, changes).select(*ENTRY_COLUMNS)


def entry_history(entries: DataFrame, changes: DataFrame, deletions: DataFrame) -> DataFrame:
    """Every version of every entry, numbered from 1, with the time it was valid.

    Versions follow ``changed_at`` (NULL first), then the table row before changes, then ``lsn``; copies of
    a change count once and changes without ``changed_at`` are no versions. A version is valid until the
    next one, the last until the entry's deletion. ``is_current`` marks last versions of entries not deleted.
    All versions are shuffled and sorted once, by entry.
    """
    table = entries.select(*ENTRY_COLUMNS, F.lit(None).cast("bigint").alias("lsn"))
    versions = table.unionByName(changes.filter(F.col("changed_at").isNotNull()).select(*CHANGE_COLUMNS))
    line = Window.partitionBy("id").orderBy(F.col("changed_at").asc_nulls_first(), F.col("lsn").asc_nulls_first())
    gone = deletions.groupBy("id").agg(F.max("deleted_at").alias("deleted_at"), F.lit(True).alias("deleted"))
    return (
        # Copies of a change are neighbours and share a rank.
        versions.withColumn("copy", F.lag("lsn").over(line) == F.col("lsn"))
        .withColumn("version", F.dense_rank().over(line).cast("bigint"))
        .filter(~F.coalesce("copy", F.lit(False)))
        .withColumn("next", F.lead("changed_at").over(line))
        .join(gone, "id", "left")
        .select(
            "id",
            "version",
            *[c for c in ENTRY_COLUMNS if c not in ("id", "changed_at")],
            "lsn",
            F.col("changed_at").alias("valid_from"),
            F.coalesce("next", "deleted_at").alias("valid_to"),
            (F.col("next").isNull() & F.col("deleted").isNull()).alias("is_current"),
        )
    )


def star_periods(history: DataFrame) -> DataFrame:
    """From when to when each entry was starred, from the rows of :func:`entry_history`.

    A period is a longest unbroken run of an entry's starred versions, so retitling a starred entry neither ends
    nor starts one. ``ended_at`` is when it was un-starred or deleted, NULL while ``is_open`` and where that time
    isn't known. Columns: ``id, period`` (from 1), ``starred_at, ended_at, is_open, versions``.
    """
    starred = history.filter("starred")
    line = Window.partitionBy("id").orderBy("version")
    # Versions are numbered without gaps, so those of one run share the difference to their own numbering.
    runs = starred.withColumn("run", F.col("version") - F.row_number().over(line))
    periods = runs.groupBy("id", "run").agg(
        F.min_by("valid_from", "version").alias("starred_at"),
        F.max_by("valid_to", "version").alias("ended_at"),
        F.max_by("is_current", "version").alias("is_open"),
        F.count("*").alias("versions"),
    )
    number = F.row_number().over(Window.partitionBy("id").orderBy("run")).cast("bigint")
    return periods.withColumn("period", number).select("id", "period", "starred_at", "ended_at", "is_open", "versions")


def stale_entry_changes(entries: DataFrame, changes: DataFrame) -> DataFrame:
    """Change-log rows that never become their entry's current version, with the reason.

    ``null_changed_at`` when the row has no ``changed_at``; ``superseded_by_table`` when the
    entries row wins; ``superseded_by_change`` when another change wins. One row per distinct
    ``lsn``. Columns: ``lsn, id, changed_at, reason``.
    """
    rows = changes.select("lsn", "id", "changed_at")
    newest = (
        rows.filter(F.col("changed_at").isNotNull())
        .groupBy("id")
        .agg(F.max(F.struct("changed_at", "lsn")).alias("newest"))
    )
    table = entries.select("id", F.col("changed_at").alias("table_changed_at"))
    joined = rows.join(newest.join(table, "id", "left"), "id", "left")
    reason = (
        F.when(F.col("changed_at").isNull(), F.lit("null_changed_at"))
        .when(F.col("newest.changed_at") < F.col("table_changed_at"), F.lit("superseded_by_table"))
        .when(F.col("lsn") != F.col("newest.lsn"), F.lit("superseded_by_change"))
    )
    return (
        joined.select("lsn", "id", "changed_at", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
        .dropDuplicates(["lsn"])
    )


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests as an independent check.
_VERSIONS_SQL = """
  SELECT id, feed_id, starred, author, title, url, published_at, changed_at,
         0 AS from_change, NULL::BIGINT AS lsn FROM entries
  UNION ALL
  SELECT DISTINCT id, feed_id, starred, author, title, url, published_at, changed_at,
         1 AS from_change, lsn FROM entry_changes WHERE changed_at IS NOT NULL
"""

_WINNERS_SQL = f"""
  SELECT * FROM ({_VERSIONS_SQL})
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC NULLS LAST,
                                                  from_change DESC, lsn DESC NULLS LAST) = 1
"""

APPLY_ENTRY_CHANGES_SQL = f"""
SELECT id, feed_id, starred, author, title, url, published_at, changed_at FROM ({_WINNERS_SQL})
"""

LATEST_CHANGE_PER_ENTRY_SQL = """
SELECT DISTINCT * FROM entry_changes WHERE changed_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, lsn DESC) = 1
"""

STALE_ENTRY_CHANGES_SQL = f"""
SELECT DISTINCT c.lsn, c.id, c.changed_at,
       CASE WHEN c.changed_at IS NULL THEN 'null_changed_at'
            WHEN w.from_change = 0 THEN 'superseded_by_table'
            ELSE 'superseded_by_change' END AS reason
FROM entry_changes c
LEFT JOIN ({_WINNERS_SQL}) w ON c.id = w.id
WHERE c.changed_at IS NULL OR w.lsn IS DISTINCT FROM c.lsn
"""

ENTRY_HISTORY_SQL = f"""
WITH gone AS (SELECT id, max(deleted_at) AS deleted_at FROM entry_deletions GROUP BY id),
versions AS (
  SELECT *, row_number() OVER w AS version, lead(changed_at) OVER w AS next, count(*) OVER (PARTITION BY id) AS n
  FROM ({_VERSIONS_SQL})
  WINDOW w AS (PARTITION BY id ORDER BY changed_at NULLS FIRST, from_change, lsn)
)
SELECT v.id, version, feed_id, starred, author, title, url, published_at, lsn, changed_at AS valid_from,
       CASE WHEN version < n THEN next ELSE g.deleted_at END AS valid_to,
       version = n AND g.id IS NULL AS is_current
FROM versions v LEFT JOIN gone g ON v.id = g.id
"""
