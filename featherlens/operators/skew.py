"""Joins that stay balanced when one key holds a large share of the rows.

A fact table can have a few hot keys: one feed with a large share of all entries, one reader with
many feeds, one icon shared by a whole site's feeds. A hash join sends all rows of a key to one
task, so a hot key makes one task as large as that key. Adaptive query execution can split such a
partition only when both join inputs are fresh shuffles, which is not the case after earlier joins
on the same key.

:func:`skew_join` handles it explicitly:

1. rows are counted per key (map-side partial aggregation, key column only);
2. keys with more than ``rows_per_task`` rows are hot. There are at most
   ``total rows / rows_per_task`` of them, so the hot-key table has a proven bound and is
   broadcast;
3. each hot key gets ``ceil(count / rows_per_task)`` salt buckets: its fact rows go to a bucket by
   a hash of the row, and its dimension rows are copied once per bucket (the dimension side must
   hold a bounded number of rows per key, as lookup tables do);
4. the join runs on ``(key, salt)``; cold keys have salt 0 and join exactly as before.

The result is exactly the plain join's: every fact row meets every dimension row of its key once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more rows than this is split over several tasks.
HOT_KEY_ROWS = 2_000_000
# Upper bound on the buckets of one key (and on the copies of its dimension rows).
MAX_BUCKETS = 4096


def key_counts(df: DataFrame, key: str, weight: str | None = None) -> DataFrame:
    """``(key, _n)``: rows per key, or the sum of ``weight`` per key for pre-aggregated input."""
    n = F.sum(weight) if weight else F.count(F.lit(1))
    return df.groupBy(key).agg(n.alias("_n"))


def hot_keys(counts: DataFrame, key: str, rows_per_task: int) -> DataFrame:
    """``(key, _buckets)`` for keys with more than ``rows_per_task`` rows in ``counts``."""
    buckets = F.least(F.ceil(F.col("_n") / F.lit(rows_per_task)), F.lit(MAX_BUCKETS))
    return counts.filter(
        F.col(key).isNotNull() & (F.col("_n") > rows_per_task)
    ).select(key, buckets.cast("int").alias("_buckets"))


def skew_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "left",
    counts: DataFrame | None = None,
    rows_per_task: int | None = None,
) -> DataFrame:
    """``fact.join(dim, key, how)``, with hot keys of ``fact`` spread over several tasks.

    ``how`` is ``inner`` or ``left`` (the fact side is preserved). ``counts`` gives the rows per
    key of ``fact`` (:func:`key_counts`); pass it when ``fact`` is itself the result of joins, so
    that the counts come from a narrow aggregate of a base table instead of re-running those joins.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    limit = rows_per_task or HOT_KEY_ROWS
    per_key = counts if counts is not None else key_counts(fact, key)
    hot = F.broadcast(hot_keys(per_key, key, limit))
    spread = F.coalesce(F.col("_buckets"), F.lit(1)).cast("int")
    salted_fact = (
        fact.join(hot, key, "left")
        .withColumn(
            "_salt", F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns]), spread).cast("int")
        )
        .drop("_buckets")
    )
    salted_dim = (
        dim.join(hot, key, "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), spread - 1)))
        .drop("_buckets")
    )
    return salted_fact.join(salted_dim, [key, "_salt"], how).drop("_salt")
