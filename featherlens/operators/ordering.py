"""Global positions in a sort order without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task. Here the rows are
range-partitioned and sorted by Spark's distributed sort, numbered within each partition, and
shifted by the number of rows in the partitions before them. The numbered rows are written once
to the session's shared folder (:func:`featherlens.workdir.materialize`) so that the per-partition counts and the numbering come from
one stable materialization even if a task is retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featherlens.workdir import materialize


#: Sorts texts as a dictionary does, whatever the language: by letters, then accents, then case.
DICTIONARY = "UNICODE"


def text_keys(text: Column, collation: str | None = None) -> list[Column]:
    """What to sort by so that ``text`` is in order, NULL last.

    Without ``collation`` texts compare by code point, so that ``Z`` comes before ``a``. With one of Spark's collations,
    such as :data:`DICTIONARY`, they compare by its rules, and by code point where these see no difference.
    """
    by_rules = [] if collation is None else [F.collate(text, collation)]
    return [text.isNull(), *by_rules, text]


def with_global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` plus ``name``: the 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key) for positions to be reproducible.
    """
    numbered = (
        df.orderBy(*order)
        .select(
            "*",
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_mid"),
        )
    )
    numbered = materialize(numbered)
    # monotonically_increasing_id is (partition << 33) + index within the partition.
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset")
    )
    # One row per partition: bounded by the partition count, so it is broadcast.
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local + 1).cast("bigint"))
        .drop("_part", "_mid", "_offset")
    )
