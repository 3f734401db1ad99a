"""Connected components of a large link table, without collecting links or components anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featherlens.workdir import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node in ``links(a, b)``; component is one of its nodes.

    Every node points to its smallest neighbour, the links are rewritten between those targets, and
    so on until none is left. When node ids are hashes, each pass removes a constant share of the
    nodes, so the number of passes grows with the logarithm of the largest component. Links of a
    node with itself are allowed; NULL ids are ignored. Each pass is a written table, so a lost
    executor never repeats earlier passes.
    """
    links = materialize(links.where("a IS NOT NULL AND b IS NOT NULL").select("a", "b").distinct())
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = materialize(labels.select("node", F.col("node").alias("component")))
    links = links.where("a != b")
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        target = both.groupBy("a").agg(F.min("b").alias("low"))
        target = materialize(target.select(F.col("a").alias("node"), F.least("a", "low").alias("to")))
        labels = materialize(
            labels.join(target.withColumnRenamed("node", "component"), "component", "left").select(
                "node", F.coalesce("to", "component").alias("component")
            )
        )
        for end in ("a", "b"):
            links = links.join(target.withColumnRenamed("node", end), end).drop(end)
            links = links.withColumnRenamed("to", f"{end}_to")
        links = links.select(F.col("a_to").alias("a"), F.col("b_to").alias("b")).where("a != b")
        links = materialize(links.distinct())
    return labels
