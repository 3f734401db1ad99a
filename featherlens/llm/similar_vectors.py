"""Near-duplicate embeddings, found by hashing to points of the E8 lattice.

Each of ``TABLES`` random projections takes a unit vector to eight dimensions, where it is rounded to
the nearest lattice point and to the runner-up, so that neighbouring cells are probed too. Vectors with
a common cell meet, and their cosine is verified in double precision. Equal vectors are compared once,
as one class. ``tests`` measure the recall against brute force.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featherlens.llm.components import connected_components
from featherlens.llm.words import mix
from featherlens.workdir import materialize

LEAST_COSINE = 0.98
TABLES = 12
SCALE = 1.0
PART_VECTORS = 1 << 10
SEED = 8

_VECTOR = "digest bigint, cells array<bigint>, vector array<double>"


def run_similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table."""
    return similar_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))


def similar_vectors(rows: DataFrame) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``rows(vec_id, embedding, label, ...)``.

    Vectors of one label and one length are linked when their cosine is 0.98 or more. Vectors that are
    NULL, empty or zero, hold a NULL or non-finite component, or have no label link with nothing.
    Repeated rows link with each other. Other columns are ignored.
    """
    vectors = F.col("embedding").cast("array<double>")
    usable = F.forall(vectors, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = usable & F.exists(vectors, lambda x: x != 0) & F.col("label").isNotNull()
    digest = F.when(usable, F.xxhash64("label", vectors))
    keyed = rows.select("vec_id", digest.alias("digest"), F.col("label").cast("string").alias("label"), vectors.alias("vector"))
    ids = materialize(keyed.select("vec_id", "digest"))
    classes = ids.where("digest IS NOT NULL").groupBy("digest")
    classes = materialize(classes.agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")))
    distinct = keyed.where("digest IS NOT NULL").join(
        classes.select("digest", F.col("first_id").alias("vec_id")), ["digest", "vec_id"], "left_semi"
    )
    hashed = materialize(
        distinct.select("digest", F.xxhash64("label").alias("label"), "vector")
        .mapInArrow(_lattice_cells, _VECTOR)
        .dropDuplicates(["digest"])
        .join(classes.select("digest", "copies"), "digest")
    )
    links = materialize(_links(hashed))
    direct = links.groupBy("a").agg(F.sum("n").alias("n")).withColumnRenamed("a", "digest")
    components = connected_components(links.where("b IS NOT NULL")).withColumnRenamed("node", "digest")
    of_class = materialize(
        classes.join(components, "digest", "left")
        .join(direct, "digest", "left")
        .select(
            "digest",
            "first_id",
            F.coalesce("component", "digest").alias("component"),
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    lowest = of_class.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_class = materialize(of_class.join(lowest, "component").select("digest", "n_links", "component_id"))
    component = F.coalesce("component_id", "vec_id")
    return ids.join(of_class, "digest", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def nearest_lattice_points(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows of eight numbers: the nearest E8 point and the runner-up, both doubled to be integers.

    E8 is D8, the integer points with an even sum, together with D8 moved by one half in every
    coordinate. Each half offers its nearest point and that with the second cheapest rounding.
    """
    points, costs = [], []
    for shift in (0.0, 0.5):
        near = np.rint(x - shift)
        off = x - shift - near
        step = np.where(off >= 0, 1, -1)
        price = 1 - 2 * np.abs(off)
        order = np.argsort(price, axis=1)
        rows, odd = np.arange(len(x)), near.sum(axis=1) % 2 != 0
        base = (off**2).sum(axis=1)
        first, second = order[:, 0], order[:, 1]
        for choice in range(2):
            point, cost = near.copy(), base.copy()
            # An odd sum needs one coordinate rounded the other way, an even one none or two.
            one = first if choice == 0 else second
            point[rows[odd], one[odd]] += step[rows[odd], one[odd]]
            cost[odd] += price[rows[odd], one[odd]]
            if choice:
                for pick in (first, second):
                    point[rows[~odd], pick[~odd]] += step[rows[~odd], pick[~odd]]
                    cost[~odd] += price[rows[~odd], pick[~odd]]
            points.append(2 * (point + shift))
            costs.append(cost)
    ranked = np.argsort(np.stack(costs, 1), axis=1)
    found = np.stack(points, 1)
    rows = np.arange(len(x))
    return found[rows, ranked[:, 0]], found[rows, ranked[:, 1]]


def _lattice_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column(2)
        sizes = lists.value_lengths().to_numpy()
        for size in np.unique(sizes).tolist():
            own = batch.filter(pa.array(sizes == size))
            vectors = own.column(2).flatten().to_numpy().reshape(-1, size)
            vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
            unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            label = own.column(1).to_numpy().view(np.uint64)
            cells = []
            for table in range(TABLES):
                projection = np.random.default_rng([SEED, table, size]).normal(size=(size, 8)) * SCALE
                for point in nearest_lattice_points(unit @ projection):
                    code = mix(label + np.uint64(table + TABLES * size))
                    for axis in range(8):
                        code = mix(code ^ point[:, axis].astype(np.int64).view(np.uint64))
                    cells.append(code.view(np.int64))
            cells = np.stack(cells, 1)
            at = np.arange(len(unit) + 1, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    own.column(0),
                    pa.ListArray.from_arrays(at * cells.shape[1], cells.ravel()),
                    pa.ListArray.from_arrays(at * size, unit.ravel()),
                ],
                ["digest", "cells", "vector"],
            )


def _links(hashed: DataFrame) -> DataFrame:
    """``(a, n, b)``: vectors that class ``a`` links with in one comparison, and one class for all it reaches.

    All classes with a common cell meet in the group of the lowest digest in it. A large group is dealt
    into parts, and each two parts are compared by one task. Two classes may meet in several groups;
    every class brings the list of its groups, and a pair counts in the first that both are in.
    """
    cells = hashed.select("digest", F.explode(F.array_distinct("cells")).alias("cell"))
    pivots = cells.groupBy("cell").agg(F.min("digest").alias("pivot"), F.count("*").alias("n"))
    pivots = materialize(pivots.where("n > 1").select("cell", "pivot"))
    members = materialize(cells.join(pivots, "cell").groupBy("digest").agg(F.collect_set("pivot").alias("groups")))
    met = members.select("digest", F.explode("groups").alias("pivot"))
    sizes = met.groupBy("pivot").agg(F.count("*").alias("n")).where("n > 1")
    sizes = materialize(sizes.select("pivot", F.ceil(F.col("n") / PART_VECTORS).alias("parts")))
    own, other = F.pmod(F.xxhash64("digest"), "parts"), F.col("other")
    return (
        met.join(sizes, "pivot")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("pivot", "digest", own.alias("own"), F.least(own, other).alias("low"), F.greatest(own, other).alias("high"))
        .join(members, "digest")
        .join(hashed.select("digest", "copies", "vector"), "digest")
        .groupBy("pivot", "low", "high")
        .applyInArrow(_compare, "a bigint, n bigint, b bigint")
    )


def _compare(table: pa.Table) -> pa.Table:
    digests, part = table["digest"].to_numpy(), table["own"].to_numpy()
    pivot, low, high = (table[name][0].as_py() for name in ("pivot", "low", "high"))
    lists = table["vector"].combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    width = int(sizes.max())
    vectors = np.zeros((len(sizes), width))
    vectors[np.arange(width)[None, :] < sizes[:, None]] = lists.flatten().to_numpy()
    linked = (vectors @ vectors.T >= LEAST_COSINE) & (sizes[:, None] == sizes[None, :])
    np.fill_diagonal(linked, False)
    if low != high:
        linked &= part[:, None] != part[None, :]
    groups = table["groups"].combine_chunks()
    owner = np.repeat(np.arange(len(sizes)), groups.value_lengths().to_numpy())
    earlier = groups.flatten().to_numpy()
    owner, earlier = owner[earlier < pivot], earlier[earlier < pivot]
    names, codes = np.unique(earlier, return_inverse=True)
    shared = np.bincount(codes, minlength=len(names))[codes] > 1
    names, codes = np.unique(codes[shared], return_inverse=True)
    for begin in range(0, len(names), 1 << 12):
        has = np.zeros((len(sizes), 1 << 12), np.float32)
        own = (codes >= begin) & (codes < begin + (1 << 12))
        has[owner[shared][own], codes[own] - begin] = 1
        linked &= (has @ has.T) == 0
    found = linked.any(axis=1)
    counts = linked @ table["copies"].to_numpy()
    # Classes linked through others only must get one label too, so labels spread until they are stable.
    label = np.arange(len(sizes))
    while True:
        lower = np.minimum(label, np.where(linked, label[None, :], len(sizes)).min(axis=1))
        lower = lower[lower]
        if (lower == label).all():
            break
        label = lower
    return pa.table({"a": digests[found], "n": counts[found].astype(np.int64), "b": digests[label[found]]})
