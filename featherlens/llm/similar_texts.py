"""Documents whose word shingles overlap almost fully, found by an exact-verified Jaccard self-join.

The join follows the prefix principle: two sets that share most of their tokens also share one among
their rarest. Here the tokens are shingle hashes. Each distinct set is represented by its
``SAMPLE`` lowest hashes. A token found in one set only can link nothing, so most documents leave the
join as soon as tokens have been counted. The others are indexed by single tokens while these are
rare, and by combinations of two neighbouring tokens for the frequent class (more than ``FREQUENT``
sets), where a single token says little. Every candidate pair is then verified on whole sets.

Sets of up to ``0.8 * SAMPLE`` shingles are represented whole, and no pair of them can be missed. For
larger sets, a pair at the threshold shares fewer than half of the sampled hashes with a probability
below 1e-12.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featherlens.llm.components import connected_components
from featherlens.llm.words import blocks, mix, shingle_sets
from featherlens.workdir import materialize

SAMPLE = 128
FREQUENT = 1000
PERCENT = 80
PART_SHINGLES = 1 << 17
#: Two parts are compared by a matrix of their sets, so short texts must be counted too.
PART_SETS = 1 << 11


def run_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def similar_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs(doc_id, text, ...)``.

    Rows are linked when 100 * intersection >= 80 * union of their 5-word shingles (A-Z lower-cased);
    ``component_id`` is the smallest ``doc_id`` reachable by links. Texts without words, NULL
    included, have no shingles and link with nothing. Repeated rows are copies of each other. A NULL
    ``doc_id`` takes part, and gets a NULL component unless a linked row has an id. Other columns are
    ignored.
    """
    sets, reached = _grouped_sets(docs)
    lowest = materialize(reached.groupBy("component").agg(F.min("first_id").alias("component_id")))
    of_set = materialize(reached.join(lowest, "component").select("digest", "component_id"))
    return (
        sets.select("doc_id", "n_shingles", "digest")
        .join(of_set, "digest", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def drop_similar(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of similar documents, that of the smallest ``doc_id``.

    Columns stay as they are. Rows are told apart by ``doc_id`` and text: where a group's smallest id has
    several texts, that of the lowest hash stays, and of repeated rows any one. A row without an id
    stays if its group has no id. Rows without any word are all kept.
    """
    sets, reached = _grouped_sets(docs)
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    rows = materialize(
        sets.join(reached.select("digest", "component"), "digest")
        .groupBy("component", "doc_id", "text_hash")
        .agg(F.count("*").alias("copies"))
    )
    first = materialize(rows.groupBy("component").agg(F.min(rank).alias("first")))
    # Repeats of the row that stays leave with the others, and one of them comes back.
    ranked = rows.join(first, "component").withColumn("stays", rank == F.col("first"))
    gone = materialize(ranked.where("NOT stays OR copies > 1").select("doc_id", "text_hash", "stays"))
    repeated = gone.where("stays")
    kept = _matching(docs, gone, "left_anti")
    if repeated.isEmpty():
        return kept
    one = _matching(docs.withColumn(_HASH, F.xxhash64("text")), repeated, "left_semi")
    return kept.union(one.dropDuplicates(["doc_id", _HASH]).select(docs.columns))


_HASH = "__text_hash"


def _matching(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Rows of ``docs`` by whether their id, NULL included, and text are in ``keys(doc_id, text_hash)``."""
    keys = keys.select(F.col("doc_id").alias("__key_id"), F.col("text_hash").alias("__key_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("__key_id")) & (F.xxhash64("text") == F.col("__key_hash"))
    return docs.join(keys, same, how)


def _grouped_sets(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The shingle set of every row, and ``(digest, first_id, component)`` of sets that aren't alone."""
    docs = docs.select("doc_id", "text")
    hashed = docs.withColumn("text_hash", F.xxhash64("text"))
    sets = materialize(hashed.mapInArrow(_sampled_sets, _SAMPLED))
    classes = materialize(
        sets.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    )
    signatures = materialize(_signatures(sets, classes))
    links = _verified_links(docs, classes, signatures)
    components = connected_components(links).withColumnRenamed("node", "digest")
    reached = materialize(
        classes.join(components, "digest", "left")
        .where("copies > 1 OR component IS NOT NULL")
        .select("digest", "first_id", F.coalesce("component", "digest").alias("component"))
    )
    return sets, reached


_SAMPLED = "doc_id bigint, text_hash bigint, n_shingles bigint, digest bigint, tokens array<bigint>"


def _digests(tokens: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One 64-bit digest per set; the same sets have the same digest."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(tokens), dtype=np.uint64)])
    sizes = np.diff(at).astype(np.uint64)
    return mix(sums[at[1:]] - sums[at[:-1]] + sizes).view(np.int64)


def _sampled_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1)):
            tokens, at = shingle_sets(block)
            sizes = np.diff(at)
            kept = np.minimum(sizes, SAMPLE)
            ends = np.concatenate([[0], np.cumsum(kept)])
            rows = np.repeat(at[:-1] - ends[:-1], kept) + np.arange(ends[-1])
            sample = pa.ListArray.from_arrays(ends.astype(np.int32), tokens[rows].view(np.int64))
            ids, hashes = (batch.column(i).slice(block.first, block.last - block.first) for i in (0, 2))
            yield pa.RecordBatch.from_arrays(
                [ids, hashes, pa.array(sizes), pa.array(_digests(tokens, at)), sample],
                ["doc_id", "text_hash", "n_shingles", "digest", "tokens"],
            )


def _signatures(sets: DataFrame, classes: DataFrame) -> DataFrame:
    """``(signature, digest, n_shingles)`` of the distinct sets that can have a partner at all."""
    repeated = materialize(classes.where("copies > 1").select("digest", "first_id"))
    distinct = (
        sets.where("n_shingles > 0")
        .join(repeated, "digest", "left")
        .where("first_id IS NULL OR doc_id = first_id")
    )
    tokens = distinct.select("digest", "n_shingles", F.explode("tokens").alias("token"))
    shared = materialize(tokens.groupBy("token").count().where("count > 1"))
    least = F.when(
        F.col("n_shingles") * 100 <= SAMPLE * PERCENT, F.ceil(F.col("n_shingles") * PERCENT / 100)
    ).otherwise(SAMPLE // 2)
    return (
        tokens.join(shared, "token")
        .groupBy("digest", "n_shingles")
        .agg(F.collect_set(F.struct("token", "count")).alias("shared"))
        .where(F.size("shared") >= least)
        .withColumn("spare", F.least("n_shingles", F.lit(SAMPLE)) - least + 1)
        .mapInPandas(_index_terms, "signature bigint, digest bigint, n_shingles bigint")
    )


def _index_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Index terms of each set: its prefix in the order rare class, frequent class, then hash.

    ``spare`` is the length of the prefix that must meet any partner's; tokens of one set only come
    first in it and yield no term. When the prefix reaches the frequent class, it extends over all
    frequent tokens, and each two neighbours are one term: a partner that shares no rare token
    shares more than half of them, so some two neighbours stay together in both sets.
    """
    for frame in batches:
        terms, owners = [], []
        for row, (shared, size, spare) in enumerate(
            zip(frame["shared"], frame["n_shingles"], frame["spare"])
        ):
            pairs = sorted((t["token"], t["count"]) for t in shared)
            alone = min(size, SAMPLE) - len(pairs)
            rare = [t for t, n in pairs if n <= FREQUENT]
            found = rare[: max(0, spare - alone)]
            if spare - alone > len(rare):
                often = np.array([t for t, n in pairs if n > FREQUENT], np.int64).view(np.uint64)
                if len(often) == 1:
                    found.append(int(often[0]))
                found.extend(mix(often[:-1] + mix(often[1:])).view(np.int64).tolist())
            terms.extend(found)
            owners.extend([row] * len(found))
        own = frame.iloc[owners]
        yield pd.DataFrame(
            {"signature": terms, "digest": own["digest"].to_numpy(), "n_shingles": own["n_shingles"].to_numpy()}
        ).astype("int64")


def _verified_links(docs: DataFrame, classes: DataFrame, signatures: DataFrame) -> DataFrame:
    """``(a, b)``: enough links between digests of similar sets to connect all that are similar.

    Sets with a common signature meet in the group of the lowest digest that has it. A large group is
    dealt into parts of about ``PART_SHINGLES``, or ``PART_SETS`` of short texts, and each two parts are compared by
    one task.
    """
    pivots = materialize(
        signatures.groupBy("signature")
        .agg(F.min("digest").alias("pivot"), F.count("*").alias("sets"))
        .where("sets > 1")
        .select("signature", "pivot")
    )
    members = materialize(
        signatures.join(pivots, "signature").select("pivot", "digest", "n_shingles").distinct()
    )
    groups = materialize(
        members.groupBy("pivot")
        .agg(
            F.ceil(F.greatest(F.sum("n_shingles") / PART_SHINGLES, F.count("*") / PART_SETS)).alias("parts"),
            F.count("*").alias("sets"),
        )
        .where("sets > 1")
        .select("pivot", "parts")
    )
    own, other = F.pmod(F.xxhash64("digest"), "parts"), F.col("other")
    dealt = (
        members.join(groups, "pivot")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("pivot", "digest", F.least(own, other).alias("low"), F.greatest(own, other).alias("high"))
    )
    wanted = materialize(
        members.select("digest").distinct().join(classes, "digest").select("first_id").distinct()
    )
    full = materialize(
        docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")
        .mapInArrow(_whole_sets, "digest bigint, tokens array<bigint>")
        .dropDuplicates(["digest"])
    )
    return (
        dealt.join(full, "digest")
        .groupBy("pivot", "low", "high")
        .applyInArrow(_link_part, "a bigint, b bigint")
    )


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1)):
            tokens, at = shingle_sets(block)
            lists = pa.ListArray.from_arrays(at.astype(np.int32), tokens.view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(_digests(tokens, at)), lists], ["digest", "tokens"])


def _link_part(table: pa.Table) -> pa.Table:
    """Compare all sets of a group's part, or of two parts, and link each to the lowest it reaches."""
    table = table.combine_chunks()
    digests = table["digest"].to_numpy()
    lists = table["tokens"].combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values, codes = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    owners = np.repeat(np.arange(len(sizes)), sizes)
    often = np.bincount(codes)[codes] > 1
    codes, owners = codes[often], owners[often]
    order = np.argsort(codes, kind="stable")
    codes, owners = codes[order], owners[order]
    common = np.zeros((len(sizes), len(sizes)), np.float32)
    width = max(1, (1 << 22) // max(1, len(sizes)))
    for begin in range(0, len(values), width):
        lo, hi = np.searchsorted(codes, [begin, begin + width])
        if lo < hi:
            has = np.zeros((len(sizes), width), np.float32)
            has[owners[lo:hi], codes[lo:hi] - begin] = 1
            common += has @ has.T
    union = sizes[:, None] + sizes[None, :] - common
    linked = 100 * common >= PERCENT * union
    label = np.arange(len(sizes))
    while True:
        lower = np.where(linked, label[None, :], len(sizes)).min(axis=1)
        lower = np.minimum(label, lower)
        if (lower == label).all():
            break
        label = lower
    moved = label != np.arange(len(sizes))
    return pa.table({"a": digests[moved], "b": digests[label[moved]]})
