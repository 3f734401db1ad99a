"""Mixing of document sources to target weights.

Words are dealt to sources in equal blocks by the Sainte-Lague method: the next block always goes to
the highest quotient weight / (2 * blocks held + 1). A source's blocks are then dealt to its shards in
the same way. Within a shard, documents stand in a seeded order, and the shard's quota is read from the
front of that line, starting over when it ends. Only ids, sources and sizes are shuffled for the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featherlens.workdir import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST = 2
BLOCK_WORDS = 32
SHARD_WORDS = 1 << 20
SEED = 20240229


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of all ``documents`` takes."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return mix_plan(docs).select("doc_id", "size", "source_size", "target", "taken")


def mix_plan(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """``(doc_id, copy, size, source_size, target, taken)`` for every row of ``docs``.

    Sources in code point order, NULL last, have the ``weights`` in turn and share ``share`` times all
    words; none takes more than ``MOST`` times its own words, and what it can't take goes to the others
    by weight. ``taken`` counts words with repeats. Texts without words, NULL included, have size and
    taken 0. ``copy`` numbers the rows of one ``doc_id``. Other columns are ignored.
    """
    rows = _numbered(docs)
    sources = materialize(_source_quotas(rows, weights, share))
    shard = F.pmod(F.xxhash64(F.lit(SEED), "doc_id"), "shards")
    placed = rows.join(sources, rows["source"].eqNullSafe(sources["name"]))
    placed = placed.withColumn("shard", shard).drop("source", "name")
    sizes = placed.groupBy("rank", "shard", "quota").agg(F.sum("size").alias("shard_size"))
    shards = materialize(
        _apportion(sizes, ["rank"], "shard", "shard_size", F.col("quota")).select(
            "rank",
            "shard",
            "shard_size",
            F.least(F.col("blocks") * BLOCK_WORDS, F.col("shard_size") * MOST).alias("wanted"),
        )
    )
    line = (
        Window.partitionBy("rank", "shard")
        .orderBy(F.xxhash64("doc_id", F.lit(SEED)), "doc_id", "copy")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rest = F.col("wanted") % F.col("shard_size") - (F.col("end") - F.col("size"))
    rounds = F.floor(F.col("wanted") / F.col("shard_size")) * F.col("size")
    taken = rounds + F.greatest(F.lit(0), F.least("size", rest))
    return (
        placed.withColumn("end", F.sum("size").over(line))
        .join(shards, ["rank", "shard"])
        .withColumn("taken", F.when(F.col("size") > 0, taken).otherwise(0).cast("bigint"))
        .select("doc_id", "copy", "size", "source_size", "target", "taken")
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus: ``docs`` with every text as often as the mix takes it.

    A text taken in part is cut after its last word taken, and ``n_chars``, if there, follows the cut.
    Documents of which nothing is taken are left out, but rows without words stay as they are.
    """
    plan = mix_plan(docs).where("taken > 0 OR size = 0")
    plan = plan.select(*[F.col(c).alias(f"_mix_{c}") for c in ("doc_id", "copy", "size", "taken")])
    keyed = _numbered(docs, keep=True)
    same = keyed["doc_id"].eqNullSafe(plan["_mix_doc_id"]) & (keyed["_copy"] == plan["_mix_copy"])
    whole = F.expr("array_repeat(_mix_size, cast(_mix_taken div greatest(_mix_size, 1) as int))")
    part = F.expr("filter(array(_mix_taken % greatest(_mix_size, 1)), w -> w > 0)")
    once = F.array(F.lit(0).cast("bigint"))
    words = F.when(F.col("_mix_size") == 0, once).otherwise(F.concat(whole, part))
    front = F.expr(
        r"regexp_extract(text, concat('^(?:[\\x20\\x09-\\x0D]*+[^\\x20\\x09-\\x0D]++){', _mix_words, '}+'), 0)"
    )
    mixed = keyed.join(plan, same).withColumn("_mix_words", F.explode(words))
    cut = F.col("_mix_words") < F.col("_mix_size")
    mixed = mixed.withColumn("text", F.when(cut, front).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        length = F.when(cut, F.length("text")).otherwise(F.col("n_chars"))
        mixed = mixed.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return mixed.select(docs.columns)


def _numbered(docs: DataFrame, keep: bool = False) -> DataFrame:
    """Rows numbered within their ``doc_id``: with all columns, or with the few that the plan needs."""
    copy = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.col("source").asc_nulls_last(), "_text_hash")
    )
    if keep:
        return docs.withColumn("_text_hash", F.xxhash64("text")).withColumn("_copy", copy)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    narrow = docs.select("doc_id", "source", size.alias("size"), F.xxhash64("text").alias("_text_hash"))
    return narrow.withColumn("copy", copy).drop("_text_hash")


def _source_quotas(rows: DataFrame, weights: tuple[int, ...], share: float) -> DataFrame:
    """One row per source: rank, size, target, quota in blocks, and number of shards."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    cycle = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") - 1) % len(weights) + 1)
    cap = F.col("source_size") * MOST
    fill = Window.orderBy(cap / F.col("weight"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    # Were all sources before this one in `fill` at their cap, this is what a unit of weight would get.
    # The value rises up to the last capped source and falls after it, so its maximum is the level.
    level = (F.col("total") - F.coalesce(F.sum(cap).over(fill), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(fill), F.lit(0))
    )
    sources = (
        rows.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("rank", F.row_number().over(order))
        .withColumn("weight", cycle)
        .withColumn("total", F.sum("source_size").over(everything) * F.lit(share))
        .withColumn("level", level)
        .withColumn("target", F.least(cap, F.col("weight") * F.max("level").over(everything)).cast("double"))
    )
    blocks = F.round(F.col("total") / BLOCK_WORDS)
    return _apportion(sources, [], "rank", "target", blocks).select(
        F.col("source").alias("name"),
        "rank",
        "source_size",
        "target",
        F.col("blocks").alias("quota"),
        F.greatest(F.lit(1), F.ceil(F.col("source_size") / SHARD_WORDS)).alias("shards"),
    )


def _apportion(rows: DataFrame, group: list[str], key: str, weight: str, seats: Column) -> DataFrame:
    """``rows`` plus ``blocks``: how many of the group's ``seats`` each row gets by highest quotients.

    No row ends further from its exact share than half the number of rows times its part of the
    weight, plus one half. Only quotients within that distance are ranked; the seats below are certain.
    """
    everyone = Window.partitionBy(*group)
    part = F.coalesce(F.try_divide(F.col(weight), F.sum(weight).over(everyone)), F.lit(0.0))
    ranked = (
        rows.withColumn("_seats", seats)
        .withColumn("_part", part)
        .withColumn("_slack", F.col("_part") * F.count("*").over(everyone) / 2 + 1)
        .withColumn("_sure", F.greatest(F.lit(0), F.floor(F.col("_part") * F.col("_seats") - F.col("_slack"))))
        .withColumn("_open", F.col("_seats") - F.sum("_sure").over(everyone))
        .withColumn("_held", F.explode(F.expr("sequence(_sure, cast(ceil(_part * _seats + _slack) as bigint))")))
    )
    quotient = F.col(weight) / (2 * F.col("_held") + 1)
    place = F.row_number().over(Window.partitionBy(*group).orderBy(quotient.desc(), key))
    won = (F.col("_won") <= F.col("_open")) & (F.col(weight) > 0)
    return (
        ranked.withColumn("_won", place)
        .groupBy(*rows.columns)
        .agg((F.min("_sure") + F.count_if(won)).cast("bigint").alias("blocks"))
    )
