"""Document fingerprints: the lowest ``KEPT`` hashes of a text's distinct word shingles.

Fingerprints of parts merge into that of the whole. Two of them estimate how much their texts overlap and
one how many distinct shingles its text has; up to ``KEPT`` shingles the estimates are exact. Everything
here is a column expression.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featherlens.llm.words import SHINGLE
from featherlens.workdir import materialize

KEPT = 128
RANGE_ROWS = 500
MOST_RANGES = 10_000


def run_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all ``documents`` before and after an edit, and how alike they are."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    rows = with_next(docs)
    moved = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), F.length("text") - moved), F.substring("next_text", F.lit(1), moved)
    )
    rows = with_fingerprint(rows.withColumn("edited", edited), "edited", "edited_sketch")
    return rows.select(
        "doc_id",
        F.length("text").cast("bigint").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text("sketch").alias("fingerprint"),
        as_text("edited_sketch").alias("edited_fingerprint"),
        resemblance("sketch", "edited_sketch").alias("near_edited"),
        resemblance("sketch", "next_sketch").alias("near_next"),
        distinct_shingles("sketch").alias("distinct_shingles"),
        containment("sketch", "edited_sketch").alias("contained_in_edited"),
    )


def with_fingerprint(rows: DataFrame, text: str, name: str) -> DataFrame:
    """``rows`` plus the fingerprint of column ``text`` as an ascending array of hashes.

    Case is ignored. A text of fewer than five words has one shingle, its whole word sequence. NULL and
    texts without words have an empty fingerprint.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), "")
    rows = rows.withColumn("_hashes", F.transform(words, lambda w: F.xxhash64(w)))
    size, hashes = F.size("_hashes"), F.col("_hashes")
    # The hashes are a column of their own and used several times, so they are computed once per row.
    rolled = F.transform(
        F.sequence(F.lit(0), size - SHINGLE),
        lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(SHINGLE)]),
    )
    few = F.when(size > 0, F.array(F.xxhash64(hashes))).otherwise(F.array().cast("array<bigint>"))
    shingles = F.when(size >= SHINGLE, rolled).otherwise(few)
    return rows.withColumn(name, F.slice(F.sort_array(F.array_distinct(shingles)), 1, KEPT)).drop("_hashes")


def merge(one: str, other: str) -> Column:
    """The fingerprint of two parts taken together."""
    return F.slice(F.sort_array(F.array_union(one, other)), 1, KEPT)


def resemblance(one: str, other: str) -> Column:
    """Estimated shared part of all distinct shingles of two texts; 1 for two without words."""
    union = merge(one, other)
    shared = F.size(F.array_intersect(F.array_intersect(one, other), union))
    return F.when(F.size(union) > 0, shared / F.size(union)).otherwise(1.0)


def distinct_shingles(sketch: str | Column) -> Column:
    """Estimated number of distinct shingles: their mean gap follows from the highest hash kept."""
    sketch = F.col(sketch) if isinstance(sketch, str) else sketch
    reach = (F.element_at(sketch, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(sketch) < KEPT, F.size(sketch).cast("double")).otherwise((KEPT - 1) / reach)


def containment(part: str, whole: str) -> Column:
    """Estimated part of the first text's distinct shingles that the second has too."""
    shared = resemblance(part, whole) * distinct_shingles(merge(part, whole))
    return F.least(F.lit(1.0), F.coalesce(F.try_divide(shared, distinct_shingles(part)), F.lit(1.0)))


def as_text(sketch: str) -> Column:
    """The fingerprint as 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def with_next(docs: DataFrame) -> DataFrame:
    """``(doc_id, text, sketch, next_text, next_sketch)``: each document beside the one after it.

    The order is descending ``doc_id``, NULL last, equal ids by text; after the last comes the first.
    NULL texts are empty. Each range of ids is ordered in one task and also gets the first document of
    the range below, so texts are shuffled once.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranges = min(MOST_RANGES, docs.agg(F.count("doc_id")).first()[0] // RANGE_ROWS + 1)
    shares = [i / ranges for i in range(1, ranges)]
    cuts = docs.select("doc_id").approxQuantile("doc_id", shares, 0.2 / ranges) if shares else []
    splits = [-float("inf"), *sorted({*cuts, 0.0}), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="_id", outputCol="_range", handleInvalid="keep")
    docs = ranged.transform(docs.withColumn("_id", F.col("doc_id").cast("double")))
    docs = docs.withColumn("_range", F.when(F.col("doc_id").isNull(), -1).otherwise(F.col("_range").cast("int")))
    heads = docs.groupBy("_range").agg(F.max("doc_id").alias("_head"))
    down = Window.orderBy(F.desc("_range"))
    below = F.lead(F.struct("_head")).over(down)
    around = F.first(F.struct("_head")).over(down.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    follows = heads.select("_range", F.coalesce(below, around)["_head"].alias("_head"))
    follows = materialize(follows.groupBy("_head").agg(F.collect_list("_range").alias("_also")))
    own = F.array(F.struct(F.lit(0).alias("after"), F.col("_range").alias("range")))
    also = F.transform("_also", lambda r: F.struct(F.lit(1).alias("after"), r.alias("range")))
    dealt = docs.join(follows, docs["doc_id"].eqNullSafe(follows["_head"]), "left").select(
        "doc_id", "text", F.explode(F.concat(own, F.coalesce(also, F.array().cast("array<struct<after:int,range:int>>")))).alias("_to")
    )
    line = Window.partitionBy("_to.range").orderBy("_to.after", F.desc_nulls_last("doc_id"), "text")
    sketched = with_fingerprint(dealt.repartition("_to.range"), "text", "sketch")
    return (
        sketched.withColumn("next_text", F.lead("text").over(line))
        .withColumn("next_sketch", F.lead("sketch").over(line))
        .where("_to.after = 0")
        .drop("_to")
    )
