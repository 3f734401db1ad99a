"""Choice of the rows that a text classifier may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featherlens.workdir import materialize

FOLDS = 3
HELD_OUT = 1


def held_out() -> Column:
    """True for the third of all documents that no classifier learns from; NULL ids are held out."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    return F.coalesce(fold == HELD_OUT, F.lit(True))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``(label, text)`` of up to ``most`` labelled documents that are not held out.

    The choice follows a hash of the id, so it is the same on every run. Ids are chosen first, and only
    the chosen texts are read.
    """
    chosen = labels.where(~held_out() & F.col(label).isNotNull())
    chosen = chosen.groupBy("doc_id").agg(F.max(label).alias("label"))
    chosen = materialize(chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    texts = docs.where("text IS NOT NULL").select("doc_id", "text")
    return materialize(texts.join(chosen, "doc_id").select("label", "text"))
