"""Removal of passages that other documents already hold.

Each text is cut into chunks where a gear rolling hash over its last words is a local minimum. Cuts
depend on nearby words only, so a passage is cut alike wherever it stands, and an insertion moves
none of the cuts beyond it. Chunks are compared by digest across the corpus: the document with the
smallest id keeps a chunk, and in the others every run of such chunks that is long enough to be a
passage is taken out. Short common phrases and repeats inside one document stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featherlens.llm.words import Block, blocks, mix, powers
from featherlens.workdir import materialize

GEAR_WORDS = 4
REACH = 3
PASSAGE_WORDS = 25

_PLACE = np.uint64(0xD6E8FEB86659FD93)
_CHUNKS = "doc_id bigint, digest bigint"


def run_remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its repeated passages taken out, and how much that was."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return remove_repeated_passages(docs.select("doc_id", "text"))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text, ...)`` without the passages that a document of smaller id holds too.

    Every row and column stays; ``removed_words`` (replaced if it exists) counts the words taken out
    of ``text``, and ``n_chars``, if there, follows a changed text. A full copy of ``PASSAGE_WORDS`` or more
    becomes empty. NULL and empty texts stay as they are.
    Rows that share a ``doc_id`` count as one document, and rows without a ``doc_id`` stay unchanged.
    """
    known = materialize(
        docs.select("doc_id", "text")
        .mapInArrow(_chunk_rows, _CHUNKS)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("latest"))
        .where("keeper < latest")
        .select("digest", "keeper")
    )
    repeats = (
        docs.select("doc_id", "text")
        .mapInArrow(_chunk_rows, _CHUNKS)
        .join(known, "digest")
        .where("doc_id > keeper")
        .groupBy("doc_id")
        .agg(F.collect_set("digest").alias("_repeats"))
    )
    names = [c for c in docs.columns if c != "removed_words"]
    marked = docs.select(names).join(materialize(repeats), "doc_id", "left").select(*names, "_repeats")
    schema = docs.select(names).schema.add("removed_words", T.LongType())
    cut = marked.mapInArrow(_without_repeats(names.index("text")), schema)
    if "n_chars" in names:
        length = F.when(F.col("removed_words") > 0, F.length("text")).otherwise(F.col("n_chars"))
        cut = cut.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return cut


def _chunks(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """First word of every chunk of the block, in order, and the chunks' digests.

    A chunk starts at each text's first word and wherever the gear hash is the lowest of the
    ``REACH`` words on either side. Equal hashes, as in one word repeated, start no chunk.
    """
    n = len(block.hashes)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    counts = np.diff(block.word_at)
    before = np.arange(n) - np.repeat(block.word_at[:-1], counts)
    after = np.repeat(counts, counts) - 1 - before
    gear = np.zeros(n, np.uint64)
    for k in range(GEAR_WORDS):
        gear[k:] += np.where(before[k:] >= k, block.hashes[: n - k] << np.uint64(k), np.uint64(0))
    gear = mix(gear)
    lowest = np.ones(n, bool)
    for k in range(1, REACH + 1):
        lowest[k:] &= (gear[k:] < gear[:-k]) | (before[k:] < k)
        lowest[:-k] &= (gear[:-k] < gear[k:]) | (after[:-k] < k)
    lowest[block.word_at[:-1][counts > 0]] = True
    starts = np.flatnonzero(lowest)
    sizes = np.diff(np.append(starts, n))
    place = np.arange(n) - np.repeat(starts, sizes)
    digests = np.add.reduceat(block.hashes * powers(_PLACE, int(sizes.max()))[place], starts)
    return starts, mix(digests + sizes.astype(np.uint64))


def _chunk_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document and distinct chunk digest of a block."""
    for batch in batches:
        for block in blocks(batch.column(1)):
            starts, digests = _chunks(block)
            rows = np.searchsorted(block.word_at, starts, "right") - 1 + block.first
            ids = batch.column(0).take(pa.array(rows))
            out = pa.RecordBatch.from_arrays([ids, pa.array(digests.view(np.int64))], ["doc_id", "digest"])
            yield out.filter(ids.is_valid())


def _without_repeats(text: int):
    """A task function that cuts the digests in the last column out of column ``text``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            repeats = batch.column(batch.num_columns - 1)
            texts, removed = batch.column(text).to_pylist(), np.zeros(batch.num_rows, np.int64)
            marked = np.flatnonzero(repeats.is_valid().to_numpy(zero_copy_only=False))
            for row in marked.tolist():
                known = repeats[row].values.to_numpy()
                (block,) = blocks(batch.column(text).slice(row, 1))
                texts[row], removed[row] = _cut_text(block, known.view(np.uint64))
            columns = batch.columns[:-1]
            columns[text] = pa.array(texts, batch.column(text).type)
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(removed)], [*batch.schema.names[:-1], "removed_words"]
            )

    return cut


def _cut_text(block: Block, known: np.ndarray) -> tuple[str, int]:
    """The block's single text without its runs of known chunks, and the number of words removed."""
    starts, digests = _chunks(block)
    edges = np.append(starts, len(block.hashes))
    repeated = np.concatenate([[False], np.isin(digests, known), [False]])
    begins = edges[np.flatnonzero(repeated[1:] & ~repeated[:-1])]
    ends = edges[np.flatnonzero(repeated[:-1] & ~repeated[1:])]
    long = ends - begins >= PASSAGE_WORDS
    kept, at, raw = [], 0, block.data.tobytes()
    for begin, end in zip(begins[long].tolist(), ends[long].tolist()):
        kept.append(raw[at : block.starts[begin]])
        at = int(block.starts[end]) if end < len(block.starts) else len(raw)
    kept.append(raw[at:])
    return b"".join(kept).decode(), int((ends - begins)[long].sum())
