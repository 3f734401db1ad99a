"""Packing of tokenized documents into training sequences of fixed length.

Documents are tokenized once. Their pieces, described by a few numbers each, are dealt at random to
shards, and each shard is packed by the sum-of-squares rule: a piece goes where the squared numbers of
open sequences per remaining gap add up to the least, so no gap size piles up. Longest pieces go first.
A shard leaves a few sequences open at its end, out of thousands.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featherlens.llm.words import numbered, text_buffers
from featherlens.llm.worker import kept_in_worker
from featherlens.workdir import materialize

LENGTH = 2048
END_ID = 0
SHARD_PIECES = 1 << 14
#: Python workers outlive the job, and what they keep is missing elsewhere. These hold it to some 100 MB.
KNOWN_WORDS = 1 << 18
BLOCK_BYTES = 1 << 20

_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def run_pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document stands in the packed sequences."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def pack_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per piece of ``docs(doc_id, text, ...)``: the piece, and its sequence and offset there.

    A document is its token ids and a closing 0; NULL and empty texts are that 0 alone. Documents of up
    to 2048 ids stay whole, longer ones are cut every 2048 ids. Repeated rows and NULL ids are packed
    like any other. An empty table gives no rows. Other columns are ignored.
    """
    pieces = docs.select("doc_id", "text").mapInArrow(_tokenized(tokenizer_file), _PIECES)
    pieces = materialize(pieces)
    shards = max(1, -(-pieces.count() // SHARD_PIECES))
    shard = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards))
    return (
        pieces.withColumn("shard", shard)
        .groupBy("shard")
        .applyInPandas(_pack_shard, f"{_PIECES}, sequence_id bigint, offset bigint")
    )


class Encoder:
    """The tokenizer of a file, with a shorter way for words of nothing but lower-case letters."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._model = self._tokenizer.model

    def __call__(self, texts: list[str]):
        return self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    def letters(self, word: str) -> bytes:
        """The ids of a word that neither normalization nor splitting would change."""
        return array("I", [token.id for token in self._model.tokenize(word)]).tobytes()


def _word_ids(words: list[bytes], encode: Encoder) -> Iterator[tuple[bytes, bytes]]:
    """Each word with its ids.

    Encoding one line with a bar between words is quicker than encoding them one by one. A bar alone is
    one token, which no word without a bar yields; words that hold one are encoded by themselves.
    """
    barred, plain = [], []
    for word in words:
        if word.isalpha() and word.islower():
            yield word, encode.letters(word.decode())
        elif b"|" in word:
            barred.append(word)
        else:
            plain.append(word)
    line, bar, *others = encode([b" | ".join(plain).decode(), "|", *[word.decode() for word in barred]])
    ids = np.array(line.ids, "<u4")
    ends = 4 * np.append(np.flatnonzero(ids == bar.ids[0]), len(ids))
    raw, at = ids.tobytes(), 0
    for word, end in zip(plain, ends.tolist()):
        yield word, raw[at:end]
        at = end + 4
    for word, found in zip(barred, others):
        yield word, np.array(found.ids, "<u4").tobytes()


def _ids_of(words: list[bytes], encode: Encoder, known: dict[bytes, bytes]) -> list[bytes]:
    """The ids of every word; ``known`` keeps those seen before."""
    if len(known) > KNOWN_WORDS:
        known.clear()
    known.update(_word_ids(list(set(words).difference(known)), encode))
    return list(map(known.__getitem__, words))


def token_bytes(texts: pa.Array, encode: Encoder, known: dict[bytes, bytes]) -> Iterator[bytes]:
    """The little-endian 32-bit token ids of each text.

    The tokenizer never joins characters across white space, so a text's ids are those of its words in a
    row. It ignores case, and separates a single comma or full stop from the word before it, so the words are taken in lower
    case and without these. Only distinct words meet the tokenizer. Texts that
    may hold the tokenizer's special tokens, which are read as written, are only cut at spaces and line feeds.
    """
    at, data = text_buffers(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + BLOCK_BYTES, "right")) - 1)
        yield from _block_tokens(data[at[first] : at[last]], at[first : last + 1] - at[first], encode, known)
        first = last


def _block_tokens(data: np.ndarray, text_at: np.ndarray, encode: Encoder, known: dict[bytes, bytes]) -> Iterator[bytes]:
    n = len(data)
    low = np.frombuffer(data.tobytes().lower(), np.uint8)
    space = np.ones(n + 1, bool)
    space[:n] = (low == ord(" ")) | (low == ord("\n"))
    begins, closes = np.zeros(n + 1, bool), np.zeros(n + 1, bool)
    begins[text_at] = True
    closes[text_at[1:][text_at[1:] > 0] - 1] = True
    stop = np.zeros(n + 1, bool)
    # Unsigned bytes: what lies before "a" or "0" is far beyond them.
    plain = (low[:-1] - np.uint8(ord("a")) < 26) | (low[:-1] - np.uint8(ord("0")) < 10)
    stop[1:n] = ((low[1:] == ord(".")) | (low[1:] == ord(","))) & plain
    stop[:n] &= ~begins[:n] & (space[1:] | closes[:n])
    before = np.append(True, space[:n])
    starts = np.flatnonzero(~space & (begins | before[: n + 1] | stop))
    ends = np.flatnonzero(~space[:n] & (closes[:n] | space[1:] | stop[1:])) + 1
    words, distinct = numbered(ends - starts, low[~space[:n]])
    ids = _ids_of(distinct, encode, known)
    words, word_at = words.tolist(), np.searchsorted(starts, text_at).tolist()
    special = np.searchsorted(text_at, np.flatnonzero((data[:-1] == 60) & (data[1:] == 124)), "right") - 1
    special = set(special.tolist())
    for row in range(len(text_at) - 1):
        if row in special:
            own = data[text_at[row] : text_at[row + 1]].tobytes().replace(b"\n", b" ").split(b" ")
            yield b"".join(_ids_of(own, encode, known))
        else:
            yield b"".join(map(ids.__getitem__, words[word_at[row] : word_at[row + 1]]))


def _encoder(tokenizer_file: str) -> tuple[Encoder, dict[bytes, bytes]]:
    """The tokenizer and the ids of words it has seen, kept for all tasks of a Python worker."""
    return kept_in_worker(tokenizer_file, lambda: (Encoder(tokenizer_file), {}))


def _tokenized(tokenizer_file: str):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, known = _encoder(tokenizer_file)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows = []
            for row, ids in enumerate(token_bytes(batch.column(1), encode, known)):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * LENGTH)):
                    part = ids[at : at + 4 * LENGTH]
                    rows.append((row, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            row, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32))]
                + [pa.array(np.ascontiguousarray(x)) for x in (start, length, crc)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return pieces


def _pack_shard(pieces: pd.DataFrame) -> pd.DataFrame:
    pieces = pieces.sort_values(["length", "doc_id", "piece", "ids_crc32"], ascending=False)
    sequence, offset = sum_of_squares(pieces["length"].to_numpy(), LENGTH)
    pieces["sequence_id"] = pieces["shard"] * (1 << 32) + sequence
    pieces["offset"] = offset
    return pieces.drop(columns="shard")


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each item, placed in the given order.

    Of all gaps that hold the item, a new bin's included, it takes the one after which the sum over gap
    sizes of the squared number of open bins is lowest; among equals, the smallest gap.
    """
    counts = np.zeros(capacity + 1, np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    made = 0
    for i, length in enumerate(lengths.tolist()):
        # Taking a bin of gap g changes the sum by 2 * (counts[g - length] - counts[g] + 1); a bin that
        # becomes full leaves the sum, and a new one only enters it.
        after, before = counts[: capacity + 1 - length], counts[length:]
        change = np.where(before > 0, 2 * (after - before + 1), np.iinfo(np.int64).max)
        if before[0] > 0:
            change[0] = 1 - 2 * before[0]
        if length < capacity:
            change[-1] = 2 * after[-1] + 1
        gap = length + int(change.argmin()) if change.min() < np.iinfo(np.int64).max else capacity
        if gap == capacity:
            number, made = made, made + 1
        else:
            number = open_bins[gap].pop()
            counts[gap] -= 1
        bins[i], offsets[i] = number, capacity - gap
        if gap > length:
            open_bins[gap - length].append(number)
            counts[gap - length] += 1
    return bins, offsets
