"""Passages that repeat one word sequence over and over, as stuck generators and broken exports write them.

Texts are read word by word from left to right. For every power of two ``m``, each completed block of ``m``
words gets a catcher. Every word that arrives ends a suffix of ``m`` words, which is compared with the one
catcher that lies ``m`` to ``2m - 1`` words before it. A match of neighbouring blocks at the same distance ``p``
is a square, a sequence of ``p`` words written twice, and squares that continue each other merge into a run of
period ``p``. So every word costs one comparison per power of two, however long the text or the period.
Comparisons use numpy on the words of many texts at once; a separator that equals nothing ends each text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featherlens.llm.words import Block, blocks, mix, numbered

LEAST_REPEATS = 4
LEAST_WORDS = 6

_RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
_STEP = np.uint64(0x9E3779B97F4A7C15)


def find_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` for every row of ``docs(doc_id, text, ...)``.

    A run is a longest stretch of at least ``LEAST_WORDS`` words that repeats its first ``period`` words, the
    fewest possible, at least ``LEAST_REPEATS`` times. ``runs`` has them by start, then period, numbering words
    from 0. ``collapsed`` is the text with one space between words and without the repeats: of each run only
    the first ``period`` words stay. NULL and blank texts have no run and an empty ``collapsed``. Repeated rows and
    rows without a ``doc_id`` are treated like any other, and other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(_run_rows, f"doc_id bigint, runs {_RUNS}, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """One row of figures per row of :func:`find_runs`: its longest run and digests of runs and text.

    Of runs of equal length the first counts, then that of the smallest period. ``exponent_milli`` is how often the
    longest run repeats its period, in thousandths. Without runs its columns are NULL.
    """

    def rank(run: Column) -> Column:
        return F.struct((-run["length"]).alias("below"), run["start"].alias("start"), run["period"].alias("period"))

    def line(run: Column) -> Column:
        return F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))

    best = F.array_min(F.transform("runs", rank))
    lines = F.transform("runs", line)
    return found.select("doc_id", "runs", "collapsed", best.alias("best")).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        F.col("best.start").alias("start"),
        (-F.col("best.below")).alias("length"),
        F.col("best.period").alias("period"),
        F.floor(-1000 * F.col("best.below") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def _run_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1)):
            text, start, length, period = _block_runs(block)
            at = np.searchsorted(text, np.arange(block.last - block.first + 1))
            fields = [pa.array(x) for x in (start, length, period)]
            runs = pa.StructArray.from_arrays(fields, ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(block.first, block.last - block.first),
                    pa.ListArray.from_arrays(pa.array(at, pa.int32()), runs),
                    pa.array(_collapsed(block, at, start, length, period), pa.string()),
                ],
                ["doc_id", "runs", "collapsed"],
            )


def _collapsed(block: Block, at: np.ndarray, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> Iterator[str]:
    raw = block.data.tobytes()
    for row in range(len(at) - 1):
        words = raw[block.text_at[row] : block.text_at[row + 1]].split()
        if at[row] < at[row + 1]:
            kept = np.ones(len(words), bool)
            for run in range(at[row], at[row + 1]):
                kept[start[run] + period[run] : start[run] + length[run]] = False
            words = [words[i] for i in np.flatnonzero(kept)]
        yield b" ".join(words).decode()


def _stream(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The block's words as numbers, equal for equal words, with a number of its own after each text.

    Also returns where each text begins among them.
    """
    sizes = block.ends - block.starts
    inside = np.zeros(len(block.data) + 1, np.int8)
    inside[block.starts] += 1
    np.subtract.at(inside, block.ends, 1)
    letters = block.data[np.cumsum(inside[:-1], dtype=np.int8).view(bool)]
    words, distinct = numbered(sizes, letters)
    texts = np.arange(len(block.word_at) - 1)
    codes = np.insert(words, block.word_at[1:], len(distinct) + texts)
    return codes, block.word_at[:-1] + texts


def _block_runs(block: Block) -> tuple[np.ndarray, ...]:
    """Text, start, length and period of every run in the block, by text, start and period."""
    words, text_at = _stream(block)
    longest = int(np.diff(block.word_at).max())
    suffixes = mix(words.astype(np.uint64) * _STEP + _STEP)
    covered = np.zeros(len(words), np.int64)  # by word: where the known runs over it end
    found = []
    m = 1
    while LEAST_REPEATS * m <= longest:
        runs = [run for run in _squares(words, suffixes, covered, m) if run[1] - run[0] >= LEAST_REPEATS * run[2]]
        for start, end, period in runs:
            found.append((start, end - start, period))
            np.maximum(covered[start:end], end, out=covered[start:end])
        suffixes = mix(suffixes[:-m] * _STEP + suffixes[m:])
        m *= 2
    start, length, period = np.array(found, np.int64).reshape(-1, 3).T
    text = np.searchsorted(text_at, start, "right") - 1
    order = np.lexsort((period, start))
    order = order[length[order] >= LEAST_WORDS]
    return text[order], (start - text_at[text])[order], length[order], period[order]


def _squares(words: np.ndarray, suffixes: np.ndarray, covered: np.ndarray, m: int) -> Iterator[tuple[int, int, int]]:
    """Start, end and period of the merged squares with a period of ``m`` to ``2m - 1`` words.

    ``suffixes`` has a hash of the ``m`` words from each place on. Catchers inside a known run are left out, since
    what they catch there has that run's shorter period.
    """
    caught = np.repeat(suffixes[::m], m)[: len(suffixes) - m]
    ends = np.flatnonzero(suffixes[m:] == caught)
    catcher = ends // m
    fresh = covered[catcher * m] < ends + 2 * m
    catcher, period = catcher[fresh], (ends + m - catcher * m)[fresh]
    order = np.lexsort((catcher, period))
    catcher, period = catcher[order], period[order]
    new = np.append(True, (np.diff(period) != 0) | (np.diff(catcher) != 1))[: len(catcher)]
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(catcher)))
    # Beyond whole blocks, less than a block on either side can go on with the period.
    enough = (count + 2) * m - 2 >= (LEAST_REPEATS - 1) * period[first]
    for i, n in zip(first[enough].tolist(), count[enough].tolist()):
        p = int(period[i])
        start, end = int(catcher[i]) * m, (int(catcher[i]) + n) * m
        differs = words[end : end + m][: len(words) - end - p] != words[end + p : end + p + m]
        end += int(np.argmax(differs)) if differs.any() else len(differs)
        before = max(0, start - m)
        differs = (words[before:start] != words[before + p : start + p])[::-1]
        start -= int(np.argmax(differs)) if differs.any() else len(differs)
        yield start, end + p, p
