"""Toxicity scores from a factorization machine over hashed terms.

The model adds a weight per term and a learned interaction per pair of terms, so it can tell an insult
beside a mention of its target from either alone. Terms are hashes of words and of their first four and
five bytes, as insults are inflected. Kept are all terms that go with the label beyond chance, and then those that
change what one of these means: beside which it goes with the label clearly more, or less, than it does in all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featherlens.llm.training_rows import held_out, training_texts
from featherlens.llm.words import NO_LETTER, Block, beginnings, blocks
from featherlens.workdir import materialize

TRAINING_ROWS = 20_000
LEAST_TEXTS = 5
LEAST_SURPRISE = 4
#: Higher for pairs of terms, of which there are many more to be surprised by.
LEAST_PAIR_SURPRISE = 6
#: A term that goes with the label this often leaves nothing for others to change.
CERTAIN = 0.95
REJECT = 0.7


@dataclass
class Machine:
    """A fitted model: its terms in ascending order, and per term a weight and a vector of factors."""

    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    intercept: float

    def scores(self, texts: int, text: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Probability of the label for each of so many texts; ``text[i]`` holds the term at ``place[i]``."""

        def total(values: np.ndarray) -> np.ndarray:
            return np.bincount(text, values[place], texts)

        pairs = sum(total(factor) ** 2 - total(factor**2) for factor in self.factors.T)
        value = self.intercept + total(self.weights) + pairs / 2
        return 1 / (1 + np.exp(-np.clip(value, -500, 500)))


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out fold."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return score_toxicity(docs, fit_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Machine | None:
    """Learn from up to ``rows`` labelled texts; None where these don't hold both classes."""
    texts = training_texts(docs, labels, "toxic", rows)
    texts = texts.select(F.col("label").cast("double").alias("label"), "text")
    total, toxic = texts.agg(F.count("*"), F.sum("label")).first()
    if not toxic or toxic == total:
        return None
    seen = texts.mapInArrow(_term_rows, "label double, term bigint")
    seen = seen.groupBy("term").agg(F.count("*").alias("texts"), F.sum("label").alias("toxic"))
    surprise = _surprise(F.lit(toxic / total))
    telling = materialize(seen.where((F.col("texts") >= LEAST_TEXTS) & (surprise >= LEAST_SURPRISE)))
    # All of these come from the bounded number of texts to learn from.
    alone = {r.term: r.toxic / r.texts for r in telling.collect()}
    if not alone:
        return None
    # A rate near 0 or 1 comes from few texts, and would make any exception endlessly surprising.
    rate = F.least(F.greatest(F.col("toxic") / F.col("texts"), F.lit(0.01)), F.lit(0.99))
    rates = telling.select(F.col("term").alias("first"), rate.alias("rate"))
    unsure = [term for term, rate in alone.items() if rate < CERTAIN]
    pairs = texts.mapInArrow(_pair_rows(_sorted_terms(unsure)), "label double, first bigint, term bigint")
    pairs = pairs.groupBy("first", "term").agg(F.count("*").alias("texts"), F.sum("label").alias("toxic"))
    changing = pairs.where(F.col("texts") >= LEAST_TEXTS).join(F.broadcast(rates), "first")
    changing = changing.where(F.abs(_surprise(F.col("rate"))) >= LEAST_PAIR_SURPRISE).select("term").distinct()
    terms = _sorted_terms({*alone, *(r.term for r in changing.collect())})
    # There are many terms, of which a text has few. Spark makes the sparse vectors itself, since a second Python function
    # in the same task would need a second Python worker, which outlives the job with all the memory it has taken.
    present = texts.mapInArrow(_presence(terms), "label double, places array<int>")
    present = present.select("label", F.col("places").cast("array<string>").alias("places"))
    vectors = CountVectorizerModel.from_vocabulary([str(place) for place in range(len(terms))], "places", "features")
    present = materialize(vectors.transform(present).select("label", "features"))
    machine = FMClassifier(factorSize=4, regParam=1e-4, stepSize=0.1, maxIter=150, seed=7)
    fitted = machine.fit(present)
    return Machine(terms, fitted.linear.toArray(), fitted.factors.toArray(), fitted.intercept)


def _surprise(rate: Column) -> Column:
    """By how many standard deviations ``toxic`` of ``texts`` is off what ``rate`` lets expect."""
    return (F.col("toxic") - F.col("texts") * rate) / F.sqrt(F.col("texts") * rate * (1 - rate))


def _sorted_terms(terms: Iterable[int]) -> np.ndarray:
    return np.sort(np.array(list(terms), np.int64).view(np.uint64))


def score_toxicity(docs: DataFrame, machine: Machine | None) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs(doc_id, text, ...)``.

    NULL texts score like empty ones. Without a machine every score is 0. Repeated rows score alike, and
    other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(_scores(machine, batch.column(2)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], scores], ["doc_id", "held_out", "score"])

    rows = docs.select("doc_id", held_out().alias("held_out"), "text")
    scored = rows.mapInArrow(score, "doc_id bigint, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= REJECT).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text scores ``REJECT`` or more; all columns stay."""
    machine, text = fit_toxicity(docs, labels), docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(machine, batch.column(text)) < REJECT))

    return docs.mapInArrow(clean, docs.schema)


def _terms(block: Block) -> np.ndarray:
    """Term hashes of the block's words, one row per word."""
    return np.stack([block.hashes, beginnings(block, 4), beginnings(block, 5)], 1)


def _term_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1), NO_LETTER):
            terms = _terms(block)
            texts = range(block.last - block.first)
            own = [np.unique(terms[block.word_at[row] : block.word_at[row + 1]]) for row in texts]
            rows = np.repeat(np.arange(block.first, block.last), [len(x) for x in own])
            found = pa.array(np.concatenate(own).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), found], ["label", "term"])


def _pair_rows(telling: np.ndarray):
    """A task function that pairs each of the ``telling`` terms in a text with all its terms.

    Both are beginnings of five bytes only. The other forms of the same words would say the same nine times over.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for label, terms in _term_lists(batches):
            first = np.intersect1d(terms, telling, assume_unique=True)
            if len(first):
                pairs = [np.repeat(first, len(terms)), np.tile(terms, len(first))]
                columns = [pa.array(np.full(len(pairs[0]), label)), *[pa.array(x.view(np.int64)) for x in pairs]]
                yield pa.RecordBatch.from_arrays(columns, ["label", "first", "term"])

    return rows


def _term_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[float, np.ndarray]]:
    """Label and distinct beginnings of five bytes of every text."""
    for batch in batches:
        labels = batch.column(0).to_numpy()
        for block in blocks(batch.column(1), NO_LETTER):
            terms = beginnings(block, 5)
            for row in range(block.last - block.first):
                yield labels[block.first + row], np.unique(terms[block.word_at[row] : block.word_at[row + 1]])


def _present(block: Block, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the terms the block's texts hold: a text and the place of a term for each, in this order.

    A text holds few of the many terms, so no matrix of texts and terms is made.
    """
    found = _terms(block)
    place = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
    word, kind = np.nonzero(terms[place] == found)
    text = np.searchsorted(block.word_at, word, "right") - 1
    return np.divmod(np.unique(text * len(terms) + place[word, kind]), len(terms))


def _presence(terms: np.ndarray):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1), NO_LETTER):
                text, place = _present(block, terms)
                offsets = np.searchsorted(text, np.arange(block.last - block.first + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(offsets, place.astype(np.int32))
                labels = batch.column(0).slice(block.first, block.last - block.first)
                yield pa.RecordBatch.from_arrays([labels, lists], ["label", "places"])

    return rows


def _scores(machine: Machine | None, texts: pa.Array) -> np.ndarray:
    scores = np.zeros(len(texts))
    if machine is not None:
        for block in blocks(texts, NO_LETTER):
            scores[block.first : block.last] = machine.scores(block.last - block.first, *_present(block, machine.terms))
    return scores
