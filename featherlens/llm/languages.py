"""Language identification in two steps: the language family first, then the language within it.

Both steps let linear support vector machines vote, one for each two classes. Features are the shares
of hashed letter trigrams in the text. Machines are trained by Spark on a bounded sample; predicting
takes one look-up per letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featherlens.llm.training_rows import held_out, training_texts
from featherlens.llm.words import BLOCK_BYTES, text_buffers
from featherlens.workdir import materialize

TRAINING_ROWS = 6_000
SLOTS = 1 << 11
UNKNOWN = "und"

#: Families of closely related languages, by ISO 639-1 code. Other codes form one more family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}

#: One linear machine: the class on its positive side, the other class, slot weights, intercept.
Machine = tuple[str, str, np.ndarray, float]

_PLAIN = np.arange(256, dtype=np.uint32)
_PLAIN[65:91] += 32
_PLAIN[[b for b in range(128) if not chr(b).isalpha()]] = 32


def run_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from those outside the held-out fold."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return predict_languages(docs, fit_languages(docs))


def family(language: str) -> str:
    return next((name for name, codes in FAMILIES.items() if language in codes), "other")


def fit_languages(docs: DataFrame, rows: int = TRAINING_ROWS) -> dict[str, list]:
    """Learn from up to ``rows`` texts with a ``lang``.

    The result maps each family, and ``""`` for the families themselves, to its classes and machines.
    """
    texts = training_texts(docs, docs, "lang", rows)
    shares = materialize(texts.mapInArrow(_trigram_shares, "label string, shares array<float>"))
    languages = sorted(r[0] for r in shares.select("label").distinct().collect())
    members: dict[str, list[str]] = {}
    for language in languages:
        members.setdefault(family(language), []).append(language)
    vectors = shares.select("label", array_to_vector("shares").alias("features"))
    of_family = F.create_map(*[F.lit(x) for lang in languages for x in (lang, family(lang))]) if languages else None
    model = {"": [sorted(members), _machines(vectors, sorted(members), of_family)]}
    for name, codes in members.items():
        model[name] = [codes, _machines(vectors, codes, None)]
    return model


def _machines(vectors: DataFrame, classes: list[str], rename) -> list[Machine]:
    """A linear support vector machine for each two of the classes."""
    found = []
    name = F.col("label") if rename is None else rename[F.col("label")]
    for one, other in combinations(classes, 2):
        rows = vectors.withColumn("_class", name).where(F.col("_class").isin(one, other))
        rows = rows.select("features", (F.col("_class") == one).cast("double").alias("label"))
        fitted = LinearSVC(maxIter=30, regParam=0.01).fit(rows)
        found.append((one, other, fitted.coefficients.toArray().astype(np.float32), fitted.intercept))
    return found


def predict_languages(docs: DataFrame, model: dict[str, list]) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score)`` for every row of ``docs(doc_id, text, ...)``.

    ``score`` is the share of confidence, 0 to 1, of the weakest decision on the way. A text that is
    NULL or without letters is ``und`` with score 0, as is every text if nothing could be learned.
    """
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select("doc_id", held_out().alias("held_out"), F.when(letters, F.col("text")).alias("text"))
    return rows.mapInArrow(_predict(model), "doc_id bigint, held_out boolean, lang_pred string, score double")


def _trigrams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For parts of a column: first row, slot of each trigram, and where each text's trigrams begin.

    Each text is read between two spaces, so every letter is in a trigram and none spans two texts.
    """
    at, data = text_buffers(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + BLOCK_BYTES, "right")) - 1)
        own = at[first : last + 1] - at[first]
        begins = own + 2 * np.arange(len(own))
        padded = np.full(begins[-1] + 2, 32, np.uint32)
        rows = np.repeat(np.arange(len(own) - 1), np.diff(own))
        padded[np.arange(own[-1]) + 2 * rows + 1] = _PLAIN[data[at[first] : at[last]]]
        slots = (padded[:-2] * np.uint32(0x9E3779B1) + padded[1:-1] * np.uint32(0x85EBCA77)) ^ (
            padded[2:] * np.uint32(0xC2B2AE3D)
        )
        slots = (slots * np.uint32(0x27D4EB2F)) >> np.uint32(21)
        yield first, slots, begins
        first = last


def _trigram_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, slots, begins in _trigrams(batch.column(1)):
            for row in range(len(begins) - 1):
                counts = np.bincount(slots[begins[row] : begins[row + 1]], minlength=SLOTS)
                shares = pa.array([(counts / counts.sum()).astype(np.float32)])
                label = batch.column(0).slice(first + row, 1)
                yield pa.RecordBatch.from_arrays([label, shares], ["label", "shares"])


def _predict(model: dict[str, list]):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
            known = batch.column(2).is_valid().to_numpy(zero_copy_only=False)
            for first, slots, begins in _trigrams(batch.column(2)) if model[""][0] else ():
                rows = slice(first, first + len(begins) - 1)
                families, sure = _vote(*model[""], slots, begins)
                for name in set(families):
                    languages, surer = _vote(*model[name], slots, begins)
                    own = known[rows] & (families == name)
                    names[rows][own] = languages[own]
                    scores[rows][own] = np.minimum(sure, surer)[own]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(names, pa.string()), pa.array(scores)],
                ["doc_id", "held_out", "lang_pred", "score"],
            )

    return predict


def _vote(classes: list[str], machines: list[Machine], slots: np.ndarray, begins: np.ndarray):
    """The class with the most confidence summed over its machines, and its mean confidence."""
    rows = len(begins) - 1
    votes = np.zeros((max(1, len(classes)), rows))
    for one, other, weights, intercept in machines:
        sums = np.add.reduceat(weights[slots], begins[:-1], dtype=np.float64)
        margin = sums / np.diff(begins) + intercept
        confidence = 1 / (1 + np.exp(-np.clip(2 * margin, -30, 30)))
        votes[classes.index(one)] += confidence
        votes[classes.index(other)] += 1 - confidence
    names = np.array(classes or [UNKNOWN], object)[votes.argmax(axis=0)]
    return names, votes.max(axis=0) / (len(classes) - 1) if len(classes) > 1 else np.ones(rows)
