"""Small document tables, made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, digest string, size string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    parts = ("tha", "er", "on", "lin", "re", "mo", "sti", "ka", "ve", "du")
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words))


def documents(spark, texts: dict[int | None, str | None] | list[tuple], lang="en", source="a"):
    """A documents table with two extra columns whose names the operators use themselves."""
    pairs = list(texts.items()) if isinstance(texts, dict) else texts
    rows = [(i, t, lang, source, None if t is None else len(t), "x", "y") for i, t in pairs]
    return spark.createDataFrame(rows, SCHEMA)


def odd_rows() -> list[tuple]:
    """NULLs, empty and blank texts, a very long one, one long word, and repeated rows."""
    long = prose(1, 30_000)
    return [
        (None, None),
        (1, None),
        (2, ""),
        (3, " \n\t "),
        (4, long),
        (5, "x" * 100_000),
        (6, "é ß 中文 🙂"),
        (7, prose(7, 60)),
        (7, prose(7, 60)),
        (None, prose(8, 60)),
        (9, prose(8, 60)),
    ]
