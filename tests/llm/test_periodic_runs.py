"""Runs found by catchers equal those found by trying every start and period."""

from __future__ import annotations

import hashlib
import random

from featherlens.llm.periodic_runs import find_runs, run_digests
from tests.llm.rows import documents, odd_rows, prose


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every run by definition, for short texts."""
    n, found = len(words), {}
    for p in range(1, n // 4 + 1):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(6, 4 * p) and (i, j + p) not in found:
                found[i, j + p] = p
            i = j + 1
    return sorted((i, end - i, p) for (i, end), p in found.items())


def collapsed(words: list[str], runs) -> str:
    gone = {k for i, n, p in runs for k in range(i + p, i + n)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def thue_morse(n: int) -> list[str]:
    return ["ab"[bin(i).count("1") % 2] for i in range(n)]


def made_up_texts() -> list[str]:
    rng = random.Random(5)
    texts = [" ".join(rng.choices("ab", k=rng.randint(1, 60))) for _ in range(300)]
    for _ in range(200):
        parts = []
        for _ in range(rng.randint(1, 5)):
            parts += rng.choices("abcd", k=rng.randint(0, 9))
            unit = rng.choices("abc", k=rng.randint(1, 17))
            parts += (unit * 7)[: rng.randint(len(unit), 7 * len(unit))]
        texts.append(" ".join(parts))
    unit = prose(3, 301).split()
    texts.append(" ".join(prose(4, 77).split() + unit * 4 + unit[:5] + ["end"]))
    texts.append(" ".join(thue_morse(5000)))
    texts += ["x " * 3000, "a A a A a A a A", "a b " * 5, "é è é è é è é è"]
    return texts


def test_runs_equal_those_of_every_period(spark):
    texts = made_up_texts()
    rows = {r.doc_id: r for r in find_runs(documents(spark, dict(enumerate(texts)))).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in text.encode().split()]
        wanted = all_runs(words)
        assert [tuple(r) for r in rows[i].runs] == wanted, text[:200]
        assert rows[i].collapsed == collapsed(words, wanted)
    assert sum(len(r.runs) for r in rows.values()) > 200


def test_digests_name_the_longest_run(spark):
    text = "b b b b b b x a c a c a c a c a y d d d d d d"
    got = {r.doc_id: r for r in run_digests(find_runs(documents(spark, {1: text, 2: "no run", 3: None}))).collect()}
    assert tuple(got[1]) == (
        1, 3, 7, 9, 2, 4500, sha("0,6,1\n7,9,2\n17,6,1\n"), sha("b x a c y d"),
    )
    assert tuple(got[2]) == (2, 0, None, None, None, None, sha(""), sha("no run"))
    assert tuple(got[3]) == (3, 0, None, None, None, None, sha(""), sha(""))


def test_odd_rows(spark):
    rows = find_runs(documents(spark, odd_rows())).collect()
    assert len(rows) == len(odd_rows())
    assert {r.doc_id: r.collapsed for r in rows if r.doc_id in (1, 2, 3, 6)} == {1: "", 2: "", 3: "", 6: "é ß 中文 🙂"}
    assert all(not r.runs for r in rows)
    assert find_runs(documents(spark, [])).collect() == []


def test_a_million_equal_words(spark):
    (row,) = find_runs(documents(spark, {1: "so " * 1_000_000})).collect()
    assert [tuple(r) for r in row.runs] == [(0, 1_000_000, 1)]
    assert row.collapsed == "so"
