"""Near-duplicate texts and vectors against brute force over all pairs."""

from __future__ import annotations

import random

import numpy as np

from featherlens.llm.similar_texts import PART_SETS, drop_similar, similar_documents
from featherlens.llm.similar_vectors import nearest_lattice_points, similar_vectors
from tests.llm.rows import documents, odd_rows, prose


def shingles(text: str | None) -> set:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(ids: list, linked) -> dict:
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if label[b] < label[a] and linked(a, b):
                    label[a], changed = label[b], True
    return label


def edited(text: str, rng: random.Random, edits: int) -> str:
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = "edit" + str(rng.randrange(1000))
    return " ".join(words)


def test_components_equal_brute_force(spark):
    rng = random.Random(5)
    texts = {}
    for group in range(12):
        base = prose(group, rng.choice([4, 12, 60, 300]))
        for copy in range(6):
            texts[group * 10 + copy] = edited(base, rng, rng.choice([0, 1, 2, 4]))
    sets = {i: shingles(t) for i, t in texts.items()}
    want = components(
        list(texts), lambda a, b: 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    )
    got = {r.doc_id: r for r in similar_documents(documents(spark, texts)).collect()}
    assert {i: r.component_id for i, r in got.items()} == want
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}


def test_odd_documents(spark):
    got = [tuple(r) for r in similar_documents(documents(spark, odd_rows())).collect()]
    same = {None: None} | {i: i for i in range(1, 10)}
    want = [(i, len(shingles(t)), 9 if i is None and t else same[i]) for i, t in odd_rows()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert similar_documents(documents(spark, [])).count() == 0


def test_one_document_of_a_group_stays(spark):
    docs = documents(spark, {1: prose(1, 50), 2: prose(1, 50), 3: prose(2, 50), 4: None})
    kept = drop_similar(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]


def test_one_row_of_a_group_stays_whatever_its_id(spark):
    near = prose(6, 100)
    rows = [(1, prose(1, 50))] * 3  # repeated rows
    rows += [(2, prose(1, 50)), (2, prose(2, 50))]  # an id shared by a copy and a text of its own
    rows += [(None, prose(3, 50))] * 2 + [(None, prose(1, 50)), (None, prose(4, 50)), (5, prose(4, 50))]
    rows += [(None, near), (None, near + " end"), (7, None), (7, None)]
    kept = drop_similar(documents(spark, rows)).select("doc_id", "text").collect()
    got = sorted((tuple(r) for r in kept if r.text not in (near, near + " end")), key=repr)
    want = [(1, prose(1, 50)), (2, prose(2, 50)), (None, prose(3, 50)), (5, prose(4, 50)), (7, None), (7, None)]
    assert got == sorted(want, key=repr)
    assert len(kept) == len(want) + 1


def test_nearest_lattice_point_has_no_closer_neighbour():
    x = np.random.default_rng(0).normal(size=(200, 8))
    first, second = nearest_lattice_points(x)
    for points in (first, second):
        parity = points % 2
        assert ((parity == parity[:, :1]).all(axis=1)).all()
        assert (points.sum(axis=1) % 4 == 0).all()
    near, far = (((2 * x - p) ** 2).sum(axis=1) for p in (first, second))
    assert (near <= far).all() and (near <= 4).all()


def test_vectors_equal_brute_force_and_odd_vectors_stay_alone(spark):
    rng = np.random.default_rng(3)
    rows = []
    for group in range(40):
        base = rng.normal(size=32)
        for copy in range(5):
            rows.append((len(rows), [float(v) for v in base + rng.normal(size=32) * 0.1 * (copy > 1)], group % 3))
    good = len(rows)
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [float("inf")] * 32]
    rows += [(good + i, v, 1) for i, v in enumerate(odd)] + [(good + 10, rows[0][1], None)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id bigint, embedding array<float>, label int, digest string")
    got = {r.vec_id: r for r in similar_vectors(frame).collect()}
    x = np.array([r[1] for r in rows[:good]], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows[:good]])
    linked = (x @ x.T >= 0.98) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(linked, False)
    found = sum(got[i].n_links for i in range(good))
    assert 0.98 * linked.sum() <= found <= linked.sum()
    assert all(got[i].n_links <= linked[i].sum() for i in range(good))
    for i in range(good, len(rows)):
        row = got[rows[i][0]]
        assert (row.n_links, row.component_id, row.kept) == (0, row.vec_id, True)
    assert similar_vectors(frame.limit(0)).count() == 0


def test_chained_vectors_are_one_component(spark):
    rng = np.random.default_rng(6)
    vectors = []
    for _ in range(40):
        x, y = np.linalg.qr(rng.normal(size=(32, 2)))[0].T
        # Next neighbours have a cosine of 0.994, the others less than 0.98.
        vectors += [np.cos(0.11 * step) * x + np.sin(0.11 * step) * y for step in range(6)]
    order = rng.permutation(len(vectors)).tolist()
    rows = [(i, vectors[at].tolist(), 1) for i, at in enumerate(order)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    got = {r.vec_id: r for r in similar_vectors(frame).collect()}
    x = np.array([r[1] for r in rows])
    linked = x @ x.T >= 0.98
    want = components(list(got), lambda a, b: linked[a, b])
    assert len(set(want.values())) == 40
    assert {i: r.component_id for i, r in got.items()} == want
    assert {i for i, r in got.items() if r.kept} == set(want.values())


def test_many_short_texts_are_compared_in_bounded_parts(spark):
    """Texts that differ in their last word form one group, of which no task compares more than two parts."""
    start = prose(1, 13)
    texts = {i: f"{start} w{i}" for i in range(2 * PART_SETS + 500)} | {-1: prose(2, 13)}
    rows = similar_documents(documents(spark, texts)).groupBy("component_id").count().collect()
    assert {r.component_id: r["count"] for r in rows} == {0: len(texts) - 1, -1: 1}
