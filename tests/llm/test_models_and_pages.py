"""Classifiers by held-out accuracy, and the main text of made-up pages."""

from __future__ import annotations

import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from corpus_pipeline import STAGES
from featherlens.llm import toxicity
from featherlens.llm.languages import fit_languages, predict_languages
from featherlens.llm.main_text import extract_main_text
from featherlens.llm.packing import token_bytes
from featherlens.llm.toxicity import Machine, _scores, drop_toxic, fit_toxicity, score_toxicity
from featherlens.workdir import materialize
from tests.llm.rows import documents, odd_rows, prose

WORDS = {
    "en": "the house of which they thought was near this river with those three other things".split(),
    "de": "das haus an welches sie dachten war nahe bei diesem fluss mit jenen drei anderen dingen".split(),
    "fr": "la maison dont ils pensaient que elle était près de cette rivière avec ces trois autres choses".split(),
    "es": "la casa en que ellos pensaban estaba cerca de este río con aquellas tres otras cosas".split(),
}


def held(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_languages_are_told_apart_in_held_out_texts(spark):
    rng = random.Random(2)
    rows, want = None, {}
    for n, (lang, words) in enumerate(WORDS.items()):
        texts = {1000 * n + i: " ".join(rng.choices(words, k=rng.randint(5, 40))) for i in range(60)}
        want |= dict.fromkeys(texts, lang)
        part = documents(spark, texts, lang=lang)
        rows = part if rows is None else rows.union(part)
    model = fit_languages(rows)
    got = {r.doc_id: r for r in predict_languages(rows.drop("lang"), model).collect()}
    assert {i: r.held_out for i, r in got.items()} == {i: held(i) for i in want}
    tested = [got[i].lang_pred == want[i] for i in want if held(i)]
    assert sum(tested) >= 0.95 * len(tested)
    odd = {(r.doc_id, r.lang_pred == "und", 0 <= r.score <= 1) for r in predict_languages(documents(spark, odd_rows()), model).collect()}
    assert {i for i, unknown, _ in odd if unknown} == {None, 1, 2, 3} and all(ok for *_, ok in odd)
    untrained = predict_languages(rows, fit_languages(documents(spark, [])))
    assert {r.lang_pred for r in untrained.collect()} == {"und"}


def test_toxic_texts_are_found_among_held_out_ones(spark):
    rng = random.Random(4)
    # Invented insults stand for real ones.
    insults = ["grobnik", "snurfel", "blattig"]
    texts, labels = {}, []
    for i in range(600):
        words = prose(i, 40).split()
        if i % 5 == 0:
            words.insert(rng.randrange(40), rng.choice(insults))
        texts[i] = " ".join(words)
        labels.append((i, int(i % 5 == 0), "x"))
    docs, marks = documents(spark, texts), spark.createDataFrame(labels, "doc_id bigint, toxic int, text string")
    machine = fit_toxicity(docs, marks)
    got = {r.doc_id: r for r in score_toxicity(docs, machine).collect()}
    right = [got[i].predicted == toxic for i, toxic, _ in labels if held(i)]
    assert sum(right) >= 0.97 * len(right)
    kept = drop_toxic(docs, marks)
    assert kept.columns == docs.columns and 460 <= kept.count() <= 500
    scores = score_toxicity(documents(spark, odd_rows()), machine).collect()
    assert len(scores) == len(odd_rows()) and all(0 <= r.score <= 1 for r in scores)
    assert fit_toxicity(docs, marks.limit(0)) is None
    assert {r.score for r in score_toxicity(docs, None).collect()} == {0.0}


@pytest.mark.parametrize("case", ["unless", "crossed"])
def test_toxicity_of_words_depends_on_others(spark, case):
    """Invented words: an insult is harmless if quoted; two names are insulting with one of two verbs each."""
    rng = random.Random(6)
    texts, labels = {}, []
    for i in range(1500):
        words, toxic = prose(i, 30).split(), False
        if case == "unless":
            insult, quoted = rng.random() < 0.4, rng.random() < 0.4
            words += ["grobnik"] * insult + ["quoted"] * quoted
            toxic = insult and not quoted
        elif i % 2:
            name, verb = rng.choice(["grobnik", "snurfel"]), rng.choice(["blattig", "mokkeru"])
            words += [name, verb]
            toxic = (name == "grobnik") == (verb == "blattig")
        rng.shuffle(words)
        texts[i] = " ".join(words)
        labels.append((i, int(toxic)))
    docs = documents(spark, texts)
    machine = fit_toxicity(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int"))
    got = {r.doc_id: r.predicted for r in score_toxicity(docs, machine).collect()}
    right = [got[i] == toxic for i, toxic in labels if held(i)]
    assert sum(right) >= 0.97 * len(right)


def page(body: str) -> str:
    return f"<html><head><title>T</title><style>p{{}}</style></head><body>{body}</body></html>"


def test_main_text_of_pages(spark):
    article = "<article><header><h1>A &amp; B</h1></header><p>One <b>two\n three<br>four<p>five</p></article>"
    around = "<nav><a>Home</a></nav>{}<div class='cookie-notice'>Ok?</div><form>Go</form><footer>&copy;</footer>"
    pages = [
        (1, "http://a.example/1", page(around.format(article))),
        (2, "http://a.example/2", None),
        (3, None, "<p>plain &lt;text&gt; 1 < 2"),
        (4, "http://a.example/4", page("<script>var a = '<p>no</p>';</script><!-- no --><div>yes</div>")),
        (5, "http://a.example/5", page("<article>x<section id='comments'><p>nice</p></section></article>")),
    ]
    # On one host, a branch without a telling name repeats on all pages, and another one differs.
    for i in range(10, 30):
        body = f"<div class=x1>Read our rules.</div><div class=x2><p>{prose(i, 9)}</p></div>"
        pages.append((i, f"https://b.example/{i}", page(body)))
    frame = spark.createDataFrame([(*p, "z") for p in pages], "page_id bigint, url string, html string, host string")
    got = {r.page_id: r for r in extract_main_text(frame).collect()}
    assert got[1].text == "A & B\nOne two three four\nfive"
    assert (got[2].text, got[2].n_chars) == ("", 0)
    assert got[3].text == "plain <text> 1 < 2"
    assert got[4].text == "yes"
    assert got[5].text == "x"
    assert all(got[i].text == prose(i, 9) for i in range(10, 30))
    assert extract_main_text(frame.limit(0)).count() == 0


def test_copied_pages_keep_their_text(spark):
    rules = "<div class=x1>Read our rules.</div>"
    pages, want = [], {}
    for i in range(40):
        text = prose(0 if i < 30 else i, 20)
        # One host has plain pages; on the other, all articles share a long section and differ in a short one.
        pages.append((i, f"http://plain.example/{i}", page(f"<div class=x2><div class=x3><p>{text}</div></div>{rules}")))
        parts = f"<section class=a><p>{prose(1, 50)}</section><section class=b><p>{text}</section>"
        pages.append((100 + i, f"http://parts.example/{i}", page(f"<div class=x2><article>{parts}</article></div>{rules}")))
        want |= {i: text, 100 + i: f"{prose(1, 50)}\n{text}"}
    got = extract_main_text(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == want


def test_names_around_the_text_do_not_drop_it(spark):
    text, extra = prose(1, 40), prose(2, 90)
    bodies = [
        f"<div class='layout has-sidebar'><article>{text}</article></div>",
        f"<div class='no-sidebar'><p>{text}</div><div class='site-footer'>{extra}</div>",
        f"<article class='post comments-open'>{text}<div class='comments-area'>{extra}</div></article>",
        f"<div id=widget><p>{text}</div><nav>{extra}</nav>",
        f"<div class='sidebar'><main>{text}</main></div>",
        f"<div class=x><p>{text}</div><div class='cookie-notice'>{extra}</div><div id='comments'>{extra}</div>",
        f"<article>{text}</article><section class='related-posts'><article>{prose(3, 9)}</article></section>",
    ]
    pages = [(i, f"http://{i}.example/", page(body)) for i, body in enumerate(bodies)]
    got = extract_main_text(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == dict.fromkeys(range(len(bodies)), text)


def test_pipeline_stages_chain(spark, data_root):
    tables = f"{data_root}/sf0.01"  # the smallest tables have too few toxic texts to learn from
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for number, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, tables)
        assert number == len(STAGES) - 1 or docs.columns == columns
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] == sizes[3] > 0 and sizes[5] > 0


def test_toxicity_learns_with_one_python_worker_per_task(spark, monkeypatch, capsys):
    def explained(df):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(toxicity, "materialize", explained)
    texts = [(i, prose(i, 20) + " grobnik" * (i % 4 == 0)) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in texts], "doc_id bigint, toxic int")
    assert fit_toxicity(documents(spark, texts), labels) is not None
    plans = capsys.readouterr().out.split("== Physical Plan ==")[1:]
    assert max(plan.count("MapInArrow") + plan.count("EvalPython") for plan in plans) == 1


def peak_mb(run) -> float:
    tracemalloc.start()
    try:
        run()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_memory_of_scores_does_not_grow_with_the_terms():
    terms = np.arange(1, 60_001, dtype=np.uint64)
    machine = Machine(terms, np.ones(len(terms)), np.ones((len(terms), 4)), 0.0)
    texts = pa.array(["one two three"] * 2000)
    _scores(machine, texts)
    assert peak_mb(lambda: _scores(machine, texts)) < 50


def test_texts_are_tokenized_in_small_blocks():
    from featherlens.llm.packing import Encoder

    encode, known = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), {}
    texts = pa.array(["the house was near this river " * 200] * 1500)
    assert peak_mb(lambda: [None for _ in token_bytes(texts, encode, known)]) < 35
