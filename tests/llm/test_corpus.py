"""Passages, mixing, packing, fingerprints and licenses on small made-up documents."""

from __future__ import annotations

import os
import textwrap
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from featherlens.llm.fingerprints import with_fingerprint, with_next
from featherlens.llm.license_wordings import WORDINGS
from featherlens.llm.licenses import find_licenses
from featherlens.llm.packing import _encoder, pack_documents, sum_of_squares, token_bytes
from featherlens.llm.repeated_passages import remove_repeated_passages
from featherlens.llm.source_mix import mix_documents, mix_plan
from tests.llm.rows import documents, odd_rows, prose


@pytest.fixture()
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_repeated_passage_stays_in_the_first_document_only(spark):
    passage = prose(99, 60)
    texts = {i: f"{prose(i, 40)} {passage} {prose(i + 50, 40)}" for i in range(1, 6)}
    texts |= {10: prose(10, 80), 11: prose(11, 30) + " " + prose(99, 8)}
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    for i in (1, 10, 11):
        assert (got[i].text, got[i].removed_words) == (texts[i], 0)
    for i in range(2, 6):
        assert 40 <= got[i].removed_words <= 60
        assert got[i].text.startswith(prose(i, 40)) and got[i].text.endswith(prose(i + 50, 40))
        assert got[i].n_chars == len(got[i].text)


def test_passages_of_odd_documents(spark):
    docs = documents(spark, odd_rows())
    got = sorted((r.doc_id or 0, r.text or "") for r in remove_repeated_passages(docs).collect())
    assert got == sorted((i or 0, t or "") for i, t in odd_rows())
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_mix_meets_targets_and_agrees_between_runs(spark):
    docs = documents(spark, {i: prose(i, 200) for i in range(60)}, source="a")
    docs = docs.union(documents(spark, {100 + i: prose(i, 150) for i in range(90)}, source="b"))
    docs = docs.union(documents(spark, {300 + i: prose(i, 50) for i in range(30)}, source=None))
    rows = mix_plan(docs).collect()
    assert sorted(rows) == sorted(mix_plan(docs.repartition(7)).collect())
    taken, sizes, targets = defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r["size"]
        taken[r.source_size] += r.taken
        sizes[r.source_size] += r["size"]
        targets[r.source_size] = r.target
    # Weights 3, 1 and 2 share 40,500 words; the first and last are full at twice their size.
    assert targets == {12_000: 24_000.0, 13_500: 13_500.0, 1_500: 3_000.0}
    assert all(abs(taken[s] - targets[s]) <= 64 for s in targets)
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(r.text.split()) for r in mixed.collect()) == sum(taken.values())


def test_mix_of_odd_documents(spark):
    docs = documents(spark, odd_rows())
    plan = mix_plan(docs).collect()
    assert len(plan) == len(odd_rows())
    assert all(r.taken == 0 for r in plan if r["size"] == 0)
    assert mix_documents(docs).where("text IS NULL").count() == 2
    assert mix_plan(documents(spark, [])).count() == 0
    assert mix_plan(documents(spark, {1: None})).first().target == 0


def test_pieces_are_the_tokenizers_ids_without_gaps(spark, tokenizer_file):
    from tokenizers import Tokenizer

    rows = [(i, prose(i, 40 * i)) for i in range(1, 60)] + odd_rows()
    rows += [(100, "It's 3.5 %  of\r\nthe THING, éẗ <|endoftext|>x")]
    packed = pack_documents(documents(spark, rows), tokenizer_file).collect()
    want = []
    for encoded, (doc_id, _) in zip(
        Tokenizer.from_file(tokenizer_file).encode_batch([t or "" for _, t in rows], add_special_tokens=False), rows
    ):
        ids = np.array([*encoded.ids, 0], "<u4")
        for at in range(0, len(ids), 2048):
            part = ids[at : at + 2048]
            want.append((doc_id, at // 2048, at, len(part), zlib.crc32(part.tobytes())))
    assert sorted((r[:5] for r in map(tuple, packed)), key=repr) == sorted(want, key=repr)
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= 1.05 * sum(r.length for r in packed) / 2048 + 1
    assert pack_documents(documents(spark, []), tokenizer_file).count() == 0


def test_sum_of_squares_places_where_the_sum_is_lowest():
    lengths = np.random.default_rng(1).integers(1, 21, 300)
    bins, offsets = sum_of_squares(lengths, 20)
    filled: dict[int, int] = {}
    for length, chosen, offset in zip(lengths.tolist(), bins.tolist(), offsets.tolist()):
        def total(number):
            gaps = [20 - f for f in (filled | {number: filled.get(number, 0) + length}).values()]
            return sum(gaps.count(g) ** 2 for g in set(gaps) if 0 < g < 20)

        options = [b for b, f in filled.items() if f + length <= 20] + [len(filled)]
        assert chosen in options and offset == filled.get(chosen, 0)
        assert total(chosen) == min(map(total, options))
        filled[chosen] = offset + length


def test_next_document_and_fingerprints(spark):
    texts = {i * i: prose(i, i) for i in range(1, 900)} | {1_000_000: None}
    rows = {r.doc_id: r for r in with_next(documents(spark, texts)).collect()}
    order = sorted(texts, reverse=True)
    assert len(rows) == len(texts)
    for here, there in zip(order, order[1:] + order[:1]):
        assert rows[here].next_text == (texts[there] or "")
        assert rows[here].next_sketch == rows[there].sketch
    assert with_next(documents(spark, odd_rows())).count() == len(odd_rows())
    assert with_next(documents(spark, [])).count() == 0
    again = with_fingerprint(documents(spark, {1: texts[400].upper()}), "text", "sketch").first()
    assert again.sketch == rows[400].sketch == sorted(set(again.sketch))
    assert rows[1_000_000].sketch == []


def test_licenses_tolerate_few_changed_words(spark):
    text = "\n".join(
        [
            prose(1, 12),
            "This work is licensed under the GNU General Public License, version 3.",
            "This piece is licensed under the GNU General Public License, version 3.",
            "A driving license is needed, and permission of the owner, to move this car.",
            "Licensed under the Apache License, Version 2.0.",
        ]
    )
    rows = sorted(find_licenses(documents(spark, {1: text, 2: None, 3: ""})).collect(), key=lambda r: r.start)
    assert [(r.license, r.differences) for r in rows] == [
        ("GPL-3.0-only", []),
        ("GPL-3.0-only", ["work > piece"]),
        ("Apache-2.0", []),
    ]
    assert all(text[r.start : r.start + r.n_chars] == r.statement for r in rows)
    assert find_licenses(documents(spark, odd_rows())).count() == 0


def test_licenses_are_found_across_lines_and_inside_paragraphs(spark):
    wrapped = {
        name: "\n".join(f" * {line}" for line in textwrap.wrap(WORDINGS[name][-1], 72))
        for name in ("MIT", "GPL-3.0-or-later", "BSD-3-Clause", "Apache-2.0")
    }
    texts = {i: f"{prose(i, 30)}\n{notice}\n{prose(i + 9, 30)}" for i, notice in enumerate(wrapped.values())}
    texts[10] = f"{prose(10, 25)}. Released under the MIT License. {prose(11, 25)}."
    texts[11] = "Code: licensed under the MIT License. Text: licensed under CC BY 4.0. Both are free."
    texts[12] = f"{prose(12, 9)} is licensed under the same license as {prose(13, 9)}."
    rows = sorted(find_licenses(documents(spark, texts)).collect(), key=lambda r: (r.doc_id, r.start))
    want = [*enumerate(wrapped), (10, "MIT"), (11, "MIT"), (11, "CC-BY-4.0")]
    assert [(r.doc_id, r.license) for r in rows] == want
    assert all(r.differences == [] for r in rows)
    assert all(texts[r.doc_id][r.start : r.start + r.n_chars] == r.statement for r in rows)


def test_every_license_is_told_from_its_relatives(spark):
    """Each wording alone, in a sentence, gives its own license, whatever others share most of its words."""
    cases = [(name, text) for name, texts in WORDINGS.items() for text in texts]
    docs = {i: f"{prose(i, 40)}. {text} {prose(i + 1, 40)}" for i, (_, text) in enumerate(cases)}
    found = {}
    for r in find_licenses(documents(spark, docs)).collect():
        found.setdefault(r.doc_id, []).append(r.license)
    assert {i: found.get(i) for i in docs} == {i: [name] for i, (name, _) in enumerate(cases)}


def test_restricted_texts_are_not_cleared(spark):
    # Made-up statements for the test.
    texts = {
        "Creative Commons Attribution-NonCommercial 4.0": ["CC-BY-NC-4.0"],
        "Creative Commons Attribution-NoDerivatives 4.0": ["CC-BY-ND-4.0"],
        "Creative Commons Attribution-ShareAlike 4.0": ["CC-BY-SA-4.0"],
        "Creative Commons Attribution-Non-Commercial-NoDerivs 3.0 license": ["CC-BY-NC-ND-3.0"],
        "Licensed under CC BY 4.0 NonCommercial.": [],
        "Licensed under CC-BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "licensed under the GNU Lesser General Public License, version 3": ["LGPL-3.0-only"],
        "licensed under the GNU General Public License, version 2 or any later version": ["GPL-2.0-or-later"],
        "// SPDX-License-Identifier: MIT": ["MIT"],
        "Licensed under the MIT License and CC BY-NC 4.0.": ["MIT", "CC-BY-NC-4.0"],
        "A license to drive, version 3, is permitted in the public domain.": [],
    }
    rows = find_licenses(documents(spark, dict(enumerate(texts)))).collect()
    got = {i: [r.license for r in sorted(rows, key=lambda r: r.start) if r.doc_id == i] for i in range(len(texts))}
    assert got == dict(enumerate(texts.values()))


def test_words_with_bars_get_the_tokens_of_the_whole_text(tokenizer_file):
    # Made-up texts for the test.
    texts = ["a | b || c <|endoftext|> x", "|", "", None, "|a|b| ||| <| |>", "don't stop. |", "x."]
    encode, _ = _encoder(tokenizer_file)
    whole = [np.array(e.ids, "<u4").tobytes() for e in encode([t or "" for t in texts])]
    assert list(token_bytes(pa.array(texts), encode, {})) == whole
