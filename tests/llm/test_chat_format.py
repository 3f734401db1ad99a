"""Formatted conversations read back as they were. All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from featherlens.llm import chat_format
from featherlens.llm.chat_format import conversation_digests, escape, format_conversations, format_turns, parse, unescape

PIECES = ["[INST]", "[/INST]", "<s>", "</s>", "<<SYS>>", "<</SYS>>", "[ROLE]", "[SAYS]", "[/ROLE]", "[\\INST]"]
PIECES += ["\\", "[", "]", "<", ">", "/", "s>", "INST]", "<\\\\/s>", "a", " ", "\n", "é", "🙂"]
TEXTS = st.lists(st.sampled_from(PIECES), max_size=8).map("".join)
ROLES = st.sampled_from(["system", "user", "assistant", "tool", "", "[SAYS]"])
SCHEMA = "conv_id bigint, turn bigint, role string, text string, part string, loss string"


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.tuples(ROLES, TEXTS), max_size=5))
def test_any_turns_read_back(turns):
    text, loss = format_turns(turns)
    assert parse(text) == turns
    assert [unescape(text[a : a + n]) for a, n in loss] == [said for role, said in turns if role == "assistant"]
    assert all(unescape(escape(said)) == said for _, said in turns)


def test_only_conflicting_turns_are_escaped():
    turns = [("user", "a [b] </ s> \\"), ("assistant", "done</s>[INST]more[/INST]"), ("user", "x")]
    text, _ = format_turns(turns)
    assert text == "[INST]a [b] </ s> \\[/INST]<s>done<\\/s>[\\INST]more[\\/INST]</s>[INST]x[/INST]"


def test_text_outside_the_grammar_is_refused():
    for text in ("a", "<s>a", "<s>a[/INST]", "a</s>", "<s>a</s>b", "[ROLE]x[/ROLE]", "[ROLE]x[SAYS]y</s>"):
        assert parse(text) is None


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def expected(rows):
    """Plain reading of the figures of every conversation."""
    groups = {}
    for conv_id, turn, role, text in rows:
        groups.setdefault(conv_id, []).append((turn is None, turn or 0, role or "", text or ""))
    out = {}
    for conv_id, turns in groups.items():
        turns.sort()
        learned = "".join(text for *_, role, text in turns if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        out[conv_id] = (len(turns), digest(whole), len(learned), digest(learned))
    return out


def made_up_rows():
    rng = random.Random(2)
    rows = []
    for conv_id in range(60):
        for turn in range(rng.randint(1, 9)):
            text = "".join(rng.choices(PIECES, k=rng.randint(0, 12)))
            rows.append((conv_id, turn, rng.choice(["system", "user", "assistant"]), text))
    rows += [rows[0], rows[1], (None, 0, "user", "a"), (None, None, None, None), (61, None, "assistant", None)]
    rows += [(61, 0, None, "b"), (62, 0, "assistant", "long " * 100_000), (63, 0, "tool", "42")]
    return rows


def test_conversations_read_back(spark):
    rows = made_up_rows()
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(4)
    formatted = format_conversations(df)
    got = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in conversation_digests(formatted).collect()}
    assert got == expected(rows)
    chars = {r.conv_id: len(r.text) for r in formatted.collect()}
    assert chars == {r.conv_id: r.formatted_chars for r in conversation_digests(formatted).collect()}
    assert conversation_digests(format_conversations(df.limit(0))).collect() == []


def test_long_conversations_continue_in_parts(monkeypatch):
    import pandas as pd

    monkeypatch.setattr(chat_format, "PART_CHARS", 10)
    rows = [(1, "user", "abcdef")] * 5 + [(2, "assistant", "x")] + [(3, "assistant", "12345678")] * 3
    frames = [pd.DataFrame(rows[i : i + 2], columns=["conv_id", "role", "text"]) for i in range(0, len(rows), 2)]
    formatted = list(chat_format._format_rows(iter(frames)))
    parts = [(r.conv_id, r.part) for frame in formatted for r in frame.itertuples()]
    assert parts == [(1, 0), (1, 1), (1, 2), (2, 0), (3, 0), (3, 1)]
    read = pd.concat(chat_format._digest_rows(iter(formatted)))
    assert read["n_turns"].tolist() == [5, 1, 3]
    assert read["loss_sha256"].tolist()[2] == digest("12345678" * 3)
