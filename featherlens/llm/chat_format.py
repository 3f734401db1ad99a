"""Chat turns written as one training text, checked by reading them back.

The template puts marks around every turn. A text that holds such a mark itself, by accident or to forge a turn,
would be read as something else. So every rendered text is parsed again with the template's grammar and
compared with its source; turns that come back changed are escaped, until all of them come back the same. Texts without
conflicts stay exactly as written.

Grammar: a conversation is a row of turns. A turn of a known role is that role's opening mark, a text and its
closing mark. Any other turn is ``[ROLE]``, the role's name, ``[SAYS]``, a text and ``[/ROLE]``. A text holds no
mark. An escaped mark has a backslash after its first character, and one more for each it had before.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
OTHER = ("[ROLE]", "[SAYS]", "[/ROLE]")
LEARNED = "assistant"
#: A longer conversation goes on in a next part, so that no row grows with a conversation.
PART_CHARS = 1 << 24

_ALL = [mark for pair in MARKS.values() for mark in pair] + list(OTHER)
_MARK = re.compile("|".join(map(re.escape, _ALL)))
_ESCAPED = re.compile("|".join(rf"(?<={re.escape(m[0])})\\+(?={re.escape(m[1:])})" for m in _ALL))
_TO_ESCAPE = re.compile("|".join(rf"(?<={re.escape(m[0])})(?=\\*{re.escape(m[1:])})" for m in _ALL))
_ROLES = {opening: (role, closing) for role, (opening, closing) in MARKS.items()}

Turn = tuple[str, str]


def format_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id, part, text, loss`` for every conversation of ``conversations(conv_id, turn, role, text, ...)``.

    Rows are taken by ``turn``, NULL last; rows of one ``turn`` by role and text. NULL roles and texts count as
    empty, repeated rows as turns of their own, and rows without ``conv_id`` as one conversation. ``loss`` lists where the
    texts of assistant turns stand in ``text``, as first code point and number of code points: what a model should learn to
    write. Conversations of more than ``PART_CHARS`` characters continue in further parts, which
    follow each other in the result; nearly all have part 0 alone. Other columns are ignored.
    """
    turns = conversations.select("conv_id", "turn", "role", "text")
    order = ["conv_id", F.col("turn").asc_nulls_last(), "role", "text"]
    return (
        turns.repartition("conv_id")
        .sortWithinPartitions(*order)
        .select("conv_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .mapInPandas(_format_rows, "conv_id bigint, part int, text string, loss array<struct<start:bigint,length:bigint>>")
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What :func:`format_conversations` wrote, read back: one row of sizes and digests per conversation.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn; ``loss_chars`` and ``loss_sha256`` the
    original text at the places that ``loss`` names. Takes the result as returned, with parts in a row.
    """
    return formatted.select("conv_id", "part", "text", "loss").mapInPandas(
        _digest_rows,
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint",
    )


def escape(text: str) -> str:
    return _TO_ESCAPE.sub(r"\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda found: found[0][1:], text)


def render(turn: Turn, escaped: bool) -> tuple[str, int, int]:
    """The turn between its marks, and where its text begins and ends there."""
    role, text = map(escape, turn) if escaped else turn
    if role in MARKS:
        opening, closing = MARKS[role]
    else:
        opening, closing = f"{OTHER[0]}{role}{OTHER[1]}", OTHER[2]
    return f"{opening}{text}{closing}", len(opening), len(opening) + len(text)


def parse(rendered: str) -> list[Turn] | None:
    """The turns of a rendered conversation; None if it doesn't follow the grammar."""
    turns, marks, at = [], _MARK.finditer(rendered), 0
    for mark in marks:
        if mark.start() != at:
            return None
        if mark[0] == OTHER[0]:
            says = next(marks, None)
            if says is None or says[0] != OTHER[1]:
                return None
            role, closing, begin = unescape(rendered[mark.end() : says.start()]), OTHER[2], says.end()
        elif mark[0] in _ROLES:
            (role, closing), begin = _ROLES[mark[0]], mark.end()
        else:
            return None
        end = next(marks, None)
        if end is None or end[0] != closing:
            return None
        turns.append((role, unescape(rendered[begin : end.start()])))
        at = end.end()
    return turns if at == len(rendered) else None


def format_turns(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """The turns as one text that parses back to them, and first place and length of every assistant text in it."""
    escaped = [False] * len(turns)
    while True:
        pieces = [render(turn, conflicts) for turn, conflicts in zip(turns, escaped)]
        text = "".join(piece for piece, _, _ in pieces)
        if parse(text) == turns:
            break
        # Only turns that don't come back by themselves are at fault for what follows them.
        changed = [parse(piece) != [turn] for turn, (piece, _, _) in zip(turns, pieces)]
        if not any(new and not old for new, old in zip(changed, escaped)):
            raise ValueError("escaped turns don't read back as they were")
        escaped = [new or old for new, old in zip(changed, escaped)]
    loss, at = [], 0
    for (role, _), (piece, begin, end) in zip(turns, pieces):
        if role == LEARNED:
            loss.append((at + begin, end - begin))
        at += len(piece)
    return text, loss


def _parts(frames: Iterable[pd.DataFrame]) -> Iterator[tuple[object, int, list[Turn]]]:
    """Conversation id, part number and turns of every part, from rows in order."""
    current, part, turns, chars = None, 0, [], 0
    for frame in frames:
        for conv_id, role, text in zip(frame["conv_id"].tolist(), frame["role"], frame["text"]):
            conv_id = None if pd.isna(conv_id) else int(conv_id)
            if turns and (conv_id != current or chars > PART_CHARS):
                yield current, part, turns
                part, turns, chars = (part + 1 if conv_id == current else 0), [], 0
            current = conv_id
            turns.append((role, text))
            chars += len(text)
    if turns:
        yield current, part, turns


def _format_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows, chars = [], 0
    for conv_id, part, turns in _parts(frames):
        text, loss = format_turns(turns)
        rows.append((conv_id, part, text, [{"start": start, "length": length} for start, length in loss]))
        chars += len(text)
        if chars > PART_CHARS:
            yield _frame(rows, ["conv_id", "part", "text", "loss"])
            rows, chars = [], 0
    yield _frame(rows, ["conv_id", "part", "text", "loss"])


def _digest_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    open_row = None
    for frame in frames:
        rows = []
        for conv_id, part, text, loss in frame.itertuples(index=False):
            if part == 0:
                if open_row:
                    rows.append(open_row.row())
                open_row = _Digest(None if pd.isna(conv_id) else int(conv_id))
            open_row.add(text, loss)
        yield _frame(rows, names)
    if open_row:
        yield _frame([open_row.row()], names)


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=names)
    return frame.astype({"conv_id": "Int64"})


class _Digest:
    """Running counts and digests of one conversation."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.turns = self.loss_chars = self.chars = 0
        self.all_text, self.loss_text = hashlib.sha256(), hashlib.sha256()

    def add(self, text: str, loss) -> None:
        for role, said in parse(text):
            self.turns += 1
            self.all_text.update(f"{role}\n{said}\n".encode())
        for span in loss:
            learned = unescape(text[span["start"] : span["start"] + span["length"]])
            self.loss_chars += len(learned)
            self.loss_text.update(learned.encode())
        self.chars += len(text)

    def row(self) -> tuple:
        digests = self.all_text.hexdigest(), self.loss_chars, self.loss_text.hexdigest()
        return self.conv_id, self.turns, *digests, self.chars
