"""License statements in documents, recognized by how much a known wording helps to compress them.

Words such as "license" or "permission" mark places where a statement may stand. The block of text around such a
place is compressed with every known wording as dictionary. The wordings that save most are looked at first, and each
is confirmed by its exact differences: few words may differ, across lines and inside paragraphs, and what names the
license, its version and its restrictions must be the same on both sides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from featherlens.llm.license_wordings import WORDINGS

#: Of the bytes that a wording saves on itself, the share that it must save on a block. Much less than all, since
#: other statements in the block may have taught the compressor the same words. Of the shortest wordings a few bytes
#: are all there is, so these are always confirmed word by word.
LEAST_SAVING = 0.15
FEW_BYTES = 3
MOST_DIFFERING = 0.2
LEAST_WORDS = 4
BLOCK_WORDS = 480

#: Every wording has one of these.
_CUE = r"(?i)licen[sc]|permi(?:t|ss)|redistribut|free software|creative commons|public domain|\bcc0|\bcc[ -]by\b"
_CUE_WORD = re.compile(r"licen[sc]|permi(?:t|ss)|redistribut|^free$|^creative$|^public$|^cc0?$")
_WORD = re.compile(r"(?i)non-?commercial|no-?deriv\w*|share-?alike|cc0|\d+(?:\.\d+)*|[^\W\d_]+")
_CLOSING = re.compile(r"[^\w\s]*")
#: What a new line of a comment starts with.
_MARGIN = re.compile(r"\s*\n[\s#*/;%>|-]*")
_RESTRICTS = {"nc", "nd", "sa", "noncommercial", "noderivatives", "sharealike"}
#: Words that tell licenses apart, besides numbers; a passage with others is of another license.
_NAMING = _RESTRICTS | set(
    "affero apache bsd cc cc0 commons creative gnu gpl isc later lesser lgpl mit mozilla mpl unlicense zero".split()
)


def run_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License statements in all ``documents``."""
    return find_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def find_licenses(docs: DataFrame) -> DataFrame:
    """``(doc_id, license, start, n_chars, saving, differences, statement)`` per statement found.

    Statements of one text don't overlap. ``start`` counts code points from 0 and ``saving`` is the share
    of the statement's compressed size that the wording saves; ``differences`` lists the words changed. NULL and empty
    texts give no row, repeated rows give theirs again, and other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _find_rows,
        "doc_id bigint, license string, start bigint, n_chars bigint, saving double,"
        " differences array<string>, statement string",
    )


def _find_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    finder = _Finder()
    for batch in batches:
        batch = batch.filter(pc.match_substring_regex(batch.column(1), _CUE))
        found = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            found.extend((doc_id, *statement) for statement in finder.statements(text.as_py()))
        names = ["doc_id", "license", "start", "n_chars", "saving", "differences", "statement"]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.string()), pa.string()]
        columns = zip(*found) if found else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], names)


def _words(text: str) -> tuple[list[str], list[tuple[int, int]]]:
    """Words in one spelling, and where they stand."""
    found = [(m[0].lower().replace("-", ""), m.span()) for m in _WORD.finditer(text)]
    words = [re.sub(r"^noderiv.*", "noderivatives", re.sub(r"(?<=\d)\.0$", "", word)) for word, _ in found]
    return words, [span for _, span in found]


def _names(words: list[str], numbers: bool) -> list[str]:
    return [word for word in words if word in _NAMING or (numbers and word[0].isdigit())]


class _Wording:
    def __init__(self, license: str, text: str, plain):
        import zstandard as zstd

        self.license, self.words = license, _words(text)[0]
        self.numbers = any(word[0].isdigit() for word in self.words)
        self.names = _names(self.words, self.numbers)
        data = " ".join(self.words).encode()
        known = zstd.ZstdCompressionDict(data, dict_type=zstd.DICT_TYPE_RAWCONTENT)
        self.primed = zstd.ZstdCompressor(level=3, dict_data=known, write_content_size=False)
        self.most = len(plain.compress(data)) - len(self.primed.compress(data))

    def changes(self, own: list[str]) -> list[str] | None:
        """The words changed in ``own``, or None if it names another license or differs too much."""
        if len(own) < LEAST_WORDS or _names(own, self.numbers) != self.names:
            return None
        pairs = SequenceMatcher(None, self.words, own, autojunk=False).get_opcodes()
        changed = [(self.words[a:b], own[c:d]) for kind, a, b, c, d in pairs if kind != "equal"]
        if sum(max(len(a), len(b)) for a, b in changed) > MOST_DIFFERING * len(self.words):
            return None
        return [f"{' '.join(a)} > {' '.join(b)}" for a, b in changed]


class _Finder:
    """All wordings, with a compressor that knows each."""

    def __init__(self):
        import zstandard as zstd

        self.plain = zstd.ZstdCompressor(level=3, write_content_size=False)
        self.wordings = [_Wording(name, text, self.plain) for name, texts in WORDINGS.items() for text in texts]
        self.longest = max(int((1 + MOST_DIFFERING) * len(w.words)) + 1 for w in self.wordings)

    def statements(self, text: str) -> list[tuple[str, int, int, float, list[str], str]]:
        """License, start, length, saving, changed words and text of each statement, in text order."""
        words, spans = _words(text)
        taken, found = np.zeros(len(words), bool), []
        for begin, end in self._blocks(words):
            for wording in self._ranked(words[begin:end]):
                spare = int(MOST_DIFFERING * len(wording.words))
                for first, last in _alignments(wording.words, words[begin:end], spare):
                    first, last = begin + first, begin + last
                    changed = wording.changes(words[first:last])
                    if changed is None or taken[first:last].any() or _goes_on(words, last, wording.names):
                        continue
                    taken[first:last] = True
                    start, stop = spans[first][0], _CLOSING.match(text, spans[last - 1][1]).end()
                    data = " ".join(words[first:last]).encode()
                    saving = 1 - len(wording.primed.compress(data)) / len(self.plain.compress(data))
                    found.append((wording.license, start, stop - start, saving, changed, text[start:stop]))
        return sorted(found, key=lambda x: x[1])

    def _blocks(self, words: list[str]) -> Iterator[tuple[int, int]]:
        """Blocks of words around all cues, such that every statement lies in one as a whole."""
        cues = [i for i, word in enumerate(words) if _CUE_WORD.search(word)]
        at = 0
        while at < len(cues):
            begin, end = max(0, cues[at] - self.longest), cues[at] + self.longest
            while at < len(cues) and cues[at] + self.longest <= max(end, begin + BLOCK_WORDS):
                end = cues[at] + self.longest
                at += 1
            yield begin, min(end, len(words))

    def _ranked(self, block: list[str]) -> list[_Wording]:
        """The wordings that help to compress the block, those that save most first."""
        data = " ".join(block).encode()
        plain = len(self.plain.compress(data))
        savings = [(plain - len(w.primed.compress(data)), i) for i, w in enumerate(self.wordings)]
        ranked = sorted(savings, key=lambda x: (-x[0], x[1]))
        return [self.wordings[i] for saved, i in ranked if saved >= LEAST_SAVING * self.wordings[i].most - FEW_BYTES]


def _goes_on(words: list[str], last: int, names: list[str]) -> bool:
    """Whether the words after a statement restrict or widen the license that it names."""
    after = words[last : last + 5]
    later = "later" in after and after[0] == "or" and "gnu" in names and "later" not in names
    return later or after[:1] != [] and after[0] in _RESTRICTS


def _alignments(words: list[str], own: list[str], spare: int) -> list[tuple[int, int]]:
    """Where ``own`` holds all ``words`` but for at most ``spare`` edits, best first and without overlaps."""
    costs, starts = [0] * (len(own) + 1), list(range(len(own) + 1))
    for row, word in enumerate(words, 1):
        next_costs, next_starts = [row], [0]
        for at, other in enumerate(own):
            cost, start = costs[at] + (word != other), starts[at]
            if costs[at + 1] + 1 < cost:
                cost, start = costs[at + 1] + 1, starts[at + 1]
            if next_costs[at] + 1 < cost:
                cost, start = next_costs[at] + 1, next_starts[at]
            next_costs.append(cost)
            next_starts.append(start)
        costs, starts = next_costs, next_starts
    found: list[tuple[int, int]] = []
    for cost, end in sorted((cost, -end) for end, cost in enumerate(costs) if cost <= spare):
        first, last = starts[-end], -end
        if first < last and all(last <= a or b <= first for a, b in found):
            found.append((first, last))
    return found
