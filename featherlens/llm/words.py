"""Words and word shingles of whole texts, read straight from Arrow string buffers.

A word is a run of bytes other than space and the control characters tab to carriage return. Its
64-bit hash ignores the case of A to Z. All functions work on blocks of whole texts with numpy, so
no Python string is made per word and memory follows the block, not the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
BLOCK_TEXTS = 1 << 10
SHINGLE = 5

#: By byte: what ends a word. ``NO_LETTER`` counts all bytes beyond ASCII as letters.
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
NO_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE[65:91] = _BYTE[97:123]


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        have = np.full(max(n, BLOCK_BYTES), base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if n <= 4 * BLOCK_BYTES:
            _powers[int(base)] = have
    return have[:n]


@dataclass
class Block:
    """Consecutive texts: their bytes, and the words in them.

    ``first`` and ``last`` are the rows covered (last excluded); ``text_at`` has the byte where each
    text begins, plus the end; ``word_at`` the number of words before each text, plus the total.
    """

    first: int
    last: int
    data: np.ndarray
    text_at: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    word_at: np.ndarray
    hashes: np.ndarray


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets (one more than rows) and bytes of a string column; null texts are empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return at, np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)


def blocks(texts: pa.Array, breaks: np.ndarray = SPACE) -> Iterator[Block]:
    """Split a string column into blocks of about ``BLOCK_BYTES`` and at most ``BLOCK_TEXTS`` texts, at least one."""
    if not len(texts):
        return
    at, data = text_buffers(texts)
    first = 0
    while first < len(texts):
        fits = int(np.searchsorted(at, at[first] + BLOCK_BYTES, "right")) - 1
        last = max(first + 1, min(fits, first + BLOCK_TEXTS))
        yield _words(first, last, data[at[first] : at[last]], at[first : last + 1] - at[first], breaks)
        first = last


def _words(first: int, last: int, data: np.ndarray, text_at: np.ndarray, breaks: np.ndarray) -> Block:
    n = len(data)
    edge = np.ones(n + 1, bool)
    space = breaks[data]
    edge[1:n] = space[:-1]
    edge[text_at] = True
    starts = np.flatnonzero(edge[:n] & ~space)
    edge[:n] = space
    edge[text_at] = True
    ends = np.flatnonzero(edge[1:] & ~space) + 1
    hashes = _hash_runs(data, starts, ends)
    return Block(first, last, data, text_at, starts, ends, np.searchsorted(starts, text_at), hashes)


def _hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte runs, which are in order and don't overlap."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    value = np.append(_BYTE[data] * powers(_BASE, len(data)), np.uint64(0))
    bounds = np.stack([starts, ends], 1).ravel()
    return mix(np.add.reduceat(value, bounds)[::2] * powers(_INVERSE, len(data))[starts])


def numbered(sizes: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """A number for every word, equal for equal words, and the distinct words in the order of these numbers.

    ``letters`` has the bytes of all words in a row, ``sizes`` how many belong to each.
    """
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int64)
    words = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(letters))]
    ).dictionary_encode()
    _, offsets, letters = words.dictionary.buffers()
    at, raw = np.frombuffer(offsets, np.int64)[: len(words.dictionary) + 1].tolist(), (letters or b"") and letters.to_pybytes()
    return words.indices.to_numpy().astype(np.int64), [raw[a:b] for a, b in zip(at, at[1:])]


def beginnings(block: Block, size: int) -> np.ndarray:
    """Hashes of the first ``size`` bytes of every word, unlike those of whole words."""
    ends = np.minimum(block.ends, block.starts + size)
    return mix(_hash_runs(block.data, block.starts, ends) + np.uint64(size))


def shingle_sets(block: Block, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes (54 bits) of every text, ascending, and where each text's set begins.

    A text of fewer than ``size`` words has one shingle, its whole word sequence; a text without
    words has none.
    """
    counts = np.diff(block.word_at)
    total = len(block.hashes)
    text = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    left = np.repeat(block.word_at[1:], counts) - np.arange(total)
    padded = np.concatenate([block.hashes, np.zeros(size, np.uint64)])
    rolled = np.zeros(total, np.uint64)
    for k in range(size):
        rolled = (rolled + np.where(left > k, padded[k : k + total], np.uint64(k))) * _BASE
    few = np.repeat(counts, counts)
    whole = (left >= size) | ((few < size) & (left == few))
    keys = (text[whole] << np.uint64(54)) | (mix(rolled[whole]) >> np.uint64(10))
    keys.sort()
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    begins = np.searchsorted(keys, np.arange(len(counts), dtype=np.uint64) << np.uint64(54))
    return keys & np.uint64((1 << 54) - 1), np.append(begins, len(keys))
