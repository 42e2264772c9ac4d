"""Words and fingerprints of whole batches of texts, computed on their UTF-8 bytes.

A batch of texts is handled as one array of bytes, so splitting and hashing
words costs a few NumPy passes instead of a Python call for each word. Words
and windows are identified by 64-bit fingerprints: a polynomial over random
byte values, computed from prefix sums, then mixed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are worked on in pieces of about this many bytes, which bounds memory; a longer text is one piece.
PIECE_BYTES = 2_000_000

#: Bytes that end a word when words are split at white space: space, and tab to carriage return.
WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Bytes of words made of ASCII letters, digits and everything beyond ASCII.
ALNUM = np.zeros(256, dtype=bool)
ALNUM[0x30:0x3A] = True
ALNUM[0x41:0x5B] = True
ALNUM[0x61:0x7B] = True
ALNUM[0x80:] = True

#: Each byte with A to Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_BYTE_VALUES = np.random.default_rng(20240601).integers(1, 2**63, 256, dtype=np.uint64)
_STEPS = np.random.default_rng(7).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        size = max(n, PIECE_BYTES + 1)
        for name, factor in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, factor)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective mix of 64-bit values in which every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts back to back, and where each text starts (one more entry ends the last).

    Null texts have no bytes.
    """
    if texts.null_count:
        texts = texts.fill_null("" if not pa.types.is_binary(texts.type) else b"")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at.astype(np.int64) - int(at[0])


def pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive runs of whole texts of at most ``limit`` bytes (or one longer text), with their first row."""
    _, at = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, side="right")) - 1)
        yield first, texts.slice(first, last - first)
        first = last


@dataclass
class Words:
    """The words of several texts in order."""

    text: np.ndarray  #: row of the text that holds the word
    start: np.ndarray  #: first byte, counted over all texts
    stop: np.ndarray  #: byte after the last
    code: np.ndarray  #: 64-bit fingerprint
    counts: np.ndarray  #: number of words of each text


def prefix_sums(raw: np.ndarray) -> np.ndarray:
    """Sums from which ``span_codes`` derives the fingerprint of any span of ``raw``."""
    up, _ = _power(len(raw) + 1)
    sums = np.empty(len(raw) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(_BYTE_VALUES[raw] * up[: len(raw)], out=sums[1:])
    return sums


def span_codes(sums: np.ndarray, start, stop) -> np.ndarray:
    """Fingerprints of the spans [start, stop), equal for equal bytes."""
    _, down = _power(len(sums))
    return mix((sums[stop] - sums[start]) * down[start])


def word_spans(raw: np.ndarray, at: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and stops of the maximal runs of word bytes; a run never crosses from one text to the next."""
    inside = is_word[raw]
    before = np.empty(len(raw) + 1, bool)
    before[0] = False
    before[1:] = inside
    edges = np.unique(at[(at > 0) & (at < len(raw))])
    joined = edges[inside[edges] & inside[edges - 1]]
    start = inside & ~before[:-1]
    start[joined] = True
    stop = before.copy()
    stop[:-1] &= ~inside
    stop[joined] = True
    return np.flatnonzero(start), np.flatnonzero(stop)


def words_of(texts: pa.Array, is_word: np.ndarray | None = None) -> Words:
    """The words of each text, lower-cased from A to Z; by default split at white space."""
    raw, at = text_bytes(texts)
    start, stop = word_spans(raw, at, ~WHITE if is_word is None else is_word)
    code = span_codes(prefix_sums(LOWER[raw]), start, stop)
    first = np.searchsorted(start, at)
    counts = np.diff(first)
    return Words(np.repeat(np.arange(len(texts)), counts), start, stop, code, counts)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all windows of ``size`` consecutive words, and the index of each one's first word.

    A text of fewer words, but not none, has one window of all its words.
    """
    total = np.zeros(max(0, len(words.code) - size + 1), np.uint64)
    for k in range(size):
        total += words.code[k : k + len(total)] * _STEPS[k]
    whole = words.text[: len(total)] == words.text[size - 1 :] if len(total) else np.zeros(0, bool)
    first = np.flatnonzero(whole)
    codes = mix(total[first] + np.uint64(size))
    ends = np.cumsum(words.counts)
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    if len(short):
        own = [np.uint64(n) + (words.code[e - n : e] * _STEPS[:n]).sum(dtype=np.uint64) for n, e in zip(words.counts[short], ends[short])]
        first = np.concatenate([first, ends[short] - words.counts[short]])
        codes = np.concatenate([codes, mix(np.array(own, np.uint64))])
        order = np.argsort(first, kind="stable")
        first, codes = first[order], codes[order]
    return codes, first
