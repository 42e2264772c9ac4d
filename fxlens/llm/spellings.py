"""Spelling variants: words that differ by one letter from a much commoner word.

Two words are one edit apart if their common prefix and common suffix together
reach the longer one's length less one. Half of the longer word is then untouched,
so only words that share their first or their last half are compared. The words
that share a half lie together in a sorted table, which is cut into tiles: padded
matrices of code points, compared block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlens.llm.text import LOWER, pieces, prefix_sums, span_codes, text_bytes, word_spans
from fxlens.llm.work import Scratch

#: Fewest code points and occurrences of a word.
LEAST_LENGTH = 6
LEAST_COUNT = 5
#: How many times commoner a word's form is, at least.
FORM_RATIO = 5
#: Words in a tile's rows and columns.
TILE = 256
#: Words sharing a half that one task compares; larger groups are split into pairs of parts.
GROUP_WORDS = 20_000
#: Rows of the table of halves held by one task, about.
TASK_ROWS = 200_000

_LETTER = np.zeros(256, dtype=bool)
_LETTER[0x41:0x5B] = True
_LETTER[0x61:0x7B] = True
#: The first UTF-8 byte of the letters U+00C0 to U+00FF.
_ACCENTED = 0xC3


def letter_runs(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of each maximal run of A-Z, a-z and U+00C0 to U+00FF."""
    letters = raw.copy()
    accented = np.flatnonzero(raw == _ACCENTED)
    letters[accented] = letters[accented + 1] = ord("a")
    return word_spans(letters, at, _LETTER)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in pieces(batch.column(0)):
            raw, at = text_bytes(texts)
            start, stop = letter_runs(raw, at)
            before = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
            long = before[stop] - before[start] >= LEAST_LENGTH
            start, stop = start[long], stop[long]
            low = LOWER[raw]
            _, first, n = np.unique(span_codes(prefix_sums(low), start, stop), return_index=True, return_counts=True)
            text = low.tobytes()
            words = [text[a:b].decode() for a, b in zip(start[first].tolist(), stop[first].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(n, pa.int64())], ["word", "n"])


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``n`` of all words of ``LEAST_LENGTH`` code points that occur ``LEAST_COUNT`` times, A-Z in lower case."""
    found = docs.select(text).mapInArrow(_counted, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def _halves(words: DataFrame, group_words: int) -> DataFrame:
    """Each word under the halves it may share with a near word, for itself as the longer and as the shorter one.

    A group of more than ``group_words`` words is dealt into parts, and every two
    parts meet in a group of their own (``low``, ``high``).
    """
    first = F.expr("substring(word, 1, (longer + 1) div 2)")
    last = F.expr("right(word, longer div 2)")
    keyed = (words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("longer"))
             .select("word", "n", "longer", F.explode(F.array(F.struct(F.lit(True).alias("head"), first.alias("half")),
                                                              F.struct(F.lit(False).alias("head"), last.alias("half")))).alias("k"))
             .select("word", "n", "longer", "k.head", "k.half"))
    key = ["longer", "head", "half"]
    large = keyed.groupBy(*key).agg(F.count("*").alias("size")).where(F.col("size") > group_words)
    parts = F.coalesce(F.ceil(F.col("size") / group_words), F.lit(1)).cast("long")
    # At most one large group for each group_words rows.
    dealt = keyed.join(F.broadcast(large), key, "left").withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("word"), "parts"))
    other = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    return other.select("word", "n", *key, "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))


def _matrix(words: list[str]) -> np.ndarray:
    """Code points, one column for each word, padded with zeros."""
    table = np.array(words)
    codes = table.view(np.uint32).reshape(len(words), -1).T
    return np.ascontiguousarray(codes, np.uint8 if codes.max() < 256 else np.uint32)


def _common(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Length of the common prefix of every word of ``left`` with every word of ``right``."""
    same = np.ones((left.shape[1], right.shape[1]), bool)
    total = np.zeros(same.shape, np.int32)
    for a, b in zip(left, right):
        same &= a[:, None] == b
        if not same.any():
            break
        total += same
    return total


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both directions of each near pair of a task's groups, found once."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    words = table["word"].to_pylist()
    longer, head, part, low, high, n = (table[c].to_numpy() for c in ("longer", "head", "part", "low", "high", "n"))
    half = table["half"].dictionary_encode().combine_chunks().indices.to_numpy()
    key = np.stack([longer, head, half, low, high])
    group = np.concatenate([[0], np.cumsum((key[:, 1:] != key[:, :-1]).any(axis=0))])
    length = np.array([len(w) for w in words])
    starts = range(0, len(words), TILE)
    for a in starts:
        end = min(a + TILE, len(words))
        for b in range(a, len(words), TILE):
            if group[b] > group[end - 1]:
                break
            i = slice(a, end) if b == a else slice(int(np.searchsorted(group, group[b])) if group[a] < group[b] else a, end)
            j = slice(b, min(b + TILE, int(np.searchsorted(group, group[end - 1], side="right"))))
            prefix = _common(_matrix(words[i]), _matrix(words[j]))
            suffix = _common(_matrix([w[::-1] for w in words[i]]), _matrix([w[::-1] for w in words[j]]))
            near = (group[i][:, None] == group[j]) & (prefix + suffix >= longer[i][:, None] - 1)
            near &= np.maximum(length[i][:, None], length[j]) == longer[i][:, None]
            near &= (part[i][:, None] != part[j]) | (low[i] == high[i])[:, None]
            # Pairs that share the first half as well were found there.
            near &= head[i][:, None] | (prefix < (longer[i][:, None] + 1) // 2)
            if a == b:
                near = np.triu(near, 1)
            x, y = np.nonzero(near)
            if len(x):
                x, y = x + i.start, y + j.start
                one, two = np.concatenate([x, y]), np.concatenate([y, x])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([words[k] for k in one], pa.string()), pa.array([words[k] for k in two], pa.string()), pa.array(n[two], pa.int64())],
                    ["word", "other", "other_n"])


def near_words(words: DataFrame, scratch: Scratch, group_words: int = GROUP_WORDS, task_rows: int = TASK_ROWS) -> DataFrame:
    """``word``, ``other`` and ``other_n`` for every two of ``words`` (``word``, ``n``) that are one edit apart, in both directions."""
    halves = scratch.keep(_halves(words, group_words))
    key = ["longer", "head", "half", "low", "high"]
    tasks = halves.count() // task_rows + 1
    return (halves.repartition(tasks, *key).sortWithinPartitions(*key)
            .mapInArrow(_near, "word string, other string, other_n long"))


def spelling_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row for each word of ``docs``: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    Words are the runs of letters that ``word_counts`` keeps. ``n_near`` counts the
    words one inserted, deleted or replaced letter away. The commonest of them (of
    equally common ones the smallest) is the word's ``form`` if it is at least
    ``FORM_RATIO`` times as common as the word itself; else ``form`` and ``form_n``
    are null. ``root`` is where following forms ends, or the word itself.
    Null and empty texts have no words, and texts without words give no rows.
    """
    scratch = Scratch(docs.sparkSession, "spellings")
    words = scratch.keep(word_counts(docs, text))
    best = near_words(words, scratch).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("order"), F.col("other").alias("form"))).alias("best"))
    common = -F.col("best.order") >= F.col("n") * FORM_RATIO
    formed = scratch.keep(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("best.form")).alias("form"), F.when(common, -F.col("best.order")).alias("form_n")))

    # Each step doubles the distance; counts grow with every form, so that it ends soon.
    roots = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = scratch.keep(roots.join(roots.select(F.col("word").alias("root"), F.col("root").alias("further")), "root", "left"))
        roots = further.select("word", F.coalesce("further", "root").alias("root"))
        if further.where("further IS NOT NULL").isEmpty():
            break
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
