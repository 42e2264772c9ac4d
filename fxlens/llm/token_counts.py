"""Count the tokens of texts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists all vocabulary pieces in a text. Dynamic
programming keeps, for each position, the best score that reaches it and the number
of pieces on that way. No piece goes on after a word into the following space, so
words are counted one by one, and each different word once for each task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlens.llm.text import pieces, prefix_sums, span_codes, text_bytes, word_spans

#: The sign that stands for a space in vocabulary pieces.
SPACE = "▁"
#: Different words whose counts a task remembers; it starts anew beyond that.
REMEMBERED = 1_000_000
#: What an unknown character scores below the worst piece.
UNKNOWN_PENALTY = 10.0

_NOT_SPACE = np.ones(256, bool)
_NOT_SPACE[0x20] = False


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their scores, and whether an unknown character is spelt out in bytes."""

    scores: dict[str, float]
    bytes_for_unknown: bool

    @staticmethod
    def load(path: str) -> Vocabulary:
        """Read the pieces of a SentencePiece model file. Control, unknown, unused and byte pieces never match text."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
        scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
        if any(SPACE in piece.lstrip(SPACE) for piece in scores):
            raise ValueError("a piece goes on after a word into the next space, so words can't be counted one by one")
        return Vocabulary(scores, any(model.is_byte(i) for i in ids))


class Counter:
    """Counts pieces along the best way through a word."""

    def __init__(self, vocabulary: Vocabulary):
        self.unknown = min(vocabulary.scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.spelt = vocabulary.bytes_for_unknown
        self.matches = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()

    def count(self, word: str) -> tuple[int, float]:
        """Number of pieces and score of the best way.

        Of equal ways to a position the one whose last piece starts first wins, as
        in the tokenizer. Unknown characters count their bytes where the vocabulary
        spells them; otherwise a run of them is one piece.
        """
        size = len(word)
        ends: list[list[tuple[int, float]]] = [[] for _ in range(size + 1)]
        if len(self.matches):
            for last, match in self.matches.iter(word):
                ends[last + 1].append(match)
        score, count, strange = [0.0] * (size + 1), [0] * (size + 1), [False] * (size + 1)
        for end in range(1, size + 1):
            best, start, known = None, 0, False
            for length, own in sorted(ends[end], reverse=True):
                total = score[end - length] + own
                known = known or length == 1
                if best is None or total > best:
                    best, start = total, end - length
            total = score[end - 1] + self.unknown
            if not known and (best is None or total > best):
                more = len(word[end - 1].encode()) if self.spelt else int(not strange[end - 1])
                score[end], count[end], strange[end] = total, count[end - 1] + more, True
            else:
                score[end], count[end] = best, count[start] + 1
        return count[size], score[size]


def token_counts(docs: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_tokens`` and ``score`` (of the best way) for every row; a null or empty text has no tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, known = Counter(vocabulary), {}
        for batch in batches:
            for row, piece in pieces(batch.column(1)):
                raw, at = text_bytes(piece)
                start, stop = _words(raw, at)
                first = np.isin(start, at)
                codes = span_codes(prefix_sums(raw), start, stop) + first.astype(np.uint64)
                different, where, which = np.unique(codes, return_index=True, return_inverse=True)
                if len(known) > REMEMBERED:
                    known = {}
                found = np.empty((len(different), 2))
                for k, (code, i) in enumerate(zip(different.tolist(), where.tolist())):
                    if code not in known:
                        word = raw[start[i] : stop[i]].tobytes().decode("utf-8", "replace")
                        known[code] = counter.count((SPACE if first[i] else "") + word.replace(" ", SPACE))
                    found[k] = known[code]
                doc = np.searchsorted(at, start, side="right") - 1
                sums = [np.bincount(doc, weights=found[which, k], minlength=len(piece)) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(piece)), pa.array(sums[0].astype(np.int64)), pa.array(sums[1])], ["id", "n_tokens", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(count, f"id {kind}, n_tokens bigint, score double").withColumnRenamed("id", key)


def _words(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word with the spaces before it; spaces that end a text are a word of their own."""
    _, stop = word_spans(raw, at, _NOT_SPACE)
    stop = np.union1d(stop, at[1:][np.diff(at) > 0])
    return np.concatenate([[0], stop[:-1]]).astype(np.int64)[: len(stop)], stop


def document_tokens(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Token counts of all documents; ``model`` defaults to the 32k piece model in the folder that TOKENIZER_DIR names."""
    vocabulary = Vocabulary.load(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return token_counts(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary)
