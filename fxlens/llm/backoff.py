"""Score texts with a Katz backoff language model that is learnt from the same table.

A word after two words it has followed in training gets the Good-Turing discounted
share of that triple. What the discounts free goes to the words not seen there, in
proportion to their probability after the last word alone: the backoff. That one is
made in the same way from pairs, and backs off to the words' own, likewise discounted,
frequency. All pairs and triples count, however rare. Each history's weight is computed
from all that follows it, so its probabilities sum to one exactly. A history counts
once more than it was seen, so that one whose followers are all too frequent for a
discount still leaves something to other words.

Texts are kept as blocks of word numbers. Each block sends its different pairs, then its
triples, as packed columns to the tasks that count them, partitioned by history, and gets
back only the counts it asked for, so no task and no driver ever holds the model. A history
that occurs in one block alone, as most rare ones do, is counted there and not sent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlens.llm.text import mix, pieces, words_of
from fxlens.llm.work import Scratch

#: Counts up to this one are discounted.
DISCOUNTED = 5
#: Added to each count in the plain model that scores are compared with.
ADDED = 0.1
#: Text bytes of a block.
BLOCK_BYTES = 4_000_000

#: Blocks whose words one task could count.
BLOCKS_TOGETHER = 20
#: Training tokens whose pairs or triples one task counts at a time, about.
PART_TOKENS = 2_000_000
#: What follows a history seen this often is counted in several parts.
TOGETHER = 100_000

_END = np.uint64(1)
#: Stand in for the number of a word that training lacks, of the start of a text, and of no word.
_UNKNOWN, _FIRST, _NONE = -1, -2, -3


def discounts(counts_of_counts: dict[int, int], upto: int = DISCOUNTED) -> np.ndarray:
    """Katz's factors for counts 0 to ``upto`` + 1 (the first and last are 1) from how many types have each count.

    A factor that the data don't support, because a count is missing or the result
    isn't between 0 and 1, is replaced by that of absolute discounting.
    """
    n = [counts_of_counts.get(r, 0) for r in range(upto + 2)]
    plain = n[1] / (n[1] + 2 * n[2]) if n[1] else 0.0
    common = (upto + 1) * n[upto + 1] / n[1] if n[1] else 1.0
    factor = np.ones(upto + 2)
    for r in range(1, upto + 1):
        turing = ((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common) if n[r] and n[r + 1] and common < 1 else -1.0
        factor[r] = turing if 0 < turing < 1 else (r - min(plain, 0.99)) / r
    return factor


class Unigrams:
    """Discounted frequencies of words; one unknown word stands for all that training lacks."""

    def __init__(self, total: int, types: int, counts_of_counts: dict[int, int]):
        self.total, self.types = total, types
        self.factor = discounts(counts_of_counts)
        freed = sum(n * r * (1 - self.factor[r]) for r, n in counts_of_counts.items() if r <= DISCOUNTED)
        # Without rare words nothing is freed; the unknown word then counts as one more.
        self.scale = 1.0 if freed > 0 or not total else total / (total + 1)
        self.unknown = (freed / total if freed > 0 else 1 / (total + 1)) if total else 1.0

    def share(self, count: np.ndarray) -> np.ndarray:
        discounted = count * self.factor[np.minimum(count, DISCOUNTED + 1)] * self.scale / max(self.total, 1)
        return np.where(count > 0, discounted, self.unknown)


def _encoded(docs: DataFrame, key: str, text: str, trained: Column, block_bytes: int) -> DataFrame:
    """Blocks of texts: ids, lengths, word numbers, and the block's words with their training counts."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, piece in pieces(batch.column(1), block_bytes):
                words = words_of(piece)
                ends = np.cumsum(words.counts)
                codes, tokens = np.unique(np.insert(words.code | np.uint64(4), ends, _END), return_inverse=True)
                sizes = words.counts + 1
                trains = batch.column(2).slice(row, len(piece)).to_numpy(zero_copy_only=False).astype(bool)
                counts = np.bincount(tokens[np.repeat(trains, sizes)], minlength=len(codes))
                yield pa.RecordBatch.from_arrays([
                    pa.array([batch.column(0).slice(row, len(piece)).to_pylist()], pa.list_(pa.int64())), pa.array([trains.tolist()], pa.list_(pa.bool_())),
                    pa.array([sizes.astype(np.int64)]), pa.array([zstandard.compress(tokens.astype("<i4").tobytes(), 1)], pa.binary()),
                    pa.array([codes.view(np.int64)]), pa.array([counts.astype(np.int64)])], ["ids", "trained", "sizes", "tokens", "codes", "counts"])

    rows = docs.select(F.col(key).cast("long"), F.col(text), F.coalesce(trained, F.lit(False)))
    return rows.mapInArrow(encode, "ids array<bigint>, trained array<boolean>, sizes array<bigint>, tokens binary, codes array<bigint>, counts array<bigint>")


class _Grams:
    """The different pairs and triples of a block, and which of them ends at each position (-1 for none).

    ``counts`` are those of the block's words in training, and last that of the start of a text.
    A pair needs a first word that training has; a triple consists of two pairs.
    """

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray, counts: np.ndarray):
        starts, size = np.cumsum(sizes) - sizes, len(counts)
        history = np.concatenate([[0], tokens[:-1]]).astype(np.int64)
        history[starts] = size - 1
        pairs, self.pair = self._numbered(counts[history] > 0, history * size + tokens)
        self.first, self.second = np.divmod(pairs, size)
        before = np.concatenate([[-1], self.pair[:-1]])
        before[starts] = -1
        triples, self.triple = self._numbered((self.pair >= 0) & (before >= 0), before * len(pairs) + self.pair)
        self.longer, self.lower = np.divmod(triples, max(1, len(pairs)))

    @staticmethod
    def _numbered(there: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        different, which = np.unique(codes[there], return_inverse=True)
        out = np.full(len(codes), -1)
        out[there] = which
        return different, out


def _packed(*columns: np.ndarray) -> bytes:
    """Equally long columns of 64-bit numbers, compressed byte by byte, as most of their upper bytes are alike."""
    return zstandard.compress(b"".join(np.ascontiguousarray(c).view(np.uint8).reshape(-1, 8).T.tobytes() for c in columns), 3)


def _unpacked(data: pa.Scalar, columns: int, kind=np.int64) -> list[np.ndarray]:
    planes = np.frombuffer(zstandard.decompress(data.as_buffer()), np.uint8).reshape(columns, 8, -1)
    return [np.ascontiguousarray(p.T).view(kind).ravel() for p in planes]


def _word_questions(parts: int):
    """Ask for a block's words, which are in order of their codes, as each part has a range of codes."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, codes, counts in zip(*batch.columns):
                codes, counts = codes.values.to_numpy(), counts.values.to_numpy()
                part, first = np.unique((codes.view(np.uint64) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), return_index=True)
                asked = [_packed(*c) for c in zip(np.split(codes, first[1:]), np.split(counts, first[1:]))]
                yield pa.RecordBatch.from_pydict({"block": [block.as_py()] * len(part), "part": part.astype(np.int32), "asked": asked})
    return ask


def _numbered_words(parts: int):
    """Tell each block how often its words occur in training, and their numbers, which are small for frequent words.

    A count is doubled, and one more for a word that no other block has.
    """
    def count(table: pa.Table) -> pa.Table:
        rows = [_unpacked(row, 2) for row in table["asked"].combine_chunks()]
        codes, which = np.unique(np.concatenate([row[0] for row in rows]), return_inverse=True)
        counts = np.bincount(which, weights=np.concatenate([row[1] for row in rows])).astype(np.int64)
        number = np.empty(len(codes), np.int64)
        number[np.argsort(-counts, kind="stable")] = np.arange(len(codes)) * parts + table["part"][0].as_py()
        number[counts == 0] = _UNKNOWN
        told = counts * 2 + (np.bincount(which) == 1)
        told = [_packed(told[w], number[w]) for w in np.split(which, np.cumsum([len(row[0]) for row in rows])[:-1])]
        few = np.bincount(counts[counts <= DISCOUNTED + 1], minlength=DISCOUNTED + 2).tolist()
        few += [int((counts > 0).sum()), int(counts.sum())]
        return pa.table({"block": [*table["block"].to_pylist(), None], "part": pa.array([*table["part"].to_pylist(), None], pa.int32()),
                         "told": [*told, None], "types": pa.array([None] * len(told) + [few], pa.list_(pa.int64()))})
    return count


def _summed(told: DataFrame, size: int) -> list[int]:
    """The parts' statistics, of which each has one row, added up."""
    return [n or 0 for n in told.where("types IS NOT NULL").agg(*(F.sum(F.get("types", F.lit(i))) for i in range(size))).first()]


class _Level:
    """A block's pairs or triples, as questions to the tasks that count them, and the answers.

    A question names the gram (two words of history, or one and ``_NONE``, and the last word),
    its training count in the block, and the counts from which the last word's share without
    the first word of the history follows. Questions go to a part by history, so that one task
    sees all that follows it; what follows a very frequent history is split by its last word.
    Nothing is asked about a history that no other block has (``own``).
    Answers also tell which grams occur in no other block (``alone``).
    """

    def __init__(self, gram: tuple[np.ndarray, ...], history: np.ndarray, own: np.ndarray, which: np.ndarray, train: np.ndarray,
                 seen: np.ndarray, under: np.ndarray, below: np.ndarray, lower_share, parts: int, together: int):
        self.which, self.seen = which, seen
        n = np.bincount(which[train & (which >= 0)], minlength=len(seen)).astype(np.int64)
        here = (seen > 0) & own[history]
        self.alone = here.copy()
        self.count, self.sums = np.where(here, n, 0), np.zeros((len(seen), _SUMS))
        few = self.count[self.count <= DISCOUNTED + 1]
        self.types = np.bincount(few, minlength=DISCOUNTED + 2)
        lacking = np.flatnonzero(here & (n == 0))
        histories, of = np.unique(history[lacking], return_inverse=True)
        there = np.flatnonzero(here & (n > 0) & np.isin(history, histories))
        self.sums[lacking] = _history_sums(np.searchsorted(histories, history[there]), n[there], lower_share(under[there], below[there]), len(histories))[of]
        a, b, last = gram
        split = (seen // together + 1).astype(np.uint64)
        own = mix(mix(a.view(np.uint64)) + b.view(np.uint64)) + mix(last.view(np.uint64)) % split
        part = (mix(own) % np.uint64(parts)).astype(np.int64)
        asked = np.flatnonzero((seen > 0) & ~here)
        self.order = asked[np.lexsort((last[asked], b[asked], a[asked], part[asked]))]
        # A block without questions sends an empty one, with which its own counts of counts travel.
        self.parts, self.starts = np.unique(part[self.order], return_index=True) if len(asked) else (np.zeros(1, np.int64), np.zeros(1, np.int64))
        self.columns = a, b, last, seen, under, below, n

    def questions(self) -> Iterator[tuple[int, bytes, list[int] | None]]:
        types = self.types.tolist()
        for part, at in zip(self.parts.tolist(), np.split(self.order, self.starts[1:])):
            yield part, _packed(*(c[at] for c in self.columns)), types
            types = None

    def hear(self, answers: pa.Scalar, late: pa.Scalar) -> None:
        first = dict(zip(self.parts.tolist(), np.split(self.order, self.starts[1:])))
        for part, counts, sums in zip(*(answers.values.field(k) for k in ("part", "counts", "sums"))) if answers.is_valid else ():
            at = first[part.as_py()]
            told, = _unpacked(counts, 1)
            self.count[at], self.alone[at] = told >> 1, told & 1
            if sums.is_valid:
                self.sums[at[self.count[at] == 0]] = np.stack(_unpacked(sums, _SUMS, np.float64), axis=1)
        for part, at, sums in zip(*(late.values.field(k) for k in ("part", "at", "sums"))) if late.is_valid else ():
            self.sums[first[part.as_py()][at.as_py()]] = sums.values.to_numpy()

    def share(self, factor: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """Each gram's probability, given that of its last word after the shorter history."""
        kept = self.sums[:, :-1] @ factor[1:]
        left_over = (1 - kept / (self.seen + 1)) / (1 - self.sums[:, -1])
        return np.where(self.count > 0, self.count * factor[np.minimum(self.count, DISCOUNTED + 1)] / (self.seen + 1), left_over * lower)


def _history_sums(of: np.ndarray, counts: np.ndarray, lower: np.ndarray, size: int) -> np.ndarray:
    """For each history, the occurrences of what follows it once, twice and so on, and how probable all that is without its first word."""
    kind = np.minimum(counts, DISCOUNTED + 1)
    sums = np.bincount(of * _SUMS + kind - 1, weights=counts, minlength=size * _SUMS).reshape(-1, _SUMS)
    sums[:, -1] = np.bincount(of, weights=lower, minlength=size)
    return sums


def _counted(lower_share, together: int):
    """Sum up the questions of one part, and answer each block in the order in which it asked.

    A gram that training lacks is answered with the sums of its history (see
    ``_history_sums``). Counts are told as those of words. The sums of a split history are partial, so they are given out as
    rows of their own, as are the questions that wait for them.
    """
    def count(table: pa.Table) -> pa.Table:
        rows = [_unpacked(row, 7) for row in table["asked"].combine_chunks()]
        a, b, last, seen, under, below, n = (np.concatenate(c) for c in zip(*rows))
        ends = np.cumsum([len(row[0]) for row in rows])
        del rows
        order = np.lexsort((last, b, a))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(a[order]) != 0) | (np.diff(b[order]) != 0)
        history = np.cumsum(new) - 1
        opening = order[new]
        new[1:] |= np.diff(last[order]) != 0
        gram = np.cumsum(new) - 1
        counts = np.bincount(gram, weights=n[order]).astype(np.int64)
        there = counts > 0
        one, of = order[new][there], history[new][there]
        sums = _history_sums(of, counts[there], lower_share(under[one], below[one]), len(opening))
        del under, below, n, new, there, one, of

        back, whose, told_counts = (np.empty(len(order), np.int64) for _ in range(3))
        back[order], whose[order] = counts[gram], history
        told_counts[order] = (counts * 2 + (np.bincount(gram) == 1))[gram]
        split = seen[opening] >= together
        out = [{"types": np.bincount(counts[counts <= DISCOUNTED + 1], minlength=DISCOUNTED + 2).tolist()}]
        out += [{"types": types} for types in table["types"].to_pylist() if types]
        out += [{"a": int(a[opening[h]]), "b": int(b[opening[h]]), "sums": sums[h].tolist()} for h in np.flatnonzero(split)]
        for block, part, start, end in zip(table["block"].to_pylist(), table["part"].to_pylist(), [0, *ends], ends):
            lacking = np.flatnonzero(back[start:end] == 0)
            of = whose[start:end][lacking]
            told = np.where(split[of][:, None], 0, sums[of])
            out.append({"block": block, "part": part, "counts": _packed(told_counts[start:end]), "told": _packed(*told.T) if len(of) else None})
            out += [{"block": block, "part": part, "at": int(at), "a": int(a[start + at]), "b": int(b[start + at])} for at in lacking[split[of]]]
        return pa.Table.from_pylist(out, _ANSWER)
    return count


_SUMS = DISCOUNTED + 2
_ANSWER = pa.schema([("block", pa.int64()), ("part", pa.int32()), ("counts", pa.binary()), ("told", pa.binary()), ("at", pa.int32()),
                     ("a", pa.int64()), ("b", pa.int64()), ("sums", pa.list_(pa.float64())), ("types", pa.list_(pa.int64()))])
_ANSWER_COLUMNS = "block bigint, part int, counts binary, told binary, at int, a bigint, b bigint, sums array<double>, types array<bigint>"


def backoff_scores(docs: DataFrame, trained: Column, key: str = "doc_id", text: str = "text", block_bytes: int = BLOCK_BYTES,
                   part_tokens: int = PART_TOKENS, together: int = TOGETHER) -> DataFrame:
    """The log10 probability of every text, under a model of the texts for which ``trained`` is true.

    Returns ``key``, ``n_tokens`` (words and one end), ``n_known`` (seen in training),
    ``train_tokens``, ``base_score`` (add-0.1 word frequencies) and ``score``. Words are
    split at white space and lower-cased from A to Z. A null or empty text is one end.
    Without any training text every token is the unknown word. The last three parameters
    bound what a task holds and don't change the scores.
    """
    scratch = Scratch(docs.sparkSession, "backoff", free_shuffles=True)
    texts = scratch.keep(_encoded(docs, key, text, trained, block_bytes).withColumn("block", F.monotonically_increasing_id()))
    word_parts = texts.count() // BLOCKS_TOGETHER + 1
    words = scratch.keep(texts.select("block", "codes", "counts").mapInArrow(_word_questions(word_parts), "block bigint, part int, asked binary")
                         .groupBy("part").applyInArrow(_numbered_words(word_parts), "block bigint, part int, told binary, types array<bigint>"))
    *few, types, total = _summed(words, DISCOUNTED + 4)
    single = Unigrams(total, types, {r: n for r, n in enumerate(few) if r and n})
    starts = texts.agg(F.sum(F.size(F.filter("trained", lambda x: x)))).first()[0] or 0
    parts = total // part_tokens + 1

    told = words.where("told IS NOT NULL").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "told"))).alias("words"))
    blocks = scratch.keep(texts.drop("codes", "counts").join(told, "block"))
    scratch.drop(texts, words)
    factors: list[np.ndarray] = []

    def levels(row: dict[str, pa.Scalar]) -> tuple[np.ndarray, np.ndarray, _Grams, list[_Level]]:
        """A block's words and grams: the pairs and, once those are counted, the triples."""
        tokens = np.frombuffer(zstandard.decompress(row["tokens"].as_buffer()), "<i4")
        train = np.repeat(row["trained"].values.to_numpy(zero_copy_only=False), row["sizes"].values.to_numpy())
        known = [_unpacked(told, 2) for told in row["words"].values.field("told")]
        counts, number = (np.concatenate(c) for c in zip(*known, ([starts * 2], [_FIRST])))
        counts, own = counts >> 1, (counts & 1).astype(bool)
        g = _Grams(tokens, row["sizes"].values.to_numpy(), counts)
        none = np.full(len(g.first), _NONE)
        found = [_Level((none, number[g.first], number[g.second]), g.first, own, g.pair, train, counts[g.first], counts[g.second], none,
                        of_words, parts, together)]
        if "answers0" in row:
            found[0].hear(row["answers0"], row["late0"])
            pair = found[0].count
            found.append(_Level((number[g.first[g.longer]], number[g.second[g.longer]], number[g.second[g.lower]]), g.longer, found[0].alone, g.triple, train,
                                pair[g.longer], pair[g.lower], counts[g.first[g.lower]], of_pairs, parts, together))
        if "answers1" in row:
            found[1].hear(row["answers1"], row["late1"])
        return tokens, counts, g, found

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
        for batch in batches:
            for values in zip(*batch.columns):
                yield dict(zip(batch.schema.names, values))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows(batches):
            for part, packed, types in levels(row)[3][-1].questions():
                yield pa.RecordBatch.from_pydict({"block": [row["block"].as_py()], "part": pa.array([part], pa.int32()), "asked": [packed],
                                                  "types": pa.array([types], pa.list_(pa.int64()))})

    def of_words(under: np.ndarray, below: np.ndarray) -> np.ndarray:
        return single.share(under)

    def of_pairs(under: np.ndarray, below: np.ndarray) -> np.ndarray:
        return under * factors[0][np.minimum(under, DISCOUNTED + 1)] / (below + 1)

    for k, lower_share in enumerate((of_words, of_pairs)):
        answers = scratch.keep(blocks.mapInArrow(ask, "block bigint, part int, asked binary, types array<bigint>").groupBy("part").applyInArrow(_counted(lower_share, together), _ANSWER_COLUMNS))
        factors.append(discounts(dict(enumerate(_summed(answers, DISCOUNTED + 2)))))
        whole = answers.where("sums IS NOT NULL").groupBy("a", "b").agg(F.array(*(F.sum(F.get("sums", F.lit(i))) for i in range(_SUMS))).alias("sums"))
        late = answers.where("at IS NOT NULL").drop("sums").join(whole, ["a", "b"]).groupBy("block").agg(F.collect_list(F.struct("part", "at", "sums")).alias(f"late{k}"))
        direct = answers.where("counts IS NOT NULL").groupBy("block").agg(F.collect_list(F.struct("part", "counts", F.col("told").alias("sums"))).alias(f"answers{k}"))
        blocks = blocks.join(direct, "block", "left").join(late, "block", "left")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows(batches):
            tokens, counts, g, (pairs, triples) = levels(row)
            sizes, alone = row["sizes"].values.to_numpy(), single.share(counts)
            pair = pairs.share(factors[0], alone[g.second])
            triple = triples.share(factors[1], pair[g.lower])
            share = alone[tokens]
            for which, better in ((g.pair, pair), (g.triple, triple)):
                share[which >= 0] = better[which[which >= 0]]
            base = np.log10((counts[tokens] + ADDED) / (total + ADDED * (types + 1)))
            doc = np.repeat(np.arange(len(sizes)), sizes)
            sums = [np.bincount(doc, weights=x, minlength=len(sizes)) for x in (counts[tokens] > 0, base, np.log10(share))]
            yield pa.RecordBatch.from_arrays([row["ids"].values, pa.array(sizes), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2])],
                                             ["id", "n_tokens", "n_known", "base_score", "score"])

    scored = blocks.mapInArrow(score, "id bigint, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.select(F.col("id").alias(key), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents. A tenth, chosen by the CRC-32 of their ids' digits, isn't learnt from."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")

    def held_out() -> Column:
        return F.crc32(F.col("doc_id").cast("string")) % 10 == 0

    scores = backoff_scores(docs, ~held_out())
    return scores.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
