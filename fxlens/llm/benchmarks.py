"""Find benchmark passages in training documents with the Wu-Manber search for many strings.

Texts are reduced to their lower-case words with one space between them. Every
window of consecutive benchmark words is a string to look for. A table gives, for
each block of bytes, how far the search may jump because no string ends with that
block any sooner; where it may not jump, the strings that share the last block and
the first one are compared directly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxlens.llm.text import ALNUM, LOWER, pieces, text_bytes, word_spans
from fxlens.llm.work import Scratch

#: Words of a window; an item with fewer words is one window.
WINDOW_WORDS = 13
#: A document is contaminated when at least one in this many of its words lies in a window.
WORDS_PER_HIT = 20
#: Benchmark texts held by a task at once; a larger benchmark is searched for in several passes.
PASS_BYTES = 16_000_000

_END = 1  # a byte that no reduced text holds, put after each text
_TABLE_BITS = 18
_LANE_BYTES = 1024


def reduce_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts, one space after each and an end mark after each text.

    Returns the bytes, the position of each word's first byte, and each text's number of words.
    """
    raw, at = text_bytes(texts)
    start, stop = word_spans(raw, at, ALNUM)
    counts = np.diff(np.searchsorted(start, at))
    length = stop - start
    ends = np.repeat(np.arange(len(texts)), counts)
    moved = np.cumsum(length + 1) - (length + 1) + ends
    out = np.full(int(length.sum()) + len(start) + len(texts), 0x20, np.uint8)
    inside = np.zeros(len(raw) + 1, np.int8)
    inside[start] += 1
    inside[stop] -= 1
    kept = np.cumsum(inside[:-1], dtype=np.int8).view(bool)
    letter = np.ones(len(out), bool)
    letter[moved + length] = False
    marks = np.cumsum(np.bincount(ends, weights=length + 1, minlength=len(texts)).astype(np.int64) + 1) - 1
    letter[marks] = False
    out[letter] = LOWER[raw[kept]]
    out[marks] = _END
    return out, moved, counts


class WuManber:
    """Strings of similar length and the tables that find them."""

    def __init__(self, strings: list[bytes]):
        self.strings = strings
        self.least = min(map(len, strings))
        self.block = min(8, self.least)
        self.mask = np.uint64(2 ** (8 * self.block) - 1)
        heads = np.frombuffer(b"".join(s[: self.least] for s in strings) + bytes(8), np.uint8)
        grid = np.arange(len(strings))[:, None] * self.least + np.arange(self.least - self.block + 1)
        codes = self.blocks(heads)[grid] & self.mask
        self.jump = np.full(1 << _TABLE_BITS, self.least - self.block + 1, np.int32)
        for k in range(codes.shape[1]):
            np.minimum.at(self.jump, self.slot(codes[:, k]), self.least - self.block - k)
        buckets = defaultdict(list)
        for i, pair in enumerate(zip(codes[:, -1].tolist(), codes[:, 0].tolist())):
            buckets[pair].append(i)
        self.buckets = dict(buckets)
        self.last = np.unique(codes[:, -1])

    @staticmethod
    def blocks(data: np.ndarray) -> np.ndarray:
        """The eight bytes from each position on, as one number, without copying."""
        return np.ndarray((max(0, len(data) - 7),), "<u8", np.ascontiguousarray(data), strides=(1,))

    @staticmethod
    def slot(codes: np.ndarray) -> np.ndarray:
        return ((codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    def find(self, data: np.ndarray, blocks: np.ndarray) -> Iterator[tuple[int, int]]:
        """(position, string) of every occurrence. ``blocks`` are those of ``data`` with eight more bytes.

        The text is searched in many lanes at once, each jumping on its own.
        """
        tail = self.least - self.block
        size = len(data) - self.least + 1
        at = np.arange(0, max(0, size), _LANE_BYTES)
        end = np.minimum(at + _LANE_BYTES, size)
        found = []
        while len(at):
            codes = blocks[at + tail] & self.mask
            jump = self.jump[self.slot(codes)]
            stay = jump == 0
            if stay.any():
                found.append(at[stay])
            at = at + np.maximum(jump, 1)
            going = at < end
            if not going.all():
                at, end = at[going], end[going]
        if not found:
            return
        at = np.concatenate(found)
        codes = blocks[at + tail] & self.mask
        near = np.searchsorted(self.last, codes).clip(max=len(self.last) - 1)
        same = self.last[near] == codes
        at, codes = at[same], codes[same]
        whole = data.tobytes() if len(at) else b""
        for p, last, first in zip(at.tolist(), codes.tolist(), (blocks[at] & self.mask).tolist()):
            for i in self.buckets.get((last, first), ()):
                if whole.startswith(self.strings[i], p):
                    yield p, i


class Benchmark:
    """The windows of some benchmark items, ready to be searched for."""

    def __init__(self, items: list[tuple[str, str | None]], size: int = WINDOW_WORDS):
        owners: dict[bytes, set[str]] = defaultdict(set)
        for item, text in items:
            data, start, _ = reduce_texts(pa.array([text], pa.string()))
            words = data[:-1].tobytes().split()
            for k in range(max(1, len(words) - size + 1) if words else 0):
                owners[b" ".join(words[k : k + size]) + b" "].add(item)
        self.owners = list(owners.values())
        self.words = [s.count(b" ") for s in owners]
        groups = defaultdict(list)  # by length, so that short strings don't shorten the jumps for all
        for i, s in enumerate(owners):
            groups[min(len(s).bit_length(), 7)].append((s, i))
        self.groups = [(WuManber([s for s, _ in g]), [i for _, i in g]) for g in groups.values()]

    def search(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, set[str]]]:
        """For each text: its number of words, which of them lie in a window, and the items found."""
        data, start, counts = reduce_texts(texts)
        blocks = WuManber.blocks(np.concatenate([data, np.zeros(8, np.uint8)]))
        change = np.zeros(len(start) + 1, np.int64)
        found: dict[int, set[str]] = defaultdict(set)
        first = np.concatenate([[0], np.cumsum(counts)])
        for strings, ids in self.groups:
            hits = list(strings.find(data, blocks))
            if not hits:
                continue
            place = np.array([p for p, _ in hits])
            word = np.searchsorted(start, place)
            begins = (word < len(start)) & (start[np.minimum(word, len(start) - 1)] == place)
            text = np.searchsorted(first, word, side="right") - 1
            for (_, i), w, t, ok in zip(hits, word.tolist(), text.tolist(), begins.tolist()):
                if ok:
                    change[w] += 1
                    change[w + self.words[ids[i]]] -= 1
                    found[t] |= self.owners[ids[i]]
        hit = np.cumsum(change[:-1]) > 0
        for t, n in enumerate(counts.tolist()):
            yield n, hit[first[t] : first[t + 1]], found.get(t, set())


def _passes(benchmark: DataFrame, item: str, text: str) -> list[DataFrame]:
    """The benchmark in parts of about ``PASS_BYTES`` each."""
    total = benchmark.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n = int(total // PASS_BYTES) + 1
    part = F.pmod(F.xxhash64(item, text), F.lit(n))
    return [benchmark.where(part == k).select(F.col(item).cast("string"), F.col(text)) for k in range(n)]


def find_benchmark(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id") -> DataFrame:
    """For every document: ``key``, ``n_words``, ``n_hit``, ``items`` found (sorted) and ``contaminated``.

    Repeated rows give repeated results. A null or empty text has no words and is
    clean. Items without an id or words are ignored. A benchmark beyond
    ``PASS_BYTES`` takes several passes over the documents, whose findings are
    joined by ``key``; keys must then be unique.
    """
    kind = docs.schema[key].dataType
    schema = T.StructType([T.StructField(key, kind), T.StructField("n_words", T.LongType()), T.StructField("marks", T.BinaryType()),
                           T.StructField("n_hit", T.LongType()), T.StructField("items", T.ArrayType(T.StringType()))])
    found = []
    parts = _passes(benchmark.where(F.col(item).isNotNull()), item, text)
    several = len(parts) > 1
    for part in parts:
        items = [tuple(r) for r in part.collect()]  # PASS_BYTES bounds it

        def search(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            windows = Benchmark(items)
            for batch in batches:
                for row, texts in pieces(batch.column(1)):
                    out = [(n, np.packbits(hit).tobytes() if several else None, int(hit.sum()), sorted(ids)) for n, hit, ids in windows.search(texts)]
                    n, marks, hit, ids = map(list, zip(*out))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(row, len(texts)), pa.array(n, pa.int64()), pa.array(marks, pa.binary()), pa.array(hit, pa.int64()),
                         pa.array(ids, pa.list_(pa.string()))], schema.names)

        found.append(docs.select(key, text).mapInArrow(search, schema))
    result = found[0]
    if len(found) > 1:
        scratch = Scratch(docs.sparkSession, "benchmark")
        for other in found[1:]:
            result = result.unionByName(scratch.keep(other))
        united = F.udf(lambda marks: int(np.unpackbits(np.bitwise_or.reduce([np.frombuffer(m, np.uint8) for m in marks])).sum()), "bigint")
        result = result.groupBy(key).agg(F.first("n_words").alias("n_words"), united(F.collect_list("marks")).alias("n_hit"),
                                         F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return result.drop("marks").withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * WORDS_PER_HIT >= F.col("n_words")))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, which items, and whether that makes it contaminated."""
    found = find_benchmark(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that aren't contaminated, all columns kept."""
    columns = docs.columns
    parts = _passes(benchmark.where("item_id IS NOT NULL"), "item_id", "text")
    if len(parts) > 1:
        found = find_benchmark(docs, benchmark).where("contaminated").select("doc_id")
        return docs.join(found, "doc_id", "left_anti").select(columns)
    items = [tuple(r) for r in parts[0].collect()]

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Benchmark(items)
        for batch in batches:
            for row, texts in pieces(batch.column(columns.index("text"))):
                keep = [not hit.any() or WORDS_PER_HIT * int(hit.sum()) < n for n, hit, _ in windows.search(texts)]
                yield batch.slice(row, len(texts)).filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)

