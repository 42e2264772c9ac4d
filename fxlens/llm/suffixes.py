"""Find every long string of bytes that occurs more than once in a table of texts.

Suffixes that begin with the same ``length`` bytes must meet in one task. So each
position is keyed by the smallest hash of a short string within its next ``length``
bytes, which depends on those bytes alone. Neighbouring positions mostly share their
key and travel as one slice of text; equal slices are counted, not sent again. A task
sorts the suffixes of its slices. In that order, positions with the same beginning
stand together, so equal neighbours are repeats, and all but the first in the table's
order have an earlier match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlens.llm.text import mix, pieces, prefix_sums, span_codes, text_bytes
from fxlens.llm.work import Scratch

#: Bytes of a string that counts as repeated.
LENGTH = 400
#: Positions of a slice, at most, and bytes of slices that a task sorts at once.
SLICE_STARTS = 4096
TASK_BYTES = 4_000_000


def _slices(raw: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of positions with the same key: text, first position, number, key, code of their bytes, and if a run may repeat itself."""
    gram = length // 4
    window = length - gram + 1
    sums = prefix_sums(raw)
    if len(raw) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    grams = span_codes(sums, np.arange(len(raw) - gram + 1), np.arange(gram, len(raw) + 1))
    least, width = grams, 1
    while width < window:
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))[: len(least)]
    valid = np.arange(len(least)) + length <= at[text + 1]
    place = np.flatnonzero(valid)
    if not len(place):
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    key = least[place]
    new = np.ones(len(place), bool)
    new[1:] = (key[1:] != key[:-1]) | (np.diff(place) != 1) | (text[place[1:]] != text[place[:-1]])
    run = np.flatnonzero(new)
    long = np.diff(run, append=len(place)) > SLICE_STARTS
    if long.any():
        inner = np.arange(len(place)) - np.repeat(run, np.diff(run, append=len(place)))
        new |= inner % SLICE_STARTS == 0
        run = np.flatnonzero(new)
    count = np.diff(run, append=len(place))
    # A run holds a second string with its key only if some position but its last is itself where the key's string starts.
    own = np.concatenate([[0], np.cumsum(grams[place] == key)])
    again = own[run + count - 1] > own[run]
    start = place[run]
    return text[start], start - at[text[start]], count, key[run], span_codes(sums, start, start + count + length - 1), again


def repeated_starts(data: np.ndarray, starts: np.ndarray, order: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which ``starts`` in ``data`` begin a string of ``length`` bytes that another start has too, and which one with a smaller ``order``.

    The suffixes are ranked by their first 8 bytes, then 16 and so on by pairs of
    ranks, until the ranks cover ``length`` bytes.
    """
    padded = np.concatenate([data, np.zeros(2 * length + 8, np.uint8)])
    size = len(data) + length
    _, rank = np.unique(np.ndarray((size,), ">u8", padded, strides=(1,)).astype(np.uint64), return_inverse=True)
    known = 8
    while known * 2 <= length:
        _, ahead = np.unique(rank[: size - known].astype(np.int64) * size + rank[known:size], return_inverse=True)
        rank = np.concatenate([ahead, np.full(known, ahead.max() + 1)])
        known *= 2
    begin = rank[starts].astype(np.int64) * (size + 1) + rank[starts + length - known]
    suffixes = np.lexsort((order, begin))
    same = begin[suffixes[1:]] == begin[suffixes[:-1]]
    any_other, earlier = np.zeros(len(starts), bool), np.zeros(len(starts), bool)
    any_other[suffixes[1:]] = same
    earlier[suffixes[1:]] = same
    any_other[suffixes[:-1]] |= same
    return any_other, earlier


def _ranges(flags: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]])))
    return [{"a": int(a), "b": int(b)} for a, b in zip(edges[::2], edges[1::2])]


def _sort_task(length: int):
    def work(table: pa.Table) -> pa.Table:
        """Ranges of repeated positions in each slice."""
        table = table.sort_by([("id", "ascending"), ("start", "ascending")])
        slices = [s.as_buffer() for s in table.column("bytes")]
        counts = table.column("n").to_numpy()
        data = np.frombuffer(b"".join(slices), np.uint8)
        first = np.cumsum([0, *map(len, slices)])[:-1]
        ends = np.cumsum(counts)
        starts = np.arange(ends[-1]) - np.repeat(ends - counts, counts) + np.repeat(first, counts)
        both = repeated_starts(data, starts, np.arange(len(starts)), length)
        found = [[_ranges(flags[e - n : e]) for e, n in zip(ends, counts)] for flags in both]
        kind = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))
        return pa.table({"id": table.column("id"), "start": table.column("start"), "any": pa.array(found[0], kind), "later": pa.array(found[1], kind)})

    return work


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH, first_kept: bool = True) -> tuple[DataFrame, DataFrame]:
    """Texts that may hold repeats, and the positions in them where a repeated string starts.

    The first table has ``id`` and ``text`` (bytes); the second ``id`` and ``starts``,
    an array of ranges [a, b). With ``first_kept`` only positions with an earlier
    copy count (by key, then place), otherwise all that have any. Matches never
    cross texts; keys must be unique integers. Null and short texts have none.
    """
    scratch = Scratch(docs.sparkSession, "suffixes")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, piece in pieces(batch.column(1)):
                own, start, n, code, whole, again = _slices(*text_bytes(piece), length)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(piece)).take(pa.array(own)), pa.array(start.astype(np.int64)), pa.array(n.astype(np.int64)),
                     pa.array(code.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(again.astype(bool))], ["id", "start", "n", "k", "code", "again"])

    cuts = docs.select(F.col(key).cast("long"), text).mapInArrow(cut, "id bigint, start bigint, n bigint, k bigint, code bigint, again boolean")
    cuts = scratch.keep(cuts)
    alike = cuts.groupBy("k", "code").agg(F.count("*").alias("copies"), F.min(F.struct("id", "start", "n")).alias("first"), F.max("again").alias("again"))
    groups = alike.groupBy("k").agg(F.count("*").alias("kinds"), F.sum("copies").alias("total"), F.max("again").alias("inner"),
                                    F.sum(F.col("first.n") + length).alias("size")).where("total > 1 OR inner")
    found = scratch.keep(cuts.join(groups, "k").select("id", "start", "n", "k", "code", "kinds", "inner", "size"))
    # Copies of a slice are repeated throughout. One of each kind stands for them where kinds must be compared.
    kinds = scratch.keep(found.groupBy("k", "code").agg(F.count("*").alias("copies"), F.min(F.struct("id", "start", "n")).alias("first"),
                                                        F.first("size").alias("size"), F.first(F.expr("kinds > 1 OR inner")).alias("open")))
    asked = kinds.where("open").select("k", "size", "first.*")
    asked = asked.groupBy("id").agg(F.collect_list(F.struct("start", "n", "k", "size")).alias("slices"))
    touched = found.select("id").distinct().join(asked, "id", "left")
    texts = scratch.keep(docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text")).join(touched, "id"))

    spread = texts.select("id", "text", F.explode("slices").alias("s")).select(
        "id", "s.start", "s.n", "s.k", "s.size", F.expr(f"substring(text, int(s.start) + 1, int(s.n) + {length - 1})").alias("bytes"))
    total = kinds.where("open").agg(F.sum(F.col("first.n") + length)).first()[0] or 0
    tasks = int(total // TASK_BYTES) + 1
    small = spread.where(F.col("size") <= TASK_BYTES).withColumn("task", F.pmod(F.xxhash64("k"), F.lit(tasks)))
    sorted_ = small.groupBy("task").applyInArrow(_sort_task(length), "id bigint, start bigint, any array<struct<a:bigint,b:bigint>>, later array<struct<a:bigint,b:bigint>>")
    compared = scratch.keep(sorted_.unionByName(_counted(spread.where(F.col("size") > TASK_BYTES), length)))

    whole = F.array(F.struct(F.lit(0).cast("long").alias("a"), F.col("n").alias("b")))
    own = found.select("id", "start", "n", "k", "code").join(kinds.select("k", "code", "copies", "first"), ["k", "code"]).join(compared, ["id", "start"], "left")
    leads = (F.col("first.id") == F.col("id")) & (F.col("first.start") == F.col("start"))
    ranges = F.when(~leads, whole).otherwise(F.col("later")) if first_kept else F.when(F.col("copies") > 1, whole).otherwise(F.col("any"))
    spans = own.select("id", "start", F.explode(ranges).alias("r")).groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct((F.col("start") + F.col("r.a")).alias("a"), (F.col("start") + F.col("r.b")).alias("b")))).alias("starts"))
    return texts.select("id", "text"), spans


def _counted(slices: DataFrame, length: int) -> DataFrame:
    """The same ranges for keys with more slices than one task may sort: codes of the strings are counted in a shuffle."""
    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, data in enumerate(batch.column(2)):
                raw = np.frombuffer(data.as_buffer(), np.uint8)
                n = len(raw) - length + 1
                found = mix(span_codes(prefix_sums(raw), np.arange(n), np.arange(length, len(raw) + 1)))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(n, batch.column(0)[k].as_py())), pa.array(np.full(n, batch.column(1)[k].as_py())),
                                                  pa.array(np.arange(n)), pa.array(found.view(np.int64))], ["id", "start", "at", "code"])

    each = slices.select("id", "start", "bytes").mapInArrow(codes, "id bigint, start bigint, at bigint, code bigint")
    place = F.struct("id", (F.col("start") + F.col("at")).alias("p"))
    counts = each.groupBy("code").agg(F.count("*").alias("c"), F.min(place).alias("first")).where("c > 1")
    one = F.struct(F.col("at").alias("a"), (F.col("at") + 1).alias("b"))
    return each.join(counts, "code").groupBy("id", "start").agg(
        F.collect_list(one).alias("any"), F.collect_list(F.when(place != F.col("first"), one)).alias("later"))


def covered(starts: list[dict] | None, length: int) -> list[tuple[int, int]]:
    """Maximal runs of bytes covered by strings of ``length`` that start in the sorted ranges ``starts``."""
    runs: list[tuple[int, int]] = []
    for r in starts or ():
        a, b = r["a"], r["b"] - 1 + length
        if runs and a <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(runs[-1][1], b))
        else:
            runs.append((a, b))
    return runs


def without_repeated_strings(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH, first_kept: bool = True) -> DataFrame:
    """``id``, ``removed`` (runs of bytes) and ``rest`` (the bytes left) of each text that holds a repeated string."""
    texts, spans = repeated_spans(docs, key, text, length, first_kept)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, rest = [], []
            for data, starts in zip(batch.column(1), batch.column(2).to_pylist()):
                data, at, parts, runs = data.as_buffer(), 0, [], covered(starts, length)
                for a, b in runs:
                    parts.append(data[at:a])
                    at = b
                removed.append([{"a": a, "b": b} for a, b in runs])
                rest.append(b"".join([*parts, data[at:]]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(removed, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))), pa.array(rest, pa.binary())], ["id", "removed", "rest"])

    return texts.join(spans, "id").select("id", "text", "starts").mapInArrow(cut, "id bigint, removed array<struct<a:bigint,b:bigint>>, rest binary")


def document_remains(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the strings of 400 bytes that occur more than once, all copies removed."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    cut = without_repeated_strings(docs, first_kept=False).select(
        F.col("id").alias("doc_id"), F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["b"] - r["a"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("rest", 256).alias("rest_sha256"))
    data = F.coalesce("text", F.lit("")).cast("binary")
    whole = docs.select("doc_id", F.octet_length(data).cast("long").alias("n_bytes"), F.sha2(data, 256).alias("sha256"))
    return whole.join(cut, "doc_id", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"), F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("rest_sha256", "sha256").alias("kept_sha256"))
