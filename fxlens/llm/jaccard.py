"""Documents whose sets of word shingles have a Jaccard similarity at or above a threshold.

All sets are sorted in one order: rare shingles first, frequent ones last. Two
similar sets must then share a shingle near their beginning, so a short prefix of
each set is enough to find all candidates. Where even that prefix holds frequent
shingles (a document made of passages that many others have), single shingles
would match far too much. Such a document is indexed by pairs of neighbouring
frequent shingles in a longer prefix instead.

Why pairs are enough: similar sets of sizes n and m differ in at most D shingles
each of which can part one pair of neighbours. Among the first 2(D + 1) common
shingles there are D + 1 separate neighbouring pairs, so one of them stands
unparted in both sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxlens.llm.components import connected_components
from fxlens.llm.text import mix, pieces, windows, words_of
from fxlens.llm.work import Scratch

#: Words of a shingle, and the least similarity in hundredths.
SHINGLE_WORDS = 5
PERCENT = 80
#: Entries of the table of frequent shingles, at most. It sets their place in the order, so it changes cost but not results.
FREQUENT_SHINGLES = 1_000_000
#: Documents that must hold a shingle before it can count as frequent.
FREQUENT_FROM = 20
#: 64-bit words of a set's sketch, and keys that a document names before each of its own when pairs are looked for.
SKETCH_WORDS = 16
KEYS_BEFORE = 4
#: Sets of more members also get a histogram, as their sketches say little.
HISTOGRAM_FROM = 400
#: So many documents to compare are named to every task; beyond that, texts are shuffled to meet their names.
BROADCAST_IDS = 1_000_000
_COUNTED_AT_ONCE = 4_000_000


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Pieces of the texts: first row, each text's set size, and the sets' sorted shingles back to back."""
    for row, piece in pieces(texts):
        words = words_of(piece)
        codes, first = windows(words, size)
        text = words.text[first]
        order = np.lexsort((codes, text))
        codes, text = codes[order], text[order]
        new = np.ones(len(codes), bool)
        new[1:] = (codes[1:] != codes[:-1]) | (text[1:] != text[:-1])
        yield row, np.bincount(text[new], minlength=len(piece)), codes[new]


def sketches(sizes: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """A row of bits for each set: the parity of the number of its members that fall on each bit.

    Two rows differ in no more bits than their sets differ in members.
    """
    bits = np.zeros((len(sizes), SKETCH_WORDS), np.uint64)
    place = marks % np.uint64(64 * SKETCH_WORDS)
    np.bitwise_xor.at(bits, (np.repeat(np.arange(len(sizes)), sizes), (place >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (place & np.uint64(63)))
    return bits


def histograms(sizes: np.ndarray, marks: np.ndarray) -> list[bytes | None]:
    """For each large set, how many members fall on each bit of its sketch, up to 255; None for other sets.

    The differences of two histograms add up to no more than their sets' differing members.
    """
    large = sizes > HISTOGRAM_FROM
    row = np.repeat(np.where(large, np.cumsum(large) - 1, -1), sizes)
    place = (marks % np.uint64(64 * SKETCH_WORDS)).astype(np.int64)
    counts = np.bincount((row * (64 * SKETCH_WORDS) + place)[row >= 0], minlength=int(large.sum()) * 64 * SKETCH_WORDS)
    rows = iter(np.minimum(counts, 255).astype(np.uint8).reshape(-1, 64 * SKETCH_WORDS))
    return [next(rows).tobytes() if x else None for x in large]


def frequent_shingles(docs: DataFrame, text: str, size: int) -> np.ndarray:
    """Sorted shingles that many documents hold, at most ``FREQUENT_SHINGLES`` of them, the commonest first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0

        def flush() -> pa.RecordBatch:
            codes, counts = np.unique(np.concatenate(held), return_counts=True)
            often = counts > 1
            return pa.RecordBatch.from_arrays([pa.array(codes[often].view(np.int64)), pa.array(counts[often].astype(np.int64))], ["code", "n"])

        for batch in batches:
            for _, _, codes in shingle_sets(batch.column(0), size):
                held.append(codes)
                total += len(codes)
                if total > _COUNTED_AT_ONCE:
                    yield flush()
                    held, total = [], 0
        if held:
            yield flush()

    counts = docs.select(text).mapInArrow(count, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n"))
    top = counts.where(F.col("n") >= FREQUENT_FROM).orderBy(F.desc("n"), "code").limit(FREQUENT_SHINGLES).select("code").toArrow()
    return np.sort(top.column("code").to_numpy().view(np.uint64))


def index_keys(codes: np.ndarray, common: np.ndarray, percent: int) -> tuple[int, np.ndarray]:
    """Length of the single-shingle prefix and the keys of one set. ``common`` marks its frequent shingles.

    The lowest bit of a key is 0 for single shingles and 1 for pairs.
    """
    n = len(codes)
    missing = n - -(-percent * n // 100)
    rare = codes[~common]
    single = rare[: missing + 1]
    keys = single & ~np.uint64(1)
    if n and len(rare) <= missing:
        differing = n * (100 - percent) // percent
        often = codes[common][: 2 * (differing + 1) + missing]
        pairs = mix(often[:-1] * np.uint64(3) + mix(often[1:])) if n > 1 else mix(often)
        keys = np.concatenate([keys, pairs | np.uint64(1)])
    return len(single), keys


def _index(docs: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs, text, size))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = frequent.value
        for batch in batches:
            for row, sizes, codes in shingle_sets(batch.column(1), size):
                common = table[np.searchsorted(table, codes).clip(max=len(table) - 1)] == codes if len(table) else np.zeros(len(codes), bool)
                ends = np.cumsum(sizes)
                marks = mix(codes)
                sums = np.concatenate([[np.uint64(0)], np.cumsum(marks, dtype=np.uint64)])
                parts = [index_keys(codes[e - n : e], common[e - n : e], percent) for n, e in zip(sizes.tolist(), ends.tolist())]
                offsets = np.concatenate([[0], np.cumsum([len(k) for _, k in parts])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, len(sizes)), pa.array(sizes.astype(np.int64)), pa.array((sums[ends] - sums[ends - sizes]).view(np.int64)),
                    pa.array([p for p, _ in parts], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([k for _, k in parts]).view(np.int64))),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * SKETCH_WORDS), pa.array(sketches(sizes, marks).ravel().view(np.int64))),
                    pa.array(histograms(sizes, marks), pa.binary()),
                ], ["id", "n", "code", "prefix", "keys", "sketch", "histogram"])

    return docs.select(F.col(key).cast("long"), text).mapInArrow(keys, "id bigint, n bigint, code bigint, prefix bigint, keys array<bigint>, sketch array<bigint>, histogram binary")


def _sets(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sizes, codes in shingle_sets(batch.column(1), size):
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(sizes)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(codes.view(np.int64)))], ["id", "codes"])

    return docs.select(F.col(key).cast("long").alias("id"), text).mapInArrow(sets, "id bigint, codes array<bigint>")


def similar_documents(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_shingles, component_id)`` for every document; keys must be unique integers.

    The component is the smallest key reachable over links, a link being a
    similarity of at least ``percent`` hundredths. A text of fewer words than a
    shingle has one shingle of all its words. A null or empty text has none and is
    linked with nothing.

    Equal sets are joined first and searched once. Then each set is compared with
    the set it shares most keys with among the most central holders of its keys, which
    gathers most groups without comparing all their pairs. Pairs that share a key but
    aren't yet in one component are then found by short sketches of their sets. First
    each set is compared with the one that has most such partners, then the likeliest pair
    between any two components, at last all pairs whose ends are still apart, so no link
    that would join components is missed.
    """
    scratch = Scratch(docs.sparkSession, "jaccard")
    whole = scratch.keep(_index(docs, key, text, size, percent))
    posts = scratch.keep(whole.where("n > 0").groupBy("code", "n").agg(F.min(F.struct("id", "keys")).alias("r")).select(F.explode("r.keys").alias("k"), "r.id"))
    index = scratch.keep(whole.drop("keys"))
    scratch.drop(whole)

    shared = posts.groupBy("k").agg(F.count("*").alias("holders")).where("holders > 1")
    held = scratch.keep(posts.join(shared, "k"))
    scratch.drop(posts)
    # The original of many edited copies shares more keys with more documents than any copy does.
    central = held.groupBy("id").agg(F.sum("holders").alias("rank")).join(index.select("id", "n", "prefix"), "id")
    posts = scratch.keep(held.join(central, "id").select("k", F.struct("rank", "id", "n", "prefix").alias("d")))
    centres = posts.groupBy("k").agg(F.max("d").alias("a"))
    stars = posts.select("k", F.col("d").alias("b")).join(centres, "k").where("a.id != b.id")
    best = _possible(stars, percent).groupBy("b").agg(F.max_by("a", F.struct("shared", "a")).alias("a"))

    def verified(pairs: DataFrame) -> DataFrame:
        return scratch.keep(_verified(pairs, index, docs, key, text, size, percent))

    links = verified(best)
    groups = scratch.keep(connected_components(links, "a", "b"))
    held = posts.select("k", F.col("d.id").alias("id"), F.col("d.n").alias("n")).join(groups, "id", "left").withColumn("c", F.coalesce("component", "id"))
    parted = held.groupBy("k").agg(F.min("c").alias("low"), F.max("c").alias("high")).where("low < high").select("k")
    crossing = scratch.keep(_crossing(held.join(parted, "k").select("k", "id", "n", "c"), index.select("id", "sketch"), percent, scratch))

    def apart(pairs: DataFrame) -> DataFrame:
        """The pairs whose ends the links found so far don't join, with their components."""
        groups = scratch.keep(connected_components(links, "a", "b"))
        ends = [groups.select(F.col("id").alias(x), F.col("component").alias(f"c{x}")) for x in "ab"]
        found = pairs.select("a", "b", "differing").join(ends[0], "a", "left").join(ends[1], "b", "left")
        return scratch.keep(found.withColumns({f"c{x}": F.coalesce(f"c{x}", x) for x in "ab"}).where("ca != cb"))

    both = crossing.select("a", "b").unionByName(crossing.select(F.col("b").alias("a"), F.col("a").alias("b")))
    partners = both.groupBy("b").agg(F.count("*").alias("partners"))
    hubs = both.join(partners, "b").groupBy("a").agg(F.max(F.struct("partners", "b")).alias("hub")).select(F.least("a", "hub.b").alias("a"), F.greatest("a", "hub.b").alias("b"))
    links = links.unionByName(verified(hubs.distinct()))
    crossing = apart(crossing)
    likeliest = crossing.groupBy(F.least("ca", "cb"), F.greatest("ca", "cb")).agg(F.min(F.struct("differing", "a", "b")).alias("p")).select("p.a", "p.b")
    links = links.unionByName(verified(likeliest))
    more = verified(apart(crossing))

    groups = connected_components(links.unionByName(more), "a", "b")
    classes = index.where("n > 0").groupBy("code", "n").agg(F.min("id").alias("id")).join(groups, "id", "left").select("code", "n", F.coalesce("component", "id").alias("c"))
    # A component's smallest document stands for its own set, so it is the smallest of all its members.
    return index.select("id", "n", "code").join(classes, ["code", "n"], "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("c", "id").alias("component_id"))


def _crossing(held: DataFrame, sketches: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Pairs ``a < b`` of different components ``ca`` and ``cb`` that share a key and whose sketches allow them to be similar.

    Similar sets differ in few members, hence in few bits. A pair meets at each key
    it shares; one met at any of the keys just before is left to that key.
    """
    before = Window.partitionBy("id").orderBy("k").rowsBetween(-KEYS_BEFORE, -1)
    held = scratch.keep(held.withColumn("before", F.collect_list("k").over(before)).join(sketches, "id"))
    a, b = held.alias("a"), held.alias("b")
    differing = reduce(Column.__add__, (F.bit_count(F.get("a.sketch", i).bitwiseXOR(F.get("b.sketch", i))) for i in map(F.lit, range(SKETCH_WORDS))))
    fits = ((F.col("a.id") < F.col("b.id")) & (F.col("a.c") != F.col("b.c"))
            & (F.least("a.n", "b.n") * 100 >= F.greatest("a.n", "b.n") * percent)
            & (differing * (100 + percent) <= (F.col("a.n") + F.col("b.n")) * (100 - percent))
            & ~F.arrays_overlap("a.before", "b.before"))
    return a.join(b, (F.col("a.k") == F.col("b.k")) & fits).select(
        F.col("a.id").alias("a"), F.col("b.id").alias("b"), F.col("a.c").alias("ca"), F.col("b.c").alias("cb"), differing.alias("differing")).distinct()


def _possible(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents that share enough of their prefixes to be similar at all, and how many keys they share."""
    counted = pairs.groupBy(F.col("a.id").alias("a"), F.col("b.id").alias("b")).agg(
        F.count("*").alias("shared"), F.max(F.expr("k & 1")).alias("paired"), F.first("a.n").alias("na"), F.first("b.n").alias("nb"),
        F.greatest(F.first("a.n") - F.first("a.prefix"), F.first("b.n") - F.first("b.prefix")).alias("rest"))
    fits = (F.least("na", "nb") * 100 >= F.greatest("na", "nb") * percent) & (
        (F.col("paired") == 1) | ((F.col("shared") + F.col("rest")) * (100 + percent) >= (F.col("na") + F.col("nb")) * percent))
    return counted.where(fits).select("a", "b", "shared")


def _close(pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose histograms, if both sets have one, allow them to be similar."""

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.column(2).to_numpy()
            x, y = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(len(n), -1).astype(np.int16) for k in (3, 4))
            fits = np.abs(x - y).sum(axis=1, dtype=np.int64) * (100 + percent) <= n * (100 - percent)
            yield batch.select([0, 1]).filter(pa.array(fits))

    large = "ha IS NOT NULL AND hb IS NOT NULL"
    return pairs.where(f"NOT ({large})").select("a", "b").unionByName(
        pairs.where(large).select("a", "b", "members", "ha", "hb").mapInArrow(close, "a bigint, b bigint"))


def _verified(pairs: DataFrame, index: DataFrame, docs: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar enough; large sets are compared by their histograms first."""
    scratch = Scratch(docs.sparkSession, "jaccard-pairs")

    def named(table: DataFrame, column: str, pairs: DataFrame) -> DataFrame:
        ids = scratch.keep(pairs.select(F.col("a").alias(column)).union(pairs.select("b")).distinct())
        return table.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, column, "left_semi")

    pairs = scratch.keep(pairs.select("a", "b"))
    known = scratch.keep(named(index.select("id", "n", "histogram"), "id", pairs))
    both = (pairs.join(known.toDF("a", "na", "ha"), "a").join(known.toDF("b", "nb", "hb"), "b")
            .select("a", "b", (F.col("na") + F.col("nb")).alias("members"), "ha", "hb"))
    pairs = scratch.keep(_close(scratch.keep(both), percent))
    sets = scratch.keep(_sets(named(docs, key, pairs), key, text, size))
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("codes").alias("ca")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("codes").alias("cb")), "b"))
    common = F.size(F.array_intersect("ca", "cb"))
    return both.where(common * 100 >= (F.size("ca") + F.size("cb") - common) * percent).select("a", "b")


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by at least 85 % common four-word shingles."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), size=4, percent=85)


def one_of_each_group(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """The documents without those similar to one with a smaller ``doc_id``; rows without words all stay."""
    groups = similar_documents(docs, size, percent)
    extra = groups.where("component_id != doc_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)
