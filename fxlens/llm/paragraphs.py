"""Find paragraphs that repeat, exactly or nearly, anywhere in a table of documents.

A paragraph is a line, cut after each sentence of some length, so that a passage
copied into the middle of other text is still cut as it is elsewhere. MinHash
signatures of its word shingles are split into bands. Paragraphs that agree in a
band are compared exactly, first with two of the band, which gathers most groups,
then with all of the band that are still in other groups. Similar ones form groups
by connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlens.llm.components import connected_components
from fxlens.llm.text import mix, pieces, text_bytes, windows, words_of, Words
from fxlens.llm.work import Scratch

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Share of pairs at the threshold that must agree in some band.
RECALL = 0.98
#: Rows of a band. Two suffice: unrelated paragraphs share hardly any shingle of five words.
BAND_ROWS = 2
#: Paragraphs of fewer words are left alone, and a sentence this long ends a paragraph.
LEAST_WORDS = 8
#: Paragraphs of a band that are compared with each other at once, and their words, about.
BLOCK = 512
BLOCK_WORDS = 500_000
#: Cells of the table of paragraphs and shingles that a comparison holds at once.
CELLS = 1 << 23

_SENTENCE_END = np.zeros(256, bool)
_SENTENCE_END[[0x2E, 0x21, 0x3F]] = True
_SEEDS = np.random.default_rng(99).integers(1, 2**63, 256, dtype=np.uint64)


def tuned_bands(similarity: float, recall: float, rows: int = BAND_ROWS) -> int:
    """The fewest bands in which a pair at ``similarity`` agrees at least once with probability ``recall``."""
    return max(1, int(np.ceil(np.log(1 - recall) / np.log(1 - similarity**rows))))


def cut_paragraphs(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of the texts, and for each paragraph its first word and the word after its last."""
    words = words_of(texts)
    raw, _ = text_bytes(texts)
    if not len(words.code):
        return words, np.zeros(0, np.int64), np.zeros(0, np.int64)
    breaks = np.concatenate([[0], np.cumsum(raw == 0x0A)])
    line = np.ones(len(words.code), bool)
    line[:-1] = (breaks[words.start[1:]] > breaks[words.stop[:-1]]) | (words.text[1:] != words.text[:-1])
    ends = np.flatnonzero(line | _SENTENCE_END[raw[words.stop - 1]])
    cut = line
    cut[ends[np.diff(ends, prepend=-1) >= LEAST_WORDS]] = True
    stop = np.flatnonzero(cut) + 1
    return words, np.concatenate([[0], stop[:-1]]), stop


def _shingled(words: Words, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of the paragraphs back to back, and where each paragraph's begin."""
    part = Words(np.repeat(np.arange(len(start)), stop - start), words.start, words.stop, words.code, stop - start)
    codes, first = windows(part, SHINGLE_WORDS)
    return codes, np.searchsorted(first, start)


def _signed(docs: DataFrame, key: str, text: str, bands: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, piece in pieces(batch.column(1)):
                words, start, stop = cut_paragraphs(piece)
                if not len(start):
                    continue
                codes, first = _shingled(words, start, stop)
                least = [np.minimum.reduceat(mix(codes ^ seed), first) for seed in _SEEDS[: bands * BAND_ROWS]]
                own = mix(np.add.reduceat(mix(codes ^ np.uint64(77)) * (np.arange(len(codes)) - np.repeat(first, np.diff(first, append=len(codes))) + 1).astype(np.uint64), first))
                keep = stop - start >= LEAST_WORDS
                keys = np.column_stack([mix(sum(least[b * BAND_ROWS + r] * np.uint64(2 * r + 1) for r in range(BAND_ROWS)) + np.uint64(b)) for b in range(bands)])[keep]
                doc = words.text[start[keep]]
                _, at = text_bytes(piece)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, len(piece)).take(pa.array(doc)), pa.array((words.start[start[keep]] - at[doc]).astype(np.int64)),
                    pa.array((words.stop[stop[keep] - 1] - at[doc]).astype(np.int64)), pa.array((stop - start)[keep].astype(np.int64)),
                    pa.array(own[keep].view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, bands, dtype=np.int32)), pa.array(keys.ravel().view(np.int64))),
                ], ["id", "start", "stop", "n_words", "code", "bands"])

    return docs.select(F.col(key).cast("long"), text).mapInArrow(
        sign, "id bigint, start bigint, stop bigint, n_words bigint, code bigint, bands array<bigint>")


def _shingle_sets(docs: DataFrame, wanted: DataFrame, key: str, text: str) -> DataFrame:
    """Shingle sets of the ``wanted`` paragraphs (``id``, ``spans`` of code, start and stop)."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, found = [], []
            for text, spans in zip(batch.column(0), batch.column(1).to_pylist()):
                data = text.as_buffer()
                for s in spans:
                    codes.append(s["code"])
                    shingles, _ = windows(words_of(pa.array([data[s["start"] : s["stop"]].to_pybytes()], pa.binary())), SHINGLE_WORDS)
                    found.append(np.unique(shingles).view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(codes, pa.int64()), pa.array(found, pa.list_(pa.int64()))], ["code", "shingles"])

    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text")).join(wanted, "id").select("text", "spans")
    return rows.mapInArrow(sets, "code bigint, shingles array<bigint>")


def _similar(sets: list[np.ndarray], similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of ``sets`` that are similar, smaller place first."""
    sizes = np.array([len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    row, column = np.repeat(np.arange(len(sets)), sizes)[shared], column[shared]
    order = np.argsort(column, kind="stable")
    row, column = row[order], np.unique(column[order], return_inverse=True)[1]
    common, width = np.zeros((len(sets), len(sets)), np.float32), max(1, CELLS // len(sets))
    for first in range(0, column[-1] + 1 if len(column) else 0, width):
        i, j = np.searchsorted(column, [first, first + width])
        held = np.zeros((len(sets), min(width, column[-1] + 1 - first)), np.float32)
        held[row[i:j], column[i:j] - first] = 1
        common += held @ held.T
    return np.nonzero(np.triu(common >= similarity * (sizes[:, None] + sizes - common.astype(float)), 1))


def _across(banded: DataFrame, ends: DataFrame, groups: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links between paragraphs of a band that are in different groups, each compared with every other."""
    # The ends of a band have been compared with all of it.
    rest = (banded.join(ends, "band").where("code != least AND code != most").select("band", "code").distinct()
            .join(groups.withColumnRenamed("id", "code"), "code", "left").withColumn("component", F.coalesce("component", "code"))
            .join(sets.select("code", F.size("shingles").alias("size")), "code"))
    parts = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("size") / BLOCK_WORDS)).cast("int")
    bands = rest.groupBy("band").agg(parts.alias("parts"), F.min("component").alias("a"), F.max("component").alias("b")).where("a < b")
    part, other = F.pmod(F.xxhash64("code"), "parts").cast("int").alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    # Two parts meet in one comparison, which also covers the pairs within each.
    cells = (rest.join(bands.select("band", "parts"), "band").select("band", "code", "component", "parts", part).select("*", other)
             .where("parts = 1 OR part != other").select("band", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "code", "component"))

    def compare(table: pa.Table) -> pa.Table:
        codes, component = table.column("code").to_numpy(), table.column("component").to_numpy()
        a, b = _similar([s.values.to_numpy() for s in table.column("shingles")], similarity)
        # One link for each two groups is enough.
        links = np.unique(np.sort(np.column_stack([component[a], component[b]]), axis=1), axis=0)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return cells.join(sets, "code").groupBy("band", "i", "j").applyInArrow(compare, "a bigint, b bigint").where("a != b").distinct()


def repeated_paragraphs(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row for each paragraph of ``LEAST_WORDS`` words or more that has a copy or a similar one elsewhere, in any document or its own.

    Shorter lines, such as headings and signatures, are left alone even if they repeat exactly.

    ``key``, ``start`` and ``stop`` (bytes in the text's UTF-8), ``n_words``,
    ``component_id`` (the same for all paragraphs of a group) and ``kept`` (true for
    the first of a group: smallest key, then position). Keys must be unique
    integers. Null and empty texts have no paragraphs.
    """
    scratch = Scratch(docs.sparkSession, "paragraphs")
    found = scratch.keep(_signed(docs, key, text, tuned_bands(similarity, RECALL)))
    banded = found.select("code", F.explode("bands").alias("band"))
    ends = banded.groupBy("band").agg(F.min("code").alias("least"), F.max("code").alias("most")).where("least < most")
    # Each paragraph is first compared with two of its band, so that a band of many similar ones doesn't give all pairs.
    near = banded.join(ends, "band").select("code", F.explode(F.array("least", "most")).alias("other")).where("code != other")
    pairs = scratch.keep(near.select(F.least("code", "other").alias("a"), F.greatest("code", "other").alias("b")).distinct())

    codes = pairs.select(F.explode(F.array("a", "b")).alias("code")).distinct()
    one = found.join(codes, "code", "left_semi").groupBy("code").agg(F.min(F.struct("id", "start", "stop")).alias("p"))
    wanted = one.groupBy(F.col("p.id").alias("id")).agg(F.collect_list(F.struct("code", "p.start", "p.stop")).alias("spans"))
    sets = scratch.keep(_shingle_sets(docs, wanted, key, text))
    both = (pairs.join(sets.select(F.col("code").alias("a"), F.col("shingles").alias("sa")), "a")
            .join(sets.select(F.col("code").alias("b"), F.col("shingles").alias("sb")), "b"))
    common = F.size(F.array_intersect("sa", "sb"))
    alike = both.where(common >= similarity * (F.size("sa") + F.size("sb") - common)).select("a", "b")

    groups = scratch.keep(connected_components(alike, "a", "b"))
    across = _across(banded, ends, groups, sets, similarity)
    groups = connected_components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(across), "a", "b")
    copies = found.groupBy("code").agg(F.count("*").alias("n"), F.min(F.struct("id", "start")).alias("first"))
    placed = copies.join(groups.withColumnRenamed("id", "code"), "code", "left").where("n > 1 OR component IS NOT NULL")
    placed = scratch.keep(placed.select("code", "first", F.coalesce("component", "code").alias("component_id")))
    firsts = placed.groupBy("component_id").agg(F.min("first").alias("first"))
    return found.drop("bands").join(placed.drop("first").join(firsts, "component_id"), "code").select(
        F.col("id").alias(key), "start", "stop", "n_words", "component_id", (F.struct("id", "start") == F.col("first")).alias("kept"))


def without_repeats(docs: DataFrame, repeats: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with every repeated paragraph but the first of its group taken out of the text; all rows stay."""
    spans = repeats.where("NOT kept").groupBy(key).agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("_spans"))

    def rest(text, spans):
        if text is None or not spans:
            return text
        data, at, parts = text.encode(), 0, []
        for start, stop in spans:
            parts.append(data[at:start])
            at = stop
        return b"".join([*parts, data[at:]]).decode()

    return docs.join(spans, key, "left").withColumn(text, F.udf(rest, "string")(text, "_spans")).select(docs.columns)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All repeated paragraphs of the documents, with their groups."""
    return repeated_paragraphs(spark.read.parquet(f"{data_dir}/documents.parquet"))
