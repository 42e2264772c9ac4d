"""What each stage of the corpus pipeline removes, and the shard report, over small written tables.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from fxlens.llm import mixing, shards
from fxlens.session import new_work_dir

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = ["ba", "ke", "li", "mo", "nu", "ran", "tos", "vik", "del", "sum"]


@pytest.fixture(scope="module")
def tables(spark):
    """Prose 0-79, junk 100-139, copies of prose 200-204 (the last two edited), benchmark passages in 300-301."""
    draw = random.Random(12)
    word = lambda: "".join(draw.choice(SYLLABLES) for _ in range(draw.randint(1, 3)))
    prose = lambda n: " ".join(f"{word()}{draw.choice(['', '', '', ',', '.'])}" for _ in range(n))
    texts = {i: prose(120) for i in range(80)}
    texts |= {100 + i: " ".join(f"{word().upper()}{draw.choice(['###', '$$$', '!!'])}" for _ in range(120)) for i in range(40)}
    texts |= {200: texts[0], 201: texts[0], 202: texts[1], 203: texts[2] + " more", 204: texts[3] + " words here"}
    tests = [prose(30) for _ in range(5)]
    texts |= {300: prose(60) + " " + tests[0] + " " + prose(40), 301: prose(20) + " " + tests[1]}
    folder = new_work_dir(spark, "corpus-test")
    langs = ["en", "en", "de", "fr", "es"]
    rows = [(i, t, langs[i % 5], "made up", len(t)) for i, t in texts.items()] + [(400, None, "en", None, None), (401, "", None, "x", 0)]
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 100), 0) for i in (*range(0, 80, 2), *range(100, 140, 2))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(list(enumerate(tests)), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts


def after(spark, folder, name, docs):
    kept = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert kept.columns[:5] == docs.columns
    return Counter(r["doc_id"] for r in kept.collect())


def test_each_stage_removes_what_it_is_for(spark, tables):
    folder, texts = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = after(spark, folder, "quality", docs)
    assert not any(100 <= i < 140 for i in good)
    assert all(i in good for i in texts if not 100 <= i < 140)
    single = after(spark, folder, "similar documents", docs)
    for group in ([0, 200, 201], [1, 202], [2, 203], [3, 204]):
        assert sum(single[i] for i in group) == 1
    assert all(single[i] == 1 for i in range(4, 80))
    clean = after(spark, folder, "benchmark", docs)
    assert sorted(set(texts) - set(clean)) == [300, 301]
    mixed = after(spark, folder, "language mix", docs)
    assert set(mixed) == {r["doc_id"] for r in docs.collect()}
    dealt = after(spark, folder, "shards", docs)
    assert dealt == Counter({r["doc_id"]: 1 for r in docs.collect()})


def test_stages_pass_on_no_documents(spark, tables):
    none = spark.read.parquet(f"{tables[0]}/documents.parquet").where("false")
    for name, _ in corpus_pipeline.STAGES:
        assert after(spark, tables[0], name, none) == Counter(), name


def test_shard_report_holds_every_document_and_none_of_an_empty_table(spark, tables):
    folder, texts = tables
    got = {r["doc_id"]: r for r in shards.document_shards(spark, folder).collect()}
    texts = texts | {400: None, 401: ""}
    assert got.keys() == texts.keys()
    for key, text in texts.items():
        data = (text or "").encode()
        assert (got[key]["size"], got[key]["text_crc32"], got[key]["law"]) == (len(data) + 16, zlib.crc32(data), "rows")
    sizes = Counter(r["shard"] for r in got.values())
    assert set(sizes) == set(range(40)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted((r["shard"], r["slot"]) for r in got.values()) == [(s, k) for s in range(40) for k in range(sizes[s])]
    empty = new_work_dir(spark, "no-documents")
    spark.createDataFrame([], COLUMNS).write.parquet(f"{empty}/documents.parquet")
    assert shards.document_shards(spark, empty).collect() == []
    assert mixing.document_rates(spark, empty).collect() == []
