"""Each text operator against a plain computation over small tables.

All texts and vectors are made up for the tests: invented words, copies with
edits, and odd rows (null, empty, repeated, very short and very long texts).
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fxlens.llm import backoff, benchmarks, jaccard, mixing, neighbours, paragraphs, quality, shards, suffixes, token_counts

WORDS = [a + b for a in ("ba", "Ke", "li", "mo", "nü") for b in ("ran", "tos", "vik", "del", "sum", "gaf")]
SPLIT = re.compile(r"[^\x20\x09-\x0D]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return SPLIT.findall((text or "").translate(SMALL))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    draw = random.Random(4)
    some = lambda n: " ".join(draw.choice(WORDS) + draw.choice(["", "", ".", ","]) for _ in range(n))
    rows = {i: some(draw.randint(1, 90)) for i in range(60)}
    shared = some(80)
    for i in range(60, 80):
        edited = (base := rows[i % 7] + " " + shared).split()
        edited[draw.randrange(len(edited))] = "other"
        rows[i] = " ".join(edited) if i % 2 else base
    return rows | {80: None, 81: "", 82: " \n", 83: "ba", 84: "ba", 85: "a" * 900, 86: some(4000), 87: shared + "\n" + shared}


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With a column whose name operators might use themselves."""
    return spark.createDataFrame([(k, v, k % 3) for k, v in texts.items()], "doc_id long, text string, n int").repartition(3)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("false")


def components(ids, linked):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return root


@pytest.mark.parametrize("limits", [{}, {"block_bytes": 3000, "part_tokens": 500, "together": 20}], ids=["whole", "split"])
def test_backoff_scores_sum_the_models_probabilities(docs, no_docs, texts, limits):
    """Also with many blocks and parts, in which what follows frequent words is split."""
    got = {r[0]: r for r in backoff.backoff_scores(docs, F.col("doc_id") % 5 != 0, **limits).collect()}
    lines = {k: [*words(t), "<end>"] for k, t in texts.items()}
    train = [k for k in texts if k % 5]
    count = Counter(w for k in train for w in lines[k])
    total = sum(count.values())
    seen = {**count, "<start>": len(train)}
    pairs = Counter((a, b) for k in train for a, b in zip(["<start>", *lines[k]], lines[k]))
    triples = Counter(t for k in train for t in zip(["<start>", *lines[k]], lines[k], lines[k][1:]))
    single = backoff.Unigrams(total, len(count), Counter(count.values()))
    factor = backoff.discounts(Counter(pairs.values()))
    share = {w: float(single.share(np.array([c]))[0]) for w, c in count.items()}
    assert math.isclose(sum(share.values()) + single.unknown, 1)
    after: dict = {}
    for (a, b), c in pairs.items():
        after.setdefault(a, {})[b] = c * factor[min(c, 6)] / (seen[a] + 1)
    weight = {a: (1 - sum(x.values())) / (1 - sum(share[w] for w in x)) for a, x in after.items()}
    factor3, after3 = backoff.discounts(Counter(triples.values())), {}
    for (a, b, c), n in triples.items():
        after3.setdefault((a, b), {})[c] = n * factor3[min(n, 6)] / (pairs[a, b] + 1)
    weight3 = {(a, b): (1 - sum(x.values())) / (1 - sum(after[b][w] for w in x)) for (a, b), x in after3.items()}
    by_pair = lambda a, b: after.get(a, {}).get(b) or weight.get(a, 1) * share.get(b, single.unknown)
    by_triple = lambda a, b, c: after3.get((a, b), {}).get(c) or weight3.get((a, b), 1) * by_pair(b, c)
    assert math.isclose(sum(by_triple("<start>", "ba", w) for w in count) + weight3["<start>", "ba"] * weight["ba"] * single.unknown, 1)
    for k, line in lines.items():
        chance = [by_pair("<start>", line[0]), *(by_triple(*t) for t in zip(["<start>", *line], line, line[1:]))]
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in line)
        assert got[k]["n_tokens"] == len(line) and got[k]["train_tokens"] == total
        assert math.isclose(got[k]["base_score"], base) and math.isclose(got[k]["score"], sum(map(math.log10, chance)))
    assert backoff.backoff_scores(no_docs, F.lit(True)).count() == 0


def test_histories_of_one_block_are_counted_without_sending_them():
    tokens, sizes = np.array([1, 2, 0, 1, 3, 0, 1, 4, 0]), np.array([3, 3, 3])
    train = np.repeat([True, True, False], 3)
    counts = np.append(np.bincount(tokens[train], minlength=5), 2)
    g = backoff._Grams(tokens, sizes, counts)
    grams = np.full(len(g.first), backoff._NONE), g.first, g.second
    for own, sent in ((np.ones(6, bool), 0), (np.zeros(6, bool), len(g.first))):
        level = backoff._Level(grams, g.first, own, g.pair, train, counts[g.first], counts[g.second], grams[0], lambda under, below: under / 10, 1, 100)
        (_, packed, types), = level.questions()
        assert len(backoff._unpacked(pa.scalar(packed), 7)[0]) == sent
        assert types[1:3] == ([4, 1] if sent == 0 else [0, 0])


def test_vectors_link_as_in_a_full_comparison(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(300, 16))
    x = np.concatenate([base, base[:40] + draw.normal(size=(40, 16)) * 0.1, np.repeat(base[:1], 30, axis=0), base[1:2] * -0.0 + base[1:2]])
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0, 2.0])]
    got = {r[0]: r for r in neighbours.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = np.argwhere(np.triu(unit @ unit.T >= 0.95, 1)).tolist()
    degree, root = Counter(i for pair in linked for i in pair), components([k for k, _ in rows], linked)
    assert {k: (r["n_links"], r["component_id"], r["kept"]) for k, r in got.items()} == {k: (degree[k], root[k], root[k] == k) for k, _ in rows}


def test_groups_of_very_close_vectors_link_with_each_other(spark):
    draw = np.random.default_rng(5)
    middle = draw.normal(size=16)
    groups = middle + draw.normal(size=(10, 16)) * 0.08
    x = np.repeat(groups, 20, axis=0) + draw.normal(size=(200, 16)) * 0.001
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    assert (unit @ unit.T).min() >= 0.95
    got = neighbours.linked_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>"))
    assert {(r["n_links"], r["component_id"]) for r in got.collect()} == {(199, 0)}


def test_token_counts_are_those_of_the_best_way(docs, texts):
    vocabulary = token_counts.Vocabulary({"▁ba": -2.0, "ba": -2.5, "ran": -2.0, "r": -4.0, "an": -3.0, "a": -1.0, "▁": -1.0, "b": -1.5, "▁ke": -3.0}, True)
    counter = token_counts.Counter(vocabulary)
    assert counter.count("▁baran") == (2, -4.0)
    assert counter.count("▁ba") == (1, -2.0)
    assert counter.count("ü")[0] == 2
    got = dict(token_counts.token_counts(docs, vocabulary).select("doc_id", "n_tokens").collect())
    assert got == {k: counter.count("▁" + t.replace(" ", "▁"))[0] if t else 0 for k, t in texts.items()}


def test_shards_hold_every_row_once(docs, no_docs, texts):
    rows = shards.shuffled_shards(docs, 7, bucket_bytes=5000).collect()
    assert sorted((r["doc_id"], r["text"] or "", r["n"]) for r in rows) == sorted((k, t or "", k % 3) for k, t in texts.items())
    sizes = Counter(r["shard"] for r in rows)
    assert len(sizes) == 7 and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r["shard"], r["slot"]) for r in rows} == {(s, i) for s, n in sizes.items() for i in range(n)}
    assert shards.shuffled_shards(no_docs, 7).count() == 0


def test_mix_meets_its_targets(spark, no_docs):
    draw = random.Random(8)
    speech = {"x": WORDS[:15], "y": WORDS[15:]}
    rows = [(i, " ".join(draw.choices(speech[k := "x" if i % 4 else "y"], k=50)), k) for i in range(80)] + [(80, None, "x"), (81, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    members = mixing.domain_posteriors(docs, mixing.fit_domains(docs, docs, ("x", "y"))).cache()
    rate = mixing.rate_of(mixing.fit_rates(members, [0.5, 0.5]), "posterior")
    sums = members.select(*(F.sum(rate * F.col("tokens") * F.col("posterior")[k]) for k in (0, 1)), F.min(rate)).first()
    assert math.isclose(sums[0], 2000, rel_tol=1e-3) and math.isclose(sums[1], 2000, rel_tol=1e-3) and sums[2] >= 0
    mixed = mixing.mixed_documents(docs, {"x": 0.5, "y": 0.5})
    assert mixed.columns == docs.columns and mixed.select("doc_id").distinct().count() == len(rows)


def test_quality_is_learnt_from_labels(spark):
    draw = random.Random(2)
    text = lambda good: " ".join(draw.choice(WORDS) if good else draw.choice(WORDS).upper() + "!!" for _ in range(60))
    rows = [(i, text(i % 2)) for i in range(400)] + [(400, None), (401, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(400, None), (401, 1)], "doc_id long, quality int")
    kept = {r[0] for r in quality.keep_good(docs, labels).collect()}
    assert sum((i in kept) == bool(i % 2) for i in range(200, 400)) >= 190
    unlabelled = quality.fit_quality(docs, labels.where("false"))
    assert unlabelled.scorer().score(b"some text") == 0.5


def test_benchmark_windows_are_found(spark, docs, texts, monkeypatch):
    items = [(1, " ".join(words(texts[87])[5:40])), (2, "BA"), (3, None), (4, ""), (5, texts[3]), (None, texts[4])]
    table = spark.createDataFrame(items, "item_id long, text string")
    pick = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    parts = lambda t: pick.findall((t or "").translate(SMALL))
    want = {}
    for k, t in texts.items():
        own, hit, found = parts(t), set(), set()
        for item, passage in items:
            w = parts(passage)
            size = min(13, len(w))
            for i in range(len(w) - size + 1 if w and item else 0):
                for j in range(len(own) - size + 1):
                    if own[j : j + size] == w[i : i + size]:
                        hit |= set(range(j, j + size))
                        found.add(str(item))
        want[k] = (len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own))
    assert {r[0]: tuple(r)[1:] for r in benchmarks.find_benchmark(docs, table).collect()} == want
    monkeypatch.setattr(benchmarks, "PASS_BYTES", 200)
    several = benchmarks.find_benchmark(docs, table).select("doc_id", "n_words", "n_hit", "items", "contaminated")
    assert {r[0]: tuple(r)[1:] for r in several.collect()} == want


def test_similar_documents_match_all_pairs(docs, no_docs, texts, monkeypatch):
    sets = {k: {tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3) if w else 0)} for k, t in texts.items() for w in [words(t)]}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    root = components(sets, linked)
    want = {k: (len(s), root[k]) for k, s in sets.items()}
    for often in (20, 2):  # with 2, most shingles of the copies count as frequent
        monkeypatch.setattr(jaccard, "FREQUENT_FROM", often)
        assert {r[0]: tuple(r)[1:] for r in jaccard.similar_documents(docs, 4, 85).collect()} == want
    assert jaccard.similar_documents(no_docs).count() == 0


@pytest.mark.parametrize("at_once", [suffixes.TASK_BYTES, 2000])
def test_repeated_strings_are_those_that_start_twice(docs, texts, monkeypatch, at_once):
    monkeypatch.setattr(suffixes, "TASK_BYTES", at_once)
    length, data = 60, {k: (t or "").encode() for k, t in texts.items()}
    first: dict[bytes, tuple] = {}
    starts = Counter()
    for k in sorted(data):
        for i in range(len(data[k]) - length + 1):
            s = data[k][i : i + length]
            first.setdefault(s, (k, i))
            starts[s] += 1
    for first_kept in (False, True):
        got = {r["id"]: hashlib.sha256(r["rest"]).digest() for r in suffixes.without_repeated_strings(docs, length=length, first_kept=first_kept).collect()}
        for k, t in data.items():
            gone = np.zeros(len(t), bool)
            for i in range(len(t) - length + 1):
                s = t[i : i + length]
                if starts[s] > 1 and not (first_kept and first[s] == (k, i)):
                    gone[i : i + length] = True
            rest = np.frombuffer(t, np.uint8)[~gone].tobytes()
            assert got.get(k, hashlib.sha256(t).digest()) == hashlib.sha256(rest).digest()


def test_repeated_paragraphs_leave_the_first(spark, no_docs):
    draw = random.Random(6)
    line = lambda: " ".join(f"w{draw.randrange(10**6)}" for _ in range(60)) + "."
    passage = line()
    near = passage.split()
    near[30] = "changed"
    rows = [(0, line()), (1, line() + "\n" + passage), (2, "Some words. " + " ".join(near)), (3, passage + " " + line()), (4, None), (5, ""), (6, "Too short.\nToo short.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = paragraphs.repeated_paragraphs(docs).cache()
    assert {(r["doc_id"], r["kept"]) for r in found.collect()} == {(1, True), (2, False), (3, False)}
    left = dict(paragraphs.without_repeats(docs, found).collect())
    assert left[1] == rows[1][1] and passage not in left[3] and left[4] is None and left[6] == rows[6][1]
    assert paragraphs.repeated_paragraphs(no_docs).count() == 0


@pytest.mark.parametrize("block", [paragraphs.BLOCK, 16])
def test_near_copies_are_found_among_many_with_the_same_wording(spark, monkeypatch, block):
    """Made-up passages in pairs, which all share a long text but are similar only to their partner."""
    monkeypatch.setattr(paragraphs, "BLOCK", block)
    draw = random.Random(12)
    own = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    shared, rows = own(60), []
    for i in range(60):
        passage = shared + own(20)
        rows += [(2 * i, " ".join(passage)), (2 * i + 1, " ".join([*passage[:-1], "changed"]))]
    found = paragraphs.repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    groups: dict = {}
    for r in found:
        groups.setdefault(r["component_id"], set()).add(r["doc_id"])
    assert sorted(map(sorted, groups.values())) == [[2 * i, 2 * i + 1] for i in range(60)]
