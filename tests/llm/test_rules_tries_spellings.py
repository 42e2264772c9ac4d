"""Quality rules, the prefix trie and spelling variants against plain computations.

All texts and conversations are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fxlens.llm import rules, spellings, tries
from fxlens.llm.work import Scratch

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SENTENCE = "the Küche of a small house is where all of them sat and spoke about the weather"


def text_measures(text):
    text = text or ""
    found = WORD.findall(text)
    windows = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
    count = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    some = lambda n: " ".join(draw.choice(SENTENCE.split()) + draw.choice(["", "", "\n", "\t", " |"]) for _ in range(n))
    rows = {i: some(draw.randint(0, 120)) for i in range(40)}
    return rows | {50: None, 51: "", 52: " \n\x0b", 53: "a b c a b c a", 54: "a a a a", 55: "x y z", 56: "same\n\nsame\n \nsame",
                   57: "word " * 300_000, 58: "z" * 2_500_000}


def test_measures_equal_a_plain_count(spark, texts):
    docs = spark.createDataFrame([(k, v, -1, "mine") for k, v in texts.items()], "doc_id long, text string, n_words int, _words string")
    got = {r["doc_id"]: r for r in rules.judged(docs).drop("text").collect()}
    assert len(got) == len(texts)
    for key, text in texts.items():
        row = got[key]
        expected = text_measures(text)
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == expected, key
        assert row["base_failed"] == (expected[0] < 50 or expected[4] > 0.5 * expected[0])
        assert row["_words"] == "mine"
    assert not got[50]["kept"] and not got[51]["kept"]


def test_rules_keep_prose_and_name_what_is_wrong(spark):
    draw = random.Random(5)
    prose = " ".join(draw.choice(SENTENCE.split()) + str(i) * (i % 3 == 0) for i in range(90))
    rows = [(1, prose), (2, re.sub(" ", " | ", prose)), (3, prose.upper()), (4, "\n".join([f"{prose}"] + ["more"] * 9)),
            (5, " ".join(f"wort{i}" for i in range(90)))]
    got = {r["doc_id"]: r for r in rules.judged(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1]["kept"] and got[1]["broken"] == []
    assert [got[k]["broken"] for k in (2, 3, 4, 5)] == [["symbols"], ["capitals"], ["repeated lines"], ["stop words"]]
    assert not any(got[k]["kept"] for k in (2, 3, 4, 5))
    own = rules.judged(spark.createDataFrame(rows, "doc_id long, text string"), [rules.Rule("few words", "n_words", "n_lines", None, 10)])
    assert {tuple(r["broken"]) for r in own.collect()} == {("few words",), ()}


def plain_trie(conversations):
    members, children, totals, rows = defaultdict(list), defaultdict(list), {}, []
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        count = len(WORD.findall(node[-1][1])) if node else 0
        saved = (len(members[node]) - 1) * count + sum(totals[c][0] for c in children[node])
        leaves = sum(totals[c][1] for c in children[node]) or 1
        totals[node] = saved, leaves
        ends = ",".join(map(str, sorted(c for c in members[node] if len(conversations[c]) == len(node))))
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]),
                     leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("fan_out", [tries.FAN_OUT, 2])
def test_trie_equals_a_plain_one(spark, fan_out):
    draw = random.Random(9)
    # Invented chat turns: few different ones, so that many conversations begin alike.
    turn = lambda: (draw.choice(["user", "assistant", ""]), draw.choice(["hello there", "yes", "", "tell me more please"]))
    conversations = {i: [turn() for _ in range(draw.randint(1, 6))] for i in range(70)}
    conversations |= {100 + i: [("user", "hi all"), ("assistant", "hi")] for i in range(30)} | {200: [("user", "on and on")] * 37}
    rows = [(c, None if k == 0 else k, role or None, text or None) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    silent = spark.createDataFrame([(7,), (300,), (301,)], "conv_id long")
    got = sorted((tuple(r) for r in tries.prefix_trie(table, silent, fan_out).collect()), key=str)
    assert got == plain_trie(conversations | {300: [], 301: []})


def test_no_conversations_give_no_nodes(spark):
    assert tries.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def plain_variants(texts):
    n = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in n.items() if len(w) >= 6 and c >= 5}
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x)) for w in n if near[w]}
    form = {w: f for w, f in best.items() if n[f] >= 5 * n[w]}
    rows = []
    for w in n:
        root = w
        while root in form:
            root = form[root]
        rows.append((w, form.get(w), root, n[w], len(near[w]), n[form[w]] if w in form else None))
    return sorted(rows)


@pytest.fixture(scope="module")
def misspelt():
    draw = random.Random(1)
    words = {"Weather": 700, "weatherr": 60, "wheatherr": 7, "weathe": 6, "Überzug": 90, "überzug": 12, "Überzugs": 9, "aaaaaa": 80, "aaaaaaa": 9,
             "aaaaab": 30, "kitchen": 5, "kitchem": 5, "kitten": 50, "œuvresse": 40, "short": 99, "x" * 3000: 30, "x" * 2999: 5, "rarely": 4}
    words |= {"".join(draw.choice("ab") for _ in range(draw.randint(6, 8))): draw.randint(5, 60) for _ in range(150)}
    drawn = [w for w, n in words.items() for _ in range(n)]
    draw.shuffle(drawn)
    return [draw.choice([" ", "-", "×5"]).join(drawn[i : i + 40]) for i in range(0, len(drawn), 40)] + [None, "", "12 ß"]


def test_variants_equal_a_plain_search(spark, misspelt):
    docs = spark.createDataFrame([(t, "x") for t in misspelt], "text string, word string").repartition(3)
    got = sorted(tuple(r) for r in spellings.spelling_variants(docs).collect())
    assert got == plain_variants(misspelt)
    assert spellings.spelling_variants(docs.where("false")).collect() == []


def test_split_groups_find_each_pair_once(spark, misspelt):
    scratch = Scratch(spark, "spellings-test")
    words = scratch.keep(spellings.word_counts(spark.createDataFrame([(t,) for t in misspelt], "text string")))
    found = spellings.near_words(words, scratch, group_words=7, task_rows=50).select("word", "other").collect()
    names = [r["word"] for r in words.collect()]
    assert sorted(map(tuple, found)) == sorted((a, b) for a in names for b in names if one_edit(a, b))
    assert words.where(F.col("n") < spellings.LEAST_COUNT).isEmpty()
