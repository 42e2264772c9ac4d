"""Quality rules: a table of thresholds, compiled into one projection of built-in expressions.

Each rule bounds a ratio of two measures of a text, such as symbols per word or
repeated lines per line. All measures are counts, taken in the same pass over
the text, and no rule runs user code.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words end at a space, and at tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stop_words", "n_capitals", "n_lines")
#: Words in a window whose repetition counts.
WINDOW = 3

#: The commonest words of running English, Spanish, French and German text.
STOP_WORDS = (
    "the", "of", "and", "to", "a", "in", "is", "that", "it", "for", "was", "on", "with", "as", "be", "by", "are", "this", "at", "from",
    "de", "la", "que", "el", "en", "y", "los", "las", "se", "del", "un", "por", "con", "no", "una", "su", "para", "es", "al", "lo",
    "le", "et", "les", "des", "du", "une", "est", "pour", "par", "dans", "avec", "qui", "pas", "sur", "au", "ou",
    "der", "die", "und", "den", "von", "zu", "das", "sich", "mit", "auf", "für", "ist", "im", "nicht", "dem", "ein", "eine", "als",
)


class Rule(NamedTuple):
    """``least * per <= measure <= greatest * per``; a bound that is None doesn't apply."""

    name: str
    measure: str
    per: str
    least: float | None
    greatest: float | None


#: What running text of sentences keeps to.
RULES = (
    Rule("word length", "word_chars", "n_words", 2.0, 12.0),
    Rule("symbols", "n_symbols", "n_words", None, 0.1),
    Rule("stop words", "n_stop_words", "n_words", 0.05, None),
    Rule("capitals", "n_capitals", "word_chars", None, 0.3),
    Rule("repeated lines", "n_dup_lines", "n_lines", None, 0.3),
)
#: Fewest words of a text, and the greatest share of its words in repeated windows.
LEAST_WORDS = 50
GREATEST_REPEATED = 0.5


def with_measures(docs: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with the counts that rules refer to. A null text counts as empty: all are 0, but for one (empty) line.

    ``n_repeat_words`` counts the words in windows of ``window`` words that the text
    holds twice or more. A window becomes one number, a code of its words followed
    by its place, so that sorting brings equal ones together; the place takes as
    few bits as the text needs and leaves the rest, 44 of 64 for a million words, to the code.
    """
    # In one column of its own, the rest of a row can't clash with the names below.
    own = F.struct(*(F.col(c) for c in docs.columns if c not in (*MEASURES, "base_failed", "broken", "kept"))).alias("_own")
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD))
    split = docs.select(own, body.alias("_body"), F.regexp_extract_all(body, F.lit(WORD), F.lit(0)).alias("_words"), lines.alias("_lines"))
    split = split.withColumn("_bits", F.length(F.bin(F.size("_words"))))

    def number(_: Column, i: Column) -> Column:
        code = F.xxhash64(*(F.get("_words", i + k) for k in range(window)))
        return F.call_function("shiftleft", code, F.col("_bits")).bitwiseOR(i.cast("long"))

    starts = F.slice("_words", F.lit(1), F.greatest(F.size("_words") - F.lit(window - 1), F.lit(0)))
    numbered = split.withColumn("_windows", F.sort_array(F.transform(starts, number)))
    # Where the sorted numbers of two windows differ in their places alone.
    differ = lambda number, i: F.call_function("shiftrightunsigned", number.bitwiseXOR(F.get("_windows", i + 1)), F.col("_bits"))
    numbered = numbered.withColumn("_twice", F.array_compact(F.transform("_windows", lambda number, i: F.when(differ(number, i) == 0, i))))
    place = lambda i: F.get("_windows", i).bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bits")) - 1)
    places = F.array_union(F.transform("_twice", place), F.transform("_twice", lambda i: place(i + 1)))
    found = numbered.withColumn("_places", F.sort_array(places))
    # A window covers the words up to the next repeated window, at most its own.
    steps = F.transform("_places", lambda at, i: F.least(F.lit(window), F.coalesce(F.get("_places", i + 1) - at, F.lit(window))))
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.regexp_count("_body", F.lit(SYMBOL)),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step),
        "n_stop_words": F.size(F.filter("_words", lambda word: F.lower(word).isin(*STOP_WORDS))),
        "n_capitals": F.regexp_count("_body", F.lit("[A-Z]")),
        "n_lines": F.size(F.split("_body", "\n")),
    }
    return found.select("_own.*", *(count.cast("long").alias(name) for name, count in counts.items()))


def broken_rules(rules: Sequence[Rule]) -> Column:
    """The names of the rules that a row's measures break, in the table's order."""
    def broken(rule: Rule) -> Column:
        value, per = F.col(rule.measure), F.col(rule.per)
        low = value < per * F.lit(rule.least) if rule.least is not None else F.lit(False)
        high = value > per * F.lit(rule.greatest) if rule.greatest is not None else F.lit(False)
        return F.when(low | high, F.lit(rule.name))

    return F.array_compact(F.array(*(broken(rule) for rule in rules)).cast("array<string>"))


def judged(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text", least_words: int = LEAST_WORDS,
           greatest_repeated: float = GREATEST_REPEATED) -> DataFrame:
    """``docs`` with the measures of each text, ``base_failed``, ``broken`` (names of broken rules) and ``kept``.

    The base rule asks for ``least_words`` words, of which at most the share
    ``greatest_repeated`` stands in windows that the text repeats. A text is kept
    if it passes that and every rule. Null and empty texts fail. Columns of
    ``docs`` with the names of added ones are replaced; rows are never merged.
    """
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > F.col("n_words") * F.lit(greatest_repeated))
    return (with_measures(docs, text).withColumns({"base_failed": failed, "broken": broken_rules(rules)})
            .withColumn("kept", ~F.col("base_failed") & (F.size("broken") == 0)))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures and the verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return judged(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                               "base_failed", "kept", "broken")
