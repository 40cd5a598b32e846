"""Rule-based document filter: a table of thresholds compiled into one projection.

``RULES`` lists, for each measure, the range that running prose keeps to.  ``verdicts`` computes all measures
with built-in functions and compares them with the table in a single projection, so adding a rule adds a row.

A null text counts as empty; it has no words and fails.  Rows are judged one by one: repeated rows get equal
verdicts, and an empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from episodia.llm.tables import read

WORD_BREAK = r"[\x20\x09-\x0D]+"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "with", "as", "was", "on", "be", "by", "are", "this",
    "de", "la", "le", "et", "les", "des", "en", "un", "une", "du", "que", "dans", "pour", "par", "sur", "qui",
    "der", "die", "und", "den", "von", "zu", "das", "mit", "sich", "auf", "für", "ist", "nicht", "ein", "eine",
    "el", "los", "las", "y", "del", "se", "por", "con", "una", "para", "no", "su", "al",
]


class Rule(NamedTuple):
    """``measure`` must lie from ``least`` to ``most``; None leaves that side open."""

    name: str
    measure: str
    least: float | None
    most: float | None


RULES = [
    Rule("length", "n_words", 20, None),
    Rule("word_length", "try_divide(word_chars, n_words)", 2, 15),
    Rule("symbols", "try_divide(n_symbols, word_chars)", None, 0.1),
    Rule("stop_words", "try_divide(n_stop_words, n_words)", 0.04, None),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", None, 0.4),
]


def measures(text: Column, frame: DataFrame) -> DataFrame:
    """``frame`` with the measures of ``text`` in place of everything but its column ``row``."""
    words = F.filter(F.split(text, WORD_BREAK), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER))
    step = frame.select("row", text.alias("text"), words.alias("words"), lines.alias("lines"))
    step = step.select(
        "row", "words",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: w.isin(STOP_WORDS))).cast("long").alias("n_stop_words"))
    counts = [c for c in step.columns if c not in ("row", "words")]
    # One 64-bit hash for each window of eight words.
    starts = F.slice("words", F.lit(1), F.greatest(F.size("words") - (WINDOW - 1), F.lit(0)))
    step = step.select("row", *counts, F.transform(
        starts, lambda _, i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)])).alias("hashes"))
    # Only texts in which a window recurs are sorted.
    step = step.select("row", *counts, F.when(
        F.size(F.array_distinct("hashes")) < F.size("hashes"),
        F.sort_array(F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("sorted"))
    same = lambda x, k: F.coalesce(F.get("sorted", k)["h"] == x["h"], F.lit(False))
    step = step.select("row", *counts, F.sort_array(F.filter(F.transform(
        "sorted", lambda x, k: F.when(same(x, k - 1) | same(x, k + 1), x["i"])),
        lambda i: i.isNotNull())).alias("found"))
    covered = F.aggregate(
        F.transform("found", lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get("found", k + 1) - i, F.lit(WINDOW)))),
        F.lit(0).cast("long"), lambda total, n: total + n)
    return step.select("row", *counts, F.coalesce(covered, F.lit(0).cast("long")).alias("n_repeat_words"))


def _within(rule: Rule) -> Column:
    value = F.expr(rule.measure)
    sides = [value >= rule.least] if rule.least is not None else []
    sides += [value <= rule.most] if rule.most is not None else []
    return F.coalesce(reduce(Column.__and__, sides), F.lit(False))


def verdicts(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """Every row of ``docs`` as struct ``row``, its measures, ``base_failed``, ``broken_rules`` and ``kept``."""
    frame = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    found = measures(F.coalesce(frame["row"]["text"], F.lit("")), frame)
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    broken = F.array_compact(F.array(*[F.when(~_within(r), F.lit(r.name)) for r in rules]))
    judged = found.select("*", base_failed.alias("base_failed"), broken.alias("broken_rules"))
    # The row number is never below 0.  It keeps a filter on the verdict above this projection; pushed below, the filter would
    # repeat the measures' expressions many times over.
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0) & (
        F.monotonically_increasing_id() >= 0))


def keep_by_rules(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """The documents that break no rule, with the columns they came with."""
    return verdicts(docs, rules).where("kept").select("row.*")


def document_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return verdicts(read(spark, data_dir, "documents").select("doc_id", "text")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_lines", "n_stop_words", "broken_rules")
