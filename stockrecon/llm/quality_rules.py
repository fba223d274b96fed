"""Rule-based quality filter that tries the most useful rules first.

Each rule is one self-contained expression over the text. A bounded sample shows
what each rule costs and how much it rejects; the rules then form one CASE
expression in order of rejections per second, so that a document which an early
rule rejects never pays for the later, dearer ones. The order changes the speed
and which rule is named as the reason, never which documents are kept.
"""

from __future__ import annotations

import string
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockrecon.llm.words import BLANK_CHARS, count_chars, let, words

SYMBOLS = "#*$%&|<>"


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def word_chars(text: Column) -> Column:
    """Characters (code points) inside words."""
    text = F.coalesce(text, F.lit(""))
    return F.length(F.translate(text, BLANK_CHARS, "")).cast("long")


def symbol_count(text: Column) -> Column:
    return count_chars(F.coalesce(text, F.lit("")), SYMBOLS).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Lines holding a word that equal an earlier line of the same text."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"),
                     lambda line: F.translate(line, BLANK_CHARS, "") != "")
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def repeated_words(text: Column, window: int = 3) -> Column:
    """Words inside any run of ``window`` words that the text holds at least twice.

    The windows' hashes are sorted with their positions, so that equal windows are
    neighbours and a long text costs n log n, not n squared.
    """
    def windows(w: Column) -> Column:
        starts = F.slice(w, 1, F.greatest(F.size(w) - (window - 1), F.lit(0)))
        return F.sort_array(F.transform(starts, lambda first, i: F.struct(
            F.xxhash64(first, *(F.get(w, i + k) for k in range(1, window))).alias("h"),
            i.alias("i"))))

    def twins(s: Column) -> Column:
        same = F.filter(s, lambda x, i: (x["h"] == F.get(s, i + 1)["h"]) | (x["h"] == F.get(s, i - 1)["h"]))
        return F.transform(same, lambda x: x["i"])

    def covered(starts: Column) -> Column:
        places = F.transform(starts, lambda p: F.sequence(p, p + (window - 1)))
        return F.size(F.array_distinct(F.flatten(places)))

    return let(words(text), lambda w: let(windows(w), lambda s: let(twins(s), covered))).cast("long")


@dataclass(frozen=True)
class Rule:
    """``rejects`` maps the text column to a boolean expression that is never null."""

    name: str
    rejects: Callable[[Column], Column]


def too_short(text: Column, least: int = 50) -> Column:
    return word_count(text) < least


def repetitive(text: Column, percent: int = 50) -> Column:
    return 100 * repeated_words(text) > percent * word_count(text)


def full_of_symbols(text: Column, percent: int = 10) -> Column:
    """More than one symbol in ten words: table remains, mark-up and menus."""
    return 100 * symbol_count(text) > percent * word_count(text)


def shouting(text: Column, percent: int = 30) -> Column:
    """A large share of capitals among the characters of words."""
    capitals = count_chars(F.coalesce(text, F.lit("")), string.ascii_uppercase)
    return 100 * capitals > percent * word_chars(text)


def repeated_lines(text: Column, percent: int = 30, least: int = 5) -> Column:
    """Many lines repeat; one or two repeated lines of a short text say nothing."""
    lines = F.size(F.split(F.coalesce(text, F.lit("")), "\n"))
    return let(duplicate_lines(text), lambda n: (n >= least) & (100 * n > percent * lines))


BASE_RULES = (Rule("too_short", too_short), Rule("repetitive", repetitive))
RULES = (*BASE_RULES, Rule("symbols", full_of_symbols), Rule("shouting", shouting),
         Rule("repeated_lines", repeated_lines))


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text",
                sample_rows: int = 400) -> list[Rule]:
    """The rules by rejections per second, measured on at most ``sample_rows`` documents."""
    rows = docs.select(F.col(text_col).cast("string").alias("text")).take(sample_rows)
    if not rows:
        return list(rules)
    sample = docs.sparkSession.createDataFrame(rows, "text string").coalesce(1)
    gains = []
    for rule in rules:
        rejected = sample.agg(F.avg(rule.rejects(F.col("text")).cast("double")))
        rejected.first()  # compiles the expression, which the timed run leaves out
        start = time.perf_counter()
        share = rejected.first()[0]
        gains.append((share / (time.perf_counter() - start), rule))
    return [rule for _, rule in sorted(gains, key=lambda x: -x[0])]


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text",
          sample_rows: int = 400) -> DataFrame:
    """Add ``rejected_by``: the first rule that rejects the document, else null.

    A null or empty text has no words and falls to ``too_short``. Every row is judged
    by itself, so repeated rows get the same verdict. Existing ``rejected_by`` values
    are replaced; all other columns stay.
    """
    first, *rest = order_rules(docs, rules, text_col, sample_rows)
    text = F.col(text_col)
    verdict = F.when(first.rejects(text), F.lit(first.name))
    for rule in rest:
        verdict = verdict.when(rule.rejects(text), F.lit(rule.name))
    return docs.withColumn("rejected_by", verdict)


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """The documents that no rule rejects, with their own columns."""
    return judge(docs, rules, text_col).where(F.col("rejected_by").isNull()).select(*docs.columns)
