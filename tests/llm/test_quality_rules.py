import re
from collections import defaultdict

from pyspark.sql import functions as F

from stockrecon.llm import quality_rules as q
from tests.llm.made_up import SCHEMA, documents, rows, texts

ODD = ["a b c a b c a b", "x x x x", "a\n\na\n \nb\na", "\x0b\x0c", "##|| <b>&", "\n", "é é é é é", None]


def measured(text):
    """The measures by plain loops."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    places = defaultdict(list)
    for i in range(len(words) - 2):
        places[tuple(words[i:i + 3])].append(i)
    repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(3)}
    seen, duplicates = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            duplicates += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), duplicates, len(repeated)


def test_measures_equal_plain_loops(spark):
    text = F.col("text")
    values = texts() + ODD
    got = documents(spark, values).select("doc_id", q.word_count(text), q.word_chars(text), q.symbol_count(text),
                                          q.duplicate_lines(text), q.repeated_words(text)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == {i: measured(t) for i, t, *_ in rows(values)}


def test_the_order_of_the_rules_never_changes_the_verdict(spark):
    values = texts() + ODD + ["LOUD WORDS!! " * 60, "a | b | " * 50]
    docs = documents(spark, values)
    every = {r[0] for r in docs.where(~F.greatest(*(r.rejects(F.col("text")) for r in q.RULES))).select("doc_id").collect()}
    for rules in (q.RULES, q.RULES[::-1]):
        assert {r.doc_id for r in q.keep_good(docs, rules).collect()} == every
    assert 0 < len(every) < len(values)


def test_rules_that_reject_more_for_less_come_first(spark):
    never = q.Rule("never", lambda text: q.repeated_words(text) < 0)
    always = q.Rule("always", lambda text: F.coalesce(F.length(text) >= 0, F.lit(True)))
    assert [r.name for r in q.order_rules(documents(spark), (never, always))] == ["always", "never"]


def test_empty_table_and_clashing_column(spark):
    assert q.judge(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = spark.createDataFrame([("short", 5)], "text string, rejected_by int")
    assert q.judge(docs).collect() == [("short", "too_short")]
