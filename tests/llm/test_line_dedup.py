import random

from pyspark.sql import functions as F

from stockrecon.llm.line_dedup import drop_repeated_lines, one_word_apart
from tests.llm.made_up import SCHEMA, documents, rows, sentence, texts


def near(a, b):
    """Whether one replaced, added or missing word at most tells two lists apart, by trying them all."""
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(values):
    """Every line compared with all earlier ones."""
    earlier, out = [], {}
    for i, text, *_ in sorted(rows(values)):
        kept = []
        for line in (text or "").split("\n"):
            words = line.split()
            if len(words) < 5:
                repeated = words and words in earlier
            else:
                repeated = any(near(words, e) for e in earlier if len(e) >= 5)
            if not repeated:
                kept.append(line)
            earlier.append(words)
        out[i] = None if text is None else "\n".join(kept)
    return out


def page_texts():
    """Pages whose lines come back with words replaced, added or missing, made up for the test."""
    rng = random.Random(4)
    lines = [sentence(rng, rng.randint(3, 9)).split() for _ in range(25)] + [["a", "a", "a", "a", "a", "a"]]
    pages = []
    for _ in range(60):
        page = []
        for _ in range(rng.randint(1, 6)):
            line = list(rng.choice(lines))
            for _ in range(rng.choice([0, 1, 1, 2])):
                at = rng.randrange(len(line))
                line[at:at + rng.choice([0, 1])] = rng.choice([[], ["new"], ["x"]])
            page.append(rng.choice([" ", "  "]).join(line))
        pages.append("\n".join(page))
    return pages


def test_equals_comparing_all_lines(spark):
    for values in (page_texts(), texts()):
        got = {r.doc_id: r.text for r in drop_repeated_lines(documents(spark, values)).collect()}
        assert got == expected(values)


def test_short_lines_go_if_repeated_word_for_word(spark):
    docs = documents(spark, ["All rights reserved.\n\nHome"] * 2 + ["All rights waived.\n\nHome page"])
    got = sorted(r.text for r in drop_repeated_lines(docs).collect())
    assert got == ["", "All rights reserved.\n\nHome", "All rights waived.\n\nHome page"]


def test_texts_that_share_an_id_keep_their_own_lines(spark):
    old, new = "one two three four five", "six seven eight nine ten"
    docs = spark.createDataFrame([(1, old), (5, f"{old}\n{new} new"), (5, "unlike all other lines here\nthat stand elsewhere")],
                                 "doc_id long, text string")
    got = sorted(r.text for r in drop_repeated_lines(docs).collect())
    assert got == [old, f"{new} new", "unlike all other lines here\nthat stand elsewhere"]


def test_the_least_length_of_inexact_repeats_is_an_argument(spark):
    docs = documents(spark, ["red green blue", "red green black"])
    assert [drop_repeated_lines(docs, min_words=n).where("text = ''").count() for n in (3, 4)] == [1, 0]


def test_one_word_apart(spark):
    rng = random.Random(2)
    pairs = [([rng.choice("ab") for _ in range(rng.randint(1, 6))], [rng.choice("ab") for _ in range(rng.randint(1, 6))])
             for _ in range(300)]
    got = spark.createDataFrame(pairs, "a array<string>, b array<string>") \
        .select("a", "b", one_word_apart(F.col("a"), F.col("b")).alias("near")).collect()
    assert all(r.near == near(r.a, r.b) for r in got)


def test_null_ids_repeated_rows_and_empty_table(spark):
    line = "one two three four five"
    docs = spark.createDataFrame([(None, line, 7), (None, line, 7), (1, line, 7), (1, line, 7), (2, line, 7)],
                                 "doc_id long, text string, n_dropped int")
    got = sorted(((r.doc_id or 0), r.text, r.n_dropped) for r in drop_repeated_lines(docs).collect())
    assert got == [(0, line, 0), (0, line, 0), (1, line, 0), (1, line, 0), (2, "", 1)]
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
