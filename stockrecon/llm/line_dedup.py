"""Lines that repeat an earlier line of the corpus, with at most one word changed.

A line's deletion neighbourhood holds the line without each one of its words, and
the line itself at each gap between two words. Two lines differ by one replaced,
added or missing word exactly if their neighbourhoods share a member at the same
place, so a join on hashed members finds all such pairs without comparing lines
with each other. A member's hash combines running hashes from both ends of the line,
so a line of n words costs n steps, not n squared.

Lines with less than ``min_words`` words must repeat an earlier line word for word: by
default, one word is at most a fifth of the others. Blank lines only part others and stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockrecon.llm.words import let, words
from stockrecon.sinks.tables import stored

#: Words that a line needs for one of them to differ, unless the caller says otherwise.
MIN_WORDS = 5
#: The hashes of a line's two halves name it; those of the line less one word find longer and shorter neighbours.
KEY = ["head_key", "tail_key"]
SHORTER = ["shorter_head", "shorter_tail"]


def corpus_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every line: where it stands (``at``) and its text. A null text has one empty line.

    A hash of its text tells a document from others with the same id.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = docs.select(F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("body"),
                        F.posexplode_outer(F.split(text, "\n")).alias("line", "text"))
    return lines.select(F.struct("doc", "body", "line").alias("at"), "text")


def half_keys(w: Column, shorter: Column) -> tuple[Column, Column]:
    """Hashes of the first half of ``shorter`` words, and of as many as make up the rest, from the end.

    If one word at most tells two lines apart, it lies in one half of the longer line, so
    they share the other half, taken by the length of the shorter one.
    """
    half = F.floor(shorter / 2).cast("int")
    return (F.xxhash64(shorter, F.lit("head"), F.slice(w, 1, half)),
            F.xxhash64(shorter, F.lit("tail"), F.slice(w, half - shorter, shorter - half)))


def with_keys(lines: DataFrame, min_words: int) -> DataFrame:
    """Add the hashes of a line's halves, which name the line, and those of the line less one word.

    Lines with less than ``min_words`` words have no neighbours, so the latter are null.
    """
    n = F.size("words")
    shorter = (F.when(n >= min_words, key) for key in half_keys(F.col("words"), n - 1))
    hashes = (*half_keys(F.col("words"), n), *shorter)
    return lines.withColumns(dict(zip((*KEY, *SHORTER), hashes)))


def read_lines(docs: DataFrame, wanted: DataFrame, id_col: str, text_col: str, min_words: int) -> DataFrame:
    """The words of the lines that ``wanted`` names by key and first place, one row for each key.

    Every document is split once, however many of its lines are wanted.
    """
    of_doc = wanted.groupBy("first.doc", "first.body").agg(
        F.collect_list(F.struct(*KEY, F.col("first").alias("at"))).alias("wanted"))
    texts = docs.select(F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("body"), F.col(text_col).alias("text"))
    picked = let(F.split("text", "\n"), lambda x: F.transform("wanted", lambda w: F.struct(
        w.alias("w"), words(F.get(x, w["at"]["line"])).alias("words"))))
    found = (texts.join(of_doc, ["doc", "body"]).select(F.explode(picked).alias("x"))
             .select("x.w.at", "x.words", "x.w"))
    return found.select(*(F.col("w")[name].alias(name) for name in KEY), "at", "words").dropDuplicates(KEY)


def neighbourhood(lines: DataFrame) -> DataFrame:
    """The hashed members of each line's deletion neighbourhood: ``nr``, ``member``."""
    hashes = F.transform("words", lambda w, i: F.struct(
        i.alias("i"), F.xxhash64(w, i).alias("head"), F.xxhash64(w, F.size("words") - i).alias("tail")))
    zero = F.lit(0).cast("long")
    end = F.array(F.struct(F.size("words").alias("i"), zero.alias("head"), zero.alias("tail")))
    steps = (lines.select("nr", F.size("words").alias("n"), hashes.alias("hashes"), end.alias("end"))
             .withColumn("all_tails", F.aggregate("hashes", zero, lambda a, x: a.bitwiseXOR(x["tail"])))
             .select("nr", "n", "all_tails", F.explode(F.concat("hashes", "end")).alias("step"))
             .select("nr", "n", "all_tails", "step.*"))
    so_far = Window.partitionBy("nr").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    run = steps.withColumns({"heads": F.bit_xor("head").over(so_far), "tails": F.bit_xor("tail").over(so_far)})
    before = F.col("heads").bitwiseXOR(F.col("head"))
    after = F.col("all_tails").bitwiseXOR(F.col("tails"))
    gap = F.xxhash64("i", before, after.bitwiseXOR(F.col("tail")), "n")
    without = F.when(F.col("i") < F.col("n"), F.xxhash64("i", before, after, F.col("n") - 1))
    return run.select("nr", F.explode(F.array(gap, without)).alias("member")).where("member is not null")


def one_word_apart(a: Column, b: Column) -> Column:
    """Whether one replaced, added or missing word at most tells two word arrays apart."""
    longest, shortest = F.greatest(F.size(a), F.size(b)), F.least(F.size(a), F.size(b))

    def alike(x: Column, y: Column) -> Column:
        same = F.zip_with(F.slice(x, 1, shortest), F.slice(y, 1, shortest), lambda v, w: v == w)
        return F.coalesce(F.nullif(F.array_position(same, F.lit(False)), F.lit(0)) - 1, shortest)

    return (longest - shortest <= 1) & (alike(a, b) + alike(F.reverse(a), F.reverse(b)) >= longest - 1)


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS
                   ) -> DataFrame:
    """``(doc, body, line)`` of every line that repeats an earlier one, long ones with at most one word changed.

    Earlier means a smaller id, or the same id and text and a smaller line number; different
    texts under one id stand in the order of their hashes, ``body``. All lines are judged on
    the input, not on what is left of it.
    """
    # As the output of explode the words are found once; a filter would find them again.
    split = corpus_lines(docs, id_col, text_col).select(
        "at", F.explode_outer(F.array(words(F.col("text")))).alias("words"))
    lines = stored(with_keys(split.where(F.size("words") > 0), min_words).drop("words"), "lines")
    firsts = stored(lines.groupBy(*KEY, *SHORTER).agg(F.min("at").alias("first")), "first-lines")

    # Only lines that share a half with a different line can have a neighbour.
    long = firsts.where(F.col(SHORTER[0]).isNotNull())
    halves = long.select(F.xxhash64(*KEY).alias("id"), F.explode(F.array(*KEY, *SHORTER)).alias("half"))
    shared = halves.groupBy("half").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low != high")
    likely = halves.join(shared, "half", "left_semi").select("id").distinct()
    wanted = long.withColumn("id", F.xxhash64(*KEY)).join(likely, "id", "left_semi").select(*KEY, "first")
    # Numbered in the corpus's order, so that a number stands for a line and its place.
    candidates = stored(read_lines(docs, wanted, id_col, text_col, min_words).orderBy("at")
                        .select(F.monotonically_increasing_id().alias("nr"), *KEY, "words"), "candidate-lines")

    # All lines that share a member are neighbours of each other, so the earliest one decides.
    members = neighbourhood(candidates.select("nr", "words"))
    earliest = (members.groupBy("member").agg(F.min("nr").alias("first"), F.max("nr").alias("last"))
                .where("first < last").select("member", "first"))
    pairs = members.join(earliest, "member").where("first < nr").select("nr", "first").distinct()
    original = candidates.select(F.col("nr").alias("first"), F.col("words").alias("original"))
    near = stored(pairs.join(original, "first").join(candidates, "nr")
                  .where(one_word_apart(F.col("words"), F.col("original")))
                  .select(*KEY, F.lit(True).alias("near")).distinct(), "near-lines")

    judged = firsts.select(*KEY, "first").join(near, KEY, "left")
    return (lines.select(*KEY, "at").join(judged, KEY).where(F.col("near") | (F.col("at") != F.col("first")))
            .select("at.doc", "at.body", "at.line").distinct())


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS
                        ) -> DataFrame:
    """``docs`` without repeated lines, and ``n_dropped``, the number of lines taken out.

    Lines of ``min_words`` words or more repeat an earlier one if at most one word differs,
    shorter ones only word for word. Null and empty texts and blank lines stay as they are.
    Rows that share id and text count as one document; rows without an id keep all their lines. An existing ``n_dropped`` column is replaced.
    """
    known = docs.where(F.col(id_col).isNotNull())
    dropped = (repeated_lines(known, id_col, text_col, min_words)
               .groupBy(F.col("doc").alias("__doc"), F.col("body").alias("__body"))
               .agg(F.collect_set("line").alias("__lines")))
    lines = F.split(F.col(text_col), "\n")
    left = let(lines, lambda x: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(x) - 1), F.col("__lines")), lambda i: F.get(x, i)), "\n"))
    same = (F.col(id_col) == F.col("__doc")) & (F.xxhash64(text_col) == F.col("__body"))
    joined = docs.drop("n_dropped").join(dropped, same, "left")
    return (joined.withColumn(text_col, F.when(F.col("__lines").isNull(), F.col(text_col)).otherwise(left))
            .withColumn("n_dropped", F.coalesce(F.size("__lines"), F.lit(0)).cast("long")).drop("__doc", "__body", "__lines"))
