import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F

from stockrecon.llm.exact_dedup import drop_copies, find_copies
from tests.llm.made_up import SCHEMA, documents, rows, texts


def norm(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_groups_equal_a_dictionary_of_texts(spark):
    groups = defaultdict(list)
    for i, text, *_ in rows(texts()):
        groups[norm(text)].append(i)
    got = {r.doc_id: r for r in find_copies(documents(spark)).collect()}
    assert len(got) == len(texts())
    for text, ids in groups.items():
        for i in ids:
            r = got[i]
            assert (r.keep_id, r.group_size, r.kept) == (min(ids), len(ids), i == min(ids))
            assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_a_group_that_fills_several_partitions_is_one_group(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 < 9, "same  text")
                                    .otherwise(F.concat(F.lit("text "), "id")).alias("text"))
    found = find_copies(docs)
    assert found.where("group_size > 1").select("keep_id", "group_size").distinct().collect() == [(0, 4500)]
    assert found.where("kept").count() == 501


def test_repeated_rows_null_ids_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (None, "a", "y"), (None, "b", "z")],
                                 "doc_id long, text string, kept string")
    assert sorted(drop_copies(docs).collect(), key=str) == [(1, "a", "x"), (None, "b", "z")]
    assert find_copies(docs).columns == ["doc_id", "text", "keep_id", "group_size", "kept", "text_sha256"]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert find_copies(empty).count() == 0
    assert drop_copies(empty).columns == empty.columns
