import random
import tracemalloc
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockrecon.llm import bpe, packing
from stockrecon.llm.queries import pack_texts, word_vocabulary
from tests.llm.made_up import SCHEMA, documents, rows, texts

ODD = ["it's we'll <|endoftext|>x <|startoftext|>", "ΑΣ ΌΣΟΣ Σ", "é́é ﬁ ½ ²", "a b c\x1cd\u0085e", "日本語 한국어 ไทย",
       "aaaaaaaaaaaaaaaaaaaaa " * 3, "#" * 999, "😀😀 👩‍👩‍👧", "͸ᲉꟋ", "1234 5,6.7 a1b2", "<| <|end|>"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(word_vocabulary(None))


def test_ids_and_texts_equal_the_library(spark, library):
    values = texts() + ODD
    encoded = bpe.encode(documents(spark, values), word_vocabulary(None))
    got = {r.doc_id: r for r in bpe.decode(encoded, word_vocabulary(None)).collect()}
    for i, text, *_ in rows(values):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].tokens, "<u4").tolist() == ids
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False)
        assert got[i].text == text


def test_random_characters_split_like_the_library(library):
    with open(word_vocabulary(None), encoding="utf-8") as file:
        vocabulary = bpe.Vocabulary(file.read())
    rng = random.Random(8)
    for top in (0x80, 0x250, 0x600, 0x3000, 0x1F000):
        text = "".join(chr(c) for c in (rng.randrange(top) for _ in range(5000)) if not 0xD800 <= c < 0xE000)
        assert vocabulary.encode([text.encode()])[0].tolist() == library.encode(text, add_special_tokens=False).ids


def test_token_texts_are_those_of_the_library(library):
    with open(word_vocabulary(None), encoding="utf-8") as file:
        texts = bpe.token_texts(file.read())
    assert texts == [library.id_to_token(i) or "" for i in range(len(texts))]


def test_encoding_needs_bounded_memory():
    with open(word_vocabulary(None), encoding="utf-8") as file:
        vocabulary = bpe.Vocabulary(file.read())
    rng = random.Random(3)
    text = " ".join("".join(rng.choices("abcdefghij", k=9)) for _ in range(50_000)).encode()
    tracemalloc.start()
    vocabulary.encode([text])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 80 * len(text)  # all words differ, the dearest case


def check_places(pieces, capacity):
    """Every sequence is filled without gap or overlap."""
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_packing_needs_hardly_more_than_the_least_number_of_sequences(spark):
    rng = random.Random(6)
    lengths = [min(int(rng.expovariate(1 / 25)) + 1, 100) for _ in range(3000)] + [100] * 500 + [33] * 1000
    pieces = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long")
    got = packing.pack(pieces, F.col("doc_id"), 100, rows_per_block=50).collect()
    assert sorted((r.doc_id, r.length) for r in got) == list(enumerate(lengths))
    assert check_places(got, 100) <= -(-sum(lengths) // 100) * 1.01 + 1


def test_the_plan_does_not_grow_with_the_documents():
    small, large = ({n: k * (n % 7 + 1) for n in range(1, 200)} for k in (10, 1_000_000))
    assert len(packing.plan_sequences(large, 200)) < 2 * len(packing.plan_sequences(small, 200)) < 2000


def test_packed_documents_are_whole(spark, library):
    values = texts() + ODD
    got = pack_texts(documents(spark, values)).collect()
    check_places(got, 4096)
    by_doc = defaultdict(dict)
    for r in got:
        by_doc[r.doc_id][r.piece] = r
    for i, text, *_ in rows(values):
        n = len(library.encode(text or "", add_special_tokens=False).ids) + 1
        parts = [by_doc[i][k] for k in range(len(by_doc[i]))]
        assert [p.length for p in parts] == [4096] * (n // 4096) + [n % 4096] * (n % 4096 > 0)
        assert [p.start for p in parts] == [4096 * k for k in range(len(parts))]
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(b"".join(p.tokens for p in parts), "<u4").tolist() == [*ids, 1]


def test_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert bpe.encode(empty, word_vocabulary(None)).count() == 0
    assert pack_texts(empty).count() == 0
    docs = spark.createDataFrame([(None, "a b", b"x"), (None, "a b", b"x")], "doc_id long, text string, tokens binary")
    assert [len(r.tokens) for r in bpe.encode(docs, word_vocabulary(None)).collect()] == [8, 8]
    assert check_places(pack_texts(docs).collect(), 4096) == 1
