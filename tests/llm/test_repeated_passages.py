import random

import numpy as np
import pyarrow as pa
import pytest

from stockrecon.llm import repeated_passages as module
from stockrecon.llm.repeated_passages import remove_repeated_passages
from tests.llm.made_up import SCHEMA, documents, rows, sentence, texts


def expected(values, threshold):
    """Mark the bytes of every string that an earlier document holds."""
    seen, out = set(), {}
    for i, text, *_ in sorted(rows(values)):
        data = (text or "").encode()
        strings = [data[k:k + threshold] for k in range(len(data) - threshold + 1)]
        gone = bytearray(len(data))
        for k, s in enumerate(strings):
            if s in seen:
                gone[k:k + threshold] = b"\1" * threshold
        seen.update(strings)
        out[i] = (bytes(b for b, g in zip(data, gone) if not g), sum(gone), len(bytes(gone).replace(b"\0", b" ").split()))
    return out


def shared_passages():
    """Texts put together from shared pieces of all lengths around the threshold."""
    rng = random.Random(9)
    pieces = [sentence(rng, rng.randint(3, 25)) for _ in range(12)] + ["é" * 40, "-" * 200, "ab" * 60]
    out = []
    for _ in range(150):
        parts = []
        for _ in range(rng.randint(1, 5)):
            piece = rng.choice(pieces)
            cut = rng.randint(0, len(piece) // 2)
            parts += [sentence(rng, rng.randint(0, 3)), piece[cut:len(piece) - rng.choice([0, 0, 5])]]
        out.append(" ".join(parts))
    return out


@pytest.mark.parametrize("partitions", [1, 40])
def test_equals_looking_up_every_string(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for values in (shared_passages(), texts()):
            got = remove_repeated_passages(documents(spark, values), carry=["doc_id"]).collect()
            assert {r.doc_id: (bytes(r.kept_bytes), r.n_removed, r.n_spans) for r in got} == expected(values, 50)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_surroundings_are_told_apart_by_their_whole_rank(spark):
    # Made up so that the ranks of what follows the shared words agree in their upper 32 bits.
    alike = ["the same passage stands here, then 772674756 and on 577.....",
             "the same passage stands here, then 877607113 and on 100951.."]
    for values in (alike + shared_passages(), shared_passages() + alike):
        got = remove_repeated_passages(documents(spark, values), carry=["doc_id"]).collect()
        assert {r.doc_id: (bytes(r.kept_bytes), r.n_removed, r.n_spans) for r in got} == expected(values, 50)


def test_shared_and_missing_ids_and_empty_table(spark):
    text = sentence(random.Random(1), 30)
    docs = spark.createDataFrame([(1, text, 0), (1, text, 0), (1, "short", 0), (None, text, 0), (2, text, 0), (2, "x" + text[:20], 0)],
                                 "doc_id long, text string, n_bytes int")
    got = sorted(((r.doc_id or 0), r.n_bytes, r.n_removed) for r in remove_repeated_passages(docs).collect())
    n = len(text)
    assert got == [(0, n, 0), (1, 5, 0), (1, n, 0), (1, n, 0), (2, 21, 0), (2, n, n)]
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_strings_meet_across_blocks_of_a_task(monkeypatch):
    """Blocks of any size settle the same strings, whatever the order of the documents."""
    text = sentence(random.Random(3), 30).encode()
    places = [int(module.pack_place(np.int64(0), 3, module.text_check(text)))]
    batch = pa.RecordBatch.from_arrays([pa.array([5, 2, 9]), pa.array([text] * 3), pa.array([places] * 3)],
                                       ["doc", "body", "places"])
    for block, settled in ((1_000_000, {5: 3, 9: 3}), (0, {})):
        monkeypatch.setattr(module, "BLOCK_STRINGS", block)
        rows_ = [r for b in module._rank_strings(50)([batch]) for r in b.to_pylist()]
        assert len(rows_) == 9
        assert {d: sum(r["settled"] for r in rows_ if r["doc"] == d) for d in (2, 5, 9)} == {2: 0, 5: 0, 9: 0} | settled
        assert len({(r["rank"], r["check"]) for r in rows_ if not r["settled"]}) == 3
