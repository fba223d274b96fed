import math
import random

from stockrecon.llm import exact_search
from stockrecon.llm.exact_search import top_k

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(rows, asked, k):
    usable = [(i, [math.floor(256 * x) for x in v]) for i, v, _ in rows
              if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = {}
    for q, v in usable:
        if q in asked:
            scored = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in usable if i != q)
            out[q] = [(i, -s) for s, i in scored[:k]]
    return out


def found(spark, rows, asked, k=5):
    table = spark.createDataFrame(rows, SCHEMA)
    out = {}
    for r in top_k(table, table.where(table.vec_id.isin(asked)), k).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def vectors(rng, n, width=12):
    """Clusters of unequal norms; a third of the rows are copies of one vector. Quarters are exact floats."""
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(6)]
    copy = [0.25] * width
    return [(i, copy if i % 3 == 0 else [round(4 * rng.choice([0.5, 1, 2]) * (c + rng.gauss(0, 0.3))) / 4
                                         for c in rng.choice(centres)], None) for i in range(n)]


def test_equals_comparing_all_vectors(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "FEW_ROWS", 100)
    monkeypatch.setattr(exact_search, "CELL_ROWS", 150)
    monkeypatch.setattr(exact_search, "BATCH", 16)
    monkeypatch.setattr(exact_search, "SAMPLE", 64)
    rows = vectors(random.Random(3), 1500)
    asked = list(range(0, 1500, 7))
    assert found(spark, rows, asked) == brute_force(rows, asked, 5)


def test_odd_vectors(spark):
    rows = [(0, [1.0, 2.0], None), (1, None, "x"), (2, [1.0, None], None), (3, [float("nan"), 1.0], None),
            (4, [float("inf"), 1.0], None), (5, [], None), (6, [3.0], None), (7, [1000.0, -1e6], None), (None, [1.0, 1.0], None)]
    assert found(spark, rows, [0, 5, 7]) == brute_force(rows, [0, 5, 7], 5)


def test_few_candidates_and_empty_table(spark):
    assert found(spark, [(1, [1.0], None), (2, [2.0], None)], [1]) == {1: [(2, 256 * 512)]}
    assert found(spark, [(1, [1.0], None)], [1]) == {}
    assert found(spark, [], [1]) == {}
