import random

import numpy as np

from stockrecon.llm.quality_model import FEATURES, PASSAGE_BYTES, AttentionModel, describe, score, train
from tests.llm.made_up import SCHEMA, sentence


def labelled(spark, n):
    """Made-up texts; the bad ones hold one stretch of shouting or mark-up among plain prose."""
    rng = random.Random(n)
    docs, labels = [], []
    for i in range(n):
        parts = [sentence(rng, rng.randint(80, 160)).capitalize() + "." for _ in range(rng.randint(1, 4))]
        good = i % 3 > 0
        if not good:
            bad = sentence(rng, 100)
            parts.insert(rng.randrange(len(parts) + 1), rng.choice([bad.upper(), bad.replace(" ", " | "), "same words " * 60]))
        docs.append((i, "\n".join(parts)))
        labels.append((i, int(good)))
    return spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int")


def test_one_bad_passage_is_found_in_unseen_documents(spark):
    docs, labels = labelled(spark, 600)
    model = train(docs, labels.where("doc_id < 400"))
    right = [(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in score(docs.where("doc_id >= 400"), model).collect()]
    assert np.mean(right) > 0.95


def test_gradients_equal_small_differences():
    rng = np.random.default_rng(1)
    features, starts, labels = rng.normal(size=(9, 5)), np.array([0, 2, 7]), np.array([1.0, 0.0, 1.0])
    model = AttentionModel.fresh(features, 4, 3)
    model.weights["w"] = rng.normal(size=3)

    def loss():
        p = model.forward(features, starts)["p"]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, slope in model.gradient(features, starts, labels).items():
        values = model.weights[name]
        for at in np.ndindex(values.shape):
            kept = values[at]
            values[at] = kept + 1e-5
            up = loss()
            values[at] = kept - 1e-5
            assert abs((up - loss()) / 2e-5 - slope[at]) < 1e-6
            values[at] = kept


def test_whole_texts_are_described():
    assert describe(b"").shape == (1, FEATURES)
    long = describe(b"a" * PASSAGE_BYTES * 50 + b"!!")
    assert long.shape == (51, FEATURES) and long[-1].any()


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, "x"), (None, "", "x"), (1, "a " * 90_000, "x")], "doc_id long, text string, score string")
    none = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    assert train(docs, none) is None
    assert {r.score for r in score(docs, None).collect()} == {0.5}
    one = train(docs, spark.createDataFrame([(1, 1), (1, 1)], "doc_id long, quality int"))
    assert all(0 <= r.score <= 1 for r in score(docs, one).collect())
    assert score(spark.createDataFrame([], SCHEMA), one).count() == 0
