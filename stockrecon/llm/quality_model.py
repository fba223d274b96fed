"""A quality classifier that learns from document labels which passages matter.

Attention-based multiple-instance learning: a text is a bag of passages. Every passage
is encoded, gated attention weighs the encodings, and their weighted mean is scored.
One bad stretch can thus decide about a long document although nobody labelled it.

Passages are described by how kinds of characters follow each other and by how much
they repeat themselves, which needs no vocabulary and works in any language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PASSAGE_BYTES = 512
KINDS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\x0b\x0c", b"\n", b".,;:'\"-",
         b"!?", b"#*$%&|<>")
#: Kinds of bytes: those of KINDS, other ASCII, and bytes beyond ASCII. Padding is the last.
N_KINDS = len(KINDS) + 2
FEATURES = N_KINDS ** 2 + 2


def _kind_table() -> np.ndarray:
    table = np.full(256, len(KINDS), np.int64)
    table[128:] = len(KINDS) + 1
    for kind, members in enumerate(KINDS):
        table[list(members)] = kind
    return table


KIND_OF = _kind_table()


def describe(text: bytes) -> np.ndarray:
    """One row of features for each passage of the whole text; an empty text has one empty passage."""
    n = max(-(-len(text) // PASSAGE_BYTES), 1)
    data = np.frombuffer(text.ljust(n * PASSAGE_BYTES, b"\0"), np.uint8).reshape(n, PASSAGE_BYTES)
    sizes = np.full(n, PASSAGE_BYTES)
    sizes[-1] = len(text) - (n - 1) * PASSAGE_BYTES
    kinds = KIND_OF[data]
    steps = kinds[:, :-1] * N_KINDS + kinds[:, 1:] + np.arange(n)[:, None] * N_KINDS ** 2
    inside = np.arange(1, PASSAGE_BYTES) < sizes[:, None]
    counts = np.bincount(steps[inside], minlength=n * N_KINDS ** 2).reshape(n, -1)
    wide = data.astype(np.uint32)
    grams = wide[:, :-3] | wide[:, 1:-2] << 8 | wide[:, 2:-1] << 16 | wide[:, 3:] << 24
    grams.sort(axis=1)
    distinct = 1 + np.count_nonzero(grams[:, 1:] != grams[:, :-1], axis=1)
    return np.column_stack([counts / np.maximum(sizes, 1)[:, None], distinct / np.maximum(sizes, 8),
                            sizes / PASSAGE_BYTES]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class AttentionModel:
    """``weights``: encoder W, b; attention V, U, w; score c, c0. ``mean`` and ``scale`` standardise features."""

    weights: dict[str, np.ndarray]
    mean: np.ndarray
    scale: np.ndarray

    @classmethod
    def fresh(cls, features: np.ndarray, width: int = 24, gates: int = 12, seed: int = 0) -> AttentionModel:
        rng = np.random.default_rng(seed)
        n = features.shape[1]
        weights = {"W": rng.normal(0, n ** -0.5, (n, width)), "b": np.zeros(width),
                   "V": rng.normal(0, width ** -0.5, (width, gates)), "U": rng.normal(0, width ** -0.5, (width, gates)),
                   "w": np.zeros(gates), "c": rng.normal(0, width ** -0.5, width), "c0": np.zeros(1)}
        return cls(weights, features.mean(0), np.maximum(features.std(0), 1e-3))

    def forward(self, features: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """``starts``: the first passage of each document."""
        m, sizes = self.weights, np.diff(np.r_[starts, len(features)])
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        h = np.tanh(x @ m["W"] + m["b"])
        t, s = np.tanh(h @ m["V"]), _sigmoid(h @ m["U"])
        e = (t * s) @ m["w"]
        a = np.exp(e - np.repeat(np.maximum.reduceat(e, starts), sizes))
        a /= np.repeat(np.add.reduceat(a, starts), sizes)
        z = np.add.reduceat(a[:, None] * h, starts)
        return {"x": x, "h": h, "t": t, "s": s, "a": a, "z": z, "sizes": sizes, "p": _sigmoid(z @ m["c"] + m["c0"])}

    def gradient(self, features: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss."""
        m, f = self.weights, self.forward(features, starts)
        h, t, s, a, sizes = f["h"], f["t"], f["s"], f["a"], f["sizes"]
        score = (f["p"] - labels) / len(labels)
        up = np.repeat(score[:, None] * m["c"], sizes, axis=0)
        pull = (up * h).sum(1)
        e = a * (pull - np.repeat(np.add.reduceat(a * pull, starts), sizes))
        gate = e[:, None] * m["w"]
        v, u = gate * s * (1 - t ** 2), gate * t * s * (1 - s)
        inner = (a[:, None] * up + v @ m["V"].T + u @ m["U"].T) * (1 - h ** 2)
        return {"W": f["x"].T @ inner, "b": inner.sum(0), "V": h.T @ v, "U": h.T @ u, "w": (t * s).T @ e,
                "c": f["z"].T @ score, "c0": score.sum(keepdims=True)}

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, epochs: int = 40, batch: int = 64, rate: float = 0.005,
            decay: float = 1e-4, seed: int = 0) -> AttentionModel:
        """Adam over batches of documents."""
        rng, step = np.random.default_rng(seed), 0
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for _ in range(epochs):
            order = rng.permutation(len(bags))
            for at in range(0, len(order), batch):
                chosen, step = order[at:at + batch], step + 1
                sizes = [len(bags[i]) for i in chosen]
                slopes = self.gradient(np.concatenate([bags[i] for i in chosen]), np.cumsum([0, *sizes[:-1]]), labels[chosen])
                for k, g in slopes.items():
                    g = g + decay * self.weights[k]
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.999 * second[k] + 0.001 * g ** 2
                    self.weights[k] = self.weights[k] - rate * first[k] / (1 - 0.9 ** step) / (
                        np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
        return self


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
          max_documents: int = 4_000, max_passages: int = 64) -> AttentionModel | None:
    """Fit a model on at most ``max_documents`` labelled documents, chosen by a hash of their id.

    Their passages are described on the executors; only the features reach the driver. Of
    a document with more than ``max_passages`` passages, as many are taken, evenly spread,
    so both numbers together bound what the driver holds. Scores always use whole texts.
    Without any labelled document there is no model.
    """
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
              .select(F.col(id_col).alias("__id"), F.col(label_col).cast("double").alias("label"))
              .orderBy(F.xxhash64("__id"), "label").limit(max_documents))
    rows = docs.select(F.col(id_col).alias("__id"), F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8").alias("body"))

    def spread(bag: np.ndarray) -> np.ndarray:
        return bag[np.linspace(0, len(bag) - 1, min(len(bag), max_passages)).astype(int)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = [spread(describe(x)).tobytes() for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bags, pa.binary())], ["label", "bag"])

    # The chosen labels are few by their bound, so the texts stay where they are.
    found = (rows.join(F.broadcast(chosen), "__id").select("label", "body")
             .mapInArrow(run, "label double, bag binary").limit(max_documents).collect())
    if not found:
        return None
    found.sort(key=lambda r: (r.label, bytes(r.bag)))  # the same model whatever order the rows arrive in
    bags = [np.frombuffer(r.bag, np.float32).reshape(-1, FEATURES) for r in found]
    return AttentionModel.fresh(np.concatenate(bags)).fit(bags, np.array([r.label for r in found]))


def score(docs: DataFrame, model: AttentionModel | None, text_col: str = "text", carry: list[str] | None = None) -> DataFrame:
    """``carry`` (default: all columns) and ``score``: 0 to 1, higher for better texts.

    Whole texts are scored; null counts as empty. Without a model every score is 0.5. An
    existing ``score`` column is replaced.
    """
    carry = [c for c in (carry or docs.columns) if c != "score"]
    rows = docs.select(*carry, F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8").alias("__body"))

    def one(text: bytes) -> float:
        return 0.5 if model is None else float(model.forward(describe(text), np.zeros(1, np.int64))["p"][0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [one(x.as_py()) for x in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores, pa.float64())],
                                             [*batch.schema.names[:-1], "score"])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields[:-1], T.StructField("score", T.DoubleType())]))
