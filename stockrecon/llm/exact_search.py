"""Exact top-k search by inner product, with a table of distances to pivots.

One more component makes all vectors equally long, so that the largest inner product is
the smallest distance. Every vector's distances to a few pivots are computed once. By the
triangle inequality, the largest difference between a query's and a candidate's distances
to a pivot is a lower bound of the distance between them, and so limits their product from
above. Candidates are evaluated in the order of their bounds, until no bound reaches the
k-th best product. Nothing is left out, so results are exact.

Queries and candidates meet in cells of bounded size; each cell gives its k best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockrecon.llm.vectors import integer_vectors, matrix
from stockrecon.sinks.tables import stored

PIVOTS = 32
#: Rows that pivots are chosen from; their products also give each query a first k-th best.
SAMPLE = 512
#: Rows of one side of a cell at most, about, and at least if there are cores to spare.
CELL_ROWS, FEW_ROWS = 1 << 16, 1 << 12
#: Candidates that are evaluated between two looks at the bounds.
BATCH = 512
#: Bounds computed at once, and their share that rounding may take.
BLOCK, SLACK = 1 << 22, 1e-5


def farthest_points(vectors: np.ndarray, count: int) -> np.ndarray:
    """Rows of ``vectors``, each as far as possible from those before it."""
    x = vectors.astype(float)
    chosen, nearest = [0], ((x - x[0]) ** 2).sum(1)
    while len(chosen) < min(count, len(x)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, ((x - x[chosen[-1]]) ** 2).sum(1))
    return vectors[chosen]


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray, reach: float, is_query: bool = False) -> np.ndarray:
    """Distances to the pivots once a last component has made all norms ``reach``; a query's is 0."""
    x, p = vectors.astype(float), pivots.astype(float)
    norms, pivot_norms = (x ** 2).sum(1), (p ** 2).sum(1)
    last = np.zeros(len(x)) if is_query else np.sqrt(np.maximum(reach ** 2 - norms, 0))
    pivot_last = np.sqrt(np.maximum(reach ** 2 - pivot_norms, 0))
    squares = norms[:, None] + pivot_norms - 2 * x @ p.T + (last[:, None] - pivot_last) ** 2
    return np.sqrt(np.maximum(squares, 0)).astype("<f4")


def k_best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to smaller ids."""
    return np.lexsort((ids, -scores))[:k]


def search_cell(queries: tuple, candidates: tuple, floors: np.ndarray, reach: float, k: int) -> Iterator[tuple]:
    """Yield ``(query, ids, scores)`` with the best candidates of each query that reach its floor.

    Both sides are ``(ids, vectors, distances to the pivots)``.
    """
    query_ids, q, q_far = queries
    ids, c, c_far = candidates
    step = max(1, BLOCK // max(len(c), 1))
    for start in range(0, len(q), step):
        part = slice(start, start + step)
        apart = np.zeros((len(q[part]), len(c)), np.float32)
        for mine, theirs in zip(q_far[part].T, c_far.T):
            np.maximum(apart, np.abs(mine[:, None] - theirs), out=apart)
        norms = (q[part].astype(float) ** 2).sum(1)
        least = np.maximum(apart - SLACK * (reach + np.sqrt(norms))[:, None], 0)
        most = (norms[:, None] + reach ** 2 - least ** 2) / 2
        most += SLACK * (reach ** 2 + norms)[:, None]
        for i, bound in enumerate(most, start):
            worst = floors[i]
            open_ = np.flatnonzero((bound >= worst) & (ids != query_ids[i]))
            open_ = open_[np.argsort(-bound[open_])]
            best_ids, best = ids[:0], np.zeros(0, np.int64)
            for at in range(0, len(open_), BATCH):
                batch = open_[at:at + BATCH]
                if bound[batch[0]] < worst:
                    break
                best_ids, best = np.r_[best_ids, ids[batch]], np.r_[best, c[batch] @ q[i]]
                top = k_best(best_ids, best, k)
                best_ids, best = best_ids[top], best[top]
                if len(best) == k:
                    worst = max(worst, best[-1])
            yield query_ids[i], best_ids, best


def top_k(rows: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
          scale: int = 256) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query: ``query_id, rank, vec_id, score``.

    Components count as the floor of their ``scale``-fold. A query's own id is no
    candidate; all are returned if there are fewer than ``k``, and ties go to the smaller
    id. Rows without an id or a usable vector take no part. Shorter vectors count as
    filled up with zeros. Of queries that share an id the smallest vector asks; candidates
    that share one each count. Products must fit in 64 bits. Empty tables give an empty result.
    """
    spark = rows.sparkSession
    vectors = integer_vectors(rows, id_col, vector_col, scale).where("id is not null")
    asked = integer_vectors(queries, id_col, vector_col, scale).where("id is not null").groupBy("id").agg(
        F.min("vector").alias("vector"))
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    shape = vectors.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("width"), F.max(square).alias("square"),
                        F.max(F.array_max(F.transform("vector", F.abs))).alias("peak")).first()
    asked_shape = asked.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("width"),
                            F.max(F.array_max(F.transform("vector", F.abs))).alias("peak")).first()
    if not shape.rows or not asked_shape.rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width, peak = max(shape.width, asked_shape.width), max(shape.peak or 0, asked_shape.peak or 0)
    kind = next(t for t in ("<i2", "<i4", "<i8") if peak <= np.iinfo(t).max)
    reach = float(np.sqrt(shape.square))

    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow().combine_chunks()
    sample_ids, sampled = sample["id"].to_numpy(), matrix(sample["vector"].chunk(0), width)
    pivots = farthest_points(sampled, PIVOTS)

    def measured(is_query: bool):
        """Vectors and their distances to the pivots as bytes, and the k-th best product with the sample."""
        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, x = batch.column("id").to_numpy(zero_copy_only=False), matrix(batch.column("vector"), width)
                far = pivot_distances(x, pivots, reach, is_query)
                floor = np.full(len(x), np.iinfo(np.int64).min)
                if is_query and len(sampled) > k:
                    scores = np.where(ids[:, None] == sample_ids, floor[:, None], x @ sampled.T)
                    floor = np.sort(scores, axis=1)[:, -k]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array([r.tobytes() for r in x.astype(kind)], pa.binary()),
                     pa.array([r.tobytes() for r in far], pa.binary()), pa.array(floor)], ["id", "vector", "far", "floor"])
        return measure

    def cells(n: int) -> int:
        spare = min(2 * spark.sparkContext.defaultParallelism, -(-n // FEW_ROWS))
        return max(-(-n // CELL_ROWS), spare)

    across, down = cells(shape.rows), -(-asked_shape.rows // CELL_ROWS)
    layout = "id long, vector binary, far binary, floor long"
    dealt = vectors.mapInArrow(measured(False), layout).select(
        F.pmod(F.xxhash64("vector", "id"), F.lit(across)).cast("int").alias("column"),
        F.explode(F.sequence(F.lit(0), F.lit(down - 1))).alias("row"), "id", "vector", "far")
    asking = asked.mapInArrow(measured(True), layout).select(
        F.explode(F.sequence(F.lit(0), F.lit(across - 1))).alias("column"),
        F.pmod(F.xxhash64("id"), F.lit(down)).cast("int").alias("row"), "id", "vector", "far", "floor")

    def unpacked(side: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (side["id"].to_numpy(), np.frombuffer(b"".join(side["vector"]), kind).reshape(len(side), -1).astype(np.int64),
                np.frombuffer(b"".join(side["far"]), "<f4").reshape(len(side), -1))

    def search(asking: pd.DataFrame, dealt: pd.DataFrame) -> pd.DataFrame:
        found = search_cell(unpacked(asking), unpacked(dealt), asking["floor"].to_numpy(), reach, k) \
            if len(asking) and len(dealt) else ()
        parts = [pd.DataFrame({"query_id": q, "vec_id": ids, "score": scores}) for q, ids, scores in found if len(ids)]
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    found = stored(asking.groupBy("column", "row").cogroup(dealt.groupBy("column", "row")).applyInPandas(
        search, "query_id long, vec_id long, score long"), "found-neighbours")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
