"""Near-duplicates by SimHash fingerprints, compared exactly in tiles.

Spark hashes the word shingles and numpy counts their bits. Equal fingerprints are
merged first; the distinct ones are dealt into cells, and each pair of cells whose
population counts can lie within the radius meets in one task. There, sorted tiles
are compared by exclusive-or and bit counts, except for tile pairs whose population
counts differ beyond the radius. No index decides what is compared, so no link is
missed at any radius; a group of near copies leaves a task as one chain of links,
not as all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockrecon.llm.components import connected_components
from stockrecon.llm.words import let, words
from stockrecon.sinks.tables import stored

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Fingerprints of a tile; a pair of tiles is compared in one numpy call.
TILE = 512
#: Shingles whose bits are unpacked at once.
BLOCK = 1 << 18


def shingle_hashes(text: Column, shingle: int) -> Column:
    """XXH64 (seed 42) of every run of ``shingle`` words, or of all words if there are fewer."""
    def hashed(w: Column) -> Column:
        starts = F.slice(w, 1, F.greatest(F.size(w) - (shingle - 1), F.lit(0)))
        runs = F.transform(starts, lambda first, i: F.xxhash64(
            F.concat_ws(" ", first, *(F.get(w, i + k) for k in range(1, shingle)))))
        whole = F.array(F.xxhash64(F.array_join(w, " ")))
        return F.when(F.size(w) == 0, F.array().cast("array<bigint>")).when(F.size(w) < shingle, whole).otherwise(runs)

    return let(words(F.translate(text, CAPITALS, CAPITALS.lower())), hashed)


def majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each run of ``sizes`` hashes the bits that are set in over half of them."""
    counts = np.zeros((len(sizes), 64), np.int64)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    for at in range(0, len(hashes), BLOCK):
        bits = np.unpackbits(hashes[at:at + BLOCK].astype("<i8").view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        row = rows[at:at + BLOCK]
        first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
        counts[row[first]] += np.add.reduceat(bits, first, axis=0, dtype=np.int32)
    ones = (2 * counts > sizes[:, None]).astype(np.uint8)
    return np.packbits(ones, axis=1, bitorder="little").view("<i8").ravel()


def fingerprints(docs: DataFrame, text_col: str = "text", shingle: int = 4,
                 carry: list[str] | None = None) -> DataFrame:
    """``carry`` (default: all columns) and ``fingerprint``, a long: 0 for a text without words, or null."""
    def add_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column(batch.num_columns - 1)
            sizes = np.diff(hashes.offsets.to_numpy())
            bits = majority_bits(hashes.flatten().to_numpy(), sizes)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(bits, pa.int64())],
                                             [*batch.schema.names[:-1], "fingerprint"])

    carry = [c for c in (carry or docs.columns) if c != "fingerprint"]
    hashed = docs.select(*carry, shingle_hashes(F.col(text_col), shingle).alias("__hashes"))
    schema = T.StructType([*hashed.schema.fields[:-1], T.StructField("fingerprint", T.LongType())])
    return hashed.mapInArrow(add_bits, schema)


def _quarters(x: np.ndarray) -> np.ndarray:
    """Set bits of each quarter of the fingerprints, one column for each quarter."""
    return np.bitwise_count(x.view("<u2").reshape(-1, 4)).astype(np.int16)


def close_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs within ``radius`` bits, tile pair by tile pair.

    Tiles hold fingerprints of like population counts. The counts of the quarters
    bound the distance from below, so a tile pair is skipped if its counts are apart by
    more than the radius in sum.
    """
    def tiles(x: np.ndarray):
        q = _quarters(x)
        order = np.lexsort((*q.T, q.sum(1)))
        parts = [order[at:at + TILE] for at in range(0, len(order), TILE)]
        return parts, np.array([q[p].min(0) for p in parts]), np.array([q[p].max(0) for p in parts]), \
            np.array([[q[p].sum(1).min(), q[p].sum(1).max()] for p in parts])

    mine, low, high, total = tiles(left)
    theirs, low2, high2, total2 = tiles(right)
    for i, rows in enumerate(mine):
        gaps = np.maximum(np.maximum(low2 - high[i], low[i] - high2), 0).sum(1)
        apart = np.maximum(total2[:, 0] - total[i, 1], total[i, 0] - total2[:, 1])
        for j in np.flatnonzero((gaps <= radius) & (apart <= radius)):
            distance = np.bitwise_count(left[rows][:, None] ^ right[theirs[j]][None, :])
            a, b = np.nonzero(distance <= radius)
            if len(a):
                yield rows[a], theirs[j][b]


def spanning_links(values: np.ndarray, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Links that connect what ``pairs`` connects, at most one for each value."""
    parent = np.arange(len(values))
    for a, b in pairs:
        while True:
            a, b = parent[a], parent[b]
            open_ = a != b
            if not open_.any():
                break
            a, b = a[open_], b[open_]
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while (parent != parent[parent]).any():
                parent = parent[parent]
    linked = np.flatnonzero(parent != np.arange(len(values)))
    return np.stack([values[linked], values[parent[linked]]], axis=1)


def link_fingerprints(prints: DataFrame, radius: int, cell_rows: int = 30_000) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fingerprint`` values within ``radius`` bits.

    A cell holds about ``cell_rows`` fingerprints of one population count. The plan of
    the cells has one entry for each of the 65 counts, whatever the input's size.
    """
    prints = prints.withColumn("ones", F.bit_count("fingerprint"))
    sizes = {r.ones: r["count"] for r in prints.groupBy("ones").count().collect()}
    # Neighbouring sparse counts share a cell; crowded ones are split by hash.
    groups: list[list[int]] = []
    for ones in sorted(sizes):
        if groups and sum(sizes[o] for o in groups[-1]) + sizes[ones] <= cell_rows:
            groups[-1].append(ones)
        else:
            groups.append([ones])
    splits = [-(-sum(sizes[o] for o in g) // cell_rows) for g in groups]
    plan = [(ones, g, splits[g], [h for h, other in enumerate(groups)
                                  if other[0] - groups[g][-1] <= radius and groups[g][0] - other[-1] <= radius])
            for g, members in enumerate(groups) for ones in members]
    partners = [(ones, g, n, [(h, splits[h]) for h in near]) for ones, g, n, near in plan]
    cells = prints.sparkSession.createDataFrame(
        partners, "ones int, grp int, splits int, near array<struct<grp: int, splits: int>>")

    mine = F.struct(F.col("grp"), F.pmod(F.xxhash64("fingerprint"), F.col("splits")).cast("int").alias("part"))
    others = F.flatten(F.transform("near", lambda n: F.transform(
        F.sequence(F.lit(0), n["splits"] - 1), lambda p: F.struct(n["grp"].alias("grp"), p.alias("part")))))
    # A cell travels as one row, its fingerprints packed in an array.
    packed = (prints.join(F.broadcast(cells), "ones").groupBy(mine.alias("mine"))
              .agg(F.collect_list("fingerprint").alias("values"), F.first("near").alias("near")))
    dealt = (packed.select("mine", "values", F.explode(others).alias("other"))
             .select("values", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"),
                     (F.col("mine") <= F.col("other")).alias("is_low")))
    n_pairs = sum(splits[g] * splits[h] for _, g, _, near in {x[1]: x for x in plan}.values() for h in near)

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        """The pair's lower cell, and the other one unless a cell meets itself."""
        parts = [np.asarray(v, np.int64) for v in cell.sort_values("is_low", ascending=False)["values"]]
        values = np.concatenate(parts)
        x, offset = values.view(np.uint64), len(parts[0]) if len(parts) > 1 else 0
        pairs = ((a, b + offset) for a, b in close_pairs(x[:len(parts[0])], x[offset:], radius))
        return pd.DataFrame(spanning_links(values, pairs), columns=["a", "b"])

    # Small rows with much work: few pairs of cells get a task each, many are shared out.
    tasks = min(n_pairs, 20 * prints.sparkSession.sparkContext.defaultParallelism)
    return dealt.repartition(max(tasks, 1), "low", "high").groupBy("low", "high").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                    radius: int = 4, carry: list[str] | None = None) -> DataFrame:
    """One row per input row: the id, ``carry`` (default: no more columns), ``fingerprint`` and ``component_id``.

    Two texts are linked when their fingerprints differ in at most ``radius`` bits.
    ``component_id`` is the smallest id that a chain of links reaches. Null ids are
    never the smallest unless a component has no other; repeated rows each get a row;
    an empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, text_col, shingle, [id_col, *(carry or [])]), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "distinct-fingerprints")
    links = link_fingerprints(distinct.select("fingerprint"), radius)
    roots = connected_components(links).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select(id_col, *(carry or []), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                         radius: int = 4) -> DataFrame:
    """The documents with the smallest id of each component, with their own columns.

    Documents without an id can't be told apart and stay. Different texts under one id are
    judged separately.
    """
    known = docs.withColumn("__body", F.xxhash64(text_col))
    found = near_duplicates(known, id_col, text_col, shingle, radius, ["__body"])
    dropped = found.where(F.col(id_col) != F.col("component_id")).select(id_col, "__body")
    return known.join(dropped, [id_col, "__body"], "left_anti").select(*docs.columns)
