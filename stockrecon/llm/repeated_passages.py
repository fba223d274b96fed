"""Passages that several documents share, found by distributed prefix doubling.

Positions are ranked by the bytes that follow them, over lengths that double up to the
threshold, and drop out as soon as their rank is unique. Ranks are 64-bit hashes: the
rank of a longer string is combined from the ranks of its two halves, so equal strings
have equal ranks everywhere without a global numbering.

1. At half the threshold only anchors are ranked: in every string of threshold length
   the start of its half-length part of smallest rank. Equal strings have equal anchors
   at the same place, so no repetition escapes. Spark sorts the anchors by rank, by the
   rank of all that surrounds them, and by document. Where the surroundings are equal
   too, all strings with that anchor are settled at once; where an anchor is unique,
   they are all unique.
2. The strings of the remaining anchors (mostly at the ends of shared passages) are
   ranked one by one at full length, by two hashes of 96 bits together. Each task settles the
   strings that repeat within its own documents, so that of a very common string only the
   earliest document of each block meets the other blocks'.

The document is part of the first step's sort order, so the copies of a passage spread
over as many tasks as they fill.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockrecon.sinks.tables import stored

RESULT = "n_bytes long, n_removed long, n_spans long, kept_bytes binary"
LEFT, RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
BASE = 0xD6E8FEB86659FD93
BLOCK_STRINGS = 1_000_000


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The ranks of strings from those of their beginnings and ends."""
    x = left * LEFT + (right ^ (right >> np.uint64(29))) * RIGHT
    return x ^ (x >> np.uint64(32))


def ranks(text: bytes, length: int) -> np.ndarray:
    """The rank of the ``length`` bytes at each position, by doubling."""
    rank, known = (np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)) * RIGHT, 1
    while known < length:
        step = min(known, length - known)
        rank, known = combine(rank[:-step], rank[step:]), known + step
    return rank


def checks(text: bytes, length: int) -> np.ndarray:
    """A second hash of the same bytes, computed in another way: 32 bits of a rolling polynomial."""
    data = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
    powers = np.cumprod(np.full(len(data), BASE, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data * powers)])
    inverse = np.cumprod(np.full(len(data) - length + 1, pow(BASE, -1, 2 ** 64), np.uint64))
    return ((sums[length:] - sums[:-length]) * inverse >> np.uint64(32)).astype(np.uint32)


def anchors(text: bytes, threshold: int) -> tuple[np.ndarray, ...]:
    """Groups of neighbouring strings with one anchor: start, count, anchor's and surroundings' rank."""
    if len(text) < threshold:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    half = threshold // 2
    rank = ranks(text, half)
    whole = combine(rank[:half - threshold], rank[threshold - half:])
    low, at, known, width = rank, np.arange(len(rank)), 1, threshold - half + 1
    while known < width:
        step = min(known, width - known)
        left = low[:-step] <= low[step:]
        low, at = np.where(left, low[:-step], low[step:]), np.where(left, at[:-step], at[step:])
        known += step
    at = at[:len(whole)]
    start = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    count = np.diff(np.r_[start, len(at)])
    # The first and the last string overlap, so that their ranks stand for all between them.
    around = combine(whole[start], whole[start + count - 1] + count.astype(np.uint64))
    return start, count, rank[at[start]], around


def whole_ranks(text: bytes, threshold: int) -> np.ndarray:
    half = threshold // 2
    rank = ranks(text, half)
    return combine(rank[:half - threshold], rank[threshold - half:])


def pack_place(start: np.ndarray, count: np.ndarray | int, check: int) -> np.ndarray:
    """Start, count and check bits of the text in one integer."""
    return start << 24 | check << 8 | count


def text_check(text: bytes) -> int:
    """Tells apart different texts that share an id."""
    return crc32(text) & 0xFFFF


def _rank_anchors(threshold: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, size = [], 0
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                start, count, anchor, around = anchors(text, threshold)
                if len(start):
                    parts.append((anchor, around, np.full(len(start), doc), pack_place(start, count, text_check(text))))
                    size += len(start)
                if size > 200_000:
                    yield _anchor_batch(parts)
                    parts, size = [], 0
            if parts:
                yield _anchor_batch(parts)

    return run


def _anchor_batch(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    anchor, around, doc, place = (np.concatenate(x) for x in zip(*parts))
    return pa.RecordBatch.from_arrays(
        [pa.array(anchor.view(np.int64)), pa.array(around.view(np.int64)),
         pa.array(doc.astype(np.int64)), pa.array(place.astype(np.int64))], ["anchor", "around", "doc", "place"])


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of one sorted partition the repeated anchors: ``settled``, or to be ranked string by string.

    What touches the partition's borders is never settled by absence: it is passed on.
    """
    head = last = None  # the partition's first group, and the latest one with its first document
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor, around, doc, place = (c.to_numpy() for c in batch.columns)
        n = len(anchor)
        new = np.r_[True, (anchor[1:] != anchor[:-1]) | (around[1:] != around[:-1])]
        starts = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        first = doc[starts].copy()
        goes_on = last is not None and last[:2] == (anchor[0], around[0])
        if goes_on:
            first[0] = last[2]
        head = head or (anchor[0], around[0])
        at_head = (anchor == head[0]) & (around == head[1])
        settled = (doc > first[group]) & ~at_head

        # Of the others, those matter whose anchor stands in other surroundings too.
        new_anchor = np.r_[True, anchor[1:] != anchor[:-1]]
        family = np.cumsum(new_anchor) - 1
        contexts = np.bincount(family, weights=new)
        at_border = (family == 0) | (family == family[-1])
        leads = doc == first[group]
        open_ = ~settled & (at_head | at_border | (leads & (contexts[family] > 1)))
        keep = settled | open_
        last = (anchor[-1], around[-1], first[-1])
        yield pa.RecordBatch.from_arrays([pa.array(doc[keep]), pa.array(place[keep]), pa.array(settled[keep])],
                                         ["doc", "place", "settled"])


def _rank_strings(threshold: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for doc, text, places in zip(*(c.to_pylist() for c in batch.columns)):
                start, count = _unpack(places, text)
                if len(start):
                    at = np.repeat(start - (np.cumsum(count) - count), count) + np.arange(count.sum())
                    parts.append((whole_ranks(text, threshold)[at], checks(text, threshold)[at],
                                  np.full(len(at), doc), pack_place(at, 1, text_check(text))))
                    size += len(at)
                if size > BLOCK_STRINGS:
                    yield _string_block(parts)
                    parts, size = [], 0
        if parts:
            yield _string_block(parts)

    return run


def _string_block(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """The strings of some documents; ``settled``: an earlier one of these documents has the string too."""
    rank, check, doc, place = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(rank)
    by_rank = rank[order]
    starts = np.flatnonzero(np.r_[True, by_rank[1:] != by_rank[:-1]])
    size = np.diff(np.r_[starts, len(order)])
    one_string = np.minimum.reduceat(check[order], starts) == np.maximum.reduceat(check[order], starts)
    first = np.minimum.reduceat(doc[order], starts)
    settled = np.empty(len(order), bool)
    settled[order] = np.repeat(one_string, size) & (doc[order] > np.repeat(first, size))
    # Settled strings need no partner: their own place spreads them over all tasks.
    rank = np.where(settled, place, rank.view(np.int64))
    return pa.RecordBatch.from_arrays(
        [pa.array(rank), pa.array(check.view(np.int32)), pa.array(doc), pa.array(place), pa.array(settled)],
        ["rank", "check", "doc", "place", "settled"])


def _unpack(places: list[int] | None, text: bytes) -> tuple[np.ndarray, np.ndarray]:
    x = np.array(places or [], np.int64)
    x = x[(x >> 8 & 0xFFFF) == text_check(text)]
    return x >> 24, x & 0xFF


def _remove(threshold: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *carried, texts, places = batch.columns
            rows = []
            for text, found in zip(texts.to_pylist(), places.to_pylist()):
                start, count = _unpack(found, text)
                edges = np.zeros(len(text) + 1, np.int64)
                np.add.at(edges, start, 1)
                np.add.at(edges, start + count - 1 + threshold, -1)
                gone = np.cumsum(edges[:-1]) > 0
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + bool(len(gone) and gone[0])
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if spans else text
                rows.append((len(text), len(text) - len(kept), spans, kept))
            n_bytes, n_removed, n_spans, kept = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [*carried, *(pa.array(x, pa.int64()) for x in (n_bytes, n_removed, n_spans)), pa.array(kept, pa.binary())],
                [*batch.schema.names[:-2], "n_bytes", "n_removed", "n_spans", "kept_bytes"])

    return run


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: int = 50,
                             carry: list[str] | None = None) -> DataFrame:
    """``carry`` (default: all columns), ``kept_bytes`` and how much was removed.

    Each byte goes that is covered by a string of ``threshold`` (8 to 200) UTF-8 bytes
    which also starts in a document with a smaller id. All strings are judged on the
    input. What stays may begin or end within a character, hence bytes.

    Null and empty texts have no bytes. Documents without an id are left whole, and no
    other document is cut because of them. Documents that share an id are never earlier
    than each other. Existing columns named like a result column are replaced.
    """
    results = [c.split()[0] for c in RESULT.split(", ")]
    carry = [c for c in (carry or docs.columns) if c not in results]
    text = F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8")
    bodies = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc"), text.alias("body"))

    ranked = bodies.mapInArrow(_rank_anchors(threshold), "anchor long, around long, doc long, place long")
    order = ["anchor", "around", "doc"]
    repeated = stored(ranked.repartitionByRange(*order).sortWithinPartitions(*order)
                      .mapInArrow(_settle, "doc long, place long, settled boolean"), "repeated-anchors")

    open_places = repeated.where("not settled").groupBy("doc").agg(F.collect_set("place").alias("places"))
    strings = (bodies.join(open_places, "doc").select("doc", "body", "places")
               .mapInArrow(_rank_strings(threshold), "rank long, check int, doc long, place long, settled boolean"))
    first = F.min("doc").over(Window.partitionBy("rank", "check", "settled"))
    more = stored(strings.withColumn("first", first).where("settled or first < doc").select("doc", "place"),
                  "repeated-strings")

    places = (repeated.where("settled").select("doc", "place").union(more)
              .groupBy(F.col("doc").alias("__doc")).agg(F.collect_set("place").alias("__places")))
    rows = docs.select(*carry, F.col(id_col).cast("long").alias("__id"), text.alias("__body"))
    joined = rows.join(places, F.col("__id") == F.col("__doc"), "left").select(*carry, "__body", "__places")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in joined.schema.fields[:-2])
    return joined.mapInArrow(_remove(threshold), f"{fields}, {RESULT}")
