"""Best-fit packing of documents into training sequences, planned on a histogram.

Only the counts of each length are planned: longest first, all pieces of a length go
at once into the sequences they fill best. The plan is a list of number ranges, at
most a few for each length, however many documents there are. Every piece then takes
the place that its number within its length has in the plan.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockrecon.llm.numbering import number_rows
from stockrecon.sinks.tables import stored


def cut_pieces(docs: DataFrame, length: Column, capacity: int) -> DataFrame:
    """One row per piece of at most ``capacity``: ``piece`` from 0, ``start`` and ``length``.

    Only documents longer than ``capacity`` are cut. A document without length has no piece.
    """
    last = F.floor((F.col("__length") - 1) / capacity).cast("int")
    return (docs.withColumn("__length", length).where("__length > 0")
            .withColumn("piece", F.explode(F.sequence(F.lit(0), last)))
            .withColumn("start", F.col("piece").cast("long") * capacity)
            .withColumn("length", F.least(F.col("__length") - F.col("start"), F.lit(capacity)).cast("long"))
            .drop("__length"))


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over ``{length: count}``.

    Each row of the plan says where the pieces of ``length`` with the numbers from
    ``first`` to before ``end`` go: ``each`` of them into a sequence, the sequences
    numbered from ``sequence`` and filled from ``offset`` on.
    """
    plan, sequences = [], 0
    free: list[tuple[int, int, int]] = []  # room left, first sequence, how many such sequences

    def place(length: int, first: int, left: int, room: int, sequence: int, many: int) -> int:
        """Fill up to ``many`` equal sequences; returns how many pieces found a place."""
        each = room // length
        full = min(many, left // each)
        rest = left - full * each if full < many else 0
        for at, n, k in ((0, full, each), (full, 1 if rest else 0, rest)):
            if n:
                begin = first + at * each
                plan.append((length, begin, begin + n * k, k, sequence + at, capacity - room))
                if room > k * length:
                    insort(free, (room - k * length, sequence + at, n))
        used = full + (rest > 0)
        if used < many:
            insort(free, (room, sequence + used, many - used))
        return full * each + rest

    for length in sorted(counts, reverse=True):
        done, count = 0, counts[length]
        while done < count:
            at = bisect_left(free, (length, -1, -1))
            if at < len(free):
                done += place(length, done, count - done, *free.pop(at))
            else:
                many = -(-(count - done) // (capacity // length))
                done += place(length, done, count - done, capacity, sequences, many)
                sequences += many
    return plan


def pack(pieces: DataFrame, key: Column, capacity: int, rows_per_block: int = 5_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces whose ``length`` is 1 to ``capacity``.

    ``key`` tells pieces apart well enough to spread those of one length; equal keys
    are numbered in any order. Rows are moved with all their columns, so leave out what is not needed.
    """
    pieces = stored(pieces, "pieces")
    # At most one row for each length, whatever the number of pieces.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    spark = pieces.sparkSession
    blocks = spark.createDataFrame([(n, c // rows_per_block + 1) for n, c in counts.items()],
                                   "length long, __blocks long")
    plan = spark.createDataFrame(plan_sequences(counts, capacity),
                                 "length long, __from long, __to long, __each long, __sequence long, __offset long")
    rows = pieces.join(F.broadcast(blocks), "length")
    hashed = F.xxhash64(key)
    numbered = number_rows(rows, ["length"], F.pmod(hashed, F.col("__blocks")), hashed, "__number")
    nth = F.col("__number") - F.col("__from")
    return (numbered.join(F.broadcast(plan), "length").where("__number >= __from and __number < __to")
            .withColumns({"sequence_id": F.col("__sequence") + F.floor(nth / F.col("__each")),
                          "offset": F.col("__offset") + nth % F.col("__each") * F.col("length")})
            .select(*pieces.columns, "sequence_id", "offset"))
