"""Exact row numbers within groups, computed without gathering a group in one task.

``Window.partitionBy(group).orderBy(...)`` puts every row of a group into one
task; a group that holds a third of the data then runs on one core.  Here the
rows are range-partitioned on (group, order) instead, so a large group is
spread over many balanced partitions.  Each partition numbers its rows in
sorted order and is stored, so that the counts and the result see the same
slices; a small table of per-(partition, group) counts gives each slice's offset (a running sum over partitions, in partition order), and the
row number is the offset plus the position inside the slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockrecon.sinks.tables import stored


def _names(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def ordered_row_number(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                       name: str = "rank", data_type: str = "int") -> DataFrame:
    """Add ``name``: 1, 2, ... within each group, following ``order``.

    ``order`` should be a total order (break ties by the remaining columns),
    otherwise rows with equal keys are numbered in an arbitrary order, as with
    a window function.
    """
    sort_keys = [F.col(c).asc_nulls_first() for c in group_cols] + list(order)
    numbered = stored(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id()),
        "ordered",
    )
    slices = numbered.groupBy("_part", *group_cols).agg(
        F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = slices.select(
        F.col("_part").alias("_o_part"),
        *[F.col(c).alias(f"_o_{i}") for i, c in enumerate(group_cols)],
        "_first",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
    )
    join_cond = [F.col("_part") == F.col("_o_part")] + [
        F.col(c).eqNullSafe(F.col(f"_o_{i}")) for i, c in enumerate(group_cols)
    ]
    out_cols = [c for c in df.columns]
    return (
        numbered.join(offsets, join_cond)
        .select(
            *out_cols,
            (F.col("_seq") - F.col("_first") + F.col("_offset") + 1).cast(data_type).alias(name),
        )
    )


def top_k(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
          name: str = "position") -> DataFrame:
    """The first ``k`` rows of each group, numbered 1..k.

    A row-number filter is planned as a group limit, so each task keeps only
    its k best rows per group before the shuffle.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


__all__ = ["ordered_row_number", "top_k"]
