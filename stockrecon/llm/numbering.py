"""Gapless row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, group: list[str], block: Column, order: Column, name: str) -> DataFrame:
    """Add ``name``: the row's number in its group, from 0.

    ``block`` splits a group into parts that are numbered in tasks of their own; each
    part starts where the counts of the earlier ones end. It must be a function of the
    row's own values. ``df`` is read twice, the first time for ``group`` and ``block``
    only.
    """
    rows = df.withColumn("__block", block)
    parts = [*group, "__block"]
    counts = rows.groupBy(*parts).agg(F.count("*").alias("__rows"))
    before = Window.partitionBy(*group).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*parts, F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start"))
    rank = F.row_number().over(Window.partitionBy(*parts).orderBy(order))
    return (rows.withColumn("__rank", rank - 1).join(starts, parts)
            .withColumn(name, (F.col("__rank") + F.col("__start")).cast("long"))
            .drop("__block", "__start", "__rank"))
