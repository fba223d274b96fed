"""Export files that merely repeat an older snapshot.

A file's content is its set of different products and quantities. Two files are as alike as
the share of their common content in the larger of the two. A file is stale if it is more
like some earlier file than like the newest earlier one that is not stale itself.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VERDICT = "folder string, file_path string, snapshot_ts timestamp_ntz, copy_of string, likeness double, is_stale boolean, last_fresh string"


def file_contents(rows: DataFrame) -> DataFrame:
    """``folder, file_path, item``: the different lines with a code, whatever their order, names or accuracy."""
    item = F.struct("prod_cd", "cms_qty", "wms_qty", "waiting_qty")
    return rows.where(F.col("prod_cd").rlike(r"\S")).select("folder", "file_path", item.alias("item")).distinct()


def alike_files(contents: DataFrame, least: int = 90) -> DataFrame:
    """``folder, file_a, file_b, likeness`` of every two files of a folder that are at least ``least`` percent alike.

    Two such files must share one of their rarest lines: so many that fewer than ``least``
    percent are left. Only files that do are compared whole.
    """
    by_file = ["folder", "file_path"]
    sizes = contents.groupBy(*by_file).agg(F.count(F.lit(1)).alias("size"))
    common_to = contents.groupBy("folder", "item").agg(F.count(F.lit(1)).alias("files")).where("files > 1")
    # Lines of one file only come first in the order, as the rarest of all, but bring no partner.
    ordered = contents.join(common_to, ["folder", "item"], "left").join(sizes, by_file).withColumn(
        "turn", F.row_number().over(Window.partitionBy(*by_file).orderBy(F.coalesce("files", F.lit(1)), "item")))
    rare = ordered.where((F.col("files") > 1) & (F.col("turn") <= F.col("size") - F.ceil(F.col("size") * least / 100) + 1))

    def side(df: DataFrame, name: str, *columns: str) -> DataFrame:
        return df.select("folder", F.col("file_path").alias(name), *columns)

    pairs = (side(rare, "file_a", "item").join(side(rare, "file_b", "item"), ["folder", "item"])
             .where("file_a < file_b").select("folder", "file_a", "file_b").distinct())
    common = (pairs.join(side(contents, "file_a", "item"), ["folder", "file_a"])
              .join(side(contents, "file_b", "item"), ["folder", "file_b", "item"])
              .groupBy("folder", "file_a", "file_b").agg(F.count(F.lit(1)).alias("common")))
    larger = F.greatest("size_a", "size_b")
    return (common.join(side(sizes.withColumnRenamed("size", "size_a"), "file_a", "size_a"), ["folder", "file_a"])
            .join(side(sizes.withColumnRenamed("size", "size_b"), "file_b", "size_b"), ["folder", "file_b"])
            .where(F.col("common") * 100 >= larger * least)
            .select("folder", "file_a", "file_b", (F.col("common") * 100 / larger).alias("likeness")))


def _judge(files: pd.DataFrame) -> pd.DataFrame:
    """Judge one folder's files in order of time; each verdict depends on those before it."""
    files = files.sort_values(["snapshot_ts", "file_path"])
    earlier, last_fresh, out = {}, None, []
    for f in files.itertuples():
        likeness = {p["file"]: p["likeness"] for p in (f.partners if f.partners is not None else ()) if p["file"] in earlier}
        best = min(likeness, key=lambda p: (-likeness[p], earlier[p]), default=None)
        is_stale = best is not None and likeness[best] > likeness.get(last_fresh, 0)
        out.append((f.folder, f.file_path, f.snapshot_ts, best, likeness.get(best), is_stale, last_fresh))
        earlier[f.file_path] = len(earlier)
        last_fresh = last_fresh if is_stale else f.file_path
    return pd.DataFrame(out, columns=[c.split()[0] for c in VERDICT.split(", ")])


def judged_files(files: DataFrame, alike: DataFrame) -> DataFrame:
    """Each of ``files`` (``folder, file_path, snapshot_ts``) with the earlier file most like it and whether it is stale.

    ``last_fresh`` is the newest earlier file that is not stale. A task holds the names of one
    folder's files and of those alike, never their lines.
    """
    both = alike.select("file_a", F.col("file_b").alias("file"), "likeness").unionByName(
        alike.select(F.col("file_b").alias("file_a"), F.col("file_a").alias("file"), "likeness"))
    partners = both.groupBy(F.col("file_a").alias("file_path")).agg(F.collect_list(F.struct("file", "likeness")).alias("partners"))
    return files.select("folder", "file_path", "snapshot_ts").join(partners, "file_path", "left").groupBy("folder").applyInPandas(
        _judge, VERDICT)
