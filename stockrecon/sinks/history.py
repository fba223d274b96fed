"""The snapshot history: Parquet partitioned by month, snapshot stamp and scope.

``month`` is ``YYYY-MM`` and ``snapshot_id`` is ``YYYY-MM-DD_HHMM`` of
``snapshot_ts``, so readers prune to a month or a snapshot by folder.  Writes
use dynamic partition overwrite: a rerun replaces exactly the partitions it
recomputes and leaves every other snapshot untouched, and a snapshot with no
rows creates no partition.  Where a rerun finds no rows for a stored scope
snapshot, one row without an accuracy takes its place; readers skip such rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stockrecon.operators.snapshot import SNAPSHOT_COLUMNS
from stockrecon.schemas import SNAPSHOT, extended
from stockrecon.sinks.tables import stored

STORED = extended(SNAPSHOT, ("month", StringType()), ("snapshot_id", StringType()))
HISTORY_PARTITIONS = ["month", "snapshot_id", "comp_cd", "branch_cd"]


def month_of(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM")


def snapshot_stamp(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd_HHmm")


def with_partition_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({
        "month": month_of(F.col("snapshot_ts")),
        "snapshot_id": snapshot_stamp(F.col("snapshot_ts")),
    })


def write_snapshot_history(rows: DataFrame, path: str) -> None:
    """Write snapshot rows, replacing only the (month, snapshot, scope) partitions present.

    Rows are range-partitioned on snapshot, scope and code before the write:
    each task writes a contiguous run of partitions (few files per folder), and
    a very large scope snapshot is split over several tasks instead of landing
    in one.  ``rows`` is read twice, once to find the ranges, so store it first
    if it is costly to compute.
    """
    (
        with_partition_columns(rows.repartitionByRange("snapshot_ts", "comp_cd", "branch_cd", "prod_cd"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy(*HISTORY_PARTITIONS)
        .parquet(path)
    )


def replace_snapshots(rows: DataFrame, times: DataFrame, path: str) -> None:
    """Write ``rows``, the whole content of the snapshots at ``times`` (column ``snapshot_ts``).

    Products that vanished from a re-exported snapshot disappear with it, also
    when a scope has none left there; other snapshots stay as they are.
    """
    spark = rows.sparkSession
    rows = stored(rows, "export")
    try:
        before = read_snapshots(spark, path, times)
    except AnalysisException:  # nothing has been exported yet
        write_snapshot_history(rows, path)
        return
    keys = ["comp_cd", "branch_cd", "snapshot_ts"]
    emptied = before.select(*keys).distinct().join(
        rows.select(*keys).distinct(), keys, "left_anti")
    markers = emptied.select(*[
        F.col(f.name) if f.name in keys else F.lit(None).cast(f.dataType).alias(f.name)
        for f in rows.schema.fields])
    # Stored first: the write below replaces the files that the markers were found in.
    write_snapshot_history(rows.unionByName(stored(markers, "emptied")), path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """All stored snapshot rows, with their ``month`` and ``snapshot_id``."""
    return spark.read.schema(STORED).parquet(path).where(F.col("accuracy").isNotNull()).select(
        *SNAPSHOT_COLUMNS, "month", "snapshot_id")


def read_snapshots(spark: SparkSession, path: str, times: DataFrame) -> DataFrame:
    """The stored rows of the snapshots at ``times`` only; no other folder is opened.

    ``times`` has one row for each snapshot time, so its stamps fit in the plan.
    """
    stamps = times.select(month_of(F.col("snapshot_ts")).alias("month"),
                          snapshot_stamp(F.col("snapshot_ts")).alias("id")).distinct().collect()
    return read_history(spark, path).where(
        F.col("month").isin(sorted({s.month for s in stamps}))
        & F.col("snapshot_id").isin([s.id for s in stamps])).select(*SNAPSHOT_COLUMNS)
