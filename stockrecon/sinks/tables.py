"""Writers for intermediate tables and quarantine tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockrecon.session import work_dir

CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the session's shared work folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation. Once the
    table is complete nobody needs the shuffle files behind it, so Spark removes them.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark, name)}/table"
    before = spark.conf.get(CLEAN_UP)
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)


def write_quarantine(classified: dict[str, DataFrame], path: str) -> None:
    """Write rows that failed a check, with their reason, one folder per table.

    Clean rows are not copied; they flow on from the source unchanged.
    """
    for name, df in classified.items():
        (
            df.where(F.col("reason").isNotNull())
            .write.mode("overwrite")
            .partitionBy("reason")
            .parquet(f"{path}/{name}")
        )
