"""Read the reconciliation source tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockrecon.schemas import QUANTITY_TABLES, SNAPSHOT_LINES, SOURCE_SCHEMAS


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one source table ``<base_dir>/<name>.parquet`` with its declared schema."""
    schema = SOURCE_SCHEMAS[name] if name in SOURCE_SCHEMAS else None
    if name == "snapshot_lines":
        schema = SNAPSHOT_LINES
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Sources:
    """The eleven source tables of one reconciliation run."""

    product: DataFrame
    product_lang: DataFrame
    brand_lang: DataFrame
    recon_scope: DataFrame
    warehouse: DataFrame
    bin_location: DataFrame
    ledger: DataFrame
    bin_stock: DataFrame
    agv_base: DataFrame
    agv_flow: DataFrame
    waiting: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def quantity_tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in QUANTITY_TABLES}

    def with_tables(self, **tables: DataFrame) -> "Sources":
        return replace(self, **tables)

    def map_quantity_tables(self, fn) -> "Sources":
        """Apply ``fn(name, df)`` to each of the five quantity extracts."""
        return replace(self, **{name: fn(name, getattr(self, name)) for name in QUANTITY_TABLES})


def load_sources(spark: SparkSession, base_dir: str) -> Sources:
    """Load all eleven source tables from ``base_dir``."""
    return Sources(**{f.name: read_table(spark, base_dir, f.name) for f in fields(Sources)})


def loaded_within(sources: Sources, hours: float) -> Sources:
    """Keep only quantity rows that landed within ``hours`` of their snapshot.

    This reproduces what an export run shortly after the snapshot would have
    seen; later rows are the late arrivals that restatements pick up.
    """
    seconds = int(hours * 3600)

    def on_time(_name: str, df: DataFrame) -> DataFrame:
        return df.where(
            F.col("loaded_ts") <= F.col("snapshot_ts") + F.make_dt_interval(secs=F.lit(seconds))
        )

    return sources.map_quantity_tables(on_time)
