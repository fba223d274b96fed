"""Data-quality reports over the source extracts and the position.

They show what the reconciliation leaves out or counts twice: trouble and
quarantine stock, the stock-adjustment bin, unknown product codes and bin
barcodes, exactly repeated extract rows, rows that landed late, and which
extracts of a snapshot have arrived.  Every report is one aggregation pass;
reference tables (product codes, barcodes, warehouses) are reduced to their
distinct keys before they are joined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockrecon.operators.position import (
    DEFAULT_RULES,
    PositionRules,
    _is_quarantine,
    product_dim,
)
from stockrecon.schemas import QUANTITY_TABLES
from stockrecon.sources.tables import Sources


def _quantity(name: str) -> Column:
    """The quantity a row of quantity table ``name`` carries."""
    if name == "agv_flow":
        return F.coalesce(F.col("in_qty"), F.lit(0)) - F.coalesce(F.col("out_qty"), F.lit(0))
    column = {"ledger": "stock_qty", "bin_stock": "qty", "agv_base": "base_qty",
              "waiting": "io_qty"}[name]
    return F.col(column)


def trouble_stock(sources: Sources, rules: PositionRules = DEFAULT_RULES) -> DataFrame:
    """Ledger stock of a scope's branch warehouses that book stock leaves out.

    A row is left out when ``trbl_yn`` is not 0 (1 or null) or its warehouse
    name is null or starts with the quarantine prefix (case ignored).
    """
    scoped = sources.recon_scope.select("comp_cd", "branch_cd").join(
        sources.warehouse.select("whouse_cd", "whouse_nm", "branch_cd"), "branch_cd"
    )
    excluded = (
        F.coalesce(F.col("trbl_yn") != 0, F.lit(True))
        | F.col("whouse_nm").isNull()
        | _is_quarantine(F.col("whouse_nm"), rules.quarantine_prefix)
    )
    return (
        sources.ledger.join(scoped, "whouse_cd")
        .where(excluded)
        .groupBy("comp_cd", "branch_cd", "snapshot_ts", "prod_cd")
        .agg(F.count(F.lit(1)).alias("excluded_rows"),
             F.sum("stock_qty").alias("excluded_qty"))
    )


def adjustment_bin_stock(sources: Sources, rules: PositionRules = DEFAULT_RULES) -> DataFrame:
    """What sits in the stock-adjustment bin per snapshot and code."""
    adjust = sources.bin_location.where(F.col("zone") == rules.adjustment_zone).select(
        "loc_barcode").distinct()
    return (
        sources.bin_stock.join(adjust, "loc_barcode", "left_semi")
        .groupBy("snapshot_ts", "prod_cd")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("qty").alias("qty"))
    )


def _tagged_quantities(sources: Sources) -> DataFrame:
    """All five quantity extracts as one long table: name, snapshot, code, quantity."""
    parts = [
        df.select(F.lit(name).alias("table_name"), "snapshot_ts", "prod_cd",
                  _quantity(name).cast("bigint").alias("qty"), "loaded_ts")
        for name, df in sources.quantity_tables().items()
    ]
    return reduce(DataFrame.unionByName, parts)


def orphan_stock(sources: Sources, rules: PositionRules = DEFAULT_RULES) -> DataFrame:
    """Rows whose code is null or unknown to the product dimension, per table and snapshot."""
    known = product_dim(sources.product, sources.product_lang, sources.brand_lang,
                        rules).select("prod_cd").distinct()
    return (
        _tagged_quantities(sources)
        .join(known, "prod_cd", "left_anti")
        .groupBy("table_name", "snapshot_ts")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("qty").alias("qty"))
    )


def duplicate_source_rows(sources: Sources) -> DataFrame:
    """Rows and exact repeats (all columns, nulls equal) per table and snapshot.

    Identical rows are counted in one grouped pass over all columns; no row
    is compared with any other.
    """
    parts = []
    for name, df in sources.quantity_tables().items():
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        parts.append(
            copies.groupBy("snapshot_ts").agg(
                F.sum("copies").alias("rows"),
                (F.sum("copies") - F.count(F.lit(1))).alias("repeats"),
            ).select(F.lit(name).alias("table_name"), "snapshot_ts", "rows", "repeats")
        )
    return reduce(DataFrame.unionByName, parts)


def control_totals(position: DataFrame) -> DataFrame:
    """Position rows and summed book, warehouse and waiting stock per scope and snapshot."""
    return position.groupBy("comp_cd", "branch_cd", "snapshot_ts").agg(
        F.count(F.lit(1)).alias("position_rows"),
        F.sum("cms_total_qty").alias("book_total"),
        F.sum("wms_total_qty").alias("warehouse_total"),
        F.sum("waiting_qty").alias("waiting_total"),
        F.count_if(F.col("has_waiting_qty") == 1).alias("waiting_products"),
    )


def negative_stock(position: DataFrame) -> DataFrame:
    """Position rows with negative book or physical stock (always scored 0)."""
    physical = F.coalesce(F.col("wms_total_qty"), F.lit(0)) + F.col("waiting_qty")
    return position.where((F.col("cms_total_qty") < 0) | (physical < 0)).select(
        "comp_cd", "branch_cd", "snapshot_ts", "prod_cd", "cms_total_qty",
        physical.cast("bigint").alias("physical"),
    )


def waiting_only_products(position: DataFrame) -> DataFrame:
    """Positions kept only because of pending movements."""
    wms = F.col("wms_total_qty")
    return position.where(
        (F.col("cms_total_qty") == 0) & (wms.isNull() | (wms == 0))
        & (F.col("has_waiting_qty") == 1)
    ).select("comp_cd", "branch_cd", "snapshot_ts", "prod_cd", "waiting_qty")


def _snapshot_calendar(sources: Sources) -> DataFrame:
    """Distinct snapshot times with the next one (metadata-sized)."""
    times = reduce(DataFrame.unionByName, [
        df.select("snapshot_ts") for df in sources.quantity_tables().values()
    ]).distinct()
    return times.withColumn(
        "next_snapshot_ts", F.lead("snapshot_ts").over(Window.orderBy("snapshot_ts"))
    )


def late_rows(sources: Sources) -> DataFrame:
    """Rows that landed after the next snapshot was taken, per table and snapshot."""
    delay = F.timestamp_diff("MINUTE", F.col("snapshot_ts"), F.col("loaded_ts"))
    late = F.col("loaded_ts") > F.col("next_snapshot_ts")
    return (
        _tagged_quantities(sources)
        .join(_snapshot_calendar(sources), "snapshot_ts")
        .where(late)
        .groupBy("table_name", "snapshot_ts")
        .agg(F.count(F.lit(1)).alias("late_rows"),
             F.max(delay).cast("bigint").alias("max_delay_minutes"))
    )


def snapshot_completeness(sources: Sources) -> DataFrame:
    """Per snapshot: each extract's row count (0 when missing) and the last arrival."""
    tagged = _tagged_quantities(sources)
    counts = {
        "ledger": "ledger_rows", "bin_stock": "bin_rows", "agv_base": "agv_base_rows",
        "agv_flow": "agv_flow_rows", "waiting": "waiting_rows",
    }
    return tagged.groupBy("snapshot_ts").agg(
        *[F.count_if(F.col("table_name") == name).alias(alias) for name, alias in counts.items()],
        F.max("loaded_ts").alias("last_loaded_ts"),
    )


def unregistered_bin_stock(sources: Sources) -> DataFrame:
    """Bin stock under barcodes absent from the bin register (exact match)."""
    registered = sources.bin_location.select("loc_barcode").distinct()
    return (
        sources.bin_stock.join(registered, "loc_barcode", "left_anti")
        .groupBy("snapshot_ts", "loc_barcode")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("prod_cd").alias("products"),
             F.sum("qty").alias("qty"))
    )


REASONS = ("null_product", "unknown_product", "unknown_warehouse", "unknown_bin",
           "null_quantity")


def _null_quantity(name: str) -> Column:
    if name == "agv_flow":
        return F.col("in_qty").isNull() & F.col("out_qty").isNull()
    return _quantity(name).isNull()


def classify_extract_rows(sources: Sources, name: str) -> DataFrame:
    """Rows of quantity table ``name`` with ``reason``: the first check they fail, or null.

    Checks in order: null code, code unknown to ``product``, ledger warehouse
    unknown to ``warehouse``, bin barcode not in ``bin_location``, null
    quantity.
    """
    df = sources.table(name)
    products = sources.product.select(F.col("prod_cd").alias("_known_prod")).distinct()
    out = df.join(products, df["prod_cd"] == products["_known_prod"], "left")
    checks = [
        (F.col("prod_cd").isNull(), "null_product"),
        (F.col("_known_prod").isNull(), "unknown_product"),
    ]
    drop = ["_known_prod"]
    if name == "ledger":
        houses = sources.warehouse.select(F.col("whouse_cd").alias("_known_wh")).distinct()
        out = out.join(houses, F.col("whouse_cd") == F.col("_known_wh"), "left")
        checks.append((F.col("_known_wh").isNull(), "unknown_warehouse"))
        drop.append("_known_wh")
    if name == "bin_stock":
        bins = sources.bin_location.select(F.col("loc_barcode").alias("_known_bin")).distinct()
        out = out.join(bins, F.col("loc_barcode") == F.col("_known_bin"), "left")
        checks.append((F.col("_known_bin").isNull(), "unknown_bin"))
        drop.append("_known_bin")
    checks.append((_null_quantity(name), "null_quantity"))
    reason = None
    for cond, label in checks:
        reason = F.when(cond, F.lit(label)) if reason is None else reason.when(cond, F.lit(label))
    return out.withColumn("reason", reason).drop(*drop)


def validate_source_extracts(sources: Sources) -> tuple[dict[str, DataFrame], DataFrame]:
    """Per table, the classified rows, plus counts of quarantined rows.

    Returns ``(classified, counts)``: ``classified[name]`` holds every row with
    its ``reason`` (null for clean rows, which pass on unchanged), and
    ``counts`` has one row per table, snapshot and reason.
    """
    classified = {name: classify_extract_rows(sources, name) for name in QUANTITY_TABLES}
    counts = reduce(DataFrame.unionByName, [
        df.where(F.col("reason").isNotNull())
        .groupBy("snapshot_ts", "reason").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "snapshot_ts", "reason", "row_count")
        for name, df in classified.items()
    ])
    return classified, counts
