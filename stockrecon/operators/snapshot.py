"""Scoring positions and projecting them to the snapshot layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockrecon.functions.accuracy import accuracy, physical_stock

SNAPSHOT_COLUMNS = ["comp_cd", "branch_cd", "snapshot_ts", "prod_cd", "prod_nm", "cms_qty",
                    "wms_qty", "waiting_qty", "accuracy"]

# Headers of the snapshot CSV layout, in column order.
SNAPSHOT_CSV_HEADERS = {
    "prod_cd": "상품코드",
    "prod_nm": "상품명",
    "cms_qty": "CMS 재고",
    "wms_qty": "WMS 재고",
    "waiting_qty": "대기 수량",
    "accuracy": "일치율",
}


def score_positions(position: DataFrame) -> DataFrame:
    """Each position row with its physical stock and accuracy (repeats kept)."""
    physical = physical_stock(F.col("wms_total_qty"), F.col("waiting_qty"))
    return position.select(
        "comp_cd", "branch_cd", "snapshot_ts", "prod_cd",
        physical.cast("bigint").alias("physical"),
        accuracy(F.col("cms_total_qty"), physical).alias("accuracy"),
    )


def export_projection(position: DataFrame) -> DataFrame:
    """Scored positions in the snapshot layout: code, name, three quantities, accuracy."""
    physical = physical_stock(F.col("wms_total_qty"), F.col("waiting_qty"))
    return position.select(
        "comp_cd", "branch_cd", "snapshot_ts", "prod_cd", "prod_nm",
        F.col("cms_total_qty").alias("cms_qty"),
        F.col("wms_total_qty").alias("wms_qty"),
        "waiting_qty",
        accuracy(F.col("cms_total_qty"), physical).alias("accuracy"),
    )


def active_stock(view: DataFrame) -> DataFrame:
    """Fallback snapshot source: active rows of a ready-made stock view, relabelled.

    The view carries ``prod_cd, prod_nm, brand, cms_total_qty, wms_total_qty,
    waiting_qty, accuracy, is_active``; its accuracy is passed through as is.
    """
    return view.where(F.col("is_active") == 1).select(
        "prod_cd", "prod_nm",
        F.col("cms_total_qty").alias("cms_qty"),
        F.col("wms_total_qty").alias("wms_qty"),
        "waiting_qty",
        F.col("accuracy").cast("double").alias("accuracy"),
    )
