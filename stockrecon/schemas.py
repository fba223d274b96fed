"""Declared schemas of the source tables and of the tables this library writes.

Sources are always read with these schemas: codes stay strings (a code such as
``007`` never becomes the number 7), quantities stay ``bigint`` and times are
zone-less ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, TS = StringType(), IntegerType(), LongType(), TimestampNTZType()

QTY_DECIMAL = DecimalType(18, 3)

PRODUCT = _schema(("prod_cd", S), ("brand_cd", S), ("use_yn", S), ("created_ts", TS))
PRODUCT_LANG = _schema(("prod_cd", S), ("lang_cd", S), ("prod_nm", S))
BRAND_LANG = _schema(("brand_cd", S), ("lang_cd", S), ("brand_nm", S))
RECON_SCOPE = _schema(("comp_cd", S), ("branch_cd", I), ("layout", S), ("dm_receiver", S))
WAREHOUSE = _schema(("whouse_cd", S), ("whouse_nm", S), ("branch_cd", I))
BIN_LOCATION = _schema(("loc_barcode", S), ("branch_cd", I), ("zone", S))
LEDGER = _schema(
    ("whouse_cd", S), ("prod_cd", S), ("stock_qty", L), ("trbl_yn", I),
    ("snapshot_ts", TS), ("loaded_ts", TS),
)
BIN_STOCK = _schema(
    ("loc_barcode", S), ("prod_cd", S), ("qty", L), ("snapshot_ts", TS), ("loaded_ts", TS),
)
AGV_BASE = _schema(("prod_cd", S), ("base_qty", L), ("snapshot_ts", TS), ("loaded_ts", TS))
AGV_FLOW = _schema(
    ("prod_cd", S), ("in_qty", L), ("out_qty", L), ("snapshot_ts", TS), ("loaded_ts", TS),
)
WAITING = _schema(
    ("wait_id", L), ("branch_cd", I), ("prod_cd", S), ("io_qty", L), ("io_type", S),
    ("snapshot_ts", TS), ("loaded_ts", TS),
)
SNAPSHOT_LINES = _schema(
    ("file_path", S), ("modified_ts", TS), ("charset", S), ("line_no", I), ("line", S),
)

SOURCE_SCHEMAS: dict[str, StructType] = {
    "product": PRODUCT,
    "product_lang": PRODUCT_LANG,
    "brand_lang": BRAND_LANG,
    "recon_scope": RECON_SCOPE,
    "warehouse": WAREHOUSE,
    "bin_location": BIN_LOCATION,
    "ledger": LEDGER,
    "bin_stock": BIN_STOCK,
    "agv_base": AGV_BASE,
    "agv_flow": AGV_FLOW,
    "waiting": WAITING,
}

# The five daily extracts that carry quantities; each row has its snapshot_ts.
QUANTITY_TABLES = ("ledger", "bin_stock", "agv_base", "agv_flow", "waiting")

# Each quantity table's quantity column, as used by the data-quality reports.
QUANTITY_COLUMN = {
    "ledger": "stock_qty",
    "bin_stock": "qty",
    "agv_base": "base_qty",
    "waiting": "io_qty",
}

# One normalised snapshot row (the stored history and the snapshot CSV layout).
SNAPSHOT = _schema(
    ("comp_cd", S), ("branch_cd", I), ("snapshot_ts", TS), ("prod_cd", S), ("prod_nm", S),
    ("cms_qty", L), ("wms_qty", L), ("waiting_qty", L), ("accuracy", DoubleType()),
)

SNAPSHOT_FILE_ROW = _schema(
    ("folder", S), ("file_path", S), ("snapshot_ts", TS), ("line_no", I), ("prod_cd", S),
    ("prod_nm", S), ("cms_qty", QTY_DECIMAL), ("wms_qty", QTY_DECIMAL),
    ("waiting_qty", QTY_DECIMAL), ("accuracy", DoubleType()),
)

__all__ = [
    "SOURCE_SCHEMAS", "QUANTITY_TABLES", "QUANTITY_COLUMN", "SNAPSHOT", "SNAPSHOT_FILE_ROW",
    "SNAPSHOT_LINES", "QTY_DECIMAL", "BooleanType", "DateType",
]


def extended(schema: StructType, *fields: tuple[str, object]) -> StructType:
    """A copy of ``schema`` with extra nullable fields (``StructType.add`` mutates in place)."""
    return StructType(list(schema.fields) + [StructField(n, t, True) for n, t in fields])
