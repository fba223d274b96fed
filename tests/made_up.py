"""A small set of source tables made up for the tests."""

from __future__ import annotations

import datetime as dt

from stockrecon.schemas import SOURCE_SCHEMAS
from stockrecon.sources.tables import Sources

T1, T2, T3, T4 = (dt.datetime(2026, 1, day, 8) for day in (5, 6, 7, 8))

ROWS = {
    "product": [("A1", "B1", "Y", T1), ("A2", "B1", "N", T1), ("a3", "B1", "Y", T1), ("A3", "B1", "Y", T1)],
    "product_lang": [("A1", "KOR", "one"), ("A2", "KOR", "two"), ("a3", "KOR", "small"), ("A3", "KOR", "large"),
                     ("A1", "ENG", "uno")],
    "brand_lang": [("B1", "KOR", "brand")],
    "recon_scope": [("C1", 0, "HQ", "x"), ("C2", 1, "OVERSEAS", None), ("C3", 2, "OTHER", None)],
    "warehouse": [("W0", "main", 0), ("W1", "port", 1), ("WT", "Trouble spot", 0), ("WN", "nowhere", None)],
    "bin_location": [("000", 0, "PICK"), ("001", 0, "ADJUST"), ("002", 0, None), ("100", 1, "PICK")],
    "ledger": [("W0", "A1", 10, 0, T1, T1), ("W0", "A1 ", 5, 0, T1, T1), ("WT", "A1", 9, 0, T1, T1), ("w1", "A2", 4, 0, T1, T1),
               ("W1", "A1", 3, 0, T1, T1), ("WN", "A1", 50, 0, T1, T1), ("W0", "A1", 7, 1, T1, T1)],
    "bin_stock": [("000", "a1", 6, T1, T1), ("000", "A1", 4, T1, T1), ("001", "A1", 90, T1, T1), ("002", "A1", 1, T1, T1),
                  ("100", "A1", 3, T1, T1), ("100 ", "A2", 4, T1, T1)],
    "agv_base": [("A1", 2, T1, T1)],
    "agv_flow": [("A1", 3, 1, T1, T1), ("A2", 2, None, T1, T1)],
    "waiting": [(1, 0, "A1", 1, "IN", T1, T1), (2, 1, "A2", 0, None, T1, T1)],
}


def sources(spark, **changed) -> Sources:
    """The tables above; keyword arguments give a table other rows."""
    return Sources(**{name: spark.createDataFrame((ROWS | changed)[name], schema) for name, schema in SOURCE_SCHEMAS.items()})


def save(tables: Sources, folder) -> str:
    """Write the tables as Parquet below ``folder``, as the jobs read them."""
    for name, table in vars(tables).items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
