"""Compare Spark results with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["product", "product_lang", "brand_lang", "recon_scope", "warehouse",
          "bin_location", "ledger", "bin_stock", "agv_base", "agv_flow", "waiting",
          "snapshot_lines"]


def duckdb_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _split(row):
    """Exact part (everything but floats) and float part of a row."""
    exact, approx = [], []
    for v in row:
        v = _norm(v)
        if isinstance(v, float):
            approx.append(v)
            exact.append("<float>")
        else:
            exact.append(v)
    return tuple(exact), tuple(approx)


def _close(a: tuple, b: tuple) -> bool:
    for x, y in zip(a, b):
        if math.isnan(x) and math.isnan(y):
            continue
        if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
            return False
    return True


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def compare_rows(expected, got) -> list[str]:
    """Multiset comparison; floats compare with a tiny tolerance."""
    groups_e, groups_g = {}, {}
    for row in expected:
        k, f = _split(row)
        groups_e.setdefault(k, []).append(f)
    for row in got:
        k, f = _split(row)
        groups_g.setdefault(k, []).append(f)
    problems = []
    for k in set(groups_e) | set(groups_g):
        e = sorted(groups_e.get(k, []))
        g = sorted(groups_g.get(k, []))
        if len(e) != len(g):
            problems.append(f"{k}: expected {len(e)} rows, got {len(g)}")
            continue
        for a, b in zip(e, g):
            if not _close(a, b):
                problems.append(f"{k}: expected {a}, got {b}")
                break
    return problems


def assert_same(df, sql: str, base_dir: str) -> None:
    cols, expected = duckdb_rows(sql, base_dir)
    _, got = spark_rows(df.select(*cols))
    problems = compare_rows(expected, got)
    assert not problems, f"{len(expected)} expected vs {len(got)} got; {problems[:5]}"
