"""Stock positions, repaired codes and periods on made-up tables, worked out by hand."""

from __future__ import annotations

import glob

import pytest

from stockrecon.operators import  position
from stockrecon.schemas import SNAPSHOT
from tests.made_up import ROWS, T1, T2, T3, T4, save, sources

QUANTITIES = ["comp_cd", "prod_cd", "cms_total_qty", "wms_total_qty", "loc_qty", "waiting_qty", "has_waiting_qty"]


def values(df, columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_position_by_layout(spark):
    # Head office: bins 4 + 1, storage 2, net flow 3 - 1. A2 there has a movement without a known flow.
    assert values(position.stock_position(sources(spark)), QUANTITIES) == [
        ("C1", "A1", 10, 9, 5, 1, 1), ("C2", "A1", 3, 3, 3, 0, 0), ("C2", "A2", 0, 0, 0, 0, 1)]


def test_each_storage_row_has_a_row(spark):
    # Two equal base rows and another one meet two flows: six rows, each with all bins and the whole book stock.
    tables = sources(spark, agv_base=[("A1", 2, T1, T1)] * 2 + [("A1", 5, T1, T1)], agv_flow=[("A1", 3, 1, T1, T1), ("A1", 1, 1, T1, T2)])
    expected = [("C1", "A1", 10, 5 + base + flow, 5, 1, 1) for base in (2, 2, 5) for flow in (2, 0)]
    for rows in (position.stock_position(tables), position.nonzero_positions(tables)):
        assert values(rows.where("comp_cd = 'C1'"), QUANTITIES) == sorted(expected, key=repr)


def test_source_rows_are_shuffled_once(spark):
    plan = position.stock_position(sources(spark))._jdf.queryExecution().executedPlan().toString()
    by_time = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line and "snapshot_ts" in line]
    assert len(by_time) == 2  # only the two tables of automated storage, which are joined by time
    assert plan.count("REPARTITION_BY_NUM") == 1


def test_more_source_rows_make_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(position, "ROWS_PER_TASK", 3)
    tables = sources(spark)  # 18 rows of stock
    assert position.position_tasks(tables) == 7
    plan = position.stock_position(tables)._jdf.queryExecution().executedPlan().toString()
    assert "7), REPARTITION_BY_NUM" in plan


def test_repeated_products_are_not_shuffled(spark):
    plan = position.nonzero_positions(sources(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("Generate")]


def test_every_scope_row_has_its_own_rows(spark):
    # The first scope twice, once without a company, and scopes without a branch.
    scopes = [*ROWS["recon_scope"][:1] * 2, (None, 0, "HQ", None), ("C9", None, "OVERSEAS", None), (None, None, "OTHER", None)]
    got = position.stock_position(sources(spark, recon_scope=scopes))
    assert values(got, QUANTITIES) == [("C1", "A1", 10, 9, 5, 1, 1)] * 2 + [(None, "A1", 10, 9, 5, 1, 1)]
    assert position.nonzero_positions(sources(spark, recon_scope=scopes)).exceptAll(got).isEmpty()


def test_totals_and_physical_stock_keep_products_without_stock(spark):
    totals = values(position.attach_totals(sources(spark)), ["comp_cd", "prod_cd", "cms_qty", "loc_qty", "io_qty"])
    assert len(totals) == 12 and totals[0] == ("C1", "A1", 10, 5, 1) and totals[1] == ("C1", "A2", None, None, None)
    physical = values(position.physical_stock(sources(spark)), ["comp_cd", "prod_cd", "loc_qty", "wms_total_qty"])
    assert physical[0] == ("C1", "A1", 5, 9) and physical[1] == ("C1", "A2", 0, 0) and physical[-1] == ("C3", "a3", None, None)


def history(spark):
    def row(comp, time, code, book, name="n"):
        return comp, 0, time, code, name, book, 1, 0, 50.0

    return spark.createDataFrame([
        *[row("C1", t, "A", 1) for t in (T1, T2, T4)], row("C1", T3, "A", 2), row("C1", T1, "A", 1),
        *[row("C1", t, "B", 1, None) for t in (T1, T3, T4)], row("C1", T4, "A", 3), row("C2", T1, "A", 1), row("C2", T4, "A", 1)],
        SNAPSHOT)
