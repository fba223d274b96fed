"""CSV and report-text round trips, and plan shape checks."""

from __future__ import annotations

import contextlib
import glob
import io
import os
import tempfile

import pytest

from stockrecon.plans import inventory


PLAN_QUERIES = ["stock_position", "physical_stock", "ranked_changes", "drift_summary",
                "orphan_stock", "late_rows", "mismatch_streaks"]


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_plans_have_no_cartesian_product_or_python(spark, sf_small, name):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        getattr(inventory, name)(spark, sf_small).explain()
    plan = buf.getvalue()
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                 "ArrowEvalPython"):
        assert node not in plan


def test_filters_reach_the_scan(spark, sf_small):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        inventory.book_stock(spark, sf_small).explain()
    plan = buf.getvalue()
    assert "PushedFilters: [IsNotNull(trbl_yn), EqualTo(trbl_yn,0)" in plan
    assert "ReadSchema: struct<whouse_cd:string,prod_cd:string,stock_qty:bigint,trbl_yn:int," \
           "snapshot_ts:timestamp_ntz>" in plan
