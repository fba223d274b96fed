"""Export files that repeat an older snapshot."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from stockrecon.plans import files as file_jobs
from tests import plain_reading as ref
from tests.test_snapshot_files import current, write_export

HEADER = "prod_cd,prod_nm,cms_total_qty,wms_total_qty,waiting_qty"


def judged_by_comparing_all(rows):
    """Every file of a folder against every earlier one."""
    contents, times = defaultdict(set), {}
    for r in rows:
        times[r.file_path] = (r.folder, r.snapshot_ts)
        if r.prod_cd and r.prod_cd.strip():
            contents[r.file_path].add((r.prod_cd, r.cms_qty, r.wms_qty, r.waiting_qty))
    out, earlier, fresh = {}, defaultdict(list), {}
    for path in sorted(times, key=lambda p: (*times[p], p)):
        folder = times[path][0]
        like = {p: len(contents[path] & contents[p]) * 100 / (max(len(contents[path]), len(contents[p])) or 1) for p in earlier[folder]}
        best = max(earlier[folder], key=like.get, default=None)
        if best and like[best] >= 90 and like[best] > like[fresh[folder]]:
            out[path] = (best, like[best])
        else:
            fresh[folder] = path
        earlier[folder].append(path)
    return out


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_equals_comparing_all_files(spark, tmp_path, size):
    files = ref.load_lines(os.path.join(os.environ["TEST_DATA_DIR"], size))
    ref.write_files(files, str(tmp_path / "all"))
    stale = {r.file_path: r for r in file_jobs.stale_snapshot_files(spark, str(tmp_path / "all")).collect()}
    want = judged_by_comparing_all(file_jobs.ingest_snapshot_files(spark, str(tmp_path / "all")).collect())
    assert {p: (r.copy_of, r.likeness) for p, r in stale.items()} == want and want


def test_false_changes_are_counted_and_withdrawn(spark, tmp_path):
    root, out, reports = (str(tmp_path / d) for d in ("exports", "out", "reports"))
    first, second = [[HEADER, *(f"P{i},n,{10 + day * (i % 2)},10,0" for i in range(20))] for day in (0, 1)]
    for day, lines in ((1, first), (2, second), (3, first), (4, [*second[:-1], "P19,n,10,4,0"])):
        write_export(root, f"s/one/2026-02/Stock_2026-02-0{day}_0800.csv", lines)
        write_export(root, f"s/two/2026-02/Stock_2026-02-0{day}_0800.csv", [HEADER, f"A,a,{day},10,0"])
    for day in (3, 4):
        os.makedirs(tmp_path / f"until{day}")
        for site in ("one", "two"):
            for d in range(1, day + 1):
                name = f"s/{site}/2026-02/Stock_2026-02-0{d}_0800.csv"
                os.makedirs(tmp_path / f"until{day}" / os.path.dirname(name), exist_ok=True)
                os.link(os.path.join(root, name), tmp_path / f"until{day}" / name)
        file_jobs.drift_report(spark, str(tmp_path / f"until{day}"), dt.datetime(2026, 2, day, 9), reports)
    assert len(current(spark, reports)) == 4
    for _ in range(2):
        got = file_jobs.stale_snapshot_files(spark, root, out, reports).collect()
        assert [tuple(r) for r in got] == [("s/one", "s/one/2026-02/Stock_2026-02-03_0800.csv", dt.datetime(2026, 2, 3, 8),
                                            "s/one/2026-02/Stock_2026-02-01_0800.csv", 100.0, 20, 1)]
        assert [c[:2] for c in current(spark, reports)] == [("s/two", "2026-02-03"), ("s/two", "2026-02-04")]
        kept = spark.read.parquet(f"{out}/changes").where("folder = 's/one'").groupBy("snapshot_ts").count().collect()
        assert sorted((r.snapshot_ts.day, r["count"]) for r in kept) == [(2, 10), (4, 1)]
