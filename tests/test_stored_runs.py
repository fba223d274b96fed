"""Jobs that keep stored tables: a later run adds or replaces only its own part."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from stockrecon.operators import drift
from stockrecon.plans import files, inventory, jobs
from stockrecon.sinks.history import read_history, replace_snapshots, write_snapshot_history
from stockrecon.sources.tables import load_sources
from tests import made_up

DAY = dt.datetime(2026, 2, 2, 14, 30)


def parts(folder):
    return {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{folder}/**/*.parquet", recursive=True)}


def test_daily_run_leaves_earlier_snapshots_alone(spark, sf_small, tmp_path):
    history, out = str(tmp_path / "history"), str(tmp_path / "out")
    sources = load_sources(spark, sf_small)
    rows = inventory.snapshot_rows(sources.map_quantity_tables(
        lambda _n, df: df.where(F.col("snapshot_ts").between(DAY - dt.timedelta(days=1), DAY))))
    write_snapshot_history(rows, history)
    before = parts(history)
    summary = jobs.daily_reconciliation(spark, sf_small, history_dir=history, out_dir=out).collect()
    after = parts(history)
    assert before.items() <= after.items() and len(after) > len(before)
    assert summary and {r.prev_snapshot_ts for r in summary} == {DAY}
    assert glob.glob(f"{out}/snapshot-csv/*/*/2026-02/Stock_2026-02-03_0800.csv")


def test_emptied_snapshot_leaves_the_history(spark, tmp_path):
    # Made-up snapshot rows of two scopes; the second export holds the first scope only.
    path = str(tmp_path / "history")
    both = spark.createDataFrame(
        [("0100", 0, DAY, "A", "a", 1, 1, 0, 100.0), ("0200", 1, DAY, "B", "b", 2, 1, 0, 50.0)],
        jobs.SNAPSHOT)
    times = both.select("snapshot_ts").distinct()
    replace_snapshots(both, times, path)
    assert read_history(spark, path).count() == 2
    for _ in range(2):
        replace_snapshots(both.where("branch_cd = 0"), times, path)
        assert [r.comp_cd for r in read_history(spark, path).collect()] == ["0100"]


def test_restated_drift_equals_drift_of_all_rows(spark, sf_small, tmp_path):
    jobs.late_snapshot_restatement(spark, sf_small, out_dir=str(tmp_path)).count()
    stored = spark.read.parquet(f"{tmp_path}/changes").where("not _empty")
    expected = drift.changed_items(inventory.comparison(spark, load_sources(spark, sf_small)))
    columns = ["snapshot_ts", "prev_snapshot_ts", "prod_cd", "change", "cms_diff", "physical_diff"]
    assert stored.count() == expected.count() > 0
    assert stored.select(columns).exceptAll(expected.select(columns)).count() == 0


def test_histories_are_written_from_stored_positions(spark, tmp_path, monkeypatch):
    # Finding the ranges of a history reads its rows once more, which must not compute them again.
    read = []

    def write(rows, path):
        read.append(rows.inputFiles())
        write_snapshot_history(rows, path)

    monkeypatch.setattr(jobs, "write_snapshot_history", write)
    base_dir = made_up.save(made_up.sources(spark), tmp_path)
    assert jobs.merge_snapshot_history(spark, base_dir).count() > 0
    jobs.sink_snapshot(spark, base_dir)
    assert len(read) == 3 and not any(base_dir in file for inputs in read for file in inputs)


def test_ingesting_again_replaces_a_file(spark, tmp_path):
    # Made-up exports: a mark for a missing accuracy is fine, other text fails the file.
    root, out = tmp_path / "exports", str(tmp_path / "out")
    folder = root / "site" / "stock"
    folder.mkdir(parents=True)
    header = "상품코드,상품명,CMS 재고,WMS 재고,대기 수량,일치율\n"
    one, two, three = (folder / f"Stock_2026-01-0{d}_0800.csv" for d in (1, 2, 3))
    one.write_text(header + "A,a,10,4,0,n/a\nB,b,5,5,0,100\n", encoding="utf-8")
    two.write_text(header, encoding="utf-8")
    three.write_text(header + "A,a,10,10,0,many\n", encoding="utf-8")
    got = files.ingest_snapshot_files(spark, str(root), out).collect()
    assert sorted((r.prod_cd, r.accuracy) for r in got) == [("A", 0.0), ("B", 100.0)]
    failed = spark.read.parquet(f"{out}/quarantine").collect()
    assert [r.file_path.rsplit("/", 1)[-1] for r in failed] == [three.name]
    for _ in range(2):
        changes = files.file_drift_history(spark, str(root), out).collect()
        assert [(r.prod_cd, r.change) for r in changes] == [("A", 100.0)]
    one.write_text(header + "C,c,1,1,0,100\n", encoding="utf-8")
    got = files.ingest_snapshot_files(spark, str(root), out).collect()
    assert [r.prod_cd for r in got] == ["C"]
