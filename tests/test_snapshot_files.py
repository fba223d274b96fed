"""File jobs against the plain-Python reading of the same files."""

from __future__ import annotations

import csv
import datetime as dt
import os
import tempfile

import pytest

from stockrecon.plans import files as file_jobs
from tests import plain_reading as ref

AS_OF = dt.datetime(2026, 2, 3, 9, 0)


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def exported(request):
    sf_dir = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    files = ref.load_lines(sf_dir)
    root = tempfile.mkdtemp(prefix="stockrecon-exports-")
    ref.write_files(files, root)
    return files, root


def test_decoding_round_trips_every_line(spark, exported):
    files, root = exported
    got = {(r.file_path, r.line_no): r.text
           for r in file_jobs.source_csv_encoding(spark, root).collect()}
    expected = {(p, i + 1): line for p, f in files.items() for i, line in enumerate(f["lines"])}
    assert got == expected


def test_ingest_matches_plain_python(spark, exported):
    files, root = exported
    rows, failed = file_jobs.ingest(spark, root)
    exp_rows, exp_failed = ref.ingest(files)
    assert {r.file_path for r in failed.collect()} == exp_failed
    got = sorted(
        (r.file_path, r.line_no, r.prod_cd, r.prod_nm, r.cms_qty, r.wms_qty, r.waiting_qty,
         r.accuracy) for r in rows.collect())
    exp = sorted(
        (p, r["line_no"], r["prod_cd"], r["prod_nm"], r["cms_qty"], r["wms_qty"],
         r["waiting_qty"], r["accuracy"]) for p, rs in exp_rows.items() for r in rs)
    assert got == exp


def test_flagship_matches_plain_python(spark, exported):
    files, root = exported
    rows, failed = ref.ingest(files)
    by_folder = {}
    for path, f in files.items():
        name = path.rsplit("/", 1)[-1]
        inside = path[len(ref.folder(path)) + 1:].split("/")
        cur, prev = "2026-02", "2026-01"
        ok = name.startswith("Stock") and name.endswith(".csv")
        monthly = ok and len(inside) == 2 and inside[0] in (cur, prev)
        by_folder.setdefault(ref.folder(path), {"m": [], "r": []})
        if monthly:
            by_folder[ref.folder(path)]["m"].append(path)
        elif ok and len(inside) == 1:
            by_folder[ref.folder(path)]["r"].append(path)
    expected = []
    for fold, c in by_folder.items():
        cands = c["m"] or c["r"]
        ranked = sorted(cands, key=lambda p: (ref.label(p, files[p]["modified_ts"]), p),
                        reverse=True)
        if len(ranked) < 2 or ranked[0] in failed or ranked[1] in failed:
            continue
        for r in ref.changed(ref.compare(rows[ranked[0]], rows[ranked[1]])):
            expected.append((fold, r["prod_cd"], round(r["change"], 6), r["cms_diff"],
                             r["physical_diff"]))
    got = [(r.folder, r.prod_cd, round(r.change, 6), r.cms_diff, r.physical_diff)
           for r in file_jobs.drift_report(spark, root, AS_OF).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert expected, "the fixture should produce changes"


def test_flagship_ranks_are_dense_per_direction(spark, exported):
    _, root = exported
    rows = file_jobs.drift_report(spark, root, AS_OF).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.folder, r.direction), []).append(r)
    for rs in groups.values():
        assert sorted(r.rank for r in rs) == list(range(1, len(rs) + 1))
        ordered = sorted(rs, key=lambda r: r.rank)
        keys = [(-r.change_abs, r.prod_cd or "") for r in ordered]
        assert keys == sorted(keys)


def write_export(root, name, lines):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as file:
        file.write("\n".join(lines) + "\n")


def test_cells_of_wide_files_blank_headers_and_long_rows(spark, tmp_path):
    extra = ",".join(f"x{i}" for i in range(9))
    write_export(tmp_path, "a/b/wide.csv", [f"prod_cd,,{extra},cms_total_qty,wms_total_qty,일치율", f"A,,{extra},7,8,50%",
                                           "," * 13, "," * 12 + "9,", 'B,"x, ""y""",1'])
    write_export(tmp_path, "a/b/narrow.csv", ["prod_cd,prod_nm", 'C,n,10,"10,5",spill'])
    root = str(tmp_path)
    rows = {(r.file_path, r.line_no): r for r in file_jobs.normalize_headers(spark, root).collect()}
    wide = rows["a/b/wide.csv", 2]
    assert (wide.prod_cd, wide.cms_qty, wide.wms_qty, wide.accuracy_text) == ("A", "7", "8", "50%")
    assert rows["a/b/wide.csv", 5].cms_qty is None
    kept = {(r.file_path, r.line_no): r.row_text for r in file_jobs.clean_csv(spark, root).collect()}
    assert kept == {("a/b/wide.csv", 2): f"A,,{extra},7,8,50%", ("a/b/wide.csv", 4): "," * 12 + "9,",
                    ("a/b/wide.csv", 5): 'B,"x, ""y""",1', ("a/b/narrow.csv", 2): 'C,n,10,"10,5",spill'}


def test_the_report_writes_its_four_outputs(spark, tmp_path):
    header = "prod_cd,prod_nm,cms_total_qty,wms_total_qty,waiting_qty"
    root, out = str(tmp_path / "exports"), str(tmp_path / "out")
    for site, today in (("one", "A,a,10,5,0"), ("two", "A,a,10,10,0")):
        write_export(root, f"s/{site}/2026-02/Stock_2026-02-02_0800.csv", [header, "A,a,10,10,0"])
        write_export(root, f"s/{site}/2026-02/Stock_2026-02-03_0800.csv", [header, today])
    receivers = spark.createDataFrame([("s/one", "kim"), ("s/two", "lee")], "folder string, dm_receiver string")
    for _ in range(2):
        changed = file_jobs.drift_report(spark, root, AS_OF, out, receivers)
        assert [(r.folder, r.prod_cd, r.change) for r in changed.collect()] == [("s/one", "A", -50.0)]
        summary = spark.read.parquet(f"{out}/summary")
        assert sorted((r.folder, r.compared, r.changed) for r in summary.collect()) == [("s/one", 1, 1), ("s/two", 1, 0)]
        bodies = {r.folder: r.body for r in spark.read.parquet(f"{out}/reports").collect()}
        assert "**[A]" in bodies["s/one"] and "No product changed" in bodies["s/two"]
        assert [r.dmReceiver for r in spark.read.parquet(f"{out}/alerts").collect()] == ["kim"]
        assert current(spark, out) == [("s/one", "2026-02-03", ["A"])]
    # The next day's report leaves that file alone; a rerun that finds no changes takes its own away.
    write_export(root, "s/two/2026-02/Stock_2026-02-04_0800.csv", [header, "B,b,3,1,0"])
    file_jobs.drift_report(spark, root, AS_OF + dt.timedelta(days=1), out, receivers)
    assert current(spark, out) == [("s/one", "2026-02-03", ["A"]), ("s/two", "2026-02-04", ["B"])]
    write_export(root, "s/one/2026-02/Stock_2026-02-03_0800.csv", [header, "A,a,10,10,0"])
    file_jobs.drift_report(spark, root, AS_OF + dt.timedelta(days=1), out, receivers)
    assert current(spark, out) == [("s/two", "2026-02-04", ["B"])]


def current(spark, out):
    """Folder, day and codes of each change file that holds."""
    found = []
    for r in file_jobs.current_changes(spark, out).collect():
        with open(f"{out}/changes/{r.path}", encoding="utf-8-sig", newline="") as file:
            found.append((r.folder, str(r.snapshot_ts.date()), [row["prod_cd"] for row in csv.DictReader(file)]))
    return sorted(found)


def test_records_span_lines_and_odd_white_space(spark, tmp_path):
    header = "prod_cd,prod_nm,cms_total_qty,wms_total_qty,waiting_qty"
    write_export(tmp_path / "in", "a/b/Stock_2026-02-01_0800.csv", [
        header, 'A,"two', 'lines, ""quoted""",5,4,\u00a01\u3000', 'B,5" pipe,1,1,0', "", "\t\u00a0,total,6,5,1"])
    write_export(tmp_path / "in", "a/b/Stock_2026-02-02_0800.csv", [header])
    write_export(tmp_path / "in", "a/b/Stock_2026-02-03_0800.csv", [header, ",,,,"])
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    rows, _ = file_jobs.ingest(spark, root)
    got = {r.line_no: (r.prod_cd, r.prod_nm, int(r.cms_qty), int(r.waiting_qty)) for r in rows.where("file_path like '%01_0800%'").collect()}
    assert got == {2: ("A", 'two\nlines, "quoted"', 5, 1), 3: ("B", '5" pipe', 1, 0), 4: (None, None, 0, 0)}
    file_jobs.clean_csv(spark, root, out)
    saved = {p.name: p.read_text(encoding="utf-8") for p in (tmp_path / "out" / "a" / "b").iterdir() if p.suffix == ".csv"}
    assert saved == {
        "processed_Stock_2026-02-01_0800.csv": f'﻿{header}\nA,"two\nlines, ""quoted""",5,4,\u00a01\u3000\n'
                                               'B,"5"" pipe",1,1,0\n\t\u00a0,total,6,5,1\n',
        "processed_Stock_2026-02-02_0800.csv": f"﻿{header}\n", "processed_Stock_2026-02-03_0800.csv": f"﻿{header}\n"}
