"""A plain-Python reading of snapshot files, used to check the Spark jobs.

It follows the documented rules line by line with the ``csv`` module and
Python's own ``round``, one file at a time, so it shares no code with the
library.
"""

from __future__ import annotations

import csv
import datetime as dt
import os
import re
from decimal import ROUND_HALF_EVEN, Decimal, InvalidOperation

import pyarrow.parquet as pq
from pandas._libs.parsers import STR_NA_VALUES

HEADERS = {
    "prod_cd": ("상품코드", "prod_cd"),
    "prod_nm": ("상품명", "prod_nm"),
    "cms_qty": ("CMS 재고", "cms_total_qty"),
    "wms_qty": ("WMS 재고", "wms_total_qty"),
    "waiting_qty": ("대기 수량", "waiting_qty"),
    "accuracy_text": ("일치율",),
}
NUMBER = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
NAME = re.compile(r"Stock_?(\d{4}-\d{2}-\d{2})(?:_(\d{4}))?")


def load_lines(sf_dir: str) -> dict[str, dict]:
    table = pq.read_table(os.path.join(sf_dir, "snapshot_lines.parquet")).to_pylist()
    files: dict[str, dict] = {}
    for r in table:
        f = files.setdefault(r["file_path"], {"modified_ts": r["modified_ts"],
                                              "charset": r["charset"], "lines": {}})
        f["lines"][r["line_no"]] = r["line"]
    for f in files.values():
        f["lines"] = [f["lines"][k] for k in sorted(f["lines"])]
    return files


def write_files(files: dict[str, dict], root: str) -> None:
    import calendar

    for path, f in files.items():
        text = "".join(line + "\n" for line in f["lines"])
        data = text.encode("cp949") if f["charset"] == "cp949" else text.encode("utf-8")
        if f["charset"] == "utf-8-sig":
            data = b"\xef\xbb\xbf" + data
        target = os.path.join(root, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as fh:
            fh.write(data)
        epoch = calendar.timegm(f["modified_ts"].timetuple())
        os.utime(target, (epoch, epoch))


def qty(text):
    if text is None:
        return Decimal(0)
    t = text.strip()
    if not NUMBER.match(t):
        return Decimal(0)
    try:
        v = Decimal(t).quantize(Decimal("0.001"))
    except InvalidOperation:
        return Decimal(0)
    return v if abs(v) < Decimal(10) ** 15 else Decimal(0)


def accuracy(book, physical) -> float:
    """Share of the smaller quantity in the larger one, in percent with one decimal."""
    small, large = sorted([float(book), float(physical)])
    if small == large and large >= 0:
        return 100.0
    if small <= 0:
        return 0.0
    percent = Decimal(small / large * 100).quantize(Decimal("0.1"), rounding=ROUND_HALF_EVEN)
    return float(min(percent, Decimal("99.9")))


def label(path: str, modified: dt.datetime) -> dt.datetime:
    m = NAME.search(path.rsplit("/", 1)[-1])
    if m:
        try:
            day = dt.datetime.strptime(m.group(1), "%Y-%m-%d")
        except ValueError:
            day = None
        if day is not None:
            if m.group(2):
                try:
                    return dt.datetime.strptime(m.group(1) + m.group(2), "%Y-%m-%d%H%M")
                except ValueError:
                    return day
            return day
    return modified.replace(second=0, microsecond=0)


def ingest(files: dict[str, dict], footer: str = "if_blank"):
    """Return ``(rows_by_file, failed_paths)``."""
    out, failed = {}, set()
    for path, f in files.items():
        parsed = list(csv.reader(f["lines"]))
        header = [h.strip() for h in parsed[0]]
        idx = {}
        for col, names in HEADERS.items():
            for n in names:
                if n in header:
                    idx[col] = header.index(n)
                    break
        rows = []
        for no, cells in enumerate(parsed[1:], start=2):
            def cell(col):
                i = idx.get(col)
                if i is None or i >= len(cells) or cells[i] == "":
                    return None
                return cells[i]
            rows.append({"line_no": no, **{c: cell(c) for c in HEADERS}})
        if rows:
            last = rows[-1]
            blank = last["prod_cd"] is None or last["prod_cd"].strip() == ""
            if footer == "always" or blank:
                rows = rows[:-1]
        bad = False
        for r in rows:
            for c in ("cms_qty", "wms_qty", "waiting_qty"):
                r[c] = qty(r[c])
            if "accuracy_text" in idx:
                t = (r["accuracy_text"] or "").replace("%", "").strip()
                if t == "" or r["accuracy_text"] in STR_NA_VALUES:
                    r["accuracy"] = 0.0
                elif NUMBER.match(t):
                    r["accuracy"] = float(Decimal(t))
                else:
                    bad = True
            else:
                r["accuracy"] = accuracy(r["cms_qty"], r["wms_qty"] + r["waiting_qty"])
        if bad:
            failed.add(path)
            continue
        out[path] = rows
    return out, failed


def folder(path: str) -> str:
    return "/".join(path.split("/")[:2])


def compare(today: list[dict], yesterday: list[dict]) -> list[dict]:
    """Outer match on code (null matches null, repeats multiply), filled and differenced."""
    result = []
    matched_y = set()
    for t in today:
        hits = [i for i, y in enumerate(yesterday) if y["prod_cd"] == t["prod_cd"]]
        for i in hits:
            matched_y.add(i)
            result.append((t, yesterday[i]))
        if not hits:
            result.append((t, None))
    for i, y in enumerate(yesterday):
        if i not in matched_y:
            result.append((None, y))
    out = []
    zero = {"cms_qty": Decimal(0), "wms_qty": Decimal(0), "waiting_qty": Decimal(0),
            "accuracy": 100.0, "prod_nm": None, "prod_cd": None}
    for t, y in result:
        tt, yy = t or zero, y or zero
        change = float(Decimal(str(tt["accuracy"])) - Decimal(str(yy["accuracy"])))
        pt = tt["wms_qty"] + tt["waiting_qty"]
        py = yy["wms_qty"] + yy["waiting_qty"]
        out.append({
            "prod_cd": (t or y)["prod_cd"],
            "prod_nm": tt["prod_nm"] if tt["prod_nm"] is not None else yy["prod_nm"],
            "cms_qty_today": tt["cms_qty"], "cms_qty_yesterday": yy["cms_qty"],
            "physical_today": pt, "physical_yesterday": py,
            "accuracy_today": tt["accuracy"], "accuracy_yesterday": yy["accuracy"],
            "change": change, "change_abs": abs(change),
            "cms_diff": tt["cms_qty"] - yy["cms_qty"], "physical_diff": pt - py,
        })
    return out


def changed(rows: list[dict]) -> list[dict]:
    return [r for r in rows if r["change_abs"] > 0 and r["cms_diff"] != r["physical_diff"]]
