"""Read exported snapshot CSV files of unknown encoding and header layout.

An export root holds one folder per site (the first two path segments, e.g.
``exports/site-07``), each with optional ``YYYY-MM`` month folders of files
named ``Stock_YYYY-MM-DD_HHMM.csv`` and similar.  Files may be UTF-8 (with or
without a byte-order mark) or the Korean Windows code page, and carry either
the Korean header (any column order, accuracy column optional) or the older
English one.

The reader is a single pass with no join and no shuffle: each file is one
row (``binaryFile``), decoded in the JVM (valid UTF-8 as UTF-8, anything else
as code page 949), split into lines, and each line is split into
cells, however many, next to its own file's header, so columns are matched by header
name and files of different layouts never mix positions.  A file is handled
by one task; files are the unit of export and are bounded in size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockrecon.functions.accuracy import accuracy as score_accuracy
from stockrecon.functions.dates import snapshot_label
from stockrecon.functions.quantity import coerce_quantity

KOREAN_CODEPAGE = "x-windows-949"
# A cell after its comma: quoted, with doubled quotes inside, or plain.
CELL = r',("[^"]*+(?:""[^"]*+)*+"[^,]*+|[^,]*+)'
# A record up to its line break: line breaks within quoted cells belong to it.
QUOTED = r'(?:"[^"]*+(?:""[^"]*+)*+"[^,\n]*+|[^,\n]*+)'
RECORD = rf"{QUOTED}(?:,{QUOTED})*+(?:\n|\z)"

# Header names of each canonical column, Korean layout first, then the older
# English layout.
HEADER_NAMES: dict[str, tuple[str, ...]] = {
    "prod_cd": ("상품코드", "prod_cd"),
    "prod_nm": ("상품명", "prod_nm"),
    "cms_qty": ("CMS 재고", "cms_total_qty"),
    "wms_qty": ("WMS 재고", "wms_total_qty"),
    "waiting_qty": ("대기 수량", "waiting_qty"),
    "accuracy_text": ("일치율",),
}
CANONICAL = list(HEADER_NAMES)
QTY_COLUMNS = ["cms_qty", "wms_qty", "waiting_qty"]


@dataclass(frozen=True)
class ExportRoot:
    """Where snapshot files live and which names count as snapshot files."""

    root: str
    glob: str = "*.csv"

    @property
    def uri_prefix(self) -> str:
        root = self.root.rstrip("/")
        if "://" in root or root.startswith("file:"):
            return root
        return "file:" + root


def utc_wall_clock(ts: Column) -> Column:
    """A file's modification instant as a zone-less time in UTC, whatever the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch)


def list_files(spark: SparkSession, export: ExportRoot) -> DataFrame:
    """File listing without contents: relative path and modification time (UTC)."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", export.glob)
        .load(export.root)
        .select(_relative(F.col("path"), export).alias("file_path"),
                utc_wall_clock(F.col("modificationTime")).alias("modified_ts"))
    )


def _relative(path: Column, export: ExportRoot) -> Column:
    prefix = export.uri_prefix.replace("file:///", "file:/")
    normalised = F.regexp_replace(path, "^file:///", "file:/")
    return F.substring(normalised, len(prefix) + 2, 1 << 20)


def folder_of(file_path: Column) -> Column:
    """The export folder: the first two path segments."""
    return F.concat_ws("/", F.split_part(file_path, F.lit("/"), F.lit(1)),
                       F.split_part(file_path, F.lit("/"), F.lit(2)))


def read_file_text(spark: SparkSession, export: ExportRoot, only: list[str] | None = None) -> DataFrame:
    """One row per file: path, modification time, detected charset and decoded text.

    ``only`` names the files to open (relative to the root); others are not read.
    """
    # Code page 949 is outside the charsets Spark accepts by default.
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    raw = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", export.glob)
        .load([f"{export.root.rstrip('/')}/{path}" for path in only] if only else export.root)
    )
    if only is not None and not only:
        raw = raw.where(F.lit(False))
    valid_utf8 = F.expr("is_valid_utf8(cast(content AS STRING))")
    text = F.when(valid_utf8, F.decode(F.col("content"), "UTF-8")).otherwise(
        F.decode(F.col("content"), KOREAN_CODEPAGE))
    return raw.select(
        _relative(F.col("path"), export).alias("file_path"),
        utc_wall_clock(F.col("modificationTime")).alias("modified_ts"),
        F.when(valid_utf8, F.lit("utf-8")).otherwise(F.lit("cp949")).alias("charset"),
        F.regexp_replace(text, "^﻿", "").alias("text"),
    )


def file_lines(files: DataFrame) -> DataFrame:
    """One row per physical line: ``file_path, modified_ts, charset, line_no, text``.

    ``n_lines`` (the number of lines of the file) is carried so the last line
    is known without any aggregation.
    """
    lines = F.split(F.col("text"), "\r?\n")
    trimmed = F.when(F.element_at(lines, -1) == "", F.slice(lines, 1, F.size(lines) - 1)) \
        .otherwise(lines)
    return (
        files.withColumn("_lines", trimmed)
        .select("file_path", "modified_ts", "charset", F.size("_lines").alias("n_lines"),
                F.posexplode("_lines").alias("_pos", "text"))
        .select("file_path", "modified_ts", "charset", "n_lines",
                (F.col("_pos") + 1).cast("int").alias("line_no"), "text")
    )


def records_of(text: Column) -> Column:
    """The records of a CSV text; most are one line, but quoted cells may hold line breaks."""
    found = F.transform(F.regexp_extract_all(text, F.lit(RECORD), F.lit(0)), lambda r: F.regexp_replace(r, r"\r?\n\z", ""))
    # The last match is the empty rest behind the last record.
    return F.slice(found, 1, F.greatest(F.size(found) - 1, F.lit(1)))


def cells_of(line: Column) -> Column:
    """The cells of one CSV line as an array of any width; empty cells are null."""
    def unquote(cell: Column) -> Column:
        inner = F.regexp_extract(cell, '(?s)^"(.*)"[^"]*$', 1)
        return F.when(cell.startswith('"') & cell.rlike('(?s)^".*"'), F.replace(inner, F.lit('""'), F.lit('"'))) \
            .when(cell != "", cell)

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CELL), F.lit(1)), unquote)


def _header_index(header: Column, names: tuple[str, ...]) -> Column:
    idx = None
    for name in names:
        pos = F.array_position(header, F.lit(name)).cast("int")
        pos = F.when(pos > 0, pos)
        idx = pos if idx is None else F.coalesce(idx, pos)
    return idx


def parsed_rows(files: DataFrame) -> DataFrame:
    """Data lines with their cells mapped to canonical columns by header name.

    Columns: ``file_path, modified_ts, charset, line_no, last_line_no, line,
    cells, has_accuracy`` and the six canonical text columns (null where the
    file lacks the column or the line ends before it).  Empty cells are null; cell text is kept exactly.
    A record counts as one line, also where a quoted cell holds line breaks.
    """
    with_header = files.withColumn("_lines", records_of(F.col("text"))).withColumn(
        "header_line", F.element_at("_lines", 1)).withColumn(
        "_header", F.transform(cells_of(F.col("header_line")), lambda c: F.trim(c)))
    exploded = (
        with_header
        .select("file_path", "modified_ts", "charset", "_header", "header_line",
                F.size("_lines").alias("last_line_no"),
                F.posexplode("_lines").alias("_pos", "line"))
        .where(F.col("_pos") > 0)
        .withColumn("line_no", (F.col("_pos") + 1).cast("int"))
    )
    exploded = exploded.withColumn("cells", cells_of(F.col("line")))
    mapped = {
        name: F.get(F.col("cells"), _header_index(F.col("_header"), names) - 1)
        for name, names in HEADER_NAMES.items()
    }
    has_acc = _header_index(F.col("_header"), HEADER_NAMES["accuracy_text"]).isNotNull()
    return exploded.select(
        "file_path", "modified_ts", "charset", "header_line", "line_no", "last_line_no", "line",
        "cells", has_acc.alias("has_accuracy"),
        *[col.alias(name) for name, col in mapped.items()],
    )


def is_blank(text: Column) -> Column:
    """Null, or nothing but white space of any kind."""
    return text.isNull() | text.rlike(r"(?U)^\s*\z")


def drop_footer(rows: DataFrame, mode: str = "if_blank") -> DataFrame:
    """Drop each file's last data line: when its code is blank (``if_blank``) or always.

    The check runs after header renaming, so it applies to both layouts.
    Blank codes on other lines stay.
    """
    last = F.col("line_no") == F.col("last_line_no")
    if mode == "always":
        return rows.where(~last)
    if mode == "if_blank":
        return rows.where(~(last & is_blank(F.col("prod_cd"))))
    raise ValueError(f"unknown footer mode: {mode}")


def drop_empty_rows(rows: DataFrame) -> DataFrame:
    """Remove rows in which every cell is empty (a line of only commas)."""
    return rows.where(F.exists(F.col("cells"), lambda c: c.isNotNull()))


def with_quantities(rows: DataFrame) -> DataFrame:
    """Quantity text to ``decimal(18,3)``; unparseable, empty or missing is 0."""
    return rows.withColumns({c: coerce_quantity(F.col(c)) for c in QTY_COLUMNS})


# Accuracy cells that spreadsheets and export tools write for a missing value.
MISSING_MARKS = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


def accuracy_cell(text: Column) -> Column:
    """Accuracy text without '%' and surrounding spaces, as a number (null if not one)."""
    cleaned = F.trim(F.regexp_replace(text, "%", ""))
    return cleaned.try_cast("decimal(38,10)").cast("double")


def resolve_accuracy(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accuracy per row, decided per file; returns ``(resolved, failed_files)``.

    A file with an accuracy column is trusted: blank cells and the marks of a
    missing value give 0.0, and any other non-numeric cell fails the whole file (it yields no rows and is listed
    with its path and reason).  A file without the column computes the score
    from its quantities (which must already be numeric).
    """
    blank = is_blank(F.regexp_replace(F.col("accuracy_text"), "%", "")) | F.col(
        "accuracy_text").isin(MISSING_MARKS)
    parsed = accuracy_cell(F.col("accuracy_text"))
    bad_cell = F.col("has_accuracy") & ~blank & parsed.isNull()
    physical = F.col("wms_qty") + F.col("waiting_qty")
    computed = score_accuracy(F.col("cms_qty"), physical)
    resolved = rows.withColumn(
        "accuracy",
        F.when(~F.col("has_accuracy"), computed).when(blank, F.lit(0.0)).otherwise(parsed),
    ).withColumn("_bad", bad_cell)
    failed = (
        resolved.groupBy("file_path")
        .agg(F.max(F.col("_bad").cast("int")).alias("_bad"),
             F.min(F.when(F.col("_bad"), F.col("line_no"))).alias("first_bad_line"))
        .where(F.col("_bad") == 1)
        .select("file_path", F.concat(F.lit("non-numeric accuracy at line "),
                                      F.col("first_bad_line").cast("string")).alias("reason"))
    )
    good = resolved.join(failed.select("file_path"), "file_path", "left_anti").drop("_bad")
    return good, failed


def label_files(files: DataFrame) -> DataFrame:
    """Add ``folder``, ``snapshot_ts``, ``time_known`` and ``report_date`` to a file listing."""
    label = snapshot_label(F.col("file_path"), F.col("modified_ts"))
    return files.withColumns({
        "folder": folder_of(F.col("file_path")),
        "snapshot_ts": label["snapshot_ts"],
        "time_known": label["time_known"],
        "report_date": label["report_date"],
    })


INGESTED_COLUMNS = ["folder", "file_path", "snapshot_ts", "line_no", "prod_cd", "prod_nm",
                    "cms_qty", "wms_qty", "waiting_qty", "accuracy"]


def ingest(files: DataFrame, footer: str = "if_blank") -> tuple[DataFrame, DataFrame]:
    """Normalised snapshot rows of decoded files, and the files that failed.

    Per file: parse, rename headers, drop the footer, coerce quantities and
    resolve the accuracy.  Lines of only commas stay as null-code rows with
    zero quantities.  Returns ``(rows, failed_files)``.
    """
    rows = with_quantities(drop_footer(parsed_rows(files), footer))
    good, failed = resolve_accuracy(rows)
    labelled = label_files(good)
    return labelled.select(*INGESTED_COLUMNS), failed
