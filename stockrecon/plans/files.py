"""Jobs over a root folder of exported snapshot files.

``drift_report`` is the flagship: for every export folder it compares the two
newest snapshot files and returns the changed products ranked within
increases and decreases, and writes the summary, the Markdown report, the
change CSV and the alert of each folder.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockrecon.operators import catalog as cat
from stockrecon.operators import drift, report, stale_files
from stockrecon.session import work_dir
from stockrecon.sinks.files import move_files, save_processed_files, write_csv_with_bom
from stockrecon.sinks.history import month_of, snapshot_stamp
from stockrecon.sinks.results import read_keyed, write_keyed
from stockrecon.sinks.tables import stored
from stockrecon.sources import snapshot_files as sf
from stockrecon.sources.snapshot_files import ExportRoot

PAIR = ["folder", "snapshot_ts", "prev_snapshot_ts", "today_file", "prev_file"]
OUT_PAIR = ["folder", "snapshot_ts", "prev_snapshot_ts"]
QTY = sf.QTY_COLUMNS
DEC = "decimal(18,3)"
FILE_DRIFT_COLUMNS = [
    "folder", "snapshot_ts", "prev_snapshot_ts", "prod_cd", "prod_nm", "cms_qty_today",
    "cms_qty_yesterday", "physical_today", "physical_yesterday", "accuracy_today",
    "accuracy_yesterday", "change", "change_abs", "cms_diff", "physical_diff",
]


def decoded(spark: SparkSession, root: str) -> DataFrame:
    return sf.read_file_text(spark, ExportRoot(root))


def ingest(spark: SparkSession, root: str, footer: str = "if_blank"
           ) -> tuple[DataFrame, DataFrame]:
    """Every file under ``root`` as normalised rows, plus the failed files."""
    return sf.ingest(decoded(spark, root), footer)


def file_listing(spark: SparkSession, root: str) -> DataFrame:
    return sf.list_files(spark, ExportRoot(root))


def _compare(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Filled comparison with deltas for file pairs ``(folder, today_file, prev_file)``."""
    keep = ["file_path", "prod_cd", "prod_nm", *QTY, "accuracy"]
    p = pairs.select(*PAIR)
    today = rows.select(*keep).join(
        p, rows["file_path"] == p["today_file"]).drop("file_path")
    yesterday = rows.select(*keep).join(
        p, rows["file_path"] == p["prev_file"]).drop("file_path")
    diff = drift.compare_sides(today, yesterday, PAIR, QTY)
    deltas = drift.stock_deltas(drift.fill_absent(diff, QTY))
    return deltas.withColumns({
        c: F.col(c).cast(DEC) for c in ("physical_today", "physical_yesterday", "cms_diff",
                                        "physical_diff")
    })


def latest_pairs(latest: DataFrame, failed: DataFrame) -> DataFrame:
    """Per folder, its newest file and the one before, unless either failed to load."""
    bad = latest.join(failed.select("file_path"), "file_path").select("folder").distinct()
    today = latest.where(F.col("rank") == 1).select(
        "folder", "snapshot_ts", F.col("file_path").alias("today_file"))
    prev = latest.where(F.col("rank") == 2).select(
        "folder", F.col("snapshot_ts").alias("prev_snapshot_ts"),
        F.col("file_path").alias("prev_file"))
    return today.join(prev, "folder").join(bad, "folder", "left_anti")


def history_pairs(files: DataFrame) -> DataFrame:
    """Every labelled file paired with its folder's previous file (by time, then path)."""
    w = Window.partitionBy("folder").orderBy("snapshot_ts", "file_path")
    return (
        files.select(
            "folder", "snapshot_ts", F.col("file_path").alias("today_file"),
            F.lag("file_path").over(w).alias("prev_file"),
            F.lag("snapshot_ts").over(w).alias("prev_snapshot_ts"),
        ).where(F.col("prev_file").isNotNull())
    )


def _with_rank(changed: DataFrame) -> DataFrame:
    return drift.ranked_changes(changed, PAIR)


def newest_comparison(spark: SparkSession, root: str, as_of: dt.datetime) -> DataFrame:
    """Comparison (all rows) of each folder's two newest files.

    The files are chosen from the listing, and only those are opened: two for each folder.
    """
    latest = cat.latest_snapshots(cat.snapshot_catalog(file_listing(spark, root), as_of), 2)
    chosen = latest.collect()
    latest = spark.createDataFrame(chosen, latest.schema)
    rows, failed = sf.ingest(sf.read_file_text(spark, ExportRoot(root), [r.file_path for r in chosen]))
    return stored(_compare(rows, latest_pairs(latest, failed)), "file-comparison")


def drift_report(spark: SparkSession, root: str, as_of: dt.datetime, out_dir: str | None = None,
                 receivers: DataFrame | None = None,
                 link_template: str = "https://example.invalid/product/{prod_cd}") -> DataFrame:
    """Changed products of each folder's two newest files, ranked within direction.

    With ``out_dir`` the run also writes, for each folder, a ``summary`` row, the Markdown
    text in ``reports``, its changes as CSV below ``changes`` and an alert in ``alerts`` if
    anything changed and ``receivers`` (``folder, dm_receiver``) names somebody. A rerun
    replaces them; ``current_changes`` lists the CSV files that hold.
    """
    comparison = newest_comparison(spark, root, as_of)
    ranked = _with_rank(drift.changed_items(comparison)).select(*FILE_DRIFT_COLUMNS, "direction", "rank")
    if out_dir is None:
        return ranked
    ranked = stored(ranked, "file-changes")
    summary = drift.drift_summary(comparison, OUT_PAIR)
    summary.write.mode("overwrite").parquet(f"{out_dir}/summary")
    lines = report.format_change_rows(ranked, link_template)
    report.report_documents(summary, lines, OUT_PAIR).write.mode("overwrite").parquet(f"{out_dir}/reports")
    publish_changes(ranked, summary, out_dir)
    if receivers is None:
        receivers = spark.createDataFrame([], "folder string, dm_receiver string")
    report.alert_outbox(summary, receivers, OUT_PAIR, ["folder"]).write.mode("overwrite").parquet(f"{out_dir}/alerts")
    return ranked


def publish_changes(ranked: DataFrame, summary: DataFrame, out_dir: str) -> None:
    """Save each folder's changes as ``changes/<folder>/<snapshot>_<run>.csv``, then list the file as current.

    Files are complete before the list names them. A folder and snapshot of ``summary``
    without changes loses its place in the list; those of other snapshots keep theirs.
    """
    spark, run = ranked.sparkSession, uuid.uuid4().hex[:12]
    written = work_dir(spark, "change-parts")
    stamped = ranked.withColumns({"site": F.col("folder"), "stamp": snapshot_stamp(F.col("snapshot_ts"))})
    write_csv_with_bom(stamped, written, ["site", "stamp"], ["direction", "rank"], one_file=True)
    move_files(spark, written, f"{out_dir}/changes", lambda site, stamp: f"{site}/{stamp}_{run}.csv")
    path = F.concat("folder", F.lit("/"), snapshot_stamp(F.col("snapshot_ts")), F.lit(f"_{run}.csv"))
    files = summary.where("changed > 0").select("folder", "snapshot_ts", path.alias("path"))
    write_keyed(files, summary.select("folder", "snapshot_ts"), f"{out_dir}/current-changes", ["folder"], ["snapshot_ts"])


def current_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    """``folder, snapshot_ts, path`` of the change files that hold; paths are below ``changes``."""
    layout = "path string, _empty boolean, snapshot_ts timestamp_ntz, folder string, snapshot_ts_id string"
    return spark.read.schema(layout).parquet(f"{out_dir}/current-changes").where("not _empty").select(
        "folder", "snapshot_ts", "path")


def file_drift_summary(spark: SparkSession, root: str, as_of: dt.datetime) -> DataFrame:
    return drift.drift_summary(newest_comparison(spark, root, as_of), OUT_PAIR).select(
        *OUT_PAIR, "compared", "changed", "changed_pct", "mean_change", "max_change",
        "min_change", "increases", "decreases")


def file_drift_history(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Changed products of every file against its folder's previous file.

    A file with a header only counts as an empty snapshot.  With ``out_dir`` the changes are
    stored by folder and pair; a rerun replaces its folders whole, so no stale pair stays.
    """
    rows, failed = ingest(spark, root)
    files = sf.label_files(file_listing(spark, root)).join(
        failed.select("file_path"), "file_path", "left_anti")
    pairs = history_pairs(files)
    changed = drift.changed_items(_compare(rows, pairs)).select(*FILE_DRIFT_COLUMNS)
    if out_dir is None:
        return changed
    folders = files.select("folder").distinct()
    layout = write_keyed(stored(changed, "file-changes"), folders, f"{out_dir}/changes", ["folder"], [])
    return read_keyed(spark, f"{out_dir}/changes", layout, []).select(*FILE_DRIFT_COLUMNS)


def stale_snapshot_files(spark: SparkSession, root: str, out_dir: str | None = None, report_dir: str | None = None) -> DataFrame:
    """Files that merely repeat an older snapshot, and how many false changes they cause.

    ``changes_with`` counts the changes of the pairs a stale file belongs to, ``changes_without``
    those between the fresh files around it. With ``out_dir`` the drift history is stored there
    as ``file_drift_history`` does, but without stale files. With ``report_dir``, where
    ``drift_report`` writes, the change files of pairs that no longer exist are withdrawn.
    """
    rows, failed = ingest(spark, root)
    rows, failed = stored(rows, "file-rows"), stored(failed, "failed-files")
    files = sf.label_files(file_listing(spark, root)).join(failed.select("file_path"), "file_path", "left_anti")
    judged = stored(stale_files.judged_files(files, stale_files.alike_files(stale_files.file_contents(rows))), "judged-files")

    both = ["today_file", "prev_file"]
    every, fresh = history_pairs(judged), history_pairs(judged.where("not is_stale"))
    changed = stored(drift.changed_items(_compare(rows, every.unionByName(fresh).distinct())).select(*FILE_DRIFT_COLUMNS, *both), "file-changes")
    counts = changed.groupBy(*both).agg(F.count(F.lit(1)).alias("n"))
    if out_dir is not None:
        write_keyed(changed.join(fresh.select(*both), both, "left_semi").select(*FILE_DRIFT_COLUMNS),
                    judged.select("folder").distinct(), f"{out_dir}/changes", ["folder"], [])
    if report_dir is not None:
        nothing = spark.createDataFrame([], "folder string, snapshot_ts timestamp_ntz, path string")
        write_keyed(nothing, every.join(fresh.select(*both), both, "left_anti").select("folder", "snapshot_ts"),
                    f"{report_dir}/current-changes", ["folder"], ["snapshot_ts"])

    with_it = (every.join(counts, both).select(F.explode(F.array(*both)).alias("file_path"), "n")
               .groupBy("file_path").agg(F.sum("n").alias("changes_with")))
    without = fresh.join(counts, both).select(F.col("prev_file").alias("last_fresh"), F.col("n").alias("changes_without"))
    return judged.where("is_stale").join(with_it, "file_path", "left").join(without, "last_fresh", "left").select(
        "folder", "file_path", "snapshot_ts", "copy_of", "likeness",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("changes_with", "changes_without")])


def snapshot_by_date(spark: SparkSession, root: str, target_date: dt.date) -> DataFrame:
    """Rows of the files whose report date is ``target_date``, last row always dropped."""
    dated = sf.label_files(file_listing(spark, root)).where(F.col("report_date") == F.lit(target_date))
    paths = [r.file_path for r in dated.select("file_path").collect()]
    return sf.ingest(sf.read_file_text(spark, ExportRoot(root), paths), footer="always")[0]


def ingest_snapshot_files(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every file under ``root`` as normalised rows.

    With ``out_dir`` the rows are stored in ``history`` by folder, snapshot month and file, and
    the files that failed in ``quarantine`` with their reason.  Ingesting a file again replaces
    its rows, also when it now fails or holds none; files that have left ``root`` stay stored.
    """
    rows, failed = ingest(spark, root)
    if out_dir is None:
        return rows
    failed.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    keys, path = ["folder", "month", "file_path"], f"{out_dir}/history"
    files = sf.label_files(file_listing(spark, root)).select("folder", month_of(F.col("snapshot_ts")).alias("month"), "file_path")
    try:  # a file without a date in its name may have moved to another month
        before = spark.read.schema("folder string, month string, file_path string").parquet(path)
        files = files.unionByName(before.distinct().join(files.select("file_path"), "file_path", "left_semi"))
    except AnalysisException:  # the first run finds no history yet
        pass
    monthly = stored(rows.withColumn("month", month_of(F.col("snapshot_ts"))), "file-rows")
    layout = write_keyed(monthly, stored(files.distinct(), "files"), path, keys, [])
    return read_keyed(spark, path, layout, []).select(*rows.columns)


# ------------------------------------------------------------ file-level steps


def source_csv_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file, decoded without being told the charset."""
    return sf.file_lines(decoded(spark, root)).select("file_path", "line_no", "text")


def normalize_headers(spark: SparkSession, root: str) -> DataFrame:
    """Data lines of every file with the six canonical text columns."""
    return sf.parsed_rows(decoded(spark, root)).select("file_path", "line_no", *sf.CANONICAL)


def source_csv(spark: SparkSession, root: str) -> DataFrame:
    """Data lines of the UTF-8 files as text cells, mapped by header name."""
    rows = sf.parsed_rows(decoded(spark, root)).where(F.col("charset") == "utf-8")
    return rows.select(
        "file_path", "line_no", F.col("prod_cd").alias("code"), F.col("prod_nm").alias("name"),
        F.col("cms_qty").alias("book"), F.col("wms_qty").alias("warehouse"),
        F.col("waiting_qty").alias("waiting"), F.col("accuracy_text").alias("accuracy"),
    )


def drop_footer(spark: SparkSession, root: str) -> DataFrame:
    """Remaining rows under both footer modes, tagged with the mode."""
    rows = sf.parsed_rows(decoded(spark, root))
    return sf.drop_footer(rows, "if_blank").select(
        F.lit("if_blank").alias("mode"), "file_path", "line_no", "prod_cd"
    ).unionByName(sf.drop_footer(rows, "always").select(
        F.lit("always").alias("mode"), "file_path", "line_no", "prod_cd"))


def drop_empty_rows(spark: SparkSession, root: str) -> DataFrame:
    return sf.drop_empty_rows(sf.parsed_rows(decoded(spark, root))).select("file_path",
                                                                          "line_no")


def coerce_quantity(spark: SparkSession, root: str) -> DataFrame:
    """Each quantity cell of each data line as a number (one row per line and column)."""
    rows = sf.with_quantities(sf.parsed_rows(decoded(spark, root)))
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("qty")) for c in QTY
    ])).alias("q")
    return rows.select("file_path", "line_no", stacked).select(
        "file_path", "line_no", "q.column_name", "q.qty")


def resolve_accuracy(spark: SparkSession, root: str, failed_dir: str | None = None
                     ) -> tuple[DataFrame, DataFrame]:
    """Accuracy of every data line of files that resolve, and the failed files.

    With ``failed_dir`` the failed files are written there with their path and reason.
    """
    rows = sf.with_quantities(sf.parsed_rows(decoded(spark, root)))
    good, failed = sf.resolve_accuracy(rows)
    if failed_dir is not None:
        failed.write.mode("overwrite").parquet(failed_dir)
    return good.select("file_path", "line_no", "accuracy"), failed


def snapshot_time(files: DataFrame) -> DataFrame:
    """Snapshot label of each distinct ``(file_path, modified_ts)``."""
    return sf.label_files(files.select("file_path", "modified_ts").distinct()).select(
        "file_path", "snapshot_ts", "time_known", "report_date")


def month_window(as_of: DataFrame) -> DataFrame:
    return cat.month_window(as_of)


def snapshot_catalog(files: DataFrame, as_of: dt.datetime) -> DataFrame:
    return cat.snapshot_catalog(files.select("file_path", "modified_ts").distinct(), as_of)


def latest_snapshots(files: DataFrame, as_of: dt.datetime, n: int = 2) -> DataFrame:
    return cat.latest_snapshots(snapshot_catalog(files, as_of), n)


def clean_csv(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """UTF-8 files without their all-empty rows; optionally saved as ``processed_<name>``.

    Each kept row is rendered back to CSV text (cells quoted when they hold a
    comma, a quote or a line break).  A file of which no row is left keeps its header.
    """
    files = decoded(spark, root).where(F.col("charset") == "utf-8")
    quoted = F.transform(
        F.col("cells"),
        lambda c: F.when(c.isNull(), F.lit("")).when(
            c.rlike('[,"\\r\\n]'), F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')),
                                          F.lit('"'))
        ).otherwise(c),
    )
    kept = sf.drop_empty_rows(sf.parsed_rows(files)).select(
        "file_path", "line_no", F.array_join(quoted, ",").alias("row_text"))
    if out_dir is not None:
        headers = files.select("file_path", F.lit(1).alias("line_no"),
                               F.element_at(sf.records_of(F.col("text")), 1).alias("text"))
        save_processed_files(headers.unionByName(kept.withColumnRenamed("row_text", "text")), out_dir)
    return kept


def snapshot_lines_files(lines: DataFrame) -> DataFrame:
    """File listing (path, modification time) of a table of snapshot file lines."""
    return lines.select("file_path", "modified_ts").distinct()
