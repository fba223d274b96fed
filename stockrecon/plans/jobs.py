"""Jobs that write: snapshot history, drift history, exports, reports and alerts.

Each job takes ``(spark, base_dir)`` and writes under a fresh folder of the
session's shared work area (``spark.checkpoint.dir``); library callers pass
their own output folders to the functions underneath.  Every write replaces
exactly the partitions it recomputes, so a rerun never duplicates rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockrecon.operators import drift, position, report, report_text, snapshot
from stockrecon.plans import inventory
from stockrecon.schemas import SNAPSHOT
from stockrecon.session import work_dir
from stockrecon.sinks.files import move_files, write_csv_with_bom
from stockrecon.sinks.history import (
    read_history,
    read_snapshots,
    replace_snapshots,
    snapshot_stamp,
    with_partition_columns,
    write_snapshot_history,
)
from stockrecon.sinks.results import read_keyed, write_keyed
from stockrecon.sinks.tables import stored
from stockrecon.sources.tables import Sources, load_sources, loaded_within

SCOPE = inventory.SCOPE
PAIR = inventory.PAIR
PAIR_TS = ["snapshot_ts", "prev_snapshot_ts"]
LINK_TEMPLATE = "https://stock.example/item?code={prod_cd}"

# Column headers of the change export CSV, in column order.
CHANGE_CSV_HEADERS = {
    "prod_cd": "상품코드",
    "prod_nm": "상품명",
    "accuracy_yesterday": "어제_일치율(%)",
    "accuracy_today": "오늘_일치율(%)",
    "change": "변동(%)",
    "cms_qty_yesterday": "어제_CMS재고",
    "cms_qty_today": "오늘_CMS재고",
    "wms_qty_yesterday": "어제_WMS재고",
    "wms_qty_today": "오늘_WMS재고",
    "waiting_qty_yesterday": "어제_대기재고",
    "waiting_qty_today": "오늘_대기재고",
}


# Local times at which a scheduler starts the two daily jobs by default: the export
# (``export_day``) first, then the report (``report_day``).
EXPORT_AT = dt.time(8, 0)
REPORT_AT = dt.time(8, 30)

# Run time of ``export_current`` for callers that name none.
CURRENT_RUN = dt.datetime(2026, 2, 2, 16, 0)


# ------------------------------------------------------------ snapshot history


def snapshot_csv_copies(rows: DataFrame, out_dir: str) -> None:
    """One CSV per scope and snapshot: ``<comp>/<branch>/<YYYY-MM>/Stock_<stamp>.csv``.

    UTF-8 with a byte-order mark and the Korean header, rows in code order.  Spark writes
    the files to a work folder, and they are then moved to their names, so ``out_dir`` may be
    in any store that Spark can write.
    """
    spark = rows.sparkSession
    folders = ["comp_cd", "branch_cd", "month", "snapshot_id"]
    written = work_dir(spark, "csv-parts")
    stamped = with_partition_columns(rows).withColumn("code_order", F.col("prod_cd"))
    write_csv_with_bom(
        stamped.select(*snapshot.SNAPSHOT_CSV_HEADERS, "code_order", *folders), written,
        partition_cols=folders, order_cols=["code_order"],
        headers=snapshot.SNAPSHOT_CSV_HEADERS, one_file=True)
    move_files(spark, written, out_dir,
               lambda comp, branch, month, stamp: f"{comp}/{branch}/{month}/Stock_{stamp}.csv")


def export_snapshots(spark: SparkSession, sources: Sources, history_dir: str,
                     csv_dir: str | None = None) -> DataFrame:
    """Score every scope's position at every snapshot in ``sources`` and store it."""
    rows = stored(inventory.snapshot_rows(sources), "export")
    write_snapshot_history(rows, history_dir)
    if csv_dir is not None:
        snapshot_csv_copies(rows, csv_dir)
    return rows


def export_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export every snapshot of every scope into a fresh history; return the rows written."""
    history = work_dir(spark, "history")
    export_snapshots(spark, load_sources(spark, base_dir), history, work_dir(spark, "snapshot-csv"))
    return read_history(spark, history).select(*snapshot.SNAPSHOT_COLUMNS)


def export_day(spark: SparkSession, sources: Sources, snapshot_ts: dt.datetime, history_dir: str,
               csv_dir: str | None = None) -> DataFrame:
    """Export one snapshot of every scope; the rest of the history is neither read nor written."""
    # A range, as an equality would take the snapshot time out of the join keys.
    one = sources.map_quantity_tables(
        lambda _n, df: df.where(F.col("snapshot_ts").between(snapshot_ts, snapshot_ts)))
    times = spark.createDataFrame([(snapshot_ts,)], "snapshot_ts timestamp_ntz")
    replace_snapshots(inventory.snapshot_rows(one), times, history_dir)
    rows = read_snapshots(spark, history_dir, times)
    if csv_dir is not None:
        snapshot_csv_copies(rows, csv_dir)
    return rows


def export_current(spark: SparkSession, base_dir: str, as_of: dt.datetime = CURRENT_RUN,
                   history_dir: str | None = None, csv_dir: str | None = None) -> DataFrame:
    """Export the snapshot that is current at the run time ``as_of``, from rows loaded by then."""
    seen = load_sources(spark, base_dir).map_quantity_tables(
        lambda _n, df: df.where(F.col("loaded_ts") <= F.lit(as_of)))
    newest = position.snapshot_times(seen).where(F.col("snapshot_ts") <= F.lit(as_of)).select(
        F.max("snapshot_ts")).first()[0]
    if newest is None:  # nothing has arrived yet
        return spark.createDataFrame([], SNAPSHOT)
    return export_day(spark, seen, newest, history_dir or work_dir(spark, "history"),
                      csv_dir or work_dir(spark, "snapshot-csv"))


def sink_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all snapshot rows, then rewrite two snapshots; read the history back."""
    out = work_dir(spark, "history")
    export_snapshots(spark, load_sources(spark, base_dir), out)
    history = read_history(spark, out)
    two = history.select("snapshot_ts").distinct().orderBy(F.col("snapshot_ts").desc()).limit(2)
    replace_snapshots(read_snapshots(spark, out, two), two, out)
    return read_history(spark, out)


def merge_snapshot_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build a history from on-time rows, then upsert every snapshot re-exported from all rows.

    Each (scope, snapshot) of the new batch replaces its stored rows
    wholesale (products that vanished disappear); other snapshots stay.
    """
    sources = load_sources(spark, base_dir)
    out = work_dir(spark, "history")
    export_snapshots(spark, loaded_within(sources, 1.0), out)
    export_snapshots(spark, sources, out)
    return read_history(spark, out).select(*snapshot.SNAPSHOT_COLUMNS)


def stage_source_extracts(spark: SparkSession, base_dir: str,
                          staging_dir: str | None = None) -> DataFrame:
    """Land the eleven source tables with declared schemas; count rows per table and snapshot.

    Quantity extracts are partitioned by snapshot and written with dynamic
    overwrite, so re-staging a snapshot replaces it; dimension tables are
    replaced whole.
    """
    from stockrecon.schemas import QUANTITY_TABLES, SOURCE_SCHEMAS

    sources = load_sources(spark, base_dir)
    out = staging_dir or work_dir(spark, "staging")
    counts = []
    for name in SOURCE_SCHEMAS:
        df = sources.table(name)
        target = f"{out}/{name}"
        if name in QUANTITY_TABLES:
            staged = df.withColumn("snapshot_id", F.date_format("snapshot_ts",
                                                                "yyyyMMdd'T'HHmmss"))
            (
                staged.repartitionByRange("snapshot_id", "prod_cd").write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("snapshot_id").parquet(target)
            )
            back = spark.read.schema(staged.schema).parquet(target)
            counts.append(back.groupBy("snapshot_ts").agg(F.count(F.lit(1)).alias("row_count"))
                          .select(F.lit(name).alias("table_name"), "snapshot_ts", "row_count"))
        else:
            df.write.mode("overwrite").parquet(target)
            back = spark.read.schema(df.schema).parquet(target)
            counts.append(back.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                F.lit(None).cast("timestamp_ntz").alias("snapshot_ts"), "row_count"))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


# ------------------------------------------------------------ drift history


def drift_tables(comparison: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(changed, summary, pairs)`` of a comparison over pairs, which is stored first."""
    comparison = stored(drift.only_changes(comparison, PAIR), "comparison")
    changed = drift.changed_items(comparison).select(*inventory.DELTA_OUTPUT)
    summary = drift.drift_summary(comparison, PAIR)
    pairs = comparison.select(*PAIR).distinct()
    return changed, summary, pairs


def write_drift(changed: DataFrame, summary: DataFrame, pairs: DataFrame, out_dir: str
                ) -> tuple[str, str, object, object]:
    """Write changes and summaries partitioned by scope and pair (rerun-safe)."""
    changes_path, summary_path = f"{out_dir}/changes", f"{out_dir}/summary"
    c_schema = write_keyed(changed, pairs, changes_path, SCOPE, PAIR_TS)
    s_schema = write_keyed(summary, pairs, summary_path, SCOPE, PAIR_TS)
    return changes_path, summary_path, c_schema, s_schema


def drift_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compare every snapshot with its predecessor, write changes and summaries, return changes."""
    out = work_dir(spark, "drift")
    parts = _drift_parts(spark, load_sources(spark, base_dir))
    changes_path, _, c_schema, _ = write_drift(*parts, out)
    return read_keyed(spark, changes_path, c_schema, PAIR_TS).select(*inventory.DELTA_OUTPUT)


def change_rows(changed: DataFrame) -> DataFrame:
    """The eleven-column change table with its report position per pair."""
    ranked = drift.changes_by_magnitude(changed, PAIR)
    return ranked.select(
        *PAIR, "position", "prod_cd", "prod_nm", "cms_qty_today", "cms_qty_yesterday",
        "wms_qty_today", "wms_qty_yesterday", "waiting_qty_today", "waiting_qty_yesterday",
        "accuracy_today", "accuracy_yesterday", "change",
    )


def write_change_csv(rows: DataFrame, out_dir: str) -> None:
    """One CSV per scope and pair (Korean headers, BOM), rows in position order.

    A pair without changes has no rows and therefore no file; a very large one has
    several, in name order.
    """
    stamped = rows.withColumns({
        "snapshot_id": snapshot_stamp(F.col("snapshot_ts")),
        "prev_snapshot_id": snapshot_stamp(F.col("prev_snapshot_ts")),
    })
    cols = list(CHANGE_CSV_HEADERS)
    write_csv_with_bom(
        stamped.select(*cols, "position", "comp_cd", "branch_cd", "snapshot_id",
                       "prev_snapshot_id"),
        out_dir,
        partition_cols=["comp_cd", "branch_cd", "snapshot_id", "prev_snapshot_id"],
        order_cols=["position"],
        headers=CHANGE_CSV_HEADERS,
    )


def change_export(spark: SparkSession, base_dir: str) -> DataFrame:
    changed = inventory._changed(spark, load_sources(spark, base_dir))
    rows = change_rows(changed).checkpoint(eager=True)
    write_change_csv(rows, work_dir(spark, "change-csv"))
    return rows


def sink_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Round trip of the change table through CSV with BOM: the rows read back, typed."""
    changed = inventory._changed(spark, load_sources(spark, base_dir))
    rows = change_rows(changed).select("prod_cd", "prod_nm", "change")
    out = work_dir(spark, "csv")
    write_csv_with_bom(rows, out)
    return read_csv_with_bom(spark, out, ["prod_cd", "prod_nm", "change"]).select(
        "prod_cd", "prod_nm", F.col("change").cast("double").alias("change"))


def read_csv_with_bom(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read CSV written by ``write_csv_with_bom`` as text columns named ``columns``.

    Unquoted empty cells are null and quoted empty cells are empty strings:
    the reader maps a quoted empty cell to a marker, which becomes "" again.
    """
    marker = "\u0001"
    schema = ", ".join(f"`{c}` STRING" for c in columns)
    raw = (
        spark.read.schema(schema)
        .option("header", "true").option("encoding", "UTF-8").option("multiLine", "true")
        .option("quote", '"').option("escape", '"')
        .option("nullValue", "").option("emptyValue", marker)
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .option("enforceSchema", "true")
        .csv(path)
    )
    return raw.select(*[
        F.when(F.col(c) == marker, F.lit("")).otherwise(F.col(c)).alias(c) for c in columns
    ])


# ------------------------------------------------------------ reports


def ranked_lines(changed: DataFrame, link_template: str = LINK_TEMPLATE) -> DataFrame:
    return report.format_change_rows(drift.ranked_changes(changed, PAIR), link_template)


def format_change_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    changed = inventory._changed(spark, load_sources(spark, base_dir))
    return ranked_lines(changed).select(*PAIR, "direction", "rank", "line")


def _drift_parts(spark: SparkSession, sources: Sources):
    return drift_tables(inventory.comparison(spark, sources))


def report_documents(spark: SparkSession, base_dir: str, test_mode: bool = False,
                     top_n: int | None = None) -> DataFrame:
    changed, summary, _ = _drift_parts(spark, load_sources(spark, base_dir))
    docs = report.report_documents(summary, ranked_lines(changed), PAIR, test_mode, top_n)
    write_report_text(docs, work_dir(spark, "reports"))
    return docs


def report_documents_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The Korean report of every pair in its fixed wording, saved like the other reports."""
    changed, summary, _ = _drift_parts(spark, load_sources(spark, base_dir))
    docs = report_text.report_texts(summary, changed, ranked_lines(changed), PAIR)
    write_report_text(docs, work_dir(spark, "reports"))
    return docs


def write_report_text(docs: DataFrame, out_dir: str) -> None:
    """Save each body as one text file under scope and snapshot minute (never overwritten
    by another pair's report)."""
    (
        docs.withColumn("snapshot_id", snapshot_stamp(F.col("snapshot_ts")))
        .select("body", "comp_cd", "branch_cd", "snapshot_id")
        .repartition("comp_cd", "branch_cd", "snapshot_id")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("comp_cd", "branch_cd", "snapshot_id")
        .text(out_dir)
    )


def read_report_text(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each saved report as written (the writer's final line break removed)."""
    layout = "value string, comp_cd string, branch_cd int, snapshot_id string"
    raw = spark.read.schema(layout).text(out_dir, wholetext=True)
    return raw.select(
        "comp_cd", "branch_cd",
        F.to_timestamp(F.col("snapshot_id"), "yyyy-MM-dd_HHmm").cast("timestamp_ntz")
        .alias("snapshot_ts"),
        F.expr("substring(value, 1, length(value) - 1)").alias("text"),
    )


def sink_report_text(spark: SparkSession, base_dir: str) -> DataFrame:
    changed, summary, _ = _drift_parts(spark, load_sources(spark, base_dir))
    docs = report.report_documents(summary, ranked_lines(changed), PAIR)
    out = work_dir(spark, "reports")
    write_report_text(docs, out)
    return read_report_text(spark, out)


def alert_outbox(spark: SparkSession, base_dir: str, link_template: str | None = None
                 ) -> DataFrame:
    """Alerts for pairs with changes and a receiver, written to an outbox table.

    The outbox is a table for a separate sender; nothing is sent from here, so
    a delivery failure can never fail this job.
    """
    sources = load_sources(spark, base_dir)
    _, summary, pairs = _drift_parts(spark, sources)
    alerts = report.alert_outbox(summary, sources.recon_scope, PAIR, SCOPE, link_template)
    out = work_dir(spark, "outbox")
    layout = write_keyed(alerts, pairs, out, SCOPE, PAIR_TS)
    return read_keyed(spark, out, layout, PAIR_TS).select(*alerts.columns)


# ------------------------------------------------------------ daily run


def compare_stored(spark: SparkSession, history_dir: str, pairs: DataFrame) -> DataFrame:
    """Comparison of the given pairs, reading only their snapshots from the history."""
    pairs = stored(pairs.select(*PAIR), "pairs")
    times = pairs.select("snapshot_ts").union(pairs.select("prev_snapshot_ts"))
    rows = read_snapshots(spark, history_dir, times)
    return drift.compare_pairs(rows, pairs, SCOPE)


def report_day(spark: SparkSession, recon_scope: DataFrame, snapshot_ts: dt.datetime,
               history_dir: str, out_dir: str) -> DataFrame:
    """Compare one stored snapshot with each scope's previous one; write reports and alerts.

    A rerun replaces what it wrote.  Returns one summary row for each scope.
    """
    known = read_history(spark, history_dir).where(
        F.col("snapshot_id") <= snapshot_stamp(F.lit(snapshot_ts)))
    pairs = drift.snapshot_pairs(known, SCOPE).where(F.col("snapshot_ts") == F.lit(snapshot_ts))
    changed, summary, keys = drift_tables(compare_stored(spark, history_dir, pairs))
    write_drift(changed, summary, keys, f"{out_dir}/drift")
    write_change_csv(change_rows(changed), f"{out_dir}/change-csv")
    docs = report.report_documents(summary, ranked_lines(changed), PAIR)
    write_report_text(docs, f"{out_dir}/reports")
    alerts = report.alert_outbox(summary, recon_scope, PAIR, SCOPE)
    write_keyed(alerts, keys, f"{out_dir}/outbox", SCOPE, PAIR_TS)
    return summary.select(*PAIR, "compared", "changed", "increases", "decreases")


def daily_reconciliation(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None,
                         history_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Export the snapshot at ``as_of``, then compare it with the previous one, report and alert.

    ``as_of`` defaults to the newest ``snapshot_ts`` in the extracts.  With a lasting
    ``history_dir`` only that snapshot is exported; without one, a new history is first
    filled with the earlier snapshots.
    """
    sources = load_sources(spark, base_dir)
    if as_of is None:
        as_of = position.snapshot_times(sources).select(F.max("snapshot_ts")).first()[0]
    if history_dir is None:
        history_dir = work_dir(spark, "history")
        export_snapshots(spark, sources.map_quantity_tables(
            lambda _n, df: df.where(F.col("snapshot_ts") < F.lit(as_of))), history_dir)
    out_dir = out_dir or work_dir(spark, "daily")
    export_day(spark, sources, as_of, history_dir, f"{out_dir}/snapshot-csv")
    return report_day(spark, sources.recon_scope, as_of, history_dir, out_dir)


# ------------------------------------------------------------ restatement


def late_snapshot_restatement(spark: SparkSession, base_dir: str, on_time_hours: float = 1.0,
                              out_dir: str | None = None) -> DataFrame:
    """Restate the stored drift history after late extract rows arrive.

    The first history and its drift come from rows loaded within ``on_time_hours`` of their
    snapshot.  Only the snapshots with late rows are then exported again, and only the pairs
    that end or start at one of them are compared again; pairs that no longer exist are
    cleared.  The stored result equals a comparison of all rows.
    """
    sources = load_sources(spark, base_dir)
    history = work_dir(spark, "history")
    out = out_dir or work_dir(spark, "drift")
    early = export_snapshots(spark, loaded_within(sources, on_time_hours), history)
    first = drift_tables(drift.compare_snapshots(early, SCOPE))
    before = stored(first[1].select(*PAIR, F.col("changed").alias("changed_before")), "before")
    write_drift(*first, out)

    late_cut = F.col("snapshot_ts") + F.make_dt_interval(secs=F.lit(int(on_time_hours * 3600)))
    late_times = None
    for df in sources.quantity_tables().values():
        t = df.where(F.col("loaded_ts") > late_cut).select("snapshot_ts")
        late_times = t if late_times is None else late_times.unionByName(t)
    late_times = stored(late_times.distinct(), "late-times")
    touched = sources.map_quantity_tables(
        lambda _n, df: df.join(late_times, "snapshot_ts", "left_semi"))
    replace_snapshots(inventory.snapshot_rows(touched), late_times, history)

    current = stored(drift.snapshot_pairs(read_history(spark, history), SCOPE), "current-pairs")
    redo = drift.pairs_touching(current, late_times)
    changed, summary, _ = drift_tables(compare_stored(spark, history, redo))
    obsolete = before.select(*PAIR).join(current, PAIR, "left_anti")
    write_drift(changed, summary, redo.select(*PAIR).unionByName(obsolete), out)
    return summary.join(before, PAIR, "left").select(
        *PAIR, F.coalesce(F.col("changed_before"), F.lit(0)).alias("changed_before"),
        F.col("changed").alias("changed_after"))
