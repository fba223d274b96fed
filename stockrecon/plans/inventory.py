"""Jobs over the reconciliation source tables of one folder.

Each function takes ``(spark, base_dir)``, where ``base_dir`` holds one
Parquet table per source (``product.parquet``, ``ledger.parquet``, ...), and
returns a DataFrame.  Jobs that need the stored snapshot history build it
once (``snapshot_history``) and checkpoint it, so every later stage starts
from stored rows instead of recomputing the position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockrecon.functions.accuracy import accuracy as score_accuracy
from stockrecon.operators import causes, codes, drift, mixups, periods, position, quality, revisions, snapshot, trends
from stockrecon.sinks.tables import stored, write_quarantine
from stockrecon.session import work_dir
from stockrecon.sources.tables import Sources, load_sources

SCOPE = list(drift.SCOPE)
PAIR = drift.pair_columns(SCOPE)
DIFF_COLUMNS = [*PAIR, "prod_cd", "prod_nm", *drift.DIFF_QTY_COLUMNS]
DELTA_OUTPUT = [*DIFF_COLUMNS, *drift.DELTA_COLUMNS]


def _sources(spark: SparkSession, base_dir: str) -> Sources:
    return load_sources(spark, base_dir)


def snapshot_rows(sources: Sources) -> DataFrame:
    """Scored position rows in the snapshot layout (not yet written)."""
    return snapshot.export_projection(position.stock_position(sources))


def snapshot_history(spark: SparkSession, sources: Sources) -> DataFrame:
    """The snapshot rows of every scope and snapshot, computed once.

    They are written as Parquet to the session's work folder (shared storage
    on a cluster), so both sides of every comparison read the stored rows
    and a lost executor never recomputes the position.  The partitioned,
    queryable history is written by the export job.
    """
    del spark
    return stored(snapshot_rows(sources), "snapshots")


def comparison(spark: SparkSession, sources: Sources) -> DataFrame:
    """Filled comparison with deltas for every pair of every scope."""
    return drift.compare_snapshots(snapshot_history(spark, sources), SCOPE)


# ---------------------------------------------------------------- position


def product_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _sources(spark, base_dir)
    return position.product_dim(s.product, s.product_lang, s.brand_lang)


def warehouse_scope(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _sources(spark, base_dir)
    return position.warehouse_scope(s.recon_scope, s.warehouse)


def book_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _sources(spark, base_dir)
    return position.book_stock(s.recon_scope, s.warehouse, s.ledger)


def location_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _sources(spark, base_dir)
    return position.location_stock(s.bin_location, s.bin_stock)


def overseas_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _sources(spark, base_dir)
    return position.overseas_stock(s.recon_scope, s.bin_location, s.bin_stock)


def waiting_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    return position.waiting_stock(_sources(spark, base_dir).waiting)


def agv_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _sources(spark, base_dir)
    dim = position.product_dim(s.product, s.product_lang, s.brand_lang)
    return position.agv_stock(dim, s.agv_base, s.agv_flow)


def physical_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    return position.physical_stock(_sources(spark, base_dir))


def attach_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return position.attach_totals(_sources(spark, base_dir))


def nonzero_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    return position.nonzero_positions(_sources(spark, base_dir))


def stock_position(spark: SparkSession, base_dir: str) -> DataFrame:
    return position.stock_position(_sources(spark, base_dir))


# ---------------------------------------------------------------- scoring


def accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshot.score_positions(position.stock_position(_sources(spark, base_dir)))


def export_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshot_rows(_sources(spark, base_dir))


def active_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fallback source over a stock view built from the head-office position.

    The view is the newest snapshot of branch 0 with its accuracy and the
    in-use flag as ``is_active``; only active rows are relabelled into the
    snapshot layout, keeping the view's accuracy.
    """
    pos = position.stock_position(_sources(spark, base_dir)).where(F.col("branch_cd") == 0)
    newest = pos.select(F.max("snapshot_ts")).scalar()
    physical = F.coalesce(F.col("wms_total_qty"), F.lit(0)) + F.col("waiting_qty")
    view = pos.where(F.col("snapshot_ts") == newest).select(
        "prod_cd", "prod_nm", F.col("brand_nm").alias("brand"), "cms_total_qty",
        "wms_total_qty", "waiting_qty",
        score_accuracy(F.col("cms_total_qty"), physical).alias("accuracy"),
        F.when(F.col("prod_use_yn") == "Y", 1).otherwise(0).alias("is_active"),
    )
    return snapshot.active_stock(view)


# ---------------------------------------------------------------- drift


def snapshot_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    hist = snapshot_history(spark, _sources(spark, base_dir))
    return drift.snapshot_diff(hist, drift.snapshot_pairs(hist, SCOPE), SCOPE).select(*DIFF_COLUMNS)


def fill_absent(spark: SparkSession, base_dir: str) -> DataFrame:
    hist = snapshot_history(spark, _sources(spark, base_dir))
    diff = drift.snapshot_diff(hist, drift.snapshot_pairs(hist, SCOPE), SCOPE)
    return drift.fill_absent(diff).select(*DIFF_COLUMNS)


def stock_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    return comparison(spark, _sources(spark, base_dir)).select(*DELTA_OUTPUT)


def changed_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return drift.changed_items(comparison(spark, _sources(spark, base_dir))).select(
        *DELTA_OUTPUT)


def drift_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    summary = drift.drift_summary(comparison(spark, _sources(spark, base_dir)), PAIR)
    return summary.select(*PAIR, "compared", "changed", "changed_pct", "mean_change",
                          "max_change", "min_change")


def direction_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    summary = drift.drift_summary(comparison(spark, _sources(spark, base_dir)), PAIR)
    return summary.select(*PAIR, "increases", "decreases")


def ranked_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    changed = drift.changed_items(comparison(spark, _sources(spark, base_dir))).select(
        *DELTA_OUTPUT)
    return drift.ranked_changes(changed, PAIR).select(*DELTA_OUTPUT, "direction", "rank")


def changes_by_magnitude(spark: SparkSession, base_dir: str) -> DataFrame:
    changed = drift.changed_items(comparison(spark, _sources(spark, base_dir))).select(
        *DELTA_OUTPUT)
    return drift.changes_by_magnitude(changed, PAIR).select(*PAIR, "prod_cd", "change_abs",
                                                            "position")


def top_changes(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    changed = drift.changed_items(comparison(spark, _sources(spark, base_dir))).select(
        *DELTA_OUTPUT)
    return drift.top_changes(changed, PAIR, k).select(*PAIR, "position", "prod_cd", "change")


# ---------------------------------------------------------------- quality


def trouble_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.trouble_stock(_sources(spark, base_dir))


def adjustment_bin_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.adjustment_bin_stock(_sources(spark, base_dir))


def orphan_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.orphan_stock(_sources(spark, base_dir))


def duplicate_source_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_source_rows(_sources(spark, base_dir))


def control_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.control_totals(position.stock_position(_sources(spark, base_dir)))


def negative_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.negative_stock(position.stock_position(_sources(spark, base_dir)))


def waiting_only_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.waiting_only_products(position.stock_position(_sources(spark, base_dir)))


def late_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.late_rows(_sources(spark, base_dir))


def snapshot_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.snapshot_completeness(_sources(spark, base_dir))


def unregistered_bin_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.unregistered_bin_stock(_sources(spark, base_dir))


def validate_source_extracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of quarantined extract rows; the quarantined rows themselves are written."""
    classified, counts = quality.validate_source_extracts(_sources(spark, base_dir))
    write_quarantine(classified, work_dir(spark, "quarantine"))
    return counts


def code_match_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many mismatches come only from codes with wrong case or trailing spaces."""
    sources = _sources(spark, base_dir)
    before, after = (snapshot.score_positions(position.stock_position(s))
                     for s in (sources, codes.with_right_codes(sources)))
    return codes.match_impact(before, after)


def drift_causes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which part of a product's stock moved when its accuracy changed."""
    s = _sources(spark, base_dir)
    return causes.drift_causes(_changed(spark, s), stored(causes.stock_components(s), "components"))


def recount_worklist(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest mismatches as a counting list of products and bins."""
    s = _sources(spark, base_dir)
    return causes.recount_worklist(snapshot_history(spark, s), s)


def swapped_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products probably mistaken for each other."""
    s = _sources(spark, base_dir)
    episodes = mixups.gap_episodes(snapshot_history(spark, s), causes.stock_components(s))
    return mixups.swapped_products(episodes, s.product)


def report_revisions(spark: SparkSession, base_dir: str, schedule: revisions.Schedule = revisions.Schedule()) -> DataFrame:
    """What each scheduled report said, and how rows that landed later revised it."""
    s = _sources(spark, base_dir)
    known = stored(revisions.editions(s, schedule), "editions")
    snapshots = snapshot_history(spark, revisions.with_editions(s, known, schedule))
    pairs = stored(revisions.edition_pairs(snapshots, known), "edition-pairs")
    compared = pairs.select(*SCOPE, F.col("edition_ts").alias("snapshot_ts"),
                            F.col("prev_edition_ts").alias("prev_snapshot_ts")).distinct()
    return revisions.report_versions(stored(drift.compare_pairs(snapshots, compared, SCOPE), "comparison"), pairs)


# ---------------------------------------------------------------- trends


def stock_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every product's periods of unchanged stock, over all snapshots."""
    return periods.stock_periods(snapshot_history(spark, _sources(spark, base_dir)))


def accuracy_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.accuracy_trend(snapshot_history(spark, _sources(spark, base_dir)))


def mismatch_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.mismatch_streaks(snapshot_history(spark, _sources(spark, base_dir)))


def approx_accuracy_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.approx_accuracy_quantiles(snapshot_history(spark, _sources(spark, base_dir)))


def _changed(spark: SparkSession, sources: Sources) -> DataFrame:
    return drift.changed_items(comparison(spark, sources)).select(*DELTA_OUTPUT)


def brand_drift_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _sources(spark, base_dir)
    return trends.brand_drift_summary(_changed(spark, s), s.product, s.brand_lang)


def frequent_changers(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.frequent_changers(_changed(spark, _sources(spark, base_dir)))


def new_and_vanished(spark: SparkSession, base_dir: str) -> DataFrame:
    cmp = comparison(spark, _sources(spark, base_dir))
    return trends.new_and_vanished(cmp, drift.is_changed())


def approx_distinct_changed(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.approx_distinct_changed(_changed(spark, _sources(spark, base_dir)))
