"""Drift: compare each snapshot with its predecessor and keep what changed.

Snapshots are rows ``(<scope>, snapshot_ts, prod_cd, prod_nm, cms_qty,
wms_qty, waiting_qty, accuracy)``.  Each scope's snapshot times are ordered
and every snapshot is paired with the previous one, so one plan compares all
pairs of all scopes at once.  The two sides of every pair are full-outer
joined on ``prod_cd``; null codes match each other and repeated codes
multiply, as a merge on the code does.

A product absent on one side compares against quantities 0 and accuracy
100.0.  ``change`` is today's accuracy minus yesterday's, computed in decimal
so that 96.7 - 93.3 is exactly 3.4.  A product counts as changed when its
accuracy moved and its book and physical stock did not move by the same
amount.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockrecon.operators.ranking import ordered_row_number, top_k

SCOPE = ("comp_cd", "branch_cd")
QTY = ("cms_qty", "wms_qty", "waiting_qty")
DIFF_QTY_COLUMNS = [
    "cms_qty_today", "cms_qty_yesterday", "wms_qty_today", "wms_qty_yesterday",
    "waiting_qty_today", "waiting_qty_yesterday", "accuracy_today", "accuracy_yesterday",
]
DELTA_COLUMNS = ["change", "change_abs", "cms_diff", "physical_today", "physical_yesterday",
                 "physical_diff"]
ABSENT_ACCURACY = 100.0
#: Snapshot rows that one task compares on average; more rows make more tasks, not larger ones.
ROWS_PER_TASK = 100_000


def pair_columns(scope: Sequence[str]) -> list[str]:
    return [*scope, "snapshot_ts", "prev_snapshot_ts"]


def snapshot_pairs(snapshots: DataFrame, scope: Sequence[str] = SCOPE) -> DataFrame:
    """Each scope's snapshot times with the previous one (first snapshots excluded).

    Works on the distinct snapshot times only, a metadata-sized table.
    """
    times = snapshots.select(*scope, "snapshot_ts").distinct()
    w = Window.partitionBy(*scope).orderBy("snapshot_ts")
    return (
        times.withColumn("prev_snapshot_ts", F.lag("snapshot_ts").over(w))
        .where(F.col("prev_snapshot_ts").isNotNull())
    )


def pair_sides(snapshots: DataFrame, pairs: DataFrame,
               scope: Sequence[str] = SCOPE) -> tuple[DataFrame, DataFrame]:
    """Attach the pair to every snapshot row, once as "today" and once as "yesterday".

    Spark overrates the size of ``pairs``, which are few however long the snapshots are, and
    without the hint would bring all rows of a snapshot together to join them.
    """
    keys = list(scope)
    few = F.broadcast(pairs.select(*keys, "snapshot_ts", "prev_snapshot_ts"))
    today = snapshots.join(few, [*keys, "snapshot_ts"])
    yesterday = snapshots.withColumnRenamed("snapshot_ts", "prev_snapshot_ts").join(few, [*keys, "prev_snapshot_ts"])
    return today, yesterday


def compare_sides(today: DataFrame, yesterday: DataFrame, pair_cols: Sequence[str],
                  qty: Sequence[str] = QTY) -> DataFrame:
    """Full outer join of the two sides of every pair on ``prod_cd`` (null-safe).

    Output: pair columns, ``prod_cd``, ``prod_nm`` (today's, else yesterday's),
    each side's quantities and accuracy (null where that side is absent), and
    ``present_today`` / ``present_yesterday`` flags.
    """
    values = [*qty, "accuracy"]
    t = today.select(
        *pair_cols, F.col("prod_cd").alias("t_prod_cd"), F.col("prod_nm").alias("t_prod_nm"),
        *[F.col(c).alias(f"t_{c}") for c in values], F.lit(True).alias("present_today"),
    )
    y = yesterday.select(
        *[F.col(c).alias(f"y_{c}") for c in pair_cols],
        F.col("prod_cd").alias("y_prod_cd"), F.col("prod_nm").alias("y_prod_nm"),
        *[F.col(c).alias(f"y_{c}") for c in values], F.lit(True).alias("present_yesterday"),
    )
    cond = [F.col(c) == F.col(f"y_{c}") for c in pair_cols]
    cond.append(F.col("t_prod_cd").eqNullSafe(F.col("y_prod_cd")))
    joined = t.join(y, cond, "full_outer")
    out = [F.coalesce(F.col(c), F.col(f"y_{c}")).alias(c) for c in pair_cols]
    out += [
        F.when(F.col("present_today"), F.col("t_prod_cd")).otherwise(F.col("y_prod_cd"))
        .alias("prod_cd"),
        F.coalesce(F.col("t_prod_nm"), F.col("y_prod_nm")).alias("prod_nm"),
    ]
    for c in values:
        out += [F.col(f"t_{c}").alias(f"{c}_today"), F.col(f"y_{c}").alias(f"{c}_yesterday")]
    out += [
        F.coalesce(F.col("present_today"), F.lit(False)).alias("present_today"),
        F.coalesce(F.col("present_yesterday"), F.lit(False)).alias("present_yesterday"),
    ]
    return joined.select(*out)


def snapshot_diff(snapshots: DataFrame, pairs: DataFrame, scope: Sequence[str] = SCOPE) -> DataFrame:
    """Both sides of every pair, joined on the product.

    The rows are shuffled once, by product, and serve as "today" and as "yesterday" where they
    are.  They are counted first, so store ``snapshots`` if they are costly to compute.
    """
    tasks = 2 + snapshots.count() // ROWS_PER_TASK  # a single one would make Spark shuffle again
    dealt = snapshots.withColumn("task", F.pmod(F.hash("prod_cd"), F.lit(tasks))).repartitionById(tasks, "task")
    today, yesterday = pair_sides(dealt, pairs, scope)
    return compare_sides(today, yesterday, [*pair_columns(scope), "task"]).drop("task")


def fill_absent(diff: DataFrame, qty: Sequence[str] = QTY) -> DataFrame:
    """Quantities 0 (also for null cells) and accuracy 100.0 on an absent side."""
    zero = F.lit(0)
    fills = {}
    for c in qty:
        for side in ("today", "yesterday"):
            name = f"{c}_{side}"
            fills[name] = F.coalesce(F.col(name), zero.cast(diff.schema[name].dataType))
    for side in ("today", "yesterday"):
        name = f"accuracy_{side}"
        fills[name] = F.coalesce(F.col(name), F.lit(ABSENT_ACCURACY))
    return diff.withColumns(fills)


def accuracy_change(today: Column, yesterday: Column) -> Column:
    """``today - yesterday`` computed in decimal, so one-decimal inputs give exact results."""
    exact = today.try_cast("decimal(20,6)") - yesterday.try_cast("decimal(20,6)")
    return F.coalesce(exact.cast("double"), today - yesterday)


def stock_deltas(filled: DataFrame) -> DataFrame:
    """Add ``change``, ``change_abs``, ``cms_diff``, physical stock on both sides and its diff."""
    change = accuracy_change(F.col("accuracy_today"), F.col("accuracy_yesterday"))
    physical_today = F.col("wms_qty_today") + F.col("waiting_qty_today")
    physical_yesterday = F.col("wms_qty_yesterday") + F.col("waiting_qty_yesterday")
    return (
        filled.withColumn("change", change)
        .withColumns({
            "change_abs": F.abs(F.col("change")),
            "cms_diff": F.col("cms_qty_today") - F.col("cms_qty_yesterday"),
            "physical_today": physical_today,
            "physical_yesterday": physical_yesterday,
        })
        .withColumn("physical_diff", F.col("physical_today") - F.col("physical_yesterday"))
    )


def is_changed() -> Column:
    """Accuracy moved, and book and physical stock did not move equally."""
    return (F.col("change_abs") > 0) & (F.col("cms_diff") != F.col("physical_diff"))


def changed_items(deltas: DataFrame) -> DataFrame:
    return deltas.where(is_changed())


def only_changes(deltas: DataFrame, pair_cols: Sequence[str]) -> DataFrame:
    """The comparison as ``changed_items`` and ``drift_summary`` need it, for storing.

    Every compared product keeps its row, but those that did not change have only their pair.
    """
    flagged = deltas.withColumn("is_changed", is_changed())
    return flagged.select(*pair_cols, *[
        F.when(F.col("is_changed"), F.col(c)).alias(c) for c in deltas.columns if c not in pair_cols])


def compare_snapshots(snapshots: DataFrame, scope: Sequence[str] = SCOPE) -> DataFrame:
    """All pairs of all scopes: the filled comparison with its deltas (one plan)."""
    return stock_deltas(fill_absent(snapshot_diff(snapshots, snapshot_pairs(snapshots, scope), scope)))


def drift_summary(deltas: DataFrame, pair_cols: Sequence[str]) -> DataFrame:
    """Per pair: compared, changed, share, mean/max/min change over changed rows, directions.

    One aggregation pass; pairs without changes get zeros (never a division by zero).
    """
    changed = is_changed()
    moved = F.when(changed, F.col("change_abs"))
    return deltas.groupBy(*pair_cols).agg(
        F.count(F.lit(1)).alias("compared"),
        F.count_if(changed).alias("changed"),
        F.coalesce(F.avg(moved), F.lit(0.0)).alias("mean_change"),
        F.coalesce(F.max(moved), F.lit(0.0)).alias("max_change"),
        F.coalesce(F.min(moved), F.lit(0.0)).alias("min_change"),
        F.count_if(changed & (F.col("change") > 0)).alias("increases"),
        F.count_if(changed & (F.col("change") < 0)).alias("decreases"),
    ).withColumn(
        "changed_pct",
        F.when(F.col("compared") > 0, F.col("changed") / F.col("compared") * 100.0)
        .otherwise(F.lit(0.0)),
    )


def report_order(extra: Sequence[str] = ()) -> list[Column]:
    """Largest move first, ties by code, then by the remaining columns."""
    keys = [F.col("change_abs").desc_nulls_last(), F.col("prod_cd").asc_nulls_first()]
    keys += [F.col(c).asc_nulls_first() for c in extra]
    return keys


def ranked_changes(changed: DataFrame, pair_cols: Sequence[str]) -> DataFrame:
    """Number changed rows within pair and direction, largest move first."""
    with_dir = changed.withColumn(
        "direction", F.when(F.col("change") > 0, F.lit("increase")).otherwise(F.lit("decrease"))
    )
    rest = [c for c in with_dir.columns if c not in (*pair_cols, "direction", "change_abs",
                                                     "prod_cd")]
    return ordered_row_number(with_dir, [*pair_cols, "direction"], report_order(rest), "rank")


def changes_by_magnitude(changed: DataFrame, pair_cols: Sequence[str]) -> DataFrame:
    """Number changed rows within pair in the change report's order (``position``)."""
    rest = [c for c in changed.columns if c not in (*pair_cols, "change_abs", "prod_cd")]
    return ordered_row_number(changed, list(pair_cols), report_order(rest), "position")


def top_changes(changed: DataFrame, pair_cols: Sequence[str], k: int = 10) -> DataFrame:
    """The k largest changes per pair, whatever their direction."""
    rest = [c for c in changed.columns if c not in (*pair_cols, "change_abs", "prod_cd")]
    return top_k(changed, list(pair_cols), report_order(rest), k, "position")


def compare_pairs(snapshots: DataFrame, pairs: DataFrame, scope: Sequence[str] = SCOPE
                  ) -> DataFrame:
    """The filled comparison with deltas for the given pairs only.

    Snapshot rows are first reduced to the snapshots the pairs use (a
    semi-join with a metadata-sized table, which also prunes partitions of a
    stored history), so comparing one new snapshot never reads the rest.
    """
    keys = list(scope)
    used = pairs.select(*keys, "snapshot_ts").unionByName(
        pairs.select(*keys, F.col("prev_snapshot_ts").alias("snapshot_ts"))).distinct()
    rows = snapshots.join(F.broadcast(used), [*keys, "snapshot_ts"], "left_semi")
    return stock_deltas(fill_absent(snapshot_diff(rows, pairs, keys)))


def pairs_touching(pairs: DataFrame, times: DataFrame) -> DataFrame:
    """Pairs that end or start at one of ``times`` (a one-column ``snapshot_ts`` table)."""
    ends = pairs.join(times, "snapshot_ts", "left_semi")
    starts = pairs.join(times.withColumnRenamed("snapshot_ts", "prev_snapshot_ts"),
                        "prev_snapshot_ts", "left_semi")
    return ends.unionByName(starts).distinct()
