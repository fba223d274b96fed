"""What each scheduled report said, and how rows that landed later revised it.

A run sees the rows that have landed by then, of snapshots that have settled. What a run
newly sees of a snapshot makes an edition of it. Each edition gets a time of its own, some
microseconds after its snapshot's, so that positions and comparisons treat editions as they
treat snapshots: all runs are replayed by one plan, and a run without new rows costs nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockrecon.operators import drift
from stockrecon.sources.tables import Sources

SCOPE = list(drift.SCOPE)
PAIR = drift.pair_columns(SCOPE)
MICROSECOND = Decimal("0.000001")


@dataclass(frozen=True)
class Schedule:
    """A report at the same time every day, over snapshots that are at least ``settled_hours`` old."""

    at: dt.time = dt.time(9, 0)
    settled_hours: int = 1

    def first_run(self) -> Column:
        """The first run that sees a row; a row without a landing time is taken as on time."""
        ready = F.greatest("loaded_ts", F.col("snapshot_ts") + F.make_dt_interval(hours=F.lit(self.settled_hours)))
        since_midnight = F.make_dt_interval(hours=F.lit(self.at.hour), mins=F.lit(self.at.minute))
        day_before = (ready - since_midnight - F.make_dt_interval(secs=F.lit(MICROSECOND))).cast("date")
        return F.date_add(day_before, 1).cast("timestamp_ntz") + since_midnight


def editions(sources: Sources, schedule: Schedule) -> DataFrame:
    """``snapshot_ts, run_ts, edition_ts``: the runs at which rows of a snapshot were seen first.

    One row for each snapshot and day on which rows of it landed, however many they were.
    """
    seen = None
    for df in sources.quantity_tables().values():
        part = df.select("snapshot_ts", schedule.first_run().alias("run_ts")).distinct()
        seen = part if seen is None else seen.unionByName(part)
    days = F.date_diff("run_ts", "snapshot_ts")
    return seen.distinct().withColumn(
        "edition_ts", F.col("snapshot_ts") + F.make_dt_interval(secs=days * F.lit(MICROSECOND)))


def with_editions(sources: Sources, known: DataFrame, schedule: Schedule) -> Sources:
    """The quantity tables with every edition of a snapshot in place of the snapshot."""
    def expand(_name: str, df: DataFrame) -> DataFrame:
        return (df.withColumn("seen_ts", schedule.first_run()).join(known, "snapshot_ts").where("seen_ts <= run_ts")
                .withColumn("snapshot_ts", F.col("edition_ts")).select(*df.columns))

    return sources.map_quantity_tables(expand)


def edition_pairs(snapshots: DataFrame, known: DataFrame) -> DataFrame:
    """For each scope and snapshot the runs at which its pair of editions was a new one, numbered by ``turn``.

    Works on times only. Its size follows the number of runs times that of snapshots.
    """
    last_run = known.select(F.max("run_ts")).scalar()
    next_run = F.lead("run_ts").over(Window.partitionBy("snapshot_ts").orderBy("run_ts"))
    one_day = F.make_dt_interval(days=F.lit(1))
    current = known.withColumn("until", F.coalesce(next_run - one_day, last_run)).select(
        "snapshot_ts", "edition_ts", F.explode(F.sequence("run_ts", "until", one_day)).alias("run_ts"))
    shown = snapshots.select(*SCOPE, F.col("snapshot_ts").alias("edition_ts")).distinct().join(current, "edition_ts")

    at_run = Window.partitionBy(*SCOPE, "run_ts").orderBy("snapshot_ts")
    paired = shown.withColumns({"prev_snapshot_ts": F.lag("snapshot_ts").over(at_run),
                                "prev_edition_ts": F.lag("edition_ts").over(at_run)}).where("prev_edition_ts is not null")
    by_run = Window.partitionBy(*SCOPE, "snapshot_ts").orderBy("run_ts")
    both = F.struct("edition_ts", "prev_edition_ts")
    return (paired.withColumn("before", F.lag(both).over(by_run)).where(~both.eqNullSafe(F.col("before")))
            .drop("before").withColumn("turn", F.row_number().over(by_run)))


def report_versions(comparison: DataFrame, pairs: DataFrame) -> DataFrame:
    """The published versions of each snapshot's report.

    ``comparison`` compares the editions of ``pairs``. A version is published when the pair,
    the number of compared products or any changed row differs from the version before.
    ``revised`` counts the products whose changed rows differ.
    """
    of_editions = pairs.select(*SCOPE, F.col("edition_ts").alias("snapshot_ts"), F.col("prev_edition_ts").alias("prev_snapshot_ts"),
                               F.col("snapshot_ts").alias("day_ts"), F.col("prev_snapshot_ts").alias("prev_day_ts"), "run_ts", "turn")
    day = [*SCOPE, "day_ts"]
    turns = drift.drift_summary(comparison, PAIR).join(of_editions, PAIR).drop("snapshot_ts", "prev_snapshot_ts")

    # Each turn's rows count for it and against the next turn; what does not cancel out was revised.
    rows = drift.changed_items(comparison).join(of_editions, PAIR).drop("snapshot_ts", "prev_snapshot_ts", "run_ts")
    values = [c for c in rows.columns if c != "turn"]
    revised = (rows.withColumn("change_of", F.explode(F.array(F.struct(F.col("turn"), F.lit(1).alias("sign")),
                                                              F.struct((F.col("turn") + 1).alias("turn"), F.lit(-1).alias("sign")))))
               .groupBy(*values, F.col("change_of.turn").alias("turn")).agg(F.sum("change_of.sign").alias("left_over"))
               .where("left_over != 0").groupBy(*day, "turn").agg(F.count_distinct("prod_cd").alias("revised")))

    in_turn = Window.partitionBy(*day).orderBy("turn")
    told = F.struct("prev_day_ts", "compared")
    return (turns.join(revised, [*day, "turn"], "left")
            .withColumn("is_new", F.col("revised").isNotNull() | ~told.eqNullSafe(F.lag(told).over(in_turn)))
            .where("turn = 1 or is_new").withColumn("version", F.row_number().over(in_turn))
            .select(*SCOPE, F.col("day_ts").alias("snapshot_ts"), "version", F.col("run_ts").alias("published_ts"),
                    F.col("prev_day_ts").alias("prev_snapshot_ts"), "compared", "changed", "increases", "decreases",
                    F.when(F.col("version") > 1, F.coalesce("revised", F.lit(0))).otherwise(0).cast("bigint").alias("revised")))
