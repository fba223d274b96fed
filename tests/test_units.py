"""Hand-worked cases: accuracy, quantity text, file-name times, drift rules, JDBC options."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stockrecon.functions.accuracy import accuracy
from stockrecon.operators import drift
from stockrecon.operators.ranking import ordered_row_number
from stockrecon.sources.jdbc import Database, Split, jdbc_options
from tests.plain_reading import accuracy as exact_accuracy

ACCURACY_CASES = [
    (0, 0, 0, 100.0), (None, 0, 0, 100.0), (0, 3, -3, 100.0), (5, 0, 0, 0.0),
    (0, 5, 0, 0.0), (-5, -5, 0, 0.0), (50, 48, 2, 100.0), (3, 2, 0, 66.7), (2, 3, 0, 66.7),
    (10000, 9999, 0, 99.9), (16, 1, 0, 6.2), (2000, 3, 0, 0.1), (2000, 13, 0, 0.7),
]


def test_accuracy_hand_cases(spark):
    df = spark.createDataFrame(ACCURACY_CASES, "b long, w long, q long, expected double")
    got = df.select(accuracy(F.col("b"), F.col("w") + F.col("q")).alias("a"), "expected")
    for row in got.collect():
        assert row.a == row.expected


def test_accuracy_matches_python_rounding_on_ties(spark):
    pairs = [(b, p) for b in range(1, 400) for p in (1, 2, 3, 7, 8, 16, 40, 125, 160, 333)]
    pairs += [(2000, k) for k in range(1, 2000, 7)]
    df = spark.createDataFrame(pairs, "b long, p long")
    got = df.select("b", "p", accuracy(F.col("b"), F.col("p")).alias("a")).collect()
    bad = [(r.b, r.p, r.a) for r in got if r.a != exact_accuracy(r.b, r.p)]
    assert not bad, bad[:5]


def test_accuracy_stays_short_enough_to_be_compiled(spark):
    # Every use of a quantity is written out in the generated code of a whole stage.
    assert repr(accuracy(F.col("book"), F.col("physical"))).count("book") <= 20


def test_accuracy_symmetric_and_bounded(spark):
    df = spark.range(-50, 300).select(F.col("id").alias("b")).crossJoin(
        spark.range(-5, 60).select(F.col("id").alias("p")))
    rows = df.select(accuracy(F.col("b"), F.col("p")).alias("x"),
                     accuracy(F.col("p"), F.col("b")).alias("y")).collect()
    assert all(r.x == r.y and 0.0 <= r.x <= 100.0 for r in rows)


def test_drift_hand_case(spark):
    # Products A-G: yesterday and today quantities (book, warehouse, waiting) and accuracy.
    rows = [
        ("A", "2026-01-01", 100, 100, 0, 100.0), ("A", "2026-01-02", 100, 80, 0, 80.0),
        ("B", "2026-01-01", 50, 45, 0, 90.0), ("B", "2026-01-02", 50, 48, 2, 100.0),
        ("C", "2026-01-01", 100, 90, 0, 90.0), ("C", "2026-01-02", 200, 190, 0, 95.0),
        ("D", "2026-01-01", 10, 5, 0, 50.0), ("D", "2026-01-02", 20, 10, 0, 50.0),
        ("E", "2026-01-02", 30, 0, 0, 0.0),
        ("F", "2026-01-01", 40, 10, 0, 25.0),
        ("G", "2026-01-02", 7, 7, 0, 100.0),
    ]
    df = spark.createDataFrame(rows, "prod_cd string, d string, cms_qty long, wms_qty long, "
                                     "waiting_qty long, accuracy double").select(
        F.lit("C1").alias("comp_cd"), F.lit(0).alias("branch_cd"),
        F.to_timestamp_ntz(F.col("d")).alias("snapshot_ts"), "prod_cd",
        F.col("prod_cd").alias("prod_nm"), "cms_qty", "wms_qty", "waiting_qty", "accuracy")
    cmp = drift.compare_snapshots(df)
    pair = drift.pair_columns(drift.SCOPE)
    summary = drift.drift_summary(cmp, pair).first()
    assert (summary.compared, summary.changed, summary.increases, summary.decreases) == (7, 4, 2, 2)
    assert summary.mean_change == 51.25 and summary.max_change == 100 and summary.min_change == 10
    ranked = {r.prod_cd: (r.direction, r.rank)
              for r in drift.ranked_changes(drift.changed_items(cmp), pair).collect()}
    assert ranked == {"A": ("decrease", 2), "B": ("increase", 2), "E": ("decrease", 1),
                      "F": ("increase", 1)}
    # A snapshot compared with a copy of itself has no changes.
    today = df.where(F.col("snapshot_ts") == F.lit("2026-01-02").cast("timestamp_ntz"))
    copy = today.withColumn("snapshot_ts", F.lit("2026-01-03").cast("timestamp_ntz"))
    assert drift.changed_items(drift.compare_snapshots(today.unionByName(copy))).count() == 0


def test_jdbc_options():
    db = Database("sqlserver", "db.example", "stock", user="reader")
    opts = jdbc_options(db, table="dbo.ledger", split=Split("snapshot_ts", "2026-01-01",
                                                             "2026-02-01", 8))
    assert opts["url"].startswith("jdbc:sqlserver://db.example:1433;")
    assert opts["queryTimeout"] == "30" and opts["numPartitions"] == "8"
    assert Database("mysql", "h", "d").url().startswith("jdbc:mysql://h:3306/")
    assert Database("postgresql", "h", "d").url().startswith("jdbc:postgresql://h:5432/")
    assert jdbc_options(db, query="SELECT 1")["query"] == "SELECT 1"
    with pytest.raises(ValueError):
        Database("oracle", "h", "d").url()
    with pytest.raises(ValueError):
        jdbc_options(db, query="SELECT 1", split=Split("a", "0", "1", 2))


def test_row_numbers_do_not_need_a_reused_shuffle(spark):
    rows = spark.range(20_000).select((F.col("id") % 3).alias("g"), F.xxhash64("id").alias("v"))
    expected = rows.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy("v")))
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        try:
            got = ordered_row_number(rows, ["g"], [F.col("v").asc()])
            assert got.exceptAll(expected).count() == 0 and got.count() == 20_000
        finally:
            spark.conf.set("spark.sql.exchange.reuse", "true")


def made_up_snapshots(spark):
    """Two days of one scope: 'a' changes, 'b' does not, 'c' vanishes, and a row without a code stays."""
    days = [(1, "a", 10, 100.0), (1, "b", 5, 100.0), (1, "c", 7, 50.0), (1, None, 1, 100.0),
            (2, "a", 12, 83.3), (2, "b", 5, 100.0), (2, None, 1, 100.0)]
    return spark.createDataFrame(
        [("C", 0, dt.datetime(2026, 1, day), code, code, book, 10, 0, score) for day, code, book, score in days],
        "comp_cd string, branch_cd int, snapshot_ts timestamp_ntz, prod_cd string, prod_nm string, "
        "cms_qty bigint, wms_qty bigint, waiting_qty bigint, accuracy double")


def test_snapshots_are_shuffled_once_for_a_comparison(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if every table were large
    try:
        compared = drift.compare_snapshots(made_up_snapshots(spark))
        plan = compared._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("SortMergeJoin") == 1
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "prod_cd" in line]
    assert compared.count() == 4


def test_stored_changes_give_the_same_summary(spark):
    pair = drift.pair_columns(drift.SCOPE)
    whole = drift.compare_snapshots(made_up_snapshots(spark))
    short = drift.only_changes(whole, pair)
    assert drift.drift_summary(short, pair).collect() == drift.drift_summary(whole, pair).collect()
    changed = drift.changed_items(short)
    assert changed.columns == whole.columns and changed.count() == 2
    assert changed.exceptAll(drift.changed_items(whole)).isEmpty()
    assert short.where("prod_nm = 'b'").isEmpty() and short.count() == whole.count()
