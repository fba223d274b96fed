"""A Merkle tree over a dataset: one root that names its content, and a proof for each row.

Rows are the leaves. Within a group they stand in the order of their key; runs of three
neighbours become one parent, level by level, until one node is left. The groups' last
nodes form the upper tree in the same way.

A level is a slot pivot: conditional aggregates spread the children of each parent into
one column for each slot. All columns together hash to the parent; without the row's own
slot they are its siblings, which the proof needs. Neighbouring leaves are shuffled once
for ``SPAN`` levels, and only the nodes above them go on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockrecon.operators.ranking import ordered_row_number
from stockrecon.sinks.tables import stored

#: Children of a parent.
FANOUT = 3
#: Levels that one shuffle serves: 729 neighbouring leaves meet in one task.
SPAN = 6


def digest(*parts: Column) -> Column:
    """SHA-256 of the joined parts in lower-case hex; nulls are left out."""
    return F.sha2(F.concat_ws("", *parts), 256)


def leaf_digest(*values: Column) -> Column:
    """The digest of one row: each value with its length in bytes before it, or ``-`` for null."""
    return digest(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                    for v in (value.cast("string") for value in values)))


def _climb_span(nodes: DataFrame) -> DataFrame:
    """Replace ``node`` by its ancestor ``SPAN`` levels up and add the ``proof`` on the way.

    ``nodes`` has ``tree``, ``place`` (from 0, without gaps), ``size`` (of the tree) and
    ``node``. A tree that is down to one node stays as it is. ``run`` names the ancestor.
    """
    slots = [f"slot_{level}" for level in range(SPAN)]
    steps = [f"step_{level}" for level in range(SPAN)]
    child = [f"child_{i}" for i in range(FANOUT)]
    rows = nodes.withColumns({"run": F.expr(f"place div {FANOUT ** SPAN}")} | {
        name: F.expr(f"place div {FANOUT ** level} % {FANOUT}") for level, name in enumerate(slots)})
    rows = rows.repartition("tree", "run")
    for level, (slot, step) in enumerate(zip(slots, steps)):
        # All rows below one parent agree in their higher slots, so one sort serves all levels.
        parent = Window.partitionBy("tree", "run", *reversed(slots[level + 1:]))
        rows = rows.withColumns({
            name: F.max(F.when(F.col(slot) == i, F.col("node"))).over(parent) for i, name in enumerate(child)})
        before = F.concat_ws("", *(F.when(F.col(slot) > i, F.col(name)) for i, name in enumerate(child)))
        after = F.concat_ws("", *(F.when(F.col(slot) < i, F.col(name)) for i, name in enumerate(child)))
        several = F.col("size") > 1
        rows = rows.withColumns({
            step: F.when(several, F.struct(before.alias("before"), after.alias("after"))),
            "node": F.when(several, digest(*map(F.col, child))).otherwise(F.col("node")),
            "size": F.expr(f"(size + {FANOUT - 1}) div {FANOUT}")}).drop(*child)
    return rows.withColumn("proof", F.array_compact(F.array(*steps))).drop(*slots, *steps)


def climb(nodes: DataFrame, largest: int) -> tuple[DataFrame, DataFrame]:
    """``nodes`` with ``proof``, the siblings on the way to the last node of their tree; and those last nodes.

    ``nodes`` has ``tree``, ``place``, ``size``, ``node`` and any other columns; ``largest``
    is the size of the largest tree.
    """
    heads = stored(_climb_span(nodes.select("tree", "place", "size", "node"))
                   .where(F.col("place") % FANOUT ** SPAN == 0)
                   .select("tree", F.col("run").alias("place"), "size", "node"), "tree-heads")
    rows = _climb_span(nodes).drop("size", "node")
    if largest <= FANOUT ** SPAN:
        return rows.drop("run"), heads.select("tree", "node")
    above, tops = climb(heads, -(-largest // FANOUT ** SPAN))
    above = above.select("tree", F.col("place").alias("run"), F.col("proof").alias("rest"))
    return rows.join(above, ["tree", "run"]).withColumn("proof", F.concat("proof", "rest")).drop("run", "rest"), tops


def fold(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings in ``proof``; any other leaf gives another root."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(proof: Column) -> Column:
    """All siblings of a proof in one text, level by level and from left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def with_proofs(rows: DataFrame, group_col: str, key_col: str, leaf_col: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot`` (of the row's group), ``root`` (of the dataset) and ``proof``.

    Groups, null first, and keys within them stand in ascending order. Rows with equal
    keys stand in the order of their leaves, so repeated rows change the root but their
    order in storage does not. Existing columns of these names are replaced. An empty
    table gives an empty result.
    """
    rows = rows.drop("subroot", "root", "proof")
    payload = rows.select(F.col(group_col).alias("name"), F.col(key_col).alias("key"), F.col(leaf_col).alias("node"),
                          F.struct(*rows.columns).alias("row"))
    placed = ordered_row_number(payload, ["name"], [F.col("key").asc_nulls_first(), F.col("node")], "place", "long")
    sizes = placed.groupBy("name").agg(F.count("*").alias("size"))
    groups = ordered_row_number(sizes, [], [F.col("name").asc_nulls_first()], "tree", "long")
    count, largest = groups.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()

    named = groups.select(F.col("name").alias("group_name"), "tree", "size")
    leaves = placed.join(named, F.col("name").eqNullSafe(F.col("group_name"))).select(
        "tree", (F.col("place") - 1).alias("place"), "size", "node", "row")
    rows, tops = climb(leaves, largest)
    subroots = tops.select(F.lit(0).alias("tree"), (F.col("tree") - 1).alias("place"), F.lit(count).alias("size"), "node",
                           F.col("node").alias("subroot"))
    above, root = climb(subroots, count)
    above = above.select((F.col("place") + 1).alias("tree"), "subroot", F.col("proof").alias("rest"))
    root = root.select(F.col("node").alias("root")).first()
    return rows.join(above, "tree").select(
        "row.*", "subroot", F.lit(root and root.root).alias("root"), F.concat("proof", "rest").alias("proof"))
