from collections import Counter, defaultdict
from dataclasses import replace

from pyspark.sql import functions as F

from stockrecon.llm.sharding import Node, assign_shards, place, shard_tree, with_new_shard
from tests.llm.made_up import SCHEMA


def test_slots_are_gapless_over_several_blocks(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("old").alias("slot"))
    slots = defaultdict(list)
    for r in assign_shards(docs, shard_tree(3, 2, 4), rows_per_block=20).collect():
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(24))
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert all(70 < len(x) < 190 for x in slots.values())


def test_a_new_shard_takes_rows_only_into_itself(spark):
    tree = shard_tree(3, 2, 4)
    for _ in range(3):
        bigger = with_new_shard(tree)
        rows = spark.range(5000).select(place(F.col("id"), tree), place(F.col("id"), bigger)).collect()
        new = max(b for _, b in rows)
        moved = [b for a, b in rows if a != b]
        assert moved and set(moved) == {new}
        tree = bigger


def test_a_changed_weight_moves_rows_only_to_or_from_its_subtree(spark):
    tree = shard_tree(3, 2, 2)
    region = tree.children[0]
    rack = region.children[1]
    heavier = replace(rack, children=(replace(rack.children[0], own_weight=3.0), rack.children[1]))
    changed = replace(tree, children=(replace(region, children=(region.children[0], heavier)), *tree.children[1:]))
    inside = set(range(4))
    rows = spark.range(5000).select(place(F.col("id"), tree), place(F.col("id"), changed)).collect()
    moved = [(a, b) for a, b in rows if a != b]
    assert moved and all(b in inside for _, b in moved)
    shares = Counter(b for _, b in rows)
    assert shares[2] > 2 * shares[4]


def test_weightless_nodes_get_nothing_and_odd_ids_have_a_place(spark):
    tree = Node("root", (Node("a", shard=0), Node("b", shard=1, own_weight=0.0)))
    docs = spark.createDataFrame([(None, "x"), (None, "x"), (3, None), (3, None)], "doc_id long, text string")
    got = assign_shards(docs, tree)
    assert sorted((r.shard, r.slot) for r in got.collect()) == [(0, 0), (0, 1), (0, 2), (0, 3)]
    assert assign_shards(spark.createDataFrame([], SCHEMA), tree).count() == 0
