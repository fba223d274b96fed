"""Shards from a weighted tree of regions, racks and shards.

A document descends the tree: at each level every child draws a number from the
document's key and its own name, scaled by its weight, and the best draw wins. A
child's draw depends on nothing but itself, so a changed weight moves documents
only into or out of the subtree where it changed; those below all other nodes stay.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockrecon.llm.numbering import number_rows


@dataclass(frozen=True)
class Node:
    """A region, a rack, or (without children) a shard. Names are unique among siblings."""

    name: str
    children: tuple[Node, ...] = ()
    own_weight: float = 1.0
    shard: int | None = None

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def shard_tree(regions: int, racks: int, shards: int) -> Node:
    """``regions`` regions of ``racks`` racks of ``shards`` equal shards each, numbered from 0."""
    numbers = iter(range(regions * racks * shards))
    return Node("root", tuple(
        Node(f"region{i}", tuple(
            Node(f"rack{j}", tuple(Node(f"shard{s}", shard=s) for _, s in zip(range(shards), numbers)))
            for j in range(racks)))
        for i in range(regions)))


def with_new_shard(tree: Node) -> Node:
    """The tree with one more shard, in a region of its own.

    All other nodes keep their weights, so documents move only into the new shard.
    """
    shard = _leaves(tree)
    region = Node(f"region-of-shard{shard}", (Node("rack0", (Node(f"shard{shard}", shard=shard),)),))
    return replace(tree, children=(*tree.children, region))


def _draw(key: Column, path: str, weight: float) -> Column:
    """An exponential waiting time with rate ``weight``; the shortest of a level wins."""
    unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(path)), 11).cast("double") + 0.5) / float(2 ** 53)
    return -F.log(unit) / F.lit(float(weight))


def place(key: Column, node: Node, path: str = "") -> Column:
    """The shard below ``node`` that the key's draws lead to."""
    if node.shard is not None:
        return F.lit(node.shard)
    children = [c for c in node.children if c.weight > 0]
    if len(children) == 1:
        return place(key, children[0], f"{path}/{children[0].name}")
    draws = [F.struct(_draw(key, f"{path}/{c.name}", c.weight).alias("draw"), F.lit(i).alias("child"))
             for i, c in enumerate(children)]
    best = F.least(*draws)["child"]
    below = [place(key, c, f"{path}/{c.name}") for c in children]
    # The level's winner is found once; only the winner's own level is drawn after it.
    return F.transform(F.array(best), lambda b: reduce(
        lambda case, i: case.when(b == i, below[i]), range(1, len(below)), F.when(b == 0, below[0])))[0]


def assign_shards(docs: DataFrame, tree: Node, id_col: str = "doc_id", rows_per_block: int = 100_000) -> DataFrame:
    """All rows with their ``shard`` and their ``slot`` in it, gapless from 0.

    The rows of a shard are numbered in blocks of about ``rows_per_block``, each in a
    task of its own, and every block starts where the counts of the earlier ones end.
    Rows are whole, so what follows can write each shard without another shuffle of
    the texts. Equal ids share a shard, null ids too; rows equal in id are numbered in
    any order. Existing ``shard`` and ``slot`` columns are replaced.
    """
    key = F.col(id_col)
    blocks = docs.select(id_col).count() // (rows_per_block * _leaves(tree)) + 1
    placed = docs.withColumn("shard", place(key, tree))
    block = F.pmod(F.xxhash64(key, F.lit("block")), F.lit(blocks))
    return number_rows(placed, ["shard"], block, key, "slot")


def _leaves(node: Node) -> int:
    return sum(map(_leaves, node.children)) if node.children else 1
