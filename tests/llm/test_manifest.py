import hashlib

from pyspark.sql import functions as F

from stockrecon.llm.manifest import fold, leaf_digest, siblings, with_proofs
from tests.llm.made_up import SCHEMA, texts


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(*values):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes):
    """The last node, and each leaf's siblings on the way there."""
    at, proofs = list(range(len(nodes))), [""] * len(nodes)
    while len(nodes) > 1:
        for i, p in enumerate(at):
            run = nodes[p - p % 3:p - p % 3 + 3]
            proofs[i] += "".join(run[:p % 3] + run[p % 3 + 1:])
        nodes = [h(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
        at = [p // 3 for p in at]
    return nodes[0], proofs


def plain_manifest(rows):
    """(id, subroot, root, siblings) by hashing level after level in one list."""
    groups = {}
    for row in rows:
        groups.setdefault(row[3], []).append((row[0], plain_leaf(*row)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([leaf for _, leaf in sorted(groups[s])]) for s in names]
    root, upper = plain_tree([t[0] for t in trees])
    return {i: (subroot, root, own + above) for s, (subroot, proofs), above in zip(names, trees, upper)
            for (i, _), own in zip(sorted(groups[s]), proofs)}


def proved(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    return with_proofs(docs.withColumn("leaf", leaf_digest(*map(F.col, docs.columns))).withColumnRenamed("lang", "proof"), "source", "doc_id")


def test_equals_hashing_level_by_level(spark):
    sources = [None, "", "é", "z", "a"]
    values = [(i, t, None, sources[i % 5], i) for i, t in enumerate(texts())]
    crowd = [(1000 + 7 * i, f"text {i}\n", "en", "crowd", None) for i in range(2300)]
    rows = [*values, *crowd, (5000, "alone", "en", "one", 1)]
    got = proved(spark, rows).select("doc_id", "subroot", "root", siblings("proof").alias("beside"),
                                     fold("leaf", "proof").alias("back")).collect()
    assert {r.doc_id: (r.subroot, r.root, r.beside) for r in got} == plain_manifest(rows)
    assert all(r.back == r.root for r in got)


def test_one_leaf_repeated_rows_and_empty_table(spark):
    row = (1, "a\nb", None, "s", None)
    only = proved(spark, [row]).first()
    assert only.leaf == only.subroot == only.root == plain_leaf(*row) and only.proof == []
    twice = proved(spark, [row, row]).collect()
    assert {r.root for r in twice} == {h(plain_leaf(*row) * 2)}
    assert proved(spark, []).count() == 0


def test_a_changed_leaf_leads_to_another_root(spark):
    rows = [(i, str(i), None, "ab"[i % 2], None) for i in range(20)]
    got = proved(spark, rows)
    wrong = got.where(fold(leaf_digest(F.col("doc_id")), "proof") == got.root)
    assert got.count() == 20 and wrong.count() == 0
