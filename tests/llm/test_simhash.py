import random
import re

import numpy as np
import xxhash

from stockrecon.llm.components import connected_components
from stockrecon.llm.simhash import close_pairs, drop_near_duplicates, link_fingerprints, near_duplicates
from tests.llm.made_up import SCHEMA, documents, rows, texts


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, radius):
    """The smallest reachable id of each id, by repeated passes over all pairs."""
    best = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= radius and best[j] < best[i]:
                    best[i], changed = best[j], True
    return best


def test_fingerprints_and_groups_equal_brute_force(spark):
    values = texts() + ["Mixed CASE words Here", "mixed case words here"]
    prints = {i: fingerprint(t) for i, t, *_ in rows(values)}
    expected = components(prints, 4)
    got = near_duplicates(documents(spark, values)).collect()
    assert {r.doc_id: (r.fingerprint % 2 ** 64, r.component_id) for r in got} == \
        {i: (prints[i], expected[i]) for i in prints}
    kept = {r.doc_id for r in drop_near_duplicates(documents(spark, values)).collect()}
    assert kept == set(expected.values())


def near_groups(rng, groups, size):
    out = set()
    for _ in range(groups):
        x = rng.getrandbits(64)
        for _ in range(size):
            y = x
            for b in rng.sample(range(64), rng.randint(0, 3)):
                y ^= 1 << b
            out.add(y - (y >> 63 << 64))
    return sorted(out)


def test_many_small_cells_miss_no_link(spark):
    values = near_groups(random.Random(3), 60, 6)
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = link_fingerprints(frame, 4, cell_rows=25)
    found = {r.node: r.root for r in connected_components(links).collect()}
    unsigned = {v: v % 2 ** 64 for v in values}
    expected = components(unsigned, 4)
    assert {v: found.get(v, v) for v in values} == expected


def test_skipped_tiles_hold_no_close_pair():
    values = np.array(near_groups(random.Random(5), 400, 5), np.int64).view(np.uint64)
    found = {(i, j) for a, b in close_pairs(values, values, 4) for i, j in zip(a.tolist(), b.tolist())}
    distance = np.bitwise_count(values[:, None] ^ values[None, :])
    assert found == set(zip(*(x.tolist() for x in np.nonzero(distance <= 4))))


def test_components_of_chains_stars_and_no_links(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(5, i) for i in range(10, 60)]
    got = connected_components(spark.createDataFrame([*chain, *star, (5, 10), (7, 7)], "a long, b long"))
    assert {r.node: r.root for r in got.collect()} == \
        {**{i: 100 for i in range(100, 161)}, **{i: 5 for i in [5, *range(10, 60)]}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_texts_that_share_an_id_are_judged_separately(spark):
    docs = spark.createDataFrame([(1, "a b c d e"), (5, "a b c d e"), (5, "quite another text of its own")], "doc_id long, text string")
    assert sorted(tuple(r) for r in drop_near_duplicates(docs).collect()) == \
        [(1, "a b c d e"), (5, "quite another text of its own")]


def test_null_ids_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(2, "a b c d e", 1), (2, "a b c d e", 1), (None, "a b c d e", 2)],
                                 "doc_id long, text string, fingerprint int")
    assert {tuple(r)[::2] for r in near_duplicates(docs).collect()} == {(2, 2), (None, 2)}
    assert drop_near_duplicates(docs).count() == 3
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
