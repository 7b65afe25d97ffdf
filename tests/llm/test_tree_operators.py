"""Manifests, near vectors and conversation tries on small rows made up here, against plain Python versions."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from itertools import groupby

import numpy as np
import pytest

from paidlens.llm import conversation_trie as tries
from paidlens.llm import near_vectors
from paidlens.llm.manifest import folded, prove_rows, row_digest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def top_of(digests: list[str]) -> str:
    while len(digests) > 1:
        digests = [sha("".join(digests[k:k + 3])) for k in range(0, len(digests), 3)]
    return digests[0]


def test_manifest_equals_plain_tree(spark):
    sizes = {None: 1, "": 3, "b": 4, "é": 28, "a": 2200}  # the largest takes two passes
    rows = [(k, source, "x" * (k % 7) if k % 5 else None, "old", k)
            for source, n in sizes.items() for k in random.Random(n).sample(range(10_000), n)]
    rows += rows[:5] + [(None, "b", "y", "old", 0)]  # repeated rows, and one without an id
    table = spark.createDataFrame(rows, "doc_id long, source string, text string, root string, tree long")
    leaves = table.withColumn("leaf", row_digest(["doc_id", "source", "text"]))
    proven = prove_rows(leaves)
    assert proven.columns == ["doc_id", "source", "text", "tree", "leaf", "subroot", "root", "proof"]
    found = proven.withColumn("again", folded("leaf")).collect()

    def leaf(row):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))

    rows.sort(key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf(r)))
    subroots = {source: top_of([leaf(r) for r in some]) for source, some in groupby(rows, key=lambda r: r[1])}
    root = top_of(list(subroots.values()))
    assert sorted(r["leaf"] for r in found) == sorted(map(leaf, rows))
    assert all(r["leaf"] == leaf(r) and r["subroot"] == subroots[r["source"]] and r["root"] == r["again"] == root
               for r in found)


def test_manifest_of_one_row_and_of_none(spark):
    one = spark.createDataFrame([(1, None, "a" * 64)], "doc_id long, source string, leaf string")
    row = prove_rows(one).first()
    assert row["root"] == row["subroot"] == row["leaf"] == "a" * 64 and row["proof"] == []
    assert prove_rows(one.limit(0)).count() == 0


def linked_vectors(rows, threshold):
    """For each row the number of its links and the least id that they lead to."""
    def usable(row):
        return row[2] is not None and row[1] and None not in row[1] and np.isfinite(row[1]).all() and np.any(row[1])

    links = defaultdict(set)
    for i, a in enumerate(rows):
        for j, b in enumerate(rows[:i]):
            if usable(a) and usable(b) and a[2] == b[2] and len(a[1]) == len(b[1]):
                x, y = np.array(a[1], np.float32).astype(float), np.array(b[1], np.float32).astype(float)
                if x @ y >= threshold * np.linalg.norm(x) * np.linalg.norm(y):
                    links[i].add(j)
                    links[j].add(i)
    out = {}
    for i, row in enumerate(rows):
        seen, new = {i}, [i]
        for k in new:
            new += links[k] - seen
            seen |= links[k]
        out[row[0]] = len(links[i]), min(rows[k][0] for k in seen)
    return out


@pytest.mark.parametrize("share", [1024, 8])  # the second deals large cells in shares
def test_near_vectors_equal_brute_force(spark, monkeypatch, share):
    monkeypatch.setattr(near_vectors, "SHARE", share)
    pick = np.random.default_rng(3)
    rows, centre = [], pick.normal(size=32)
    for k in range(150):
        vector = pick.normal(size=32) if k % 3 else centre + pick.normal(size=32) * pick.choice([0.0, 0.05, 0.15, 0.3])
        rows.append((k, (vector * pick.choice([0.001, 1, 1000])).tolist(), int(k % 4 == 0)))
    rows += [(200 + k, rows[3][1], rows[3][2]) for k in range(5)]
    rows += [(300, None, 0), (301, [], 0), (302, [0.0] * 32, 0), (303, [float("nan")] * 32, 0), (304, rows[0][1], None),
             (305, [float("inf")] * 32, 0), (306, [None] * 32, 0), (307, rows[0][1][:9], 1), (308, rows[0][1][:9], 1), (-1, [1.0], 0)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, node string")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors.near_vector_classes(table).collect()}
    assert found == linked_vectors(rows, 0.98)
    assert max(n for n, _ in found.values()) > 20
    assert near_vectors.near_vector_classes(table.limit(0)).count() == 0


def test_estimates_are_unbiased_and_bounds_hold():
    pick = np.random.default_rng(5)
    x = pick.normal(size=(2000, 64))
    y = x + pick.normal(size=x.shape)
    cosines = (x * y).sum(1) / np.linalg.norm(x, axis=1) / np.linalg.norm(y, axis=1)
    codes, factors = near_vectors.binary_codes(y)
    signs = np.unpackbits(codes, axis=1, count=64) * 2.0 - 1
    estimates = (near_vectors.rotated(x) * signs).sum(1) / 8 / factors
    assert abs((estimates - cosines).mean()) < 0.01 and np.abs(estimates - cosines).max() < 0.5
    own = near_vectors.binary_codes(x)[1]
    for k in range(0, 2000, 100):
        assert near_vectors.hopeful(near_vectors.rotated(x[k:k + 1]), codes[k:k + 1], factors[k:k + 1], own[k:k + 1], cosines[k]).all()
    assert near_vectors.hopeful(near_vectors.rotated(x[:50]), *near_vectors.binary_codes(x[50:99]), own[:50], 0.98).mean() < 0.01


def test_centroid_sums_equal_plain_sums():
    for seed in range(60):
        pick = random.Random(seed)
        n = pick.randint(1, 80)
        parent = [pick.choice([-1, *range(max(0, k - pick.choice([1, 5, 80])), k)]) if k else -1 for k in range(n)]
        values = [(pick.randint(0, 9), pick.randint(0, 9)) for _ in range(n)]
        weight, sums = [pick.randint(1, 5) for _ in range(n)], [list(v) for v in values]
        for k in reversed(range(n)):
            if parent[k] >= 0:
                weight[parent[k]] += weight[k]
                sums[parent[k]] = [a + b for a, b in zip(sums[parent[k]], sums[k])]
        assert tries.roll_up(parent, weight, values) == [tuple(s) for s in sums]


def plain_trie(conversations):
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows = set()
    for node, ids in members.items():
        below = [x for x in members if x[:len(node)] == node]
        children = [x for x in below if len(x) == len(node) + 1]
        leaves = [x for x in below if not any(y[:-1] == x for y in below if y)]
        ends = ",".join(str(c) for c in ids if len(conversations[c]) == len(node))
        rows.add((ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), len(children), len(leaves),
                  sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x), sha(ends)))
    return rows


@pytest.mark.parametrize("cut", [12, 2])  # the second cuts the tree into many components
def test_trie_equals_plain_version(spark, monkeypatch, cut):
    monkeypatch.setattr(tries, "CUT_BITS", cut)
    pick = random.Random(7)
    said = [("user", ""), ("user", "hé"), ("", "hi"), ("assistant", "well")]  # made-up turns
    conversations = {k * 7 - 50: [pick.choice(said[:pick.randint(1, 4)]) for _ in range(pick.randint(1, 6))] for k in range(80)}
    conversations[5000] = [said[1]] * 300
    conversations |= {3000 + k: [] for k in range(3)} | {2000 + k: conversations[-50] for k in range(40)}
    rows = [(c, k or None, role or None, text or None, "x") for c, turns in conversations.items()
            for k, (role, text) in enumerate(turns)] + [(None, 0, "user", "lost", "x")]
    pick.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, member string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = [tuple(r) for r in tries.conversation_trie(table, ids).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_trie(conversations)


def test_trie_without_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert tries.conversation_trie(none).count() == 0
    alone = tries.conversation_trie(none, spark.createDataFrame([(4,), (2,)], "conv_id long")).collect()
    assert [tuple(r) for r in alone] == [(2, 0, None, 2, 0, 1, 0, sha("2,4"))]
