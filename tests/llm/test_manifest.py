"""The dataset manifest against a tree built in plain Python."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from vaxlake.llm.manifest import document_manifest

COLUMNS = ("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars):
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return sha(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def climb(nodes):
    """The root, and for each node its (before, after) siblings on the way up."""
    steps, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, merged = [], []
        for at in range(0, len(nodes), 8):
            run = nodes[at:at + 8]
            for i, below in enumerate(members[at:at + 8]):
                for m in below:
                    steps[m].append(("".join(run[:i]), "".join(run[i + 1:])))
            parents.append(sha(*run))
            merged.append([m for below in members[at:at + 8] for m in below])
        nodes, members = parents, merged
    return nodes[0], steps


def expected(rows):
    trees = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r))):
        trees[r[2]].append(r)
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    below = {n: climb([leaf(*r) for r in trees[n]]) for n in names}
    root, upper = climb([below[n][0] for n in names])
    out = []
    for name, rest in zip(names, upper):
        for r, own in zip(trees[name], below[name][1]):
            steps, text = own + rest, r[1]
            if r[0] is not None and zlib.crc32(str(r[0]).encode()) % 3 == 0 and text is not None:
                text = "".join(c.lower() if c.isascii() else c for c in text)
            node = leaf(r[0], text, *r[2:])
            for before, after in steps:
                node = sha(before, node, after)
            out.append((r[0], leaf(*r), below[name][0], root, sha(*[a + b for a, b in steps]), node, node == root))
    return out


def manifest(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    suspect = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    clashing = docs.selectExpr("*", "'x' as tree", "1 as place", "2 as nodes", "3 as digest", "4 as steps", "5 as root")
    got = document_manifest(clashing, suspect)
    assert tuple(got.columns) == COLUMNS
    return [tuple(r) for r in got.collect()]


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9}, {"en": 8, None: 1}, {"en": 65, "é": 17, "": 2, None: 64, "zz": 1},
                                   {f"l{i}": 2 for i in range(10)}])
def test_proofs_match_a_tree_built_by_hand(spark, sizes):
    rows = [(1000 * k + 7 * i, [None, "", "Ünï Text", "lower", "A" * 50_000][i % 5], lang, None if i % 3 else "s", i)
            for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    assert sorted(manifest(spark, rows)) == sorted(expected(rows))


def test_repeated_rows_and_missing_ids(spark):
    rows = [(4, "Same", "en", "s", 4)] * 11 + [(None, "No id", "en", None, None), (3, "Other", "en", "s", 5), (4, "Twin", "en", "s", 4)]
    assert sorted(manifest(spark, rows), key=str) == sorted(expected(rows), key=str)
    assert manifest(spark, []) == []
