"""Exact top-k search against brute force."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from vaxlake.llm.top_search import search_blocks, top_matches


def brute_force(rows, k=20):
    """(query, rank, row, score) of every twentieth id, with Python's whole numbers."""
    whole = [(i, [int(np.floor(64 * x)) for x in v]) for i, v in rows]
    out = []
    for q, a in whole:
        if q % 20 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in whole if i != q and len(a) == len(b))
            out += [(q, place, i, -s) for place, (s, i) in enumerate(scores[:k], 1)]
    return out


def matches(spark, rows, kind="double"):
    table = spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>").selectExpr("*", "'x' as rank", "1 as id", "2 as dims")
    return [tuple(r) for r in top_matches(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()]


@pytest.mark.parametrize("kind", ["float", "double"])
def test_matches_brute_force_with_ties_and_odd_rows(spark, kind):
    rng = np.random.default_rng(1)
    values = rng.normal(size=(900, 8)).astype(np.float32 if kind == "float" else float)
    values[300:600] = values[300]  # copies tie
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(1000, [0.0] * 8), (1020, [1.0, 2.0]), (1021, [-1.0, 0.5])]
    odd = [(2000, None), (2020, []), (2040, [float("nan")] * 8), (2060, [None] + [1.0] * 7), (2080, [float("inf")] * 8)]
    assert matches(spark, rows + odd, kind) == brute_force(rows)


def test_small_and_empty_tables(spark):
    rows = [(20, [1.0, 0.0]), (3, [0.5, 0.5]), (1, [0.5, -0.5])]
    assert matches(spark, rows) == [(20, 1, 1, 2048), (20, 2, 3, 2048)]
    assert matches(spark, rows[:1]) == matches(spark, []) == []


@pytest.mark.parametrize("size", [1, 2 ** 12, 2 ** 24])
def test_clustered_blocks_are_skipped_and_scores_stay_exact(size):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16)) * 30
    rows = np.floor(size * (np.repeat(centres, 100, axis=0) + rng.normal(size=(4000, 16))))
    ids = np.arange(4000)
    best, scored = search_blocks(ids[::20], rows[::20], ids, rows, 20, block_rows=100)
    assert scored < 0.4 * 200 * 40
    found = defaultdict(list)
    for q, i, s in zip(best.query.tolist(), best.row.tolist(), best.score.tolist()):
        found[q].append((-int(s), i))
    whole = rows.astype(np.int64)
    for q in range(200):
        scores = -(whole @ whole[20 * q])
        assert found[q] == sorted((s, i) for i, s in enumerate(scores.tolist()) if i != 20 * q)[:20]
