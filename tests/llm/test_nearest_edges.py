"""Nearest neighbours where collision counting has little to go by: small tables, ties, repeats, odd vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from vaxlake.llm.nearest import count_digits, most_counted, nearest_neighbours


def search(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr(
        "*", "'x' as score", "1 as id", "2 as vector", "3 as rank", "4 as dims")
    return [tuple(r) for r in nearest_neighbours(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()]


def test_ties_and_fewer_rows_than_neighbours(spark):
    rows = [(20, [1.0, 0.0]), (9, [0.5, 0.5]), (4, [0.5, -0.5]), (7, [2.0, 1.0])]
    odd = [(40, None), (60, [0.0, 0.0]), (80, [None, 1.0]), (100, [float("nan"), 1.0]), (120, [float("inf"), 1.0])]
    assert search(spark, rows + odd) == [(20, 1, 7, 2.0), (20, 2, 4, 0.5), (20, 3, 9, 0.5)]
    assert search(spark, rows[:1]) == search(spark, []) == []


def test_repeated_vectors_go_by_id(spark):
    rows = [(i, [3.0, 4.0]) for i in range(1, 61)]
    assert search(spark, rows) == [(q, place, i, 25.0) for q in (20, 40, 60)
                                   for place, i in enumerate([i for i in range(1, 22) if i != q][:20], 1)]


def test_bit_sets_count_like_sums():
    rng = np.random.default_rng(3)
    members = rng.random((65, 5, 640)) < rng.random(640)
    packed = [np.packbits(m, axis=1, bitorder="little").view(np.uint64) for m in members]
    counts = members.sum(axis=0)
    threshold, rows = most_counted(count_digits(packed), 50)
    assert threshold.tolist() == np.sort(counts, axis=1)[:, -50].tolist()
    assert (np.unpackbits(rows.view(np.uint8), axis=1, bitorder="little") == (counts >= threshold[:, None])).all()
