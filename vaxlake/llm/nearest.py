"""Approximate nearest neighbours by collision counting.

Vectors are projected on single orthogonal directions and sorted along each.
A query opens a window around its own projection in every sorted array; a
vector inside the window collides with the query there. Widening all windows
together (virtual rehashing) raises the counts until enough vectors collide
on most directions; only those that collide most often are verified with the
exact inner product.

Queries and rows meet in a grid of slots, so each task holds a bounded block
of either, whatever their number.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaxlake.sources.tables import read_table

NEIGHBOURS = 20
# Share of the directions on which a vector must collide, and share of a block that must do so before the search ends.
COLLISION_SHARE = 0.7
VERIFIED_SHARE = 0.08
# First half-width of the windows, in units of a direction's share of a unit length, and how fast they widen.
FIRST_WINDOW = 2.0
GROWTH = 1.15
# Short vectors are turned several times, so that there are at least this many directions.
DIRECTIONS = 64
ROWS_PER_SLOT = 16_384
# Fewer slots would leave executors idle; more would only multiply the candidates.
LEAST_SLOTS = 32
QUERIES_PER_SLOT = 4_096
CELLS = 256
QUERIES_AT_ONCE = 32

FOUND = "query_id long, vec_id long, score double"


def count_digits(members: list[np.ndarray]) -> list[np.ndarray]:
    """In how many of the bit sets ``members`` each row is, as one bit set per binary digit, lowest first.

    Bit sets of equal weight are added three at a time, each bit by itself,
    so one machine word counts for 64 rows at once.
    """
    digits = []
    while members:
        carried = []
        while len(members) > 1:
            x, y = members.pop(), members.pop()
            z = members.pop() if members else np.uint64(0)
            either = x ^ y
            members.append(either ^ z)
            carried.append(x & y | either & z)
        digits.append(members[0])
        members = carried
    return digits


def most_counted(digits: list[np.ndarray], wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Per line of the bit sets: the highest threshold that ``wanted`` rows reach, and the rows that reach it."""
    above, level = np.zeros_like(digits[0]), ~np.zeros_like(digits[0])
    threshold = np.zeros(len(above), int)
    for weight, digit in reversed(list(enumerate(digits))):
        upper = above | level & digit
        enough = np.bitwise_count(upper).sum(axis=1, dtype=int) >= wanted
        threshold += enough.astype(int) << weight
        level &= np.where(enough[:, None], digit, ~digit)
        above = np.where(enough[:, None], above, upper)
    return threshold, above | level


class SortedProjections:
    """Unit-scaled vectors sorted along orthogonal directions, each array cut into ``CELLS`` equal runs.

    ``before`` holds, for each direction and run, the bit set of the rows that
    come before the run. The rows of any window are the difference of two.
    """

    def __init__(self, vectors: np.ndarray, seed: int = 23):
        norms = np.linalg.norm(vectors, axis=1)
        # One more coordinate makes all lengths equal, so that nearness and inner product agree.
        rest = np.sqrt(np.maximum(norms.max() ** 2 - norms ** 2, 0))
        n, size = len(vectors), vectors.shape[1] + 1
        turns = np.random.default_rng(seed).normal(size=(math.ceil(DIRECTIONS / size), size, size))
        self.directions = np.concatenate(np.linalg.qr(turns)[0], axis=1)
        projected = np.column_stack([vectors, rest]) / norms.max() @ self.directions
        order = projected.argsort(axis=0)
        firsts = np.arange(CELLS + 1) * n // CELLS
        self.edges = np.take_along_axis(projected, order, 0)[firsts[:-1]]
        self.before = np.empty((size * len(turns), CELLS + 1, math.ceil(n / 64)), np.uint64)
        place, early = np.empty(n, int), np.zeros((CELLS + 1, self.before.shape[2] * 64), bool)
        for direction, bits in enumerate(self.before):
            place[order[:, direction]] = np.arange(n)
            np.less(place, firsts[:, None], out=early[:, :n])
            bits[:] = np.packbits(early, axis=1, bitorder="little").view(np.uint64)

    def colliding(self, queries: np.ndarray, wanted: int) -> np.ndarray:
        """For each query the bit set of at least ``wanted`` rows: those that collide with it most often.

        The windows of a query widen until enough rows collide with it on ``COLLISION_SHARE`` of the directions.
        """
        centres = (queries / np.linalg.norm(queries, axis=1, keepdims=True)) @ self.directions[:-1]
        found = np.empty((len(queries), self.before.shape[2]), np.uint64)
        width, waiting = FIRST_WINDOW / math.sqrt(queries.shape[1]), np.arange(len(queries))
        while len(waiting):
            first, end = (np.stack([np.searchsorted(edges, at) for edges, at in zip(
                self.edges.T, centres[waiting].T + side * width)]) for side in (-1, 1))
            first = np.maximum(first - 1, 0)
            inside = [rows[b] ^ rows[a] for rows, a, b in zip(self.before, first, end)]
            threshold, found[waiting] = most_counted(count_digits(inside), wanted)
            waiting = waiting[threshold < COLLISION_SHARE * len(self.before)]
            width *= GROWTH
        return found


def vectors_of(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = block["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float)
    return block["id"].to_numpy(), values.reshape(block.num_rows, -1)


def nearest_rows(query_block: pa.Table, row_block: pa.Table, k: int) -> pa.Table:
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
    if not (query_block.num_rows and row_block.num_rows):
        return schema.empty_table()
    (query_ids, queries), (ids, vectors) = vectors_of(query_block), vectors_of(row_block)
    index = SortedProjections(vectors)
    wanted = min(len(ids), max(k + 1, math.ceil(VERIFIED_SHARE * len(ids))))
    found = []
    for at in range(0, len(queries), QUERIES_AT_ONCE):
        block = queries[at:at + QUERIES_AT_ONCE]
        for query_id, query, hit in zip(query_ids[at:], block, index.colliding(block, wanted)):
            rows = np.flatnonzero(np.unpackbits(hit.view(np.uint8), count=len(ids), bitorder="little"))
            rows = rows[ids[rows] != query_id]
            scores = vectors.take(rows, axis=0) @ query
            if len(rows) > k:  # all rows that tie with the last place go on to the exact order
                near = scores >= np.partition(scores, -k)[-k]
                rows, scores = rows[near], scores[near]
            best = np.lexsort((ids[rows], -scores))[:k]
            found.append((np.full(len(best), query_id), ids[rows[best]], scores[best]))
    return pa.table([np.concatenate(c) for c in zip(*found)], schema=schema)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not NULL, not zero, every component a finite number."""
    wrong = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~wrong & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """For each query row its ``k`` rows of largest inner product found, ranked from 1, ties to the smaller id.

    Needs ``vec_id`` and ``embedding``; other columns are ignored. Vectors
    that are NULL, zero, or hold a NULL or non-finite component take no part;
    vectors of different lengths never meet. A row is no neighbour of a query
    with its own ``vec_id``. With fewer than ``k`` other rows all are returned.
    Repeated rows are candidates of their own.
    """
    rows = vectors.where(usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"), is_query.alias("asks"),
        F.size("embedding").alias("dims"))
    n_rows, n_queries = rows.agg(F.count(F.lit(1)), F.count(F.when(F.col("asks"), 1))).first()
    row_slots = max(LEAST_SLOTS, math.ceil(n_rows / ROWS_PER_SLOT))
    query_slots = max(1, math.ceil(n_queries / QUERIES_PER_SLOT))
    own = lambda slots: F.pmod(F.xxhash64("id"), F.lit(slots)).cast("int")
    every = lambda slots: F.explode(F.sequence(F.lit(0), F.lit(slots - 1)))
    queries = rows.where("asks").withColumn("query_slot", own(query_slots)).withColumn("row_slot", every(row_slots))
    others = rows.withColumn("row_slot", own(row_slots)).withColumn("query_slot", every(query_slots))
    cell = ["dims", "query_slot", "row_slot"]
    found = queries.groupBy(*cell).cogroup(others.groupBy(*cell)).applyInArrow(
        lambda q, r: nearest_rows(q, r, k), FOUND)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_neighbours(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)
