"""Exact top-k search by inner product of whole numbers, a block of rows at a time.

Rows are put in order of their strongest component and cut into blocks. No row
of a block can score more than the sum of the block's largest contributions
per component, so each query visits the blocks in descending order of that sum
and stops as soon as it falls below the query's kth best score so far. Blocks
keep their rows whole (a forward index), so a visited block is scored at once.

Queries and rows meet in a grid of slots, so each task holds a bounded part of
either. How many blocks are skipped depends on the data: many where vectors
form clusters, none where they point evenly in all directions.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaxlake.llm.nearest import vectors_of
from vaxlake.operators.paging import ranked
from vaxlake.sources.tables import read_table

TOP = 20
STEPS = 64
BLOCK_ROWS = 256
ROWS_PER_SLOT = 65_536
QUERIES_PER_SLOT = 8_192
# Fewer slots would leave executors idle.
LEAST_SLOTS = 32

FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def number_type(queries: np.ndarray, rows: np.ndarray) -> type:
    """The fastest number type that holds every possible score exactly."""
    most = queries.shape[1] * float(np.abs(queries).max()) * float(np.abs(rows).max())
    return np.float32 if most < 2 ** 24 else np.float64 if most < 2 ** 53 else np.int64


class BestScores:
    """The ``k`` best rows of each query so far; ties go to the smaller id."""

    def __init__(self, n_queries: int, k: int, lowest: float):
        self.k = k
        self.kth = np.full(n_queries, lowest)
        self.query, self.row = np.empty(0, np.int64), np.empty(0, np.int64)
        self.score = self.kth[:0]

    def add(self, found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
        query, row, score = (np.concatenate(c) for c in zip((self.query, self.row, self.score), *found))
        order = np.lexsort((row, -score, query))
        query, row, score = query[order], row[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = place < self.k
        self.query, self.row, self.score = query[kept], row[kept], score[kept]
        last = place == self.k - 1
        self.kth[query[last]] = score[last]


def search_blocks(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int,
                  block_rows: int = BLOCK_ROWS) -> tuple[BestScores, int]:
    """The best rows of each query, and how many pairs of a query and a block were scored."""
    kind = number_type(queries, rows)
    queries, rows = queries.astype(kind), rows.astype(kind)
    lowest = np.iinfo(kind).min if kind is np.int64 else kind(-np.inf)
    starts = np.arange(0, len(rows), block_rows)
    highest, smallest = np.maximum.reduceat(rows, starts), np.minimum.reduceat(rows, starts)
    bounds = np.maximum(queries, 0) @ highest.T + np.minimum(queries, 0) @ smallest.T
    visits = np.argsort(-bounds, axis=1, kind="stable")
    best, scored = BestScores(len(queries), k, lowest), 0
    for block in visits.T:
        still = np.flatnonzero(bounds[np.arange(len(queries)), block] >= best.kth)
        if not len(still):
            break
        scored += len(still)
        still = still[np.argsort(block[still], kind="stable")]
        found = []
        for group in np.split(still, np.flatnonzero(np.diff(block[still])) + 1):
            at = starts[block[group[0]]]
            own_ids = ids[at:at + block_rows]
            scores = queries[group] @ rows[at:at + block_rows].T
            scores[query_ids[group, None] == own_ids] = lowest
            least = best.kth[group]
            if len(own_ids) > k:
                least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
            which, column = np.nonzero((scores >= least[:, None]) & (scores > lowest))
            found.append((group[which], own_ids[column], scores[which, column]))
        best.add(found)
    return best, scored


def top_rows(query_block: pa.Table, row_block: pa.Table, k: int) -> pa.Table:
    if not (query_block.num_rows and row_block.num_rows):
        return FOUND.empty_table()
    (query_ids, queries), (ids, rows) = vectors_of(query_block), vectors_of(row_block.sort_by("rank"))
    best, _ = search_blocks(query_ids, queries, ids, rows, k)
    return pa.table([query_ids[best.query], best.row, best.score.astype(np.int64)], schema=FOUND)


def top_matches(vectors: DataFrame, is_query: Column, k: int = TOP, steps: int = STEPS) -> DataFrame:
    """For each query row the ``k`` other rows with the largest inner product, ranked from 1, ties to the smaller id.

    Needs ``vec_id`` and ``embedding``; other columns are ignored. Components
    count as ``floor(steps * x)``, and scores must fit 64 bits. Vectors that
    are NULL or hold a NULL or non-finite component take no part; zero vectors
    do. Vectors of different lengths never meet, and empty ones have no match.
    A row is no match of a query with its own ``vec_id``. Repeated rows are
    matches each; a repeated query gets the best ``k`` of all its rows' matches.
    With fewer than ``k`` other rows all are returned.
    """
    vector = F.col("embedding")
    wrong = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("double"))
    rows = vectors.where(vector.isNotNull() & (F.size(vector) > 0) & ~wrong).select(
        F.col("vec_id").cast("long").alias("id"), scaled.alias("vector"), is_query.alias("asks"), F.size(vector).alias("dims"))
    sizes = F.transform("vector", F.abs)
    strongest = F.array_position(sizes, F.array_max(sizes))
    rows = rows.withColumn("strongest", strongest * F.signum(F.get("vector", (strongest - 1).cast("int"))))
    rows = ranked(rows, ["dims"], ("strongest", "id"))
    n_rows, n_queries = rows.agg(F.count(F.lit(1)), F.count(F.when(F.col("asks"), 1))).first()
    per_slot = max(1, min(ROWS_PER_SLOT, math.ceil(n_rows / LEAST_SLOTS)))
    row_slots, query_slots = math.ceil(n_rows / per_slot), max(1, math.ceil(n_queries / QUERIES_PER_SLOT))
    every = lambda slots: F.explode(F.sequence(F.lit(0), F.lit(max(slots - 1, 0))))
    queries = (rows.where("asks").withColumn("query_slot", F.pmod(F.xxhash64("id"), F.lit(query_slots)).cast("int"))
               .withColumn("row_slot", every(row_slots)))
    others = (rows.withColumn("row_slot", F.floor(F.col("rank") / per_slot).cast("int"))
              .withColumn("query_slot", every(query_slots)))
    cell = ["dims", "query_slot", "row_slot"]
    queries = queries.toDF(*queries.columns)  # columns of its own, as both sides come from one table
    found = queries.groupBy(*cell).cogroup(others.groupBy(*cell)).applyInArrow(
        lambda q, r: top_rows(q, r, k), "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_matches_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector, exactly."""
    return top_matches(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)
