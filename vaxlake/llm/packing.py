"""Packing tokenised documents into fixed-length training sequences.

Documents are cut into full sequences and one remainder each. How the
remainders share sequences is a cutting-stock problem over the histogram of
their lengths: a linear program over patterns (sets of lengths that fit one
sequence) whose columns are priced by a knapsack. The rounded patterns are
then dealt to the documents by their rank within each length class. Only the
histogram, which has a fixed number of classes, leaves the executors.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaxlake.llm.shared import checkpointed, documents, text_slices, with_running_sum
from vaxlake.llm.tokens import TokenEncoder

SEQUENCE_LENGTH = 2048
END_ID = 1
# Lengths are rounded up to one of this many classes; the rounding is the packing's main loss.
CLASSES = 256
# The linear program stops within this share of its lower bound.
TOLERANCE = 2e-3

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def token_pieces(docs: DataFrame, vocabulary: str, length: int = SEQUENCE_LENGTH, end_id: int = END_ID) -> DataFrame:
    """Spans of at most ``length`` ids of every document, each document ending in ``end_id``.

    ``vocabulary`` is the path of the rank file ``NAME.tiktoken``; the tokenizer's ``NAME.json`` lies beside it.
    A NULL text counts as empty and gives one piece holding only ``end_id``.
    """
    files = []
    for path in (vocabulary, os.path.splitext(vocabulary)[0] + ".json"):
        with open(path, "rb") as file:
            files.append(file.read())
    shared_files = docs.sparkSession.sparkContext.broadcast(files)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder(*shared_files.value)
        end = end_id.to_bytes(4, "little")
        for batch in text_slices(batches, "text"):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = encoder.encode(text or "") + end
                total = len(ids) // 4
                rows += [(doc_id, at, min(length, total - at), zlib.crc32(ids[4 * at:4 * (at + length)]), total)
                         for at in range(0, total, length)]
            columns = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def best_pattern(values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of items that fits the capacity (knapsack); ``values[i]`` is for size ``i + 1``."""
    best, taken = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    for room in range(1, capacity + 1):
        worth = best[room - 1::-1] + values[:room]
        size = int(worth.argmax()) + 1
        if worth[size - 1] > best[room - 1]:
            best[room], taken[room] = worth[size - 1], size
        else:  # leave one unit of room unused
            best[room] = best[room - 1]
    pattern, room = np.zeros(capacity), capacity
    while room > 0:
        if taken[room]:
            pattern[taken[room] - 1] += 1
        room -= taken[room] or 1
    return float(best[capacity]), pattern


def cutting_patterns(counts: dict[int, int], capacity: int = CLASSES) -> list[tuple[dict[int, int], int]]:
    """Patterns (items per size class) and how often to use each, so that every counted item has a place.

    Solves the linear relaxation by column generation, rounds it down, and
    puts the few items left over into sequences first-fit, largest first.
    """
    sizes = np.array(sorted(c for c, n in counts.items() if n), dtype=int)
    if not len(sizes):
        return []
    demand = np.array([counts[c] for c in sizes], dtype=float)
    columns = np.diag((capacity // sizes).astype(float))
    inverse = np.diag(1 / np.diag(columns))
    uses, bound, values = inverse @ demand, 0.0, np.zeros(capacity)
    while True:
        values[sizes - 1] = inverse.sum(axis=0)
        value, pattern = best_pattern(values, capacity)
        pattern = pattern[sizes - 1]
        bound = max(bound, uses.sum() / value)
        if value <= 1 + 1e-9 or uses.sum() <= bound * (1 + TOLERANCE):
            break
        direction = inverse @ pattern
        leaving = int(np.where(direction > 1e-9, uses / np.maximum(direction, 1e-9), np.inf).argmin())
        step = uses[leaving] / direction[leaving]
        uses -= step * direction
        uses[leaving] = step
        columns[:, leaving] = pattern
        row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, row)
        inverse[leaving] = row
    whole = np.floor(np.maximum(uses, 0) + 1e-6)
    while (columns @ whole > demand).any():  # rounding noise of the solver
        whole[int(np.argmax(np.where(columns[int(np.argmax(columns @ whole - demand))] > 0, whole, -1)))] -= 1
    plan = [({int(s): int(n) for s, n in zip(sizes, columns[:, j]) if n}, int(whole[j]))
            for j in range(len(sizes)) if whole[j]]
    rest = (demand - columns @ whole).round().astype(int)
    room, bins = np.full(int(rest.sum()), capacity), {}
    for size, n in list(zip(sizes, rest))[::-1]:
        for _ in range(n):
            at = int((room >= size).argmax())
            room[at] -= size
            bins.setdefault(at, Counter())[int(size)] += 1
    return plan + [(dict(items), 1) for items in bins.values()]


def sequence_slots(plan: list[tuple[dict[int, int], int]]) -> pd.DataFrame:
    """For each size class, from which rank on its items go to which sequences, and how many to each."""
    used, first, rows = Counter(), 0, []
    for items, times in plan:
        for size, n in items.items():
            rows.append((size, used[size], first, n))
            used[size] += n * times
        first += times
    return pd.DataFrame(rows, columns=["size_class", "rank", "sequence", "each"]).sort_values(["size_class", "rank"])


def pack_documents(docs: DataFrame, vocabulary: str, length: int = SEQUENCE_LENGTH, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document: its span of ids and its sequence and offset there.

    Needs ``doc_id`` and ``text``; other columns are ignored. Every id of
    every row lies in exactly one piece, rows repeated with one ``doc_id``
    included. NULL and empty texts give the end id alone. Pieces fill a
    sequence without gaps from offset 0. An empty table gives no sequence.
    """
    unit = -(-length // CLASSES)
    pieces = checkpointed(token_pieces(docs, vocabulary, length, end_id)
                          .withColumn("size_class", F.ceil(F.col("length") / unit).cast("int"))
                          .withColumn("order_key", F.xxhash64("doc_id", "start", "length", "ids_crc32")))
    counts = {r["size_class"]: r["count"] for r in pieces.groupBy("size_class").count().collect()}
    slots = sequence_slots(cutting_patterns(counts, length // unit))
    starts = slots["size_class"].to_numpy() * 2 ** 48 + slots["rank"].to_numpy()
    ranks, firsts, each = (slots[c].to_numpy() for c in ("rank", "sequence", "each"))

    @F.pandas_udf("long")
    def sequence_of(size_class: pd.Series, rank: pd.Series) -> pd.Series:
        at = np.searchsorted(starts, size_class.to_numpy() * 2 ** 48 + rank.to_numpy(), "right") - 1
        return pd.Series(firsts[at] + (rank.to_numpy() - ranks[at]) // each[at])

    ranked = with_running_sum(pieces.withColumn("one", F.lit(1)), "size_class", "order_key", "one", "rank")
    placed = ranked.withColumn("sequence_id", sequence_of(F.col("size_class").cast("long"), F.col("rank").cast("long")))
    before = (Window.partitionBy("sequence_id").orderBy(F.desc("length"), "order_key")
              .rowsBetween(Window.unboundedPreceding, -1))
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_sequences_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(documents(spark, base_dir), default_vocabulary())
