"""Near-duplicate detection with SimHash fingerprints and pivot distance tables.

Equal fingerprints are one class from the start. Classes that can lie within
the maximum distance share all bits of some blocks (with ``d`` differing bits
and ``d + 2`` blocks, at least two blocks agree), so they meet in a bucket of
those bits. A bucket too large for one task is split again by more of the
bits. In a bucket each fingerprint has its distances to many reference
fingerprints at hand: two fingerprints whose distances to any reference
differ by more than the maximum cannot be near, and only the pairs left are
compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxlake.llm.components import connected_components
from vaxlake.llm.shared import checkpointed, documents, text_slices, with_group_minimum

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
REFERENCES = 16
# Buckets up to this size compare all their pairs at once; larger ones grow groups outwards instead.
SMALL_BUCKET = 16
# Buckets above this size are split, since one task may have to compare nearly all pairs of a bucket.
LARGEST_BUCKET = 16_384


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the text's word shingles, A-Z in lower case; 0 for a text without words."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    n = max(1, len(tokens) - words + 1)
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[:n].tolist()
    ends = ends[words - 1:].tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 65_536):
        part = hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the fingerprint of each row's whole text, as a signed 64-bit number."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            values = np.array([fingerprint(t, words) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values.view(np.int64))],
                                             ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, bits long")


def signed(mask: int) -> int:
    return (mask ^ (1 << 63)) - (1 << 63)


def block_masks(max_distance: int) -> list[int]:
    """Masks of every two of ``max_distance + 2`` blocks of the 64 bits, as signed numbers."""
    edges = np.linspace(0, 64, max_distance + 3).round().astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [signed(x | y) for x, y in combinations(blocks, 2)]


def free_blocks(fixed: int, max_distance: int) -> list[int]:
    """Masks of ``max_distance + 1`` blocks of the bits outside ``fixed``; near fingerprints agree in one at least."""
    free = [bit for bit in range(64) if not fixed >> bit & 1]
    return [signed(sum(1 << int(bit) for bit in block)) for block in np.array_split(free, max_distance + 1)]


def fingerprint_buckets(classes: DataFrame, max_distance: int = MAX_DISTANCE, largest: int = LARGEST_BUCKET) -> DataFrame:
    """``key`` and ``bits``: buckets of at most ``largest`` distinct fingerprints in which all near ones meet.

    Fingerprints of a bucket agree in its ``fixed`` bits. Each split fixes
    more of them, so it ends: few free bits leave few distinct fingerprints.
    """
    @F.pandas_udf("array<long>")
    def blocks_of(fixed: pd.Series) -> pd.Series:
        return fixed.map({mask: free_blocks(mask, max_distance) for mask in fixed.unique().tolist()})

    masks = F.array(*[F.lit(mask) for mask in block_masks(max_distance)])
    rows = (classes.select("bits", F.explode(masks).alias("fixed"))
            .withColumn("key", F.xxhash64("fixed", F.col("bits").bitwiseAND(F.col("fixed")))))
    done = []
    while True:
        # With no more free bits than the distance, all members are near each other and cost one comparison each.
        large = checkpointed(rows.groupBy("key", "fixed").count().where(
            (F.col("count") > largest) & (F.bit_count("fixed") < 64 - max_distance)).select("key"))
        if large.isEmpty():
            break
        done.append(rows.join(F.broadcast(large), "key", "left_anti").select("key", "bits"))
        rows = checkpointed(rows.join(F.broadcast(large), "key", "left_semi")
                            .select("key", "bits", "fixed", F.explode(blocks_of("fixed")).alias("block"))
                            .select(F.xxhash64("key", "block", F.col("bits").bitwiseAND(F.col("block"))).alias("key"),
                                    "bits", F.col("fixed").bitwiseOR(F.col("block")).alias("fixed")))
    return reduce(DataFrame.union, done, rows.select("key", "bits"))


def grown_links(bits: np.ndarray, table: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect each group within one bucket, found by growing it from its first member.

    Members already reached are not compared with each other, so a dense
    group costs about one comparison per member and yields one link each.
    """
    left, right, unseen = [], [], np.arange(len(bits))
    while len(unseen):
        root, unseen = unseen[0], unseen[1:]
        frontier = [root]
        while frontier and len(unseen):
            at = frontier.pop()
            maybe = (np.abs(table[unseen] - table[at]) <= most).all(axis=1)
            near = maybe.copy()
            near[maybe] = np.bitwise_count(bits[unseen[maybe]] ^ bits[at]) <= most
            found, unseen = unseen[near], unseen[~near]
            frontier += found.tolist()
            left.append(np.full(len(found), bits[root]))
            right.append(bits[found])
    return np.concatenate(left or [bits[:0]]), np.concatenate(right or [bits[:0]])


def near_links(keys: np.ndarray, bits: np.ndarray, most: int) -> pa.RecordBatch:
    """Links within ``most`` bits among fingerprints that share a bucket key; rows come sorted by key."""
    references = np.random.default_rng(5).integers(0, 2 ** 64, REFERENCES, dtype=np.uint64)
    edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]])) if len(keys) else np.zeros(1, int)
    sizes = np.diff(edges)
    shared = np.repeat(sizes > 1, sizes)
    small = np.repeat(sizes <= SMALL_BUCKET, sizes)
    table = np.zeros((len(bits), REFERENCES), np.int8)
    table[shared] = np.bitwise_count(bits[shared, None] ^ references)
    left, right = [bits[:0]], [bits[:0]]
    for step in range(1, min(SMALL_BUCKET, len(keys))):
        a = np.flatnonzero((keys[step:] == keys[:-step]) & small[step:])
        if not len(a):
            break
        a = a[(np.abs(table[a] - table[a + step]) <= most).all(axis=1)]
        a = a[np.bitwise_count(bits[a] ^ bits[a + step]) <= most]
        left.append(bits[a])
        right.append(bits[a + step])
    for at in np.flatnonzero(sizes > SMALL_BUCKET):
        x, y = grown_links(bits[edges[at]:edges[at + 1]], table[edges[at]:edges[at + 1]], most)
        left.append(x)
        right.append(y)
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(v).view(np.int64)) for v in (left, right)], ["a", "b"])


def fingerprint_links(classes: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints (column ``bits``) within ``max_distance`` bits."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            keys, bits = (batch.column(c).to_numpy() for c in ("key", "bits"))
            if not len(keys):
                continue
            cut = int(np.searchsorted(keys, keys[-1]))  # the last bucket may go on in the next batch
            if cut or held and held[-1][0][-1] != keys[0]:
                held.append((keys[:cut], bits[:cut]))
                done, held = held, []
                yield near_links(np.concatenate([k for k, _ in done]),
                                 np.concatenate([b for _, b in done]).view(np.uint64), max_distance)
            held.append((keys[cut:], bits[cut:]))
        if held:
            yield near_links(np.concatenate([k for k, _ in held]),
                             np.concatenate([b for _, b in held]).view(np.uint64), max_distance)

    return (fingerprint_buckets(classes, max_distance).repartition("key")
            .sortWithinPartitions("key").mapInArrow(link, "a long, b long"))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Each row's fingerprint and the smallest ``doc_id`` it reaches over links of at most ``max_distance`` bits.

    Needs ``doc_id`` and ``text``; other columns are ignored. Texts without
    words (NULL, empty, white space) have fingerprint 0 and are linked like
    any other. Repeated rows appear as often as they come. A component in
    which no row has a ``doc_id`` has a NULL ``component_id``.
    """
    marked = checkpointed(fingerprints(docs, words))
    classes = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(classes, max_distance))
    rooted = (classes.join(roots, classes["bits"] == roots["node"], "left")
              .select("bits", "first_id", F.coalesce("root", "bits").alias("root")))
    grouped = with_group_minimum(rooted, "root", "bits", "first_id", "component_id")
    return (marked.join(grouped.select("bits", "component_id"), "bits")
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))


def one_per_group(docs: DataFrame, words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest ``doc_id``.

    Rows without a ``doc_id`` can't be told apart and all stay.
    """
    kept = (near_duplicates(docs, words, max_distance).where("doc_id = component_id")
            .select(F.col("doc_id").alias("_kept")).distinct())
    chosen = docs.join(kept, docs["doc_id"] == F.col("_kept")).drop("_kept").dropDuplicates(["doc_id"])
    return chosen.union(docs.where(F.col("doc_id").isNull()))


def near_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(documents(spark, base_dir))
