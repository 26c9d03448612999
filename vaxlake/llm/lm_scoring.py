"""Scoring texts with a bigram language model smoothed by deleted interpolation.

The probability of a word mixes three estimates: its relative frequency
after the previous word, its relative frequency overall, and a uniform one.
The mixture weights depend on how often the previous word was seen (in
buckets of powers of two) and are learned by expectation-maximisation on
held-out documents, whose own counts are deleted from the corpus counts.

Counts travel by blocks of documents: each block asks once for each distinct
n-gram it holds, so a frequent word costs one number per block, not one row
per occurrence, and no task ever needs the whole table of counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxlake.llm.shared import checkpointed, crc_bucket, documents, shuffle_width, text_slices

BLOCK_WORDS = 1_000_000
# One learning document in this many serves to learn the mixture weights.
HELD_OUT_EVERY = 16
BUCKETS = 48
EM_ROUNDS = 10
# The corpus counts are added up in parts of the key range, one for this many blocks, so that a part fits a task.
BLOCKS_PER_PART = 2
# Keys of the end of a text and of the context before its first word; even keys are words, odd ones word pairs.
END, START = np.uint64(0x51A7E0DD5EED0002), np.uint64(0x51A7E0DD5EED0004)

BLOCK = ("block long, held boolean, doc_ids array<long>, lengths binary, learned binary, "
         "vocabulary binary, body binary, tokens long")
REQUEST = "part int, block long, held boolean, keys binary, counts binary"
REPLY = "part int, block long, held boolean, totals binary, n_types long"
SCORES = ("doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def packed(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes(), 1)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def arrow_schema(text: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary(),
             "double": pa.float64(), "array<long>": pa.list_(pa.int64())}
    return pa.schema([(n, kinds[k]) for n, k in (field.split(" ") for field in text.split(", "))])


def block_row(number: int, held: bool, docs: list[tuple]) -> tuple:
    """Documents as indexes into the block's own vocabulary, frequent words first; every text ends in index 0."""
    words = [w for _, _, text in docs for w in text]
    counts: dict[bytes, int] = {}
    for w in words:
        counts[w] = counts.get(w, 0) + 1
    ranked = sorted(counts, key=counts.__getitem__, reverse=True)
    index = {w: i + 2 for i, w in enumerate(ranked)}
    vocabulary = np.fromiter(map(xxhash.xxh64_intdigest, ranked), np.uint64, len(ranked)) & ~np.uint64(1)
    lengths = np.array([len(text) + 1 for _, _, text in docs], np.int64)
    ends = np.cumsum(lengths) - 1
    body = np.zeros(int(lengths.sum()), np.uint32)
    inside = np.ones(len(body), bool)
    inside[ends] = False
    body[inside] = np.fromiter(map(index.__getitem__, words), np.uint32, len(words))
    learned = np.array([learn for _, learn, _ in docs], bool)
    return (number, held, [i for i, _, _ in docs], lengths.tobytes(), learned.tobytes(),
            np.concatenate([[END, START], vocabulary]).tobytes(), packed(body), int(lengths[learned].sum()))


def word_blocks(docs: DataFrame, learn: Column) -> DataFrame:
    """All texts as blocks of about ``BLOCK_WORDS`` words; held-out documents form blocks of their own."""
    schema = arrow_schema(BLOCK)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        open_blocks, sizes = {False: [], True: []}, {False: 0, True: 0}
        for batch in text_slices(batches, "text"):
            for doc_id, text, learned, held in zip(*(c.to_pylist() for c in batch.columns)):
                words = (text or "").encode().lower().split()
                open_blocks[held].append((doc_id, learned, words))
                sizes[held] += len(words) + 1
                if sizes[held] >= BLOCK_WORDS:
                    yield table([block_row(number, held, open_blocks[held])], schema)
                    number, open_blocks[held], sizes[held] = number + 1, [], 0
        for held, rest in open_blocks.items():
            if rest:
                yield table([block_row(number, held, rest)], schema)
                number += 1

    held = learn & (F.pmod(F.xxhash64(F.lit(7), "doc_id"), F.lit(HELD_OUT_EVERY)) == 0)
    return docs.select(F.col("doc_id").cast("long"), "text", learn.alias("learned"), held.alias("held")
                       ).mapInArrow(encode, BLOCK)


class Block:
    """The tokens of a block with their contexts, and the sorted keys of all its n-grams."""

    def __init__(self, lengths: bytes, learned: bytes, vocabulary: bytes, body: bytes):
        self.lengths = np.frombuffer(lengths, np.int64)
        self.doc = np.repeat(np.arange(len(self.lengths)), self.lengths)
        self.learned = np.frombuffer(learned, bool)
        words = np.frombuffer(vocabulary, np.uint64)
        token = unpacked(body, np.uint32)
        context = np.concatenate([[0], token[:-1]])
        context[context == 0] = 1
        mixed = words * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(31)
        pairs, pair = np.unique((mixed[context] + words[token]) | np.uint64(1), return_inverse=True)
        self.keys = np.concatenate([words, pairs])
        order = np.argsort(self.keys, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.keys = self.keys[order]
        # Where each token, its context and their pair stand among the keys.
        self.token, self.context, self.pair = place[token], place[context], place[len(words) + pair]

    def counts(self) -> np.ndarray:
        """How often each n-gram occurs in the block's learning documents."""
        use = self.learned[self.doc]
        counts = np.bincount(self.token[use], minlength=len(self.keys)) + np.bincount(
            self.pair[use], minlength=len(self.keys))
        counts[np.searchsorted(self.keys, START)] = self.learned.sum()
        return counts.astype(np.uint32)

    def own_counts(self, places: np.ndarray) -> np.ndarray:
        """For each token, how often the n-gram at its place occurs in the same document."""
        _, which, n = np.unique(self.doc * len(self.keys) + places, return_inverse=True, return_counts=True)
        return n[which]


def corpus_totals(blocks: DataFrame) -> DataFrame:
    """For every block, the corpus counts of its n-grams, in key order within each part of the key range."""
    parts = max(2 * shuffle_width(blocks.sparkSession), blocks.count() // BLOCKS_PER_PART)
    edges = np.arange(1, parts, dtype=np.uint64) * np.uint64(2 ** 64 // parts)
    request, reply = arrow_schema(REQUEST), arrow_schema(REPLY)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row["lengths"], row["learned"], row["vocabulary"], row["body"])
                counts = block.counts()
                cuts = [0, *np.searchsorted(block.keys, edges).tolist(), len(block.keys)]
                yield table([(p, row["block"], row["held"], block.keys[a:b].tobytes(), packed(counts[a:b]))
                             for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a], request)

    def add_up(part: pa.Table) -> pa.Table:
        asked = [np.frombuffer(k, np.uint64) for k in part["keys"].to_pylist()]
        distinct, which = np.unique(np.concatenate(asked), return_inverse=True)
        counts = np.concatenate([unpacked(c, np.uint32) for c in part["counts"].to_pylist()])
        totals = np.bincount(which, counts, len(distinct)).astype(np.int64)
        types = int(((totals > 0) & (distinct & np.uint64(1) == 0) & (distinct != START)).sum())
        replies = np.split(totals[which], np.cumsum([len(k) for k in asked])[:-1])
        rows = [(p, b, h, packed(r), types * (i == 0)) for i, (p, b, h, r) in enumerate(zip(
            part["part"].to_pylist(), part["block"].to_pylist(), part["held"].to_pylist(), replies))]
        return pa.Table.from_batches([table(rows, reply)])

    narrow = blocks.select("block", "held", "lengths", "learned", "vocabulary", "body")
    return narrow.mapInArrow(ask, REQUEST).groupBy("part").applyInArrow(add_up, REPLY)


def counted(block_rows: pa.Table, replies: pa.Table) -> tuple[dict, Block, np.ndarray]:
    row = block_rows.to_pylist()[0]
    block = Block(row["lengths"], row["learned"], row["vocabulary"], row["body"])
    ordered = replies.sort_by("part")["totals"].to_pylist()
    return row, block, np.concatenate([unpacked(t, np.int64) for t in ordered])


def estimates(pair: np.ndarray, context: np.ndarray, token: np.ndarray, n_tokens: int, n_types: int) -> np.ndarray:
    """Relative frequency after the context, overall relative frequency, and the uniform estimate."""
    return np.stack([pair / np.maximum(context, 1), token / max(n_tokens, 1),
                     np.full(len(token), 1 / (n_types + 1))], axis=1)


def bucket(context: np.ndarray) -> np.ndarray:
    """0 for a context never seen, else one more than the power of two its count reaches."""
    return np.frexp(context.astype(float))[1]


def mixture_weights(blocks: DataFrame, totals: DataFrame, n_tokens: int, n_types: int) -> np.ndarray:
    """Weights of the three estimates for each bucket, by expectation-maximisation on the held-out documents."""
    def deleted(block_rows: pa.Table, replies: pa.Table) -> pa.Table:
        _, block, total = counted(block_rows, replies)
        starts = block.context == np.searchsorted(block.keys, START)
        own = np.where(starts, 1, block.own_counts(block.context))
        context = total[block.context] - own
        three = estimates(total[block.pair] - block.own_counts(block.pair), context,
                          total[block.token] - block.own_counts(block.token), n_tokens, n_types)
        return pa.table({"buckets": [packed(bucket(context).astype(np.uint8))],
                         "estimates": [packed(three.astype(np.float32))]})

    evidence = checkpointed(blocks.where("held").groupBy("block").cogroup(totals.where("held").groupBy("block"))
                            .applyInArrow(deleted, "buckets binary, estimates binary"))
    weights = np.full((BUCKETS, 3), 1 / 3)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share = np.zeros((BUCKETS, 3))
        for batch in batches:
            for row in batch.to_pylist():
                at = unpacked(row["buckets"], np.uint8)
                parts = unpacked(row["estimates"], np.float32).reshape(-1, 3) * weights[at]
                parts /= parts.sum(axis=1, keepdims=True)
                share += np.stack([np.bincount(at, parts[:, i], BUCKETS) for i in range(3)], axis=1)
        yield pa.RecordBatch.from_pydict({"bucket": np.repeat(np.arange(BUCKETS), 3), "estimate": np.tile(np.arange(3), BUCKETS),
                                          "share": share.ravel()})

    for _ in range(EM_ROUNDS):
        rows = (evidence.mapInArrow(expect, "bucket long, estimate long, share double")
                .groupBy("bucket", "estimate").agg(F.sum("share").alias("share")).collect())
        share = np.zeros((BUCKETS, 3))
        for r in rows:
            share[r["bucket"], r["estimate"]] = r["share"]
        share += 1e-3 + share.sum(axis=0) / max(share.sum(), 1)  # rare buckets lean on the overall weights
        weights = share / share.sum(axis=1, keepdims=True)
    weights[0] = [0, *(weights[0, 1:] / weights[0, 1:].sum())]
    return weights


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Log10 probability of every text under the model learned from the rows where ``learn`` holds.

    Needs ``doc_id`` and ``text``; other columns are ignored. Words are
    separated by ASCII white space, A-Z in lower case, and an end token
    closes every text; NULL counts as empty. ``base_score`` is the same
    text's score under add-one word frequencies. Repeated rows are scored,
    and counted, as often as they come. If nothing is learned, every word
    has probability 1.
    """
    blocks = checkpointed(word_blocks(docs, learn))
    totals = checkpointed(corpus_totals(blocks))
    n_tokens = blocks.agg(F.sum("tokens")).first()[0] or 0
    n_types = totals.agg(F.sum("n_types")).first()[0] or 0
    weights = mixture_weights(blocks, totals, n_tokens, n_types) if n_tokens else np.tile([0.0, 0.0, 1.0], (BUCKETS, 1))
    schema = arrow_schema(SCORES)

    def score(block_rows: pa.Table, replies: pa.Table) -> pa.Table:
        row, block, total = counted(block_rows, replies)
        token, context = total[block.token], total[block.context]
        base = np.log10((token + 1) / (n_tokens + n_types + 1))
        mixed = np.log10((estimates(total[block.pair], context, token, n_tokens, n_types)
                          * weights[bucket(context)]).sum(axis=1))
        known, base, mixed = (np.bincount(block.doc, v, len(block.lengths)) for v in (token > 0, base, mixed))
        return pa.table([row["doc_ids"], block.lengths, known.astype(np.int64),
                         np.full(len(known), n_tokens, np.int64), base, mixed], schema=schema)

    return blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(score, SCORES)


def language_model_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language-model score of every document; a seventh of the documents is held out from learning."""
    held_out = crc_bucket(F.col("doc_id"), 7) == 2
    return score_texts(documents(spark, base_dir), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
