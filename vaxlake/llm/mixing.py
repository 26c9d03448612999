"""Mixing sources to target weights.

Every source gets a word budget. Its documents are put in a reproducible
random order (a hash of the row), running sums of their word counts are
computed over that order, and the source is cut where its budget is used
up. A budget beyond the source's own size repeats the whole source first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxlake.llm.shared import WORD, checkpointed, documents, with_running_sum

WEIGHT_CYCLE = (3.0, 1.0, 2.0)
MIX_SHARE = 1.5
MAX_COPIES = 2


def word_count(text: Column) -> Column:
    """Words of a text, separated by ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_key(source: Column) -> Column:
    """A key that is never NULL: NULL and the empty source stay apart."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def random_key(columns: Sequence[Column], seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *columns)


def word_budgets(sizes: dict[str, int], weights: dict[str, float], share: float = MIX_SHARE,
                 max_copies: int = MAX_COPIES) -> dict[str, float]:
    """Share out ``share`` of all words by weight, none above ``max_copies`` times its source's size.

    What a full source can't take goes to the others by their weights. A
    source of weight 0 gets nothing.
    """
    left, open_sources, budgets = share * sum(sizes.values()), set(sizes), {}
    while open_sources:
        total = sum(weights[s] for s in open_sources)
        wanted = {s: left * weights[s] / total if total else 0.0 for s in open_sources}
        full = {s for s in open_sources if wanted[s] > max_copies * sizes[s]}
        if not full:
            return budgets | wanted
        budgets |= {s: float(max_copies * sizes[s]) for s in full}
        left -= sum(budgets[s] for s in full)
        open_sources -= full
    return budgets


def cycled_weights(keys: Sequence[str], cycle: Sequence[float] = WEIGHT_CYCLE) -> dict[str, float]:
    """Weights dealt in turn to the sources in code-point order, the NULL source last."""
    ordered = sorted(k for k in keys if k) + [k for k in keys if not k]
    return {k: cycle[i % len(cycle)] for i, k in enumerate(ordered)}


def keyed_sizes(docs: DataFrame, seed: int = 17) -> DataFrame:
    """Identifier, source key, word count and random key of each document, computed once."""
    return checkpointed(docs.select(
        "doc_id", source_key(F.col("source")).alias("source_key"), word_count(F.col("text")).alias("size"),
        random_key([F.col("doc_id"), F.col("text")], seed).alias("order_key")))


def source_cuts(sized: DataFrame, weights: dict[str, float] | None = None, share: float = MIX_SHARE,
                max_copies: int = MAX_COPIES) -> DataFrame:
    """One row per source: its size, target, whole repeats, and the random key up to which it is taken once more.

    ``weights`` maps source keys to weights, so the number of sources is
    bounded by what a caller can write down; only their totals reach the
    driver, and the result is small enough to broadcast. The document in which a budget ends is taken if that brings the
    source closer to its target.
    """
    sizes = {r["source_key"]: r["size"] for r in
             sized.groupBy("source_key").agg(F.sum("size").alias("size")).collect()}
    budgets = word_budgets(sizes, weights or cycled_weights(list(sizes)), share, max_copies)
    plan = []
    for key, size in sizes.items():
        repeats = int(budgets[key] // size) if size else 0
        plan.append((key, size, budgets[key], repeats, budgets[key] - repeats * size))
    targets = sized.sparkSession.createDataFrame(
        plan, "source_key string, source_size long, target double, repeats int, rest double")
    last = (with_running_sum(sized, "source_key", "order_key", "size", "before")
            .join(F.broadcast(targets.select("source_key", "rest")), "source_key")
            .where((F.col("rest") > 0) & (F.col("before") + F.col("size") / 2 <= F.col("rest")))
            .groupBy("source_key").agg(F.max("order_key").alias("last_key")))
    return checkpointed(targets.join(last, "source_key", "left"))


def copies_taken() -> Column:
    return F.col("repeats") + F.when(F.col("order_key") <= F.col("last_key"), 1).otherwise(0)


def mix_documents(docs: DataFrame, weights: dict[str, float] | None = None, share: float = MIX_SHARE,
                  max_copies: int = MAX_COPIES, seed: int = 17) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with the columns of ``docs``.

    Needs ``doc_id``, ``text`` and ``source``; other columns pass through.
    NULL sources form one source of their own; NULL and empty texts have no
    words and cost nothing. Equal rows share one random key and are taken
    alike. An empty table gives an empty mix.
    """
    cuts = source_cuts(keyed_sizes(docs, seed), weights, share, max_copies).select(
        F.col("source_key").alias("_source"), F.struct("repeats", "last_key").alias("_cut"))
    taken = (F.col("_cut.repeats") + F.when(
        random_key([F.col("doc_id"), F.col("text")], seed) <= F.col("_cut.last_key"), 1).otherwise(0))
    return (docs.join(F.broadcast(cuts), source_key(docs["source"]) == F.col("_source"))
            .withColumn("_copy", F.explode(F.sequence(F.lit(0), taken)))
            .where(F.col("_copy") > 0).select(*[docs[f"`{c}`"] for c in docs.columns]))


def source_mix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    sized = keyed_sizes(documents(spark, base_dir))
    return sized.join(F.broadcast(source_cuts(sized)), "source_key").select(
        "doc_id", "size", "source_size", "target", (copies_taken() * F.col("size")).cast("long").alias("taken"))
