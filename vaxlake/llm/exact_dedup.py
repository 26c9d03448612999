"""Exact deduplication by sorting contents.

Texts without their white space are range-partitioned by sampled splitters
and sorted, which puts equal texts next to each other; neighbours are then
compared in full and one row of each run stays. The range key is a short
prefix and a digest, so the splitters stay small however long the texts are.
A text that fills more than a task's share of the rows (seen in a sample) is
spread over several ranges, whose results are combined without the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaxlake.llm.shared import SPACE, checkpointed, documents, shuffle_width

SAMPLED_PER_TASK = 50
SPREAD = 256


def normalised(docs: DataFrame) -> DataFrame:
    """Identifier, code points of the original text, text without white space, and its SHA-256."""
    return docs.select(
        "doc_id", F.coalesce(F.char_length("text"), F.lit(0)).alias("points"),
        F.coalesce(F.regexp_replace("text", SPACE, ""), F.lit("")).alias("content"),
    ).withColumn("text_sha256", F.sha2(F.col("content").cast("binary"), 256))


def frequent_texts(docs: DataFrame, tasks: int) -> list[str]:
    """Digests of texts that hold about a task's share of all rows; at most ``2 * tasks`` of them.

    They only decide how rows are spread, never which rows stay.
    """
    rows = docs.count()
    sample = docs.sample(min(1.0, SAMPLED_PER_TASK * tasks / max(rows, 1)), seed=11)
    return [r["text_sha256"] for r in normalised(sample).groupBy("text_sha256").count()
            .where(F.col("count") > SAMPLED_PER_TASK // 2).collect()]


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """For every row: the row that stays of its group of equal texts, the group's size, and whether it stays itself.

    Texts are equal when they are identical without ASCII white space; NULL
    counts as empty, and all empty texts form one group. The row whose
    original text has the most code points stays, then the smallest
    ``doc_id`` (NULL last). Of rows repeated with one ``doc_id`` a single one
    is marked as kept. Needs ``doc_id`` and ``text``; other columns are ignored.
    """
    tasks = shuffle_width(docs.sparkSession)
    hot = frequent_texts(docs, tasks)
    spread = F.when(F.col("text_sha256").isin(hot), F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD))).otherwise(-1)
    # A constant part would drop out of the window's keys, and Spark would shuffle the texts again.
    keys = ["prefix", "text_sha256", "part"] if hot else ["prefix", "text_sha256"]
    placed = (normalised(docs).withColumn("prefix", F.substring("content", 1, 16)).withColumn("part", spread)
              .repartitionByRange(tasks, *keys))
    order = Window.partitionBy(*keys, "content").orderBy(F.desc("points"), F.asc_nulls_last("doc_id"))
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    runs = checkpointed(placed.select(
        "doc_id", "points", "text_sha256", "part", F.row_number().over(order).alias("place"),
        F.first("doc_id").over(whole).alias("run_keep"), F.count(F.lit(1)).over(whole).alias("run_size")))
    first = F.struct(-F.col("points"), F.col("doc_id").isNull(), F.col("doc_id"))
    spread_groups = (runs.where((F.col("part") >= 0) & (F.col("place") == 1)).groupBy("text_sha256")
                     .agg(F.min(first).alias("best"), F.sum("run_size").alias("all_rows")))
    # At most 2 * tasks texts were spread, so this side is small by construction.
    joined = runs.join(F.broadcast(spread_groups), "text_sha256", "left")
    keep = F.when(F.col("part") >= 0, F.col("best.doc_id")).otherwise(F.col("run_keep"))
    return joined.select(
        "doc_id", keep.alias("keep_id"), F.coalesce("all_rows", "run_size").alias("group_size"),
        ((F.col("place") == 1) & F.col("doc_id").eqNullSafe(keep)).alias("kept"), "text_sha256")


def exact_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose texts are equal up to white space, and the one that stays of each."""
    return duplicate_groups(documents(spark, base_dir))
