"""Removing boilerplate lines that many sites share.

A line's spread is the number of distinct sites (sources) that hold it. It
is estimated with a HyperLogLog sketch per line hash, merged by aggregation;
lines whose estimate lies near the threshold are counted exactly. Of a
boilerplate line only its first occurrence in the corpus stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxlake.llm.shared import checkpointed, documents

MIN_SITES = 10
SKETCH_BITS = 10
# Three standard errors of a sketch with 2**SKETCH_BITS registers.
MARGIN = 3 * 1.04 / 2 ** (SKETCH_BITS / 2)


def document_lines(docs: DataFrame) -> DataFrame:
    """Hash, site and position of every line that isn't blank."""
    lines = docs.select("doc_id", F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("site"),
                        F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    trimmed = F.btrim("line", F.lit(" \t\r\x0b\x0c"))
    return lines.where(trimmed != "").select("doc_id", "site", "line_no", F.xxhash64(trimmed).alias("line_hash"))


def boilerplate_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes of the lines found on at least ``min_sites`` sites, with their first occurrence."""
    lines = document_lines(docs)
    spread = checkpointed(
        lines.groupBy("line_hash").agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"),
            F.min(F.struct("doc_id", "line_no")).alias("first"))
        .where(F.col("sites") >= min_sites * (1 - MARGIN) - 1))
    near = spread.where(F.col("sites") <= min_sites * (1 + MARGIN) + 1)
    # One row per line and site before the join, so that a very common line doesn't pile up in one task.
    exact = (lines.select("line_hash", "site").distinct().join(near.select("line_hash"), "line_hash")
             .groupBy("line_hash").agg(F.count("site").alias("exact_sites")))
    return checkpointed(spread.join(exact, "line_hash", "left")
                        .where(F.coalesce("exact_sites", "sites") >= min_sites).select("line_hash", "first"))


def without_lines(text: Column, cut: Column) -> Column:
    """The text without the lines at the positions in ``cut``, in time proportional to its lines."""
    def joined(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), cut)
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    # As the variable of a function, the lines are split once, not once for each line kept.
    return F.get(F.transform(F.array(F.split(text, "\n")), joined), 0)


def without_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` with repeated boilerplate lines cut out of ``text``, and ``lines_removed`` added.

    Lines are compared without white space at their ends; blank lines stay.
    A NULL source is a site of its own. Every boilerplate line stays where it
    occurs first (smallest ``doc_id``, then position), so no content is lost.
    NULL and empty texts stay as they are. Rows repeated with one ``doc_id``
    are treated alike. A column ``lines_removed`` in ``docs`` is replaced.
    """
    places = document_lines(docs).join(boilerplate_lines(docs, min_sites), "line_hash")
    removed = (places.where(~F.struct("doc_id", "line_no").eqNullSafe(F.col("first")))
               .groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("line_no").alias("_cut")))
    joined = docs.join(removed, F.col("doc_id").eqNullSafe(F.col("_doc")), "left")
    return (joined.withColumn("text", F.when(F.col("_cut").isNull(), F.col("text")).otherwise(without_lines(F.col("text"), F.col("_cut"))))
            .withColumn("lines_removed", F.coalesce(F.size("_cut"), F.lit(0))).drop("_doc", "_cut"))


def line_dedup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without the boilerplate lines that many sources share."""
    docs = documents(spark, base_dir)
    return without_boilerplate(docs).select("doc_id", "source", "text", "lines_removed")
