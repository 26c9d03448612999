"""Helpers that several corpus operators use: checkpoints, Arrow text batches, distributed running sums."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaxlake.session import checkpoint_dir, new_work_dir
from vaxlake.sources.tables import read_table

# The white space that separates words: the ASCII space and the controls tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents")


def checkpointed(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into the shared checkpoint folder and cut their lineage there."""
    checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once into a Parquet table in the shared folder; smaller than a checkpoint where values repeat."""
    path = new_work_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def shuffle_width(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def crc_bucket(doc_id: Column, modulus: int) -> Column:
    """Remainder of the CRC-32 of the identifier's text, for reproducible splits; 0 for a NULL identifier."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % modulus, F.lit(0))


def text_slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 8_000_000
                ) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``max_bytes`` of text (one longer text stays whole)."""
    for batch in batches:
        start, held = 0, 0
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        for i, size in enumerate(sizes):
            if i > start and held + size > max_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if batch.num_rows > start:
            yield batch.slice(start)


def with_running_sum(rows: DataFrame, group: str, order_key: str, value: str, out: str,
                     ranges: int = 256) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows before this one in its group.

    Rows are ordered by ``order_key``, a 64-bit hash, so equal slices of the
    hash range hold about equally many rows and need no sampling. Each
    (group, slice) is sorted by itself and shifted by the total of the
    slices before it: no task ever holds a whole group. Rows that tie on the
    key follow each other in any order. ``group`` must not be NULL.
    """
    sliced = rows.withColumn("_range", F.floor(F.col(order_key) / F.lit(2.0 ** 64 / ranges)).cast("int"))
    totals = sliced.groupBy(F.col(group).alias("_group"), F.col("_range").alias("_slice")).agg(
        F.sum(value).alias("_total"))
    earlier = Window.partitionBy("_group").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_group", "_slice", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(group, "_range").orderBy(order_key).rowsBetween(Window.unboundedPreceding, -1)
    local = sliced.withColumn("_local", F.coalesce(F.sum(value).over(within), F.lit(0)))
    return (local.join(offsets, (F.col(group) == F.col("_group")) & (F.col("_range") == F.col("_slice")))
            .withColumn(out, F.col("_local") + F.col("_before"))
            .drop("_range", "_local", "_group", "_slice", "_before"))


def with_group_minimum(rows: DataFrame, group: str, member: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the smallest ``value`` in the row's ``group``. No task ever holds a whole group.

    Groups are cut into parts by the hash of ``member``. The minima of a
    group's parts are compared with each other and joined back by part.
    """
    width = shuffle_width(rows.sparkSession)
    parted = rows.withColumn("_part", F.pmod(F.xxhash64(member), F.lit(width)))
    minima = parted.groupBy(group, "_part").agg(F.min(value).alias("_least")).select(
        group, "_part", F.min("_least").over(Window.partitionBy(group)).alias(out))
    return parted.join(minima, [group, "_part"]).drop("_part")
