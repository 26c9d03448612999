"""Keeping silver current from a stream of fetched hits or bronze envelopes.

Each micro-batch is refined to silver rows and merged into the silver table
with ``vaxlake.operators.merge.merge_batch``: rows already present (from any
earlier batch) are skipped, the others are appended. The streaming checkpoint
records which input files each batch read; a batch that is replayed after a
failure adds only what is still missing, so a restart neither loses nor
repeats rows, however late a row arrives. Batches carry the stream's own id,
so a new checkpoint may go on with an existing table. The
silver table itself is the deduplication state: it is partitioned by
application day, so a batch reads back only the days it touches, and no
unbounded state store is kept.

Running totals are kept the same way: each batch writes the totals of the
rows it added to its own partition of an increments table, and the current
totals are the sum over batches, a table of (batches x groups) rows.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vaxlake.operators.merge import BATCH, batch_rows, merge_batch, merged_silver
from vaxlake.operators.nested import envelope_records
from vaxlake.operators.refine import type_records, typed_hits
from vaxlake.schema import SILVER_COLUMNS

Increment = Callable[[DataFrame], DataFrame]


def _start(stream: DataFrame, process, checkpoint: str, available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gives a stream when it creates its checkpoint, kept over restarts."""
    return "stream-" + json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]


def _merging(refine: Callable[[DataFrame], DataFrame], silver_path: str,
             checkpoint: str, increments: dict[str, Increment] | None):
    def process(batch: DataFrame, batch_id: int) -> None:
        name = f"{stream_id(batch.sparkSession, checkpoint)}-{batch_id}"
        days = merge_batch(refine(batch), silver_path, name)
        if not increments:
            return
        added = batch_rows(batch.sparkSession, silver_path, name, days).select(
            *[f"`{c}`" for c in SILVER_COLUMNS])
        for path, increment in increments.items():
            (increment(added).withColumn(BATCH, F.lit(name))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(BATCH).parquet(path))
    return process


def hits_to_silver_stream(hits: DataFrame, silver_path: str, checkpoint: str,
                          increments: dict[str, Increment] | None = None,
                          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start a stream that merges fetched hits into silver (and writes increments)."""
    return _start(hits, _merging(typed_hits, silver_path, checkpoint, increments), checkpoint,
                  available_now, processing_time)


def _envelopes_to_silver(batch: DataFrame) -> DataFrame:
    return type_records(envelope_records(batch))


def bronze_to_silver_stream(envelopes: DataFrame, silver_path: str, checkpoint: str,
                            available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start a stream that refines new bronze envelopes (``id`` lists) into silver."""
    return _start(envelopes, _merging(_envelopes_to_silver, silver_path, checkpoint, None), checkpoint,
                  available_now, processing_time)


def current_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    return merged_silver(spark, silver_path)


def current_totals(spark: SparkSession, increments_path: str, keys: list[str], value: str) -> DataFrame:
    """Sum the per-batch increments into the current totals."""
    inc = spark.read.parquet(increments_path)
    return inc.groupBy(*keys).agg(F.sum(value).cast("long").alias(value))
