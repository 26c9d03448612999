"""A live per-day view of search-source health, from the stream of responses.

A stateful streaming aggregation: its state is one row per day slice, so it
stays small however many responses arrive. Each trigger writes the whole
current view (complete mode) to a Parquet folder, replacing the previous
one; the checkpoint holds the state across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vaxlake.plans.ingest import classify_responses


def ingest_health(responses: DataFrame) -> DataFrame:
    """Per day slice: responses, errors, hits received and the last receive time."""
    classified = classify_responses(responses)
    return classified.groupBy("slice_day").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(~F.col("good"), True)).alias("errors"),
        F.coalesce(F.sum(F.when(F.col("good"), F.size("raw_hits"))), F.lit(0)).cast("long").alias("hits"),
        # Receive times are stored without a zone; they are UTC, read in the UTC session.
        F.max(F.col("received_at").cast("timestamp")).alias("last_received_at"))


def ingest_monitor_stream(responses: DataFrame, view_path: str, checkpoint: str,
                          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    def publish(view: DataFrame, batch_id: int) -> None:
        view.write.mode("overwrite").parquet(view_path)

    writer = (ingest_health(responses).writeStream.outputMode("complete")
              .foreachBatch(publish).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
