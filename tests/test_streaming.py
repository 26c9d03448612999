"""Streaming refine and totals: any batch split, restarts, repeats across batches."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from vaxlake.operators.filters import INGEST_END, INGEST_START
from vaxlake.plans.dashboard import dose_totals
from vaxlake.plans.common import hits_table, silver_table
from vaxlake.streaming.silver_stream import current_silver, current_totals, hits_to_silver_stream
from tests.conftest import normalized


def land_in_order(df, order_col, landing, chunks):
    """Write ``chunks`` files in ``order_col`` order, one after another."""
    bounds = df.select(F.percent_rank().over(Window.orderBy(order_col)).alias("r"),
                       *df.columns)
    for i in range(chunks):
        lo, hi = i / chunks, (i + 1) / chunks
        part = bounds.where((F.col("r") >= lo) & ((F.col("r") < hi) if i < chunks - 1 else F.lit(True)))
        part.drop("r").coalesce(1).write.mode("append").parquet(landing)


def run(spark, schema, landing, start):
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
    start(stream).awaitTermination()


def test_stream_silver_and_totals_survive_restart(spark, data_root, tmp_path):
    hits = hits_table(spark, f"{data_root}/odd")
    # Feed every row twice, the second copy much later, as a refetch would.
    feed = hits.unionByName(hits.withColumn("fetched_at", F.col("fetched_at") + F.expr("INTERVAL 200 DAYS")))
    first, second = feed.where(F.col("fetched_at") < F.lit("2022-06-01")), feed.where(
        F.col("fetched_at") >= F.lit("2022-06-01"))
    landing, silver, totals, ckpt = (str(tmp_path / n) for n in ("landing", "silver", "totals", "ckpt"))
    increments = {totals: lambda added: dose_totals(added, INGEST_START, INGEST_END)}

    def start(stream):
        return hits_to_silver_stream(stream, silver, ckpt, increments=increments)

    land_in_order(first, "fetched_at", landing, 3)
    run(spark, hits.schema, landing, start)
    land_in_order(second, "fetched_at", landing, 2)
    run(spark, hits.schema, landing, start)

    expected = silver_table(spark, f"{data_root}/odd")
    assert normalized(current_silver(spark, silver).collect()) == normalized(expected.collect())
    got_totals = current_totals(spark, totals, ["vacina_descricao_dose"], "quantidade")
    assert normalized(got_totals.collect()) == normalized(
        dose_totals(expected, INGEST_START, INGEST_END).collect())
    batches = spark.read.parquet(silver).select("batch_id").distinct().count()
    assert batches >= 3


def test_compaction_keeps_rows_and_drops_batch_partitions(spark, data_root, tmp_path):
    import datetime as dt
    from vaxlake.operators.merge import compact, merge_batch
    from vaxlake.plans.pipelines import silver_rows
    hits = hits_table(spark, f"{data_root}/sf0.001")
    days = sorted(r[0] for r in hits.select("slice_day").distinct().collect())
    merged = str(tmp_path / "merged")
    for i in range(0, len(days), 30):
        merge_batch(silver_rows(hits.where(F.col("slice_day").isin(days[i:i + 30]))), merged, i)
    out = compact(spark, merged, str(tmp_path / "compact"))
    assert "batch_id" not in out.columns and "app_day" in out.columns
    expected = silver_table(spark, f"{data_root}/sf0.001")
    assert normalized(out.drop("app_day").collect()) == normalized(expected.collect())
    total = out.count()
    one_day = compact(spark, merged, str(tmp_path / "compact"), days=[dt.date(2022, 1, 10)])
    assert one_day.count() == total
