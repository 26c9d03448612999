"""Adding to stored tables never loses rows: reused names, new checkpoints, late and partial days."""

from __future__ import annotations

import datetime as dt
import glob
import json

from pyspark.sql import functions as F

from tests.conftest import normalized
from vaxlake.functions.casts import to_int, to_timestamp_utc
from vaxlake.operators.filters import INGEST_END, INGEST_START
from vaxlake.operators.merge import merge_batch, merged_silver
from vaxlake.plans import pipelines as p
from vaxlake.plans.analytics import late_arrival_lag
from vaxlake.plans.common import STORED_SILVER, hits_table, silver_table
from vaxlake.plans.dashboard import dose_totals, dose_totals_job
from vaxlake.sources.bronze import read_envelopes
from vaxlake.streaming.silver_stream import current_silver, current_totals, hits_to_silver_stream


def halves(hits):
    early = F.pmod(F.xxhash64("hit_id"), F.lit(2)) == 0
    return hits.where(early), hits.where(~early)


def test_a_reused_batch_name_keeps_earlier_rows(spark, data_root, tmp_path):
    hits = hits_table(spark, f"{data_root}/sf0.001")
    for part in halves(hits):
        merge_batch(p.silver_rows(part), str(tmp_path / "silver"), 0)
    assert normalized(merged_silver(spark, str(tmp_path / "silver")).collect()) == normalized(p.silver_rows(hits).collect())
    plan_files = glob.glob(f"{tmp_path}/silver/app_day=*/*/*.parquet")
    days = glob.glob(f"{tmp_path}/silver/app_day=*")
    assert len(plan_files) <= 2 * len(days)


def test_a_new_checkpoint_goes_on_with_silver_and_totals(spark, data_root, tmp_path):
    hits = hits_table(spark, f"{data_root}/sf0.001")
    silver, totals = str(tmp_path / "silver"), str(tmp_path / "totals")
    for i, part in enumerate(halves(hits)):
        part.write.parquet(str(tmp_path / f"landing{i}"))
        stream = spark.readStream.schema(hits.schema).parquet(str(tmp_path / f"landing{i}"))
        hits_to_silver_stream(stream, silver, str(tmp_path / f"checkpoint{i}"), increments={
            totals: lambda added: dose_totals(added, INGEST_START, INGEST_END)}).awaitTermination()
    expected = p.silver_rows(hits)
    assert normalized(current_silver(spark, silver).collect()) == normalized(expected.collect())
    got = current_totals(spark, totals, ["vacina_descricao_dose"], "quantidade")
    assert normalized(got.collect()) == normalized(dose_totals(expected, INGEST_START, INGEST_END).collect())


def test_late_hits_of_a_merged_day_are_loaded(spark, data_root, tmp_path):
    hits = hits_table(spark, f"{data_root}/sf0.001").where(F.col("slice_day") < F.lit("2022-01-04"))
    p.incremental_merge(halves(hits)[0], str(tmp_path / "daily"))
    result = p.incremental_merge(hits, str(tmp_path / "daily"))
    assert normalized(result.collect()) == normalized(p.silver_rows(hits).collect())


def test_the_rest_of_a_day_joins_its_first_part(spark, tmp_path):
    """The hits are made up for this test."""
    def store(*ids):
        rows = [(dt.date(2022, 1, 1), i, 5, json.dumps({"_id": i, "_source": {"document_id": i}, "sort": [5]})) for i in ids]
        hits = spark.createDataFrame(rows, "slice_day date, hit_id string, index_ms long, hit string")
        return sorted(r["hit_id"] for r in p.store_hits(hits, str(tmp_path / "bronze")).collect())
    assert store("a", "b") == ["a", "b"]
    assert store("b", "c") == ["a", "b", "c"]
    assert store("a", "b", "c") == ["a", "b", "c"]


def test_a_range_without_hits_is_empty(spark, tmp_path):
    assert read_envelopes(spark, str(tmp_path / "nothing")).collect() == []


def test_a_trailing_line_break_is_not_a_number_or_time(spark):
    row = spark.createDataFrame([("12\n", "2022-01-03\n")], "a string, b string").select(
        to_int("a"), to_timestamp_utc("b")).first()
    assert tuple(row) == (None, None)


def test_the_largest_lag_stays_negative(spark):
    day = dt.datetime(2022, 1, 2, 12)
    rows = spark.createDataFrame([(day, day - dt.timedelta(hours=12))], "vacina_dataAplicacao timestamp, index_timestamp timestamp")
    assert late_arrival_lag(rows).first()["max_lag_days"] == -1


def test_jobs_read_only_their_columns_of_stored_silver(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    expected = normalized(dose_totals(silver_table(spark, base), INGEST_START, INGEST_END).collect())
    p.hits_to_silver(hits_table(spark, base), str(tmp_path / "silver"))
    spark.conf.set(STORED_SILVER, str(tmp_path / "silver"))
    try:
        job = dose_totals_job(spark, "/no/such/folder")
        assert normalized(job.collect()) == expected
        plan = job._jdf.queryExecution().executedPlan().toString()
        assert "ReadSchema: struct<vacina_descricao_dose:string,vacina_dataAplicacao:timestamp>" in plan
    finally:
        spark.conf.unset(STORED_SILVER)
