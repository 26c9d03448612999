"""Bronze and silver pipelines: file layout, lossless round trips, reruns, catalog."""

import glob
import gzip
import json
import os

from pyspark.sql import functions as F

from vaxlake.operators.merge import merge_batch, merged_silver
from vaxlake.plans import pipelines as p
from vaxlake.plans.common import hits_table, silver_table
from vaxlake.sources.bronze import read_envelopes
from vaxlake.sources.silver import register_table
from tests.conftest import normalized


def files_under(path):
    return sorted(os.path.relpath(f, path) for f in glob.glob(f"{path}/**/*.gz", recursive=True))


def test_round_trip_is_lossless_at_any_page_size(spark, data_root, tmp_path):
    hits = hits_table(spark, f"{data_root}/sf0.001")
    expected = normalized(hits.select("slice_day", "hit_id", "source.*").distinct().collect())
    for size in (1, 7, 500):
        got = p.bronze_round_trip(hits, str(tmp_path / f"b{size}"), size).collect()
        assert normalized(got) == expected


def test_bronze_files_are_one_page_each_with_nulls_kept(spark, data_root, tmp_path):
    hits = hits_table(spark, f"{data_root}/sf0.001")
    path = str(tmp_path / "bronze")
    p.bronze_round_trip(hits, path, 50)
    files = files_under(path)
    assert files and all(f.startswith("date=") for f in files)
    with gzip.open(os.path.join(path, files[0]), "rt") as f:
        lines = f.read().splitlines()
    envelope = json.loads(lines[0])
    assert len(lines) == 1 and 1 <= len(envelope["id"]) <= 50
    assert all(isinstance(h, dict) and "dt_deleted" in h["_source"] for h in envelope["id"])
    records = p.bronze_records(spark, path)
    assert records.count() == records.distinct().count()


def test_backfill_rerun_leaves_the_same_files(spark, data_root, tmp_path):
    responses = spark.read.parquet(f"{data_root}/sf0.01/search_responses.parquet")
    path = str(tmp_path / "bronze")
    first = normalized(p.backfill(responses, path).collect())
    files = files_under(path)
    contents = {f: gzip.open(os.path.join(path, f)).read() for f in files}
    second = normalized(p.backfill(responses, path).collect())
    assert first == second
    rerun = {f: gzip.open(os.path.join(path, f)).read() for f in files_under(path)}
    assert sorted(contents.values()) == sorted(rerun.values())
    keys = [(r["slice_day"], r["hit_id"]) for r in p.stored_hits(spark, path).collect()]
    assert len(keys) == len(set(keys))


def test_bronze_to_silver_reads_both_shapes_from_files(spark, tmp_path):
    # Made-up hits: a flat first page and a later file nesting its page in element 0.
    def h(doc):
        return {"_id": doc, "_source": {"document_id": doc, "vacina_lote": "L[1]"}, "sort": [1]}
    day = tmp_path / "bronze" / "date=2022-01-01"
    day.mkdir(parents=True)
    with gzip.open(day / "a.json.gz", "wt") as f:
        f.write(json.dumps({"id": [h("d1"), h("d2"), h("d3")]}))
    with gzip.open(day / "b.json.gz", "wt") as f:
        f.write(json.dumps({"id": [[h("d4"), h("d5"), h("d6")], h("d2"), h("d3")]}))
    envelopes = read_envelopes(spark, str(tmp_path / "bronze"))
    assert envelopes.select("slice_day").distinct().first()[0].isoformat() == "2022-01-01"
    silver = p.bronze_to_silver(spark, str(tmp_path / "bronze"), str(tmp_path / "silver"))
    assert sorted(r[0] for r in silver.select("document_id").collect()) == ["d1", "d2", "d3", "d4", "d5", "d6"]
    assert {r[0] for r in silver.select("vacina_lote").collect()} == {"L[1]"}


def test_merge_is_idempotent_and_order_free(spark, data_root, tmp_path):
    hits = hits_table(spark, f"{data_root}/sf0.001")
    expected = normalized(silver_table(spark, f"{data_root}/sf0.001").collect())
    days = sorted(r[0] for r in hits.select("slice_day").distinct().collect())
    path = str(tmp_path / "merged")
    groups = [days[i:i + 9] for i in range(0, len(days), 9)]
    # Newest days first; then replay two batches under their own ids and
    # load one group again under a new id: neither may add rows.
    plan = [(i, g) for i, g in reversed(list(enumerate(groups)))] + [(0, groups[0]), (1, groups[1]),
                                                                    (len(groups), groups[2])]
    for batch_id, group in plan:
        rows = p.silver_rows(hits.where(F.col("slice_day").isin(group)))
        merge_batch(rows, path, batch_id)
    assert normalized(merged_silver(spark, path).collect()) == expected


def test_register_replaces_and_resolves_names_without_case(spark, data_root, tmp_path):
    hits = hits_table(spark, f"{data_root}/sf0.001")
    for _ in range(2):
        row = p.register_silver(hits, str(tmp_path / "silver")).first()
    assert row["column_count"] == 40 and row["row_count"] == silver_table(spark, f"{data_root}/sf0.001").count()
    assert spark.sql("select count(*) from VACCINATIONS_SILVER where VACINA_NOME is not null").first()[0] > 0
    assert "@timestamp" not in spark.table("vaccinations_silver").columns


def test_partitioned_silver_prunes_days(spark, data_root, tmp_path):
    hits = hits_table(spark, f"{data_root}/sf0.001")
    table = p.silver_partitioned_by_day(hits, str(tmp_path / "by_day"))
    one_day = table.where((F.col("app_day") == F.lit("2022-01-10").cast("date")))
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(app_day" in plan
    expected = silver_table(spark, f"{data_root}/sf0.001").where(
        F.to_date("vacina_dataAplicacao") == F.lit("2022-01-10").cast("date"))
    assert normalized(one_day.drop("app_day").collect()) == normalized(expected.collect())


def test_silver_timestamps_are_int64_micros(spark, data_root, tmp_path):
    import pyarrow.parquet as pq
    p.hits_to_silver(hits_table(spark, f"{data_root}/sf0.001"), str(tmp_path / "silver"))
    part = glob.glob(str(tmp_path / "silver" / "*.parquet"))[0]
    field = pq.ParquetFile(part).schema_arrow.field("vacina_dataAplicacao")
    assert str(field.type).startswith("timestamp[us")


def test_quarantine_and_silver_split_every_row(spark, data_root, tmp_path):
    hits = hits_table(spark, f"{data_root}/odd")
    valid, quarantined = p.split_valid_hits(hits)
    assert valid.count() + quarantined.count() == hits.count()
    assert {r[0] for r in quarantined.select("reason").distinct().collect()} <= {
        "missing_document_id", "id_mismatch", "bad_application_time"}


def test_register_table_helper(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "t"))
    assert register_table(spark, "tiny_numbers", str(tmp_path / "t")).count() == 3


def test_dashboard_filter_prunes_day_partitions(spark, data_root, tmp_path):
    from vaxlake.plans.dashboard import dose_totals
    hits = hits_table(spark, f"{data_root}/sf0.001")
    table = p.silver_partitioned_by_day(hits, str(tmp_path / "by_day"))
    q = dose_totals(table, "2022-01-10", "2022-01-12")
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(app_day" in plan and "app_day" in plan.split("PartitionFilters")[1][:200]
    expected = dose_totals(silver_table(spark, f"{data_root}/sf0.001"), "2022-01-10", "2022-01-12")
    assert normalized(q.collect()) == normalized(expected.collect())


def test_daily_merge_continues_after_a_stop(spark, data_root, tmp_path):
    hits = hits_table(spark, f"{data_root}/sf0.001")
    days = sorted(r[0] for r in hits.select("slice_day").distinct().collect())
    path = str(tmp_path / "daily")
    p.incremental_merge(hits, path, days[:5])  # the load stops after five days
    merged = p.MergeProgress(spark, f"{path}/_merged_days").merged()
    assert merged == set(days[:5])
    files = set(glob.glob(f"{path}/app_day=*/*/*.parquet"))
    p.incremental_merge(hits, path, days[:5])  # unchanged days are skipped
    assert set(glob.glob(f"{path}/app_day=*/*/*.parquet")) == files
    result = p.incremental_merge(hits, path, days[:3] + days[3:12])  # rerun, overlapping
    expected = p.silver_rows(hits.where(F.col("slice_day").isin(days[:12])))
    assert normalized(result.collect()) == normalized(expected.collect())
    assert p.MergeProgress(spark, f"{path}/_merged_days").merged() == set(days[:12])


def test_daily_merge_accepts_days_without_hits(spark, data_root, tmp_path):
    import datetime as dt
    hits = hits_table(spark, f"{data_root}/sf0.001")
    days = sorted(r[0] for r in hits.select("slice_day").distinct().collect())
    result = p.incremental_merge(hits, str(tmp_path / "daily"), [dt.date(2021, 12, 31)] + days[:2])
    expected = p.silver_rows(hits.where(F.col("slice_day").isin(days[:2])))
    assert normalized(result.collect()) == normalized(expected.collect())
