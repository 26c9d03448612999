"""The paged search source against a stand-in service (made-up hits, no network)."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from vaxlake.session import ship_package
from vaxlake.sources.search import paged_search_scan


def make_hit(doc, applied, indexed):
    """A made-up hit: only the fields paging uses."""
    return {"_index": "doses", "_type": "_doc", "_id": doc, "_score": None,
            "_source": {"document_id": doc, "vacina_dataAplicacao": applied, "@timestamp": indexed}}


def scan(spark, tmp_path, hits, start="2022-01-01", end="2022-01-02", **options):
    # Executors import the stand-in fetch function from this package.
    ship_package(spark, os.path.dirname(os.path.abspath(__file__)))
    index = tmp_path / "index.json"
    index.write_text(json.dumps(hits))
    return paged_search_scan(spark, "stub://search", start, end, fetcher="tests.search_stub:fetch",
                             index_file=str(index), page_size=3, backoff=0, state_dir=str(tmp_path),
                             **options)


def day_hits(n, day="2022-01-01", same_time=None):
    return [make_hit(f"d{i:02d}", f"{day}T10:{i:02d}:00", same_time.get(i, f"{day}T11:{i:02d}:00")
                     if same_time else f"{day}T11:{i:02d}:00") for i in range(n)]


def pages(df):
    rows = df.groupBy("page").count().orderBy("page").collect()
    return [r["count"] for r in rows]


def test_partial_last_page(spark, tmp_path):
    assert pages(scan(spark, tmp_path, day_hits(7))) == [3, 3, 1]


def test_exact_multiple_has_no_empty_page(spark, tmp_path):
    assert pages(scan(spark, tmp_path, day_hits(6))) == [3, 3]


def test_empty_day_gives_no_rows(spark, tmp_path):
    assert scan(spark, tmp_path, []).count() == 0


def test_tie_at_page_edge_returns_both(spark, tmp_path):
    tie = "2022-01-01T12:00:00"
    df = scan(spark, tmp_path, day_hits(6, same_time={2: tie, 3: tie}))
    ids = sorted(r[0] for r in df.select("hit_id").collect())
    assert ids == [f"d{i:02d}" for i in range(6)]


def test_day_edge(spark, tmp_path):
    hits = [make_hit("late", "2022-01-01T23:59:59.500", "2022-01-02T00:00:01"),
            make_hit("early", "2022-01-02T00:00:00", "2022-01-02T00:00:02")]
    df = scan(spark, tmp_path, hits, end="2022-01-03")
    got = {r["hit_id"]: r["slice_day"] for r in df.collect()}
    assert got == {"late": dt.date(2022, 1, 1), "early": dt.date(2022, 1, 2)}


def test_passing_failure_is_retried_without_duplicates(spark, tmp_path):
    df = scan(spark, tmp_path, day_hits(7), fail_after="d02", fail_times=1)
    ids = [r[0] for r in df.select("hit_id").collect()]
    assert sorted(ids) == [f"d{i:02d}" for i in range(7)] and len(ids) == len(set(ids))


def test_lasting_failure_fails_the_job(spark, tmp_path):
    df = scan(spark, tmp_path, day_hits(7), fail_after="d02", fail_times=1000, max_retries=2)
    with pytest.raises(Exception, match="page failed"):
        df.collect()


def test_full_range_is_one_partition_per_day(spark, tmp_path):
    df = scan(spark, tmp_path, [], start="2022-01-01", end="2022-04-01")
    assert df.rdd.getNumPartitions() == 90


def test_empty_range(spark, tmp_path):
    assert scan(spark, tmp_path, day_hits(3), start="2022-01-05", end="2022-01-05").count() == 0


def test_rows_carry_raw_hit_json(spark, tmp_path):
    row = scan(spark, tmp_path, day_hits(1)).where(F.col("pos") == 0).first()
    assert json.loads(row["hit"])["_id"] == "d00" and row["page"] == 0


def test_busy_day_split_into_slices_returns_each_hit_once(spark, tmp_path):
    hits = [make_hit(f"d{i:03d}", f"2022-01-01T{i % 24:02d}:{i % 60:02d}:00", f"2022-01-02T00:{i % 60:02d}:00")
            for i in range(100)]
    df = scan(spark, tmp_path, hits, slices_per_day=4)
    assert df.rdd.getNumPartitions() == 4
    ids = [r[0] for r in df.select("hit_id").collect()]
    assert sorted(ids) == sorted(h["_id"] for h in hits) and len(ids) == len(set(ids))
    assert sorted(r[0] for r in df.select("day_part").distinct().collect()) == [0, 1, 2, 3]


def test_partition_cap_bounds_concurrent_requests(spark, tmp_path):
    df = scan(spark, tmp_path, day_hits(5), start="2022-01-01", end="2022-01-11", max_partitions=3)
    assert df.rdd.getNumPartitions() == 3 and df.count() == 5


def test_backfill_from_search_stores_each_hit_once(spark, tmp_path):
    import glob
    from vaxlake.plans.pipelines import backfill_from_search
    ship_package(spark, os.path.dirname(os.path.abspath(__file__)))
    hits = day_hits(7) + day_hits(4, day="2022-01-02")
    index = tmp_path / "index.json"
    index.write_text(json.dumps(hits))
    stored = backfill_from_search(spark, "stub://search", str(tmp_path / "bronze"), "2022-01-01", "2022-01-04",
                                  size=3, fetcher="tests.search_stub:fetch", index_file=str(index),
                                  page_size=2, backoff=0, state_dir=str(tmp_path))
    got = sorted((r["slice_day"], r["hit_id"]) for r in stored.collect())
    assert got == sorted([(dt.date(2022, 1, 1), f"d{i:02d}") for i in range(7)] +
                         [(dt.date(2022, 1, 2), f"d{i:02d}") for i in range(4)])
    files = glob.glob(str(tmp_path / "bronze" / "date=*" / "*.gz"))
    assert len(files) == 3 + 2  # pages of at most 3 hits per day; no files for the empty day


def test_interrupted_days_resume_at_their_cursor(spark, tmp_path):
    """Made-up hits; the first day stopped between two hits of one index time, the second never ran."""
    from vaxlake.plans.pipelines import resume_from_search, store_hits
    ship_package(spark, os.path.dirname(os.path.abspath(__file__)))
    times = [100, 200, 300, 300, 400, 500]
    hits = [make_hit(f"a{i}", "2022-01-01T10:00:00", t) for i, t in enumerate(times)]
    hits += [make_hit(f"b{i}", "2022-01-02T10:00:00", t) for i, t in enumerate(times)]
    hits += [make_hit("c0", "2022-01-03T10:00:00", 100)]
    index, bronze = tmp_path / "index.json", str(tmp_path / "bronze")
    index.write_text(json.dumps(hits))
    days = [dt.date(2022, 1, d) for d in (1, 2, 3)]
    before = [(days[0], h["_id"], h["_source"]["@timestamp"], json.dumps(h)) for h in hits[:3]]
    store_hits(spark.createDataFrame(before, "slice_day date, hit_id string, index_ms long, hit string"), bronze)
    runs = spark.createDataFrame(
        [(1, days[0], dt.datetime(2022, 2, 1), "timeout", "300"), (2, days[2], dt.datetime(2022, 2, 1), "ok", "100")],
        "run_id long, slice_day date, started_at timestamp, outcome string, last_cursor string")
    options = dict(fetcher="tests.search_stub:fetch", index_file=str(index), page_size=2, backoff=0)
    stored = resume_from_search(spark, "stub://search", runs, bronze, "2022-01-01", "2022-01-04", **options)
    # The third day ended well and is not fetched again.
    assert sorted(r["hit_id"] for r in stored.collect()) == [f"a{i}" for i in range(6)] + [f"b{i}" for i in range(6)]
    since = json.dumps({"2022-01-01": 300})
    again = scan(spark, tmp_path, hits, end="2022-01-04", resume=since)
    assert sorted(r["hit_id"] for r in again.collect()) == ["a2", "a3", "a4", "a5"]
