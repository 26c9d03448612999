"""Storing the hits of index-time ranges. All hits are made up."""

from __future__ import annotations

import datetime as dt
import glob

from vaxlake.plans.busy_days import fetch_ranges
from vaxlake.plans.pipelines import stored_hits

DAY = dt.date(2022, 1, 1)
COLUMNS = "slice_day date, index_ms long, hit_id string, hit string"


def test_small_ranges_share_files(spark, tmp_path):
    bronze = str(tmp_path / "bronze")
    source = spark.createDataFrame([(DAY, t, f"h{t}", f'{{"_id": "h{t}", "sort": [{t}]}}') for t in range(200)] * 2, COLUMNS)
    ranges = spark.createDataFrame([(DAY, n, 2 * n if n else None) for n in range(100)], "slice_day date, range_no int, from_ms long")
    fetch_ranges(source, ranges, bronze)
    assert sorted(r["hit_id"] for r in stored_hits(spark, bronze).collect()) == sorted(f"h{t}" for t in range(200))
    lines = spark.read.text(bronze).count()
    assert lines == 100 and len(glob.glob(f"{bronze}/date=*/*.gz")) < 50
