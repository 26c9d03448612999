"""Packing hits into pages: whole pages in every section, each hit once, texts left out of the ranking. All hits are made up."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from vaxlake.operators.paging import count_up_to
from vaxlake.plans import pipelines as p

DAY, QUIET = dt.date(2022, 1, 1), dt.date(2022, 1, 2)
COLUMNS = "slice_day date, index_ms long, hit_id string, hit string"


def test_pages_are_full_and_only_keys_are_ranked(spark, monkeypatch):
    rnd = random.Random(3)
    rows = [(DAY, rnd.choice([None, *range(20)]), f"h{rnd.randrange(60):02d}", f'{{"v": {rnd.randrange(3)}}}') for _ in range(400)]
    rows += [(QUIET, 1, "a", "{}")] + rows[:50]
    seen = []
    ranked = p.ranked
    monkeypatch.setattr(p, "ranked", lambda keys, *a, **k: seen.append(keys.columns) or ranked(keys, *a, **k))
    monkeypatch.setattr(p, "SECTION_PAGES", 2)
    pages = sorted(tuple(r) for r in p.pack_hit_pages(spark.createDataFrame(rows, COLUMNS), 7).collect())
    assert seen and not any("hit" in columns for columns in seen)
    order = sorted({(-1 if t is None else t, i, h) for d, t, i, h in rows if d == DAY}, key=lambda r: r[:2])
    busy = [hits for day, _, hits in pages if day == DAY]
    assert [len(hits) for hits in busy] == [7] * (len(order) // 7) + ([len(order) % 7] if len(order) % 7 else [])
    assert [n for day, n, _ in pages if day == DAY] == list(range(len(busy)))
    packed, at = [h for hits in busy for h in hits], 0
    while at < len(order):  # texts of one key may stand in any order
        same = [h for t, i, h in order if (t, i) == order[at][:2]]
        assert sorted(packed[at:at + len(same)]) == sorted(same)
        at += len(same)
    assert pages[-1] == (QUIET, 0, ["{}"])


def test_a_hit_fetched_with_two_index_times_is_stored_once(spark, tmp_path):
    source = "named_struct('document_id', hit_id)"
    hits = spark.createDataFrame([(DAY, "a", ["5"]), (DAY, "a", ["6"]), (DAY, "b", ["5"]), (DAY, "b", None), (DAY, "c", None)],
                                 "slice_day date, hit_id string, sort_values array<string>").withColumn("source", F.expr(source))
    assert sorted(r["hit_id"] for r in p.bronze_round_trip(hits, str(tmp_path / "bronze")).collect()) == ["a", "b", "c"]


def test_binary_search_counts_as_a_scan_does(spark):
    rows = [(list(range(0, 2 * n, 2)), v) for n in (0, 1, 2, 3, 7, 8, 100) for v in (-1, 0, 5, 13, 14, 500)]
    found = spark.createDataFrame(rows, "ordered array<int>, value int").select("*", count_up_to("ordered", "value").alias("n")).collect()
    assert all(r["n"] == sum(x <= r["value"] for x in r["ordered"]) for r in found)
