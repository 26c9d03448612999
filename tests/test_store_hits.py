"""Storing hits in bronze again, in parts, changed, and after a stop. All hits are made up."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest

from vaxlake.plans.pipelines import resume_days, store_hits, stored_hits

D1, D2, D3 = (dt.date(2022, 1, i) for i in (1, 2, 3))
COLUMNS = "slice_day date, hit_id string, index_ms long, hit string"


def hit(day, i, time, version="1", **fields):
    return day, i, time, json.dumps({"_id": i, "_source": {"document_id": i, "@version": version, **fields}, "sort": [time]})


@pytest.fixture
def store(spark, tmp_path):
    def run(*rows):
        found = store_hits(spark.createDataFrame(rows, COLUMNS), str(tmp_path / "bronze"), size=2).collect()
        return sorted((r["slice_day"], r["hit_id"], json.loads(r["hit"])["_source"]["@version"], r["sort_value"]) for r in found)
    return run


def files(tmp_path, day):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{tmp_path}/bronze/date={day}/*.gz")}


def test_changed_hits_replace_their_old_text(store, tmp_path):
    store(hit(D1, "a", 5), hit(D1, "b", 6), hit(D1, "c", 7), hit(D2, "a", 5))
    other_day = files(tmp_path, D2)
    assert store(hit(D1, "a", 9, "2"), hit(D1, "d", 1)) == [(D1, "a", "2", 9), (D1, "b", "1", 6), (D1, "c", "1", 7), (D1, "d", "1", 1), (D2, "a", "1", 5)]
    assert files(tmp_path, D2) == other_day
    day = files(tmp_path, D1)
    assert store(hit(D1, "a", 5), hit(D1, "b", 6))[0] == (D1, "a", "2", 9)  # an older version changes nothing
    assert files(tmp_path, D1) == day


def test_the_newest_of_several_texts_is_stored(store):
    assert store(hit(D1, "a", 5, "10"), hit(D1, "a", 6, "9"), hit(D1, "b", 5, None), hit(D1, "b", 6, None, status="x"), hit(D1, None, 1)) == [
        (D1, "a", "10", 5), (D1, "b", None, 6)]


def test_stopped_days_go_on_from_their_cursors(spark, tmp_path):
    bronze = str(tmp_path / "bronze")
    day = [hit(D1, "a", 5), hit(D1, "b", 6), hit(D1, "c", 6), hit(D1, "a", 9, "2"), hit(D2, "x", 1), hit(D3, "y", 1)]
    store_hits(spark.createDataFrame([day[0], day[2]], COLUMNS), bronze)
    kept = files(tmp_path, D1)
    source = spark.createDataFrame(day, COLUMNS)
    cursors = spark.createDataFrame([(D1, 6), (D2, None)], "slice_day date, cursor long")
    rows = lambda: sorted(tuple(r) for r in resume_days(source, cursors, bronze).collect())
    assert rows() == [(D1, 5, "a", False), (D1, 6, "b", True), (D1, 6, "c", False), (D1, 9, "a", True), (D2, 1, "x", True)]
    assert kept.items() <= files(tmp_path, D1).items()
    again = files(tmp_path, D1)
    assert not any(r[3] for r in rows()) and files(tmp_path, D1) == again
    assert stored_hits(spark, bronze, [D2]).count() == 1
