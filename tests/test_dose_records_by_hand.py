"""Record history, contradictory records, the return curve and split days, against results worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tests.conftest import found
from vaxlake.operators.filters import filter_dashboard
from vaxlake.plans.analytics import contradictory_dose_records, second_dose_return_curve
from vaxlake.plans.busy_days import fetch_ranges, split_days
from vaxlake.plans.record_history import add_load, read_history, states_at
from vaxlake.schema import RECORD_FIELDS
from vaxlake.sources.bronze import read_envelopes

FIRST, SECOND, BOOSTER = "1ª Dose", "2ª Dose", "Reforço"


def day(n, hour=12):
    return dt.datetime(2022, 1, 1, hour) + dt.timedelta(days=n)


def test_contradictory_records(silver):
    rows = silver(
        {"doc": "a1", "patient": "a", "at": day(0), "label": FIRST}, {"doc": "a2", "patient": "a", "at": day(0, 20), "label": "?"},
        {"doc": "b1", "patient": "b", "at": day(0), "label": SECOND}, {"doc": "b2", "patient": "b", "at": day(5), "label": FIRST},
        {"doc": "b3", "patient": "b", "at": day(9), "label": BOOSTER},
        {"doc": "c1", "patient": "c", "at": day(0), "label": FIRST}, {"doc": "c2", "patient": "c", "at": day(9), "label": SECOND},
        {"doc": "c3", "patient": "c", "at": day(9), "label": FIRST, "status": "entered-in-error"},
        {"doc": "d1", "patient": None, "at": day(0), "label": FIRST}, {"doc": "d2", "patient": None, "at": day(0), "label": FIRST})
    assert found(contradictory_dose_records(rows), "document_id", "same_day", "out_of_order") == {
        ("a1", True, False), ("a2", True, False), ("b1", False, True), ("b2", False, True)}


def test_return_curve_counts_people_who_still_wait(silver):
    rows = silver(
        {"patient": "a", "at": day(0), "label": FIRST}, {"patient": "a", "at": day(2), "label": SECOND},
        {"patient": "b", "at": day(0), "label": FIRST}, {"patient": "b", "at": day(4, 11), "label": SECOND},
        {"patient": "c", "at": day(87), "label": FIRST},  # waits for 2 whole days
        {"patient": "d", "at": day(0), "label": FIRST},
        {"patient": "e", "at": day(1), "label": SECOND}, {"patient": None, "at": day(1), "label": FIRST})
    curve = {r["day"]: tuple(r)[1:] for r in second_dose_return_curve(filter_dashboard(rows, dt.date(2022, 1, 1), dt.date(2022, 4, 1))).collect()}
    assert sorted(curve) == list(range(90))
    assert curve[1] == (4, 0, 0.0)
    assert curve[2] == (4, 1, 0.25)
    assert curve[3] == (2, 1, pytest.approx(1 - 0.75 * 0.5))
    assert curve[89] == (1, 0, pytest.approx(0.625))


def test_history_grows_by_loads(spark, tmp_path):
    source = {f: None for f in RECORD_FIELDS}

    def hits(*rows):
        values = [Row(fetched_at=at, source=Row(**(source | {"document_id": doc, "@version": version, "vacina_nome": name, "@timestamp": seen})))
                  for at, doc, version, name, seen in rows]
        fields = ", ".join(f"`{f}` string" for f in RECORD_FIELDS)
        return spark.createDataFrame(values, f"fetched_at timestamp_ntz, source struct<{fields}>")

    early = [(day(0), "a", "1", "x", None), (day(1), "a", "1", "x", None), (day(2), "a", "3", "y", None), (day(0), "b", "1", "x", None), (day(0), None, "1", "x", None)]
    late = [(day(5), "a", "2", "z", None), (day(6), "a", "3", "y", "2022-01-05T00:00:00Z"), (day(7), "a", "3", "w", "2022-01-04T00:00:00Z"),
            (day(8), "a", "4", "y", None), (day(8), "c", "1", "x", None)]
    path = str(tmp_path / "history")
    columns = ["document_id", "valid_from", "valid_to", "version", "vacina_nome"]
    first = {("a", day(0), day(2), 1, "x"), ("a", day(2), None, 3, "y"), ("b", day(0), None, 1, "x")}
    second = {("a", day(0), day(2), 1, "x"), ("a", day(2), day(8), 3, "y"), ("a", day(8), None, 4, "y"),
              ("b", day(0), None, 1, "x"), ("c", day(8), None, 1, "x")}
    add_load(hits(*early), path, 0)
    assert found(read_history(spark, path, 0), *columns) == first
    for _ in range(2):  # a repeated load replaces itself
        add_load(hits(*late), path, 1)
        assert found(read_history(spark, path, 1), *columns) == second
    assert found(read_history(spark, path, 0), *columns) == first
    add_load(hits(*early, *late), str(tmp_path / "at once"), 0)
    assert found(read_history(spark, str(tmp_path / "at once"), 0), *columns) == second
    assert found(states_at(read_history(spark, path, 1), F.lit(day(7)).cast("timestamp")), "document_id", "version") == {("a", 3), ("b", 1)}


def test_ranges_of_a_day_keep_equal_times_together(spark, tmp_path):
    times = [1, 2, 2, 2, 2, 3, 9]
    first, other = dt.date(2022, 1, 1), dt.date(2022, 1, 2)
    pairs = spark.createDataFrame([(first, t, f"h{i}") for i, t in enumerate(times)] + [(other, 5, "z")], "slice_day date, index_ms long, hit_id string")
    ranges = split_days(pairs, size=2)
    assert found(ranges) == {(first, 0, None, 3, 5), (first, 1, 3, 9, 1), (first, 2, 9, None, 1), (other, 0, None, None, 1)}
    late = spark.createDataFrame([(first, 4, "late"), (first, 0, "early")], pairs.schema)
    source = pairs.union(pairs).union(late).withColumn("hit", F.concat(F.lit('{"_id": "'), "hit_id", F.lit('"}')))
    fetch_ranges(source, ranges, str(tmp_path / "bronze"))
    files = {(r["slice_day"], *[json.loads(h)["_id"] for h in r["id"]]) for r in read_envelopes(spark, str(tmp_path / "bronze")).collect()}
    assert files == {(first, "early", "h0", "h1", "h2", "h3", "h4"), (first, "h5", "late"), (first, "h6"), (other, "z")}
