"""Chains of recorded cursors: long, broken, repeated and merging ones, all made up."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from vaxlake.plans.cursor_chains import reachable_cursors, scan_totals
from vaxlake.schema import SEARCH_RESPONSES_SCHEMA

DAY, OTHER = dt.date(2022, 1, 1), dt.date(2022, 1, 2)


def reached(spark, links):
    found = reachable_cursors(spark.createDataFrame([(DAY, *link) for link in links], "slice_day date, cursor string, next string"))
    rows = [r["cursor"] for r in found.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def walked(links):
    found, new = {""}, {""}
    while new:
        new = {b for a, b in links if a in new and b is not None} - found
        found |= new
    return found


def test_a_long_chain_takes_few_passes(spark):
    times = [str(1000 + i) for i in range(5000)]
    links = [("", times[0]), *zip(times, times[1:]), (times[-1], None)]
    started = len(spark.sparkContext.statusTracker().getJobIdsForGroup(None))
    assert reached(spark, links) == {"", *times}
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(None)) - started < 150


@pytest.mark.parametrize("seed", range(3))
def test_any_links_give_what_walking_them_gives(spark, seed):
    """Gaps, branches, merges, links backwards in time and circles."""
    rng = random.Random(seed)
    links = [("", "1"), ("", "7"), ("5", "5"), ("x", "3")]
    links += [(str(i), str(i + rng.choice([1, 1, 1, 2, 3, -2]))) for i in range(1, 60) if rng.random() < 0.85 for _ in range(2)]
    assert reached(spark, links) == walked(links)


def page(day, run, after, *hits, status=200, tail=""):
    body = json.dumps({"hits": {"hits": [{"_id": i, "sort": [t]} for i, t in hits]}}) + tail
    return (0, run, day, 0, 0, after, status, dt.datetime(2022, 4, 1), body)


def test_runs_close_each_others_gaps_and_open_ends_show(spark):
    rows = [
        page(DAY, 1, None, ("a", 10), ("b", 20)), page(DAY, 1, "20", ("c", 30), status=503), page(DAY, 1, "30", ("d", 40)),
        page(DAY, 2, None, ("a", 10), ("b", 20)), page(DAY, 2, "20", ("c", 30)), page(DAY, 2, "40"),
        page(OTHER, 3, None, ("e", 10)), page(OTHER, 3, "10", ("f", 20), tail="]"), page(OTHER, 3, "20", ("g", 30), (None, 35))]
    responses = spark.createDataFrame(rows + rows, SEARCH_RESPONSES_SCHEMA)
    got = {r["slice_day"]: tuple(r)[1:] for r in scan_totals(responses).collect()}
    assert len(got) == 90 and got.pop(DAY) == (4, 4, 0) and got.pop(OTHER) == (1, 2, 1)
    assert set(got.values()) == {(0, 0, 0)}
