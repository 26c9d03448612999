"""Search order, keyset pages and page packing, checked against plain Python."""

import datetime as dt
import random

import pytest

from vaxlake.operators.paging import (first_page, keyset_page, pack_pages, page_walk, ranked,
                                      search_pairs)
from vaxlake.plans.pipelines import pack_hit_pages


@pytest.fixture(scope="module")
def pairs(spark):
    rnd = random.Random(7)
    # Few distinct times, so many hits tie on the index time.
    data = [(rnd.choice([100, 200, 200, 300, 400]), f"h{rnd.randrange(10**6):06d}") for _ in range(537)]
    data += data[:20]  # repeated fetches
    df = spark.createDataFrame(
        [([str(t)], h, dt.date(2022, 1, 10)) for t, h in data], "sort_values array<string>, hit_id string, slice_day date")
    return search_pairs(df, dt.date(2022, 1, 10)), sorted(set(data))


def test_first_page(pairs):
    df, expected = pairs
    assert [(r[0], r[1], r[2]) for r in first_page(df, 50).collect()] == [
        (t, h, i) for i, (t, h) in enumerate(expected[:50])]


def test_keyset_page_does_not_skip_ties(pairs):
    df, expected = pairs
    cursor = expected[49]
    got = [(r[0], r[1]) for r in keyset_page(df, cursor[0], cursor[1], 50).collect()]
    assert got == expected[50:100]


def test_walk_returns_every_pair_once(pairs):
    df, expected = pairs
    got = sorted((r["page"], r["pos"], r["index_ms"], r["hit_id"]) for r in page_walk(df, 50).collect())
    assert got == [(i // 50, i % 50, t, h) for i, (t, h) in enumerate(expected)]


def test_walk_equals_iterated_keyset_pages(pairs):
    df, expected = pairs
    page, walked = first_page(df, 100).collect(), []
    while page:
        walked += [(r[0], r[1]) for r in page]
        page = keyset_page(df, page[-1][0], page[-1][1], 100).collect()
    assert walked == expected


def test_pack_pages(spark, pairs):
    df, expected = pairs
    with_day = df.selectExpr("date'2022-01-10' as slice_day", "*")
    rows = sorted(pack_pages(with_day, 100).collect())
    assert [r["hits"] for r in rows] == [100] * 5 + [len(expected) - 500]
    assert rows[0]["first_hit_id"] == expected[0][1] and rows[-1]["last_hit_id"] == expected[-1][1]


def test_pack_hit_pages_keeps_order(spark):
    rows = [(dt.date(2022, 1, 1), i // 3, f"h{i:02d}", f'{{"_id": "h{i:02d}"}}') for i in range(7)]
    df = spark.createDataFrame(rows, "slice_day date, index_ms long, hit_id string, hit string")
    pages = sorted(pack_hit_pages(df, 3).collect(), key=lambda r: r["page"])
    assert [len(p["hits"]) for p in pages] == [3, 3, 1]
    assert pages[2]["hits"] == ['{"_id": "h06"}']


def test_rank_spreads_a_hot_day_and_stays_exact(spark):
    rnd = random.Random(11)
    days = [dt.date(2022, 1, d) for d in (1, 2, 3)]
    # Day 2 holds most rows; many share an index time.
    data = {(days[1] if rnd.random() < 0.8 else rnd.choice(days), rnd.randrange(50), f"h{i:05d}")
            for i in range(3000)}
    df = spark.createDataFrame(sorted(data), "slice_day date, index_ms long, hit_id string")
    got = sorted((r["slice_day"], r["index_ms"], r["hit_id"], r["rank"]) for r in ranked(df, ["slice_day"]).collect())
    expected = []
    for day in days:
        rows = sorted((t, h) for d, t, h in data if d == day)
        expected += [(day, t, h, i) for i, (t, h) in enumerate(rows)]
    assert got == sorted(expected)
