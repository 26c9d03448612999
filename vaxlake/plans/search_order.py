"""Paging jobs over one day slice of the fetched hits, and page packing for bronze."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vaxlake.operators.paging import first_page, keyset_page, pack_pages, page_walk, search_pairs
from vaxlake.plans.common import hits_table

# The day slice the paging jobs walk, and the cursor the keyset job starts after.
PAGED_DAY = dt.date(2022, 1, 10)
CURSOR = (1641816000000, "f")
PAGE_SIZE = 100
BRONZE_PAGE_SIZE = 500


def first_page_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return first_page(search_pairs(hits_table(spark, base_dir), PAGED_DAY), PAGE_SIZE)


def keyset_page_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return keyset_page(search_pairs(hits_table(spark, base_dir), PAGED_DAY), *CURSOR, size=PAGE_SIZE)


def keyset_page_walk_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every hit of 2022-01-10 once, with its keyset page and position (pages of 100)."""
    return page_walk(search_pairs(hits_table(spark, base_dir), PAGED_DAY), PAGE_SIZE)


def pack_pages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return pack_pages(search_pairs(hits_table(spark, base_dir), keep_day=True), BRONZE_PAGE_SIZE)


_PAIRS_SQL = """select distinct try_cast(sort_values[1] as bigint) as index_ms, hit_id from dose_hits
where slice_day = date '2022-01-10'"""

FIRST_PAGE_SQL = f"""select index_ms, hit_id, cast(row_number() over (order by index_ms, hit_id) - 1 as integer) as pos
from ({_PAIRS_SQL}) order by index_ms, hit_id limit 100"""

KEYSET_PAGE_SQL = f"""select index_ms, hit_id, cast(row_number() over (order by index_ms, hit_id) - 1 as integer) as pos
from ({_PAIRS_SQL}) where index_ms > 1641816000000 or (index_ms = 1641816000000 and hit_id > 'f')
order by index_ms, hit_id limit 100"""

KEYSET_PAGE_WALK_SQL = f"""with r as (select *, row_number() over (order by index_ms, hit_id) - 1 as rk
  from ({_PAIRS_SQL}))
select index_ms, hit_id, cast(rk // 100 as integer) as page, cast(rk % 100 as integer) as pos from r"""

PACK_PAGES_SQL = """with p as (select distinct slice_day, try_cast(sort_values[1] as bigint) as index_ms, hit_id
  from dose_hits),
r as (select *, row_number() over (partition by slice_day order by index_ms, hit_id) - 1 as rk from p)
select slice_day, cast(rk // 500 as integer) as page, cast(count(*) as integer) as hits,
  arg_min(hit_id, rk) as first_hit_id, arg_max(hit_id, rk) as last_hit_id from r group by 1, 2"""
