"""Busy days cut into index-time ranges that are fetched separately."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaxlake.functions.json import to_json_keep_nulls
from vaxlake.operators.paging import count_up_to, ranked, search_pairs
from vaxlake.plans.common import hits_table
from vaxlake.plans.pipelines import BRONZE_PAGE_SIZE, pack_hit_pages
from vaxlake.session import new_work_dir
from vaxlake.sources.bronze import write_hit_pages

# Hits that one worker fetches in time.
RANGE_SIZE = 50
# Ranges are small, so that many share a file; each keeps its own pages.
PAGES_PER_FILE = 100


def split_days(pairs: DataFrame, size: int = RANGE_SIZE) -> DataFrame:
    """Index-time ranges of about ``size`` hits for each day, numbered from 0.

    ``pairs`` holds each (slice_day, index_ms, hit_id) once. Hits of one time
    stay together. The first range of a day has no lower bound and the last no
    upper one, so hits indexed later fall in exactly one range too.
    """
    times = ranked(pairs, ["slice_day"], size="day_hits").groupBy("slice_day", "index_ms", "day_hits").agg(
        F.min("rank").alias("earlier"), F.count(F.lit(1)).alias("hits"))
    # Whole-number division, which can't round a hit into the next range.
    part = F.expr(f"earlier * ((day_hits + {size - 1}) div {size}) div day_hits")
    ranges = times.groupBy("slice_day", part.alias("part")).agg(F.min("index_ms").alias("start"), F.sum("hits").alias("hits"))
    day = Window.partitionBy("slice_day").orderBy("part")
    number = F.row_number().over(day) - 1
    return ranges.select("slice_day", number.alias("range_no"), F.when(number > 0, F.col("start")).alias("from_ms"),
                         F.lead("start").over(day).alias("to_ms"), "hits")


def fetch_ranges(source: DataFrame, ranges: DataFrame, bronze_path: str, size: int = BRONZE_PAGE_SIZE) -> None:
    """Store the hits of every range in pages of its own, each hit once, under the folder of its day.

    ``source`` holds slice_day, index_ms, hit_id and hit (JSON text); repeats
    are stored once. The bounds, one number per range, are sent to every task,
    where a binary search finds the range of a hit.
    """
    bounds = ranges.groupBy("slice_day").agg(F.sort_array(F.collect_list("from_ms")).alias("bounds"))
    hits = source.join(F.broadcast(bounds), "slice_day").withColumn("range_no", count_up_to("bounds", "index_ms")).drop("bounds")
    write_hit_pages(pack_hit_pages(hits, size, ("slice_day", "range_no"), once=("index_ms", "hit_id")), bronze_path, per_file=PAGES_PER_FILE)


def fetch_split_days(hits: DataFrame, work_dir: str, size: int = RANGE_SIZE) -> DataFrame:
    """Cut the days of ``hits`` into ranges, store each range's hits in bronze, and return the ranges.

    They are the folders ``ranges`` and ``bronze`` of ``work_dir``.
    """
    split_days(search_pairs(hits, keep_day=True), size).write.mode("overwrite").parquet(f"{work_dir}/ranges")
    ranges = hits.sparkSession.read.parquet(f"{work_dir}/ranges")
    text = to_json_keep_nulls(F.struct(F.col("hit_id").alias("_id"), F.col("source").alias("_source"), F.col("sort_values").alias("sort")))
    fetch_ranges(hits.select("slice_day", F.get("sort_values", 0).try_cast("long").alias("index_ms"), "hit_id", text.alias("hit")),
                 ranges, f"{work_dir}/bronze")
    return ranges


def split_busy_days_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fetch each day slice in ranges of about 50 hits."""
    return fetch_split_days(hits_table(spark, base_dir), new_work_dir(spark, "split-days"))


SPLIT_BUSY_DAYS_SQL = f"""with h as (select distinct slice_day, cast(sort_values[1] as bigint) as index_ms, hit_id from dose_hits),
b as (select *, rank() over (partition by slice_day order by index_ms) - 1 as earlier, count(*) over (partition by slice_day) as n from h),
r as (select slice_day, earlier * ((n + {RANGE_SIZE - 1}) // {RANGE_SIZE}) // n as part, min(index_ms) as start, count(*) as hits
  from b group by 1, 2),
o as (select *, row_number() over (partition by slice_day order by part) - 1 as range_no,
  lead(start) over (partition by slice_day order by part) as to_ms from r)
select slice_day, range_no, case when range_no > 0 then start end as from_ms, to_ms, hits from o"""
