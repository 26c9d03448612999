"""Following recorded search cursors: which pages of a day a scan can reach, and where the chain breaks.

A page is reached from the page whose last hit gave its cursor, so a day is a
chain of thousands of pages. Each cursor first points to the one before it;
then every cursor repeatedly takes over the pointer of the cursor it points
to, which doubles the distance each time. The passes grow with the logarithm
of the chain, not with its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxlake.functions.dates import date_literal
from vaxlake.functions.json import first_sort_value
from vaxlake.operators.filters import INGEST_END, INGEST_START
from vaxlake.operators.spine import date_spine
from vaxlake.plans.ingest import classify_responses
from vaxlake.plans.ingest_sql import SPINE_SQL
from vaxlake.session import checkpoint_dir
from vaxlake.sources.tables import read_table

NODE = ["slice_day", "cursor"]
# The cursor of a day's first page, which a request leaves out.
START = ""


def good_pages(responses: DataFrame) -> DataFrame:
    """Each good page's ``slice_day``, the ``cursor`` sent for it, its ``next`` cursor (NULL if empty) and its hit ids."""
    good = classify_responses(responses).where("good")
    hits = F.transform("raw_hits", lambda h: F.from_json(h, "_id string, sort array<string>"))
    return good.select("slice_day", F.coalesce("search_after", F.lit(START)).alias("cursor"), hits.alias("hits")).select(
        *NODE, first_sort_value(F.try_element_at("hits", F.lit(-1))).cast("string").alias("next"),
        F.transform("hits", lambda h: h["_id"]).alias("hit_ids"))


def first_ancestors(pointers: DataFrame) -> DataFrame:
    """For every cursor with an ``up`` pointer (NULL at the top), the ``top`` it leads to.

    Finished cursors are not joined again, so a top that many cursors share
    does not gather them in one task.
    """
    checkpoint_dir(pointers.sparkSession)
    step = pointers.select(*NODE, F.coalesce("up", "cursor").alias("top"), F.col("up").isNull().alias("done")).checkpoint()
    while not step.where("not done").isEmpty():
        above = step.select("slice_day", F.col("cursor").alias("top"), F.col("top").alias("next_top"), F.col("done").alias("at_top"))
        moved = step.where("not done").join(above, ["slice_day", "top"]).select(
            *NODE, F.col("next_top").alias("top"), F.col("at_top").alias("done"))
        step = step.where("done").union(moved).checkpoint()
    return step.select(*NODE, "top")


def reachable_cursors(links: DataFrame) -> DataFrame:
    """The cursors of each day that can be reached from its start, the start included.

    ``links`` lead from ``cursor`` to ``next``. Where several pages give the
    same next cursor, one is tried first; if it leads nowhere, the cursors next
    to the reached ones are hung there, and what hangs on them follows.
    """
    checkpoint_dir(links.sparkSession)
    links = links.where(F.col("next").isNotNull() & (F.col("next") != F.col("cursor"))).distinct().checkpoint()
    # Pointing only to earlier index times rules out circles.
    earlier = (F.col("cursor") == START) | (F.col("cursor").try_cast("long") < F.col("next").try_cast("long"))
    nodes = links.select(*NODE).union(links.select("slice_day", "next")).distinct()
    picked = links.where(earlier).groupBy("slice_day", F.col("next").alias("cursor")).agg(F.max(F.struct(
        F.col("cursor").try_cast("long").alias("time"), "cursor")).alias("before"))
    pointers = nodes.join(picked, NODE, "left").select(*NODE, F.col("before.cursor").alias("up"))
    reached = links.select("slice_day").distinct().withColumn("cursor", F.lit(START))
    while True:
        tops = first_ancestors(pointers)
        found = tops.where((F.col("top") == START) & (F.col("cursor") != START)).select(*NODE)
        reached = reached.union(found).checkpoint()
        border = (links.join(reached, NODE, "left_semi").select("slice_day", F.col("next").alias("cursor")).distinct()
                  .join(reached, NODE, "left_anti").withColumn("hung", F.lit(True)).checkpoint())
        if border.isEmpty():
            return reached
        left = pointers.join(reached, NODE, "left_anti").join(border, NODE, "left")
        start = reached.where(F.col("cursor") == START).select(*NODE, F.lit(None).cast("string").alias("up"))
        pointers = left.select(*NODE, F.when(F.col("hung"), F.lit(START)).otherwise(F.col("up")).alias("up")).union(start).checkpoint()


def scan_totals(responses: DataFrame, start=INGEST_START, end=INGEST_END) -> DataFrame:
    """Per day: hits that a scan reaches by following cursors, hits recorded at all, and cursors that no page answers.

    Cursors of all runs of a day count together, so one run can close the gap
    of another. Retries and repeated runs change nothing.
    """
    spark = responses.sparkSession
    checkpoint_dir(spark)
    in_range = responses.where((F.col("slice_day") >= date_literal(start)) & (F.col("slice_day") < date_literal(end)))
    pages = good_pages(in_range).checkpoint()
    reached = reachable_cursors(pages.select(*NODE, "next")).withColumn("reached", F.lit(True))
    answered = pages.select(*NODE).distinct()
    hits = (pages.join(reached, NODE, "left").select("slice_day", F.coalesce("reached", F.lit(False)).alias("reached"), F.explode("hit_ids").alias("hit_id"))
            .where(F.col("hit_id").isNotNull()).groupBy("slice_day", "hit_id").agg(F.max("reached").alias("reached"))
            .groupBy("slice_day").agg(F.count_if("reached").alias("hits"), F.count(F.lit(1)).alias("recorded_hits")))
    open_ends = reached.where(F.col("cursor") != START).join(answered, NODE, "left_anti").groupBy("slice_day").agg(F.count(F.lit(1)).alias("open_ends"))
    return (date_spine(spark, start, end).join(hits, "slice_day", "left").join(open_ends, "slice_day", "left")
            .fillna(0).select("slice_day", "hits", "recorded_hits", "open_ends"))


def live_search_scan_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many hits of each day a scan can reach, over the recorded responses of all days and of one busy day."""
    tables = (read_table(spark, base_dir, t) for t in ("search_responses", "busy_day_responses"))
    return scan_totals(next(tables).unionByName(next(tables)))


# The same in DuckDB, which follows the cursors one page at a time.
LIVE_SEARCH_SCAN_TOTALS_SQL = f"""with recursive r as (
  select slice_day, search_after, case when json_valid(body) then body end as body
  from (select * from search_responses union all select * from busy_day_responses) where http_status = 200),
p as materialized (select slice_day, coalesce(search_after, '') as cursor,
    cast(try_cast(json_extract_string(body, '$.hits.hits[#-1].sort[0]') as bigint) as varchar) as next,
    json_extract_string(body, '$.hits.hits[*]._id') as ids
  from r where json_type(body, '$.hits.hits') = 'ARRAY'),
links as materialized (select distinct slice_day, cursor, next from p where next is not null),
reached as (select distinct slice_day, '' as cursor from p
  union select l.slice_day, l.next from links l join reached r on l.slice_day = r.slice_day and l.cursor = r.cursor),
h as (select slice_day, count(distinct id) filter (where found) as hits, count(distinct id) as recorded_hits
  from (select p.slice_day, r.cursor is not null as found, unnest(ids) as id
        from p left join reached r on p.slice_day = r.slice_day and p.cursor = r.cursor) group by 1),
o as (select slice_day, count(*) as open_ends from reached r
  where cursor <> '' and not exists (select 1 from p where p.slice_day = r.slice_day and p.cursor = r.cursor) group by 1)
select s.slice_day, coalesce(hits, 0) as hits, coalesce(recorded_hits, 0) as recorded_hits, coalesce(open_ends, 0) as open_ends
from ({SPINE_SQL}) s left join h using (slice_day) left join o using (slice_day)"""
