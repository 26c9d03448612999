"""Search order and keyset paging over fetched hits.

Search order is (index_ms, hit_id) ascending, where index_ms is the first
sort value (the index time in epoch milliseconds) and hit_id breaks ties,
so a cursor is unique and no hit that ties with a page's last hit is
skipped. The first page and a keyset page are top-k queries
(TakeOrderedAndProject: a bounded heap per task, no full sort).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaxlake.functions.dates import date_literal
from vaxlake.session import checkpoint_dir

INDEX_MS = "index_ms"
HIT_ID = "hit_id"


def search_pairs(hits: DataFrame, day=None, keep_day: bool = False) -> DataFrame:
    """Distinct (index_ms, hit_id) pairs of fetched hits, optionally for one day slice.

    Repeated fetches of a hit count once.
    """
    rows = hits if day is None else hits.where(F.col("slice_day") == date_literal(day))
    cols = (["slice_day"] if keep_day else []) + [
        F.get(F.col("sort_values"), 0).try_cast("long").alias(INDEX_MS), F.col("hit_id").alias(HIT_ID)]
    return rows.select(*cols).distinct()


def _order(prefix: list[str] | None = None):
    return [F.col(c) for c in (prefix or [])] + [F.col(INDEX_MS).asc(), F.col(HIT_ID).asc()]


def first_page(pairs: DataFrame, size: int = 100) -> DataFrame:
    """The first ``size`` pairs in search order, with their 0-based position."""
    top = pairs.orderBy(*_order()).limit(size)
    pos = F.row_number().over(Window.orderBy(*_order())) - 1
    return top.select(INDEX_MS, HIT_ID, pos.cast("int").alias("pos"))


def after_cursor(pairs: DataFrame, index_ms: int, hit_id: str) -> DataFrame:
    """Pairs strictly after a cursor: later index time, or equal time and a greater id."""
    t, i = F.col(INDEX_MS), F.col(HIT_ID)
    return pairs.where((t > F.lit(index_ms)) | ((t == F.lit(index_ms)) & (i > F.lit(hit_id))))


def keyset_page(pairs: DataFrame, index_ms: int, hit_id: str, size: int = 100) -> DataFrame:
    """The page after a cursor, without skipping hits that tie with it."""
    return first_page(after_cursor(pairs, index_ms, hit_id), size)


def ranked(pairs: DataFrame, by: list[str] | None = None, order: tuple[str, ...] = (INDEX_MS, HIT_ID),
           size: str | None = None) -> DataFrame:
    """0-based rank of each row in the given order (search order), within each group of ``by`` (never NULL).

    With ``size``, a column of that name holds how many rows the group has.

    A distributed rank, so that one busy day slice is spread over many
    tasks instead of one window partition:

    1. range-partition on (group, order) and sort within each partition;
       partition i then holds keys below those of partition i+1, and
       ``monotonically_increasing_id`` numbers rows in that order;
    2. count rows per (partition, group): a table of at most
       partitions + groups rows;
    3. a group's offset in a partition is the count of its rows in earlier
       partitions (a window over that small table), joined back; the join
       is a broadcast when the counted table is small, as it is unless
       there are millions of groups.

    The range partitioner's bounds come from a sample whose result depends
    on the order rows arrive in, which after a shuffle is not fixed; the
    numbered rows are therefore checkpointed to the shared checkpoint
    folder once, so the counts and the rows they are joined to agree, also
    when an executor is lost.
    """
    by = by or []
    spark = pairs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c) for c in (*by, *order)]
    checkpoint_dir(spark)
    numbered = (pairs.repartitionByRange(n, *order).sortWithinPartitions(*order)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_row", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    counts = numbered.groupBy("_part", *by).agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", *by, "_first",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
                            *([F.sum("_n").over(Window.partitionBy(*by)).alias(size)] if size else []))
    joined = numbered.join(offsets, ["_part", *by])
    rank = F.col("_offset") + F.col("_row") - F.col("_first")
    return joined.withColumn("rank", rank).drop("_part", "_row", "_first", "_offset")


def count_up_to(ordered: Column | str, value: Column | str) -> Column:
    """How many elements of an ascending array are at most ``value``, by binary search.

    An element of NULL, or a NULL value, compares as SQL does: it is not counted.
    """
    array, limit = (F.col(c) if isinstance(c, str) else c for c in (ordered, value))
    steps = F.array(*[F.lit(2 ** i) for i in reversed(range(30))])
    return F.aggregate(F.filter(steps, lambda step: step <= F.size(array)), F.lit(0), lambda found, step: F.when(
        F.get(array, found + step - 1) <= limit, found + step).otherwise(found))


def page_walk(pairs: DataFrame, size: int = 100) -> DataFrame:
    """Every pair once with its page and position, as walking keyset pages gives.

    Page n of a keyset walk starts right after the last pair of page n-1,
    so a pair's page is its rank divided by the page size.
    """
    r = ranked(pairs)
    return r.select(INDEX_MS, HIT_ID, (F.col("rank") / size).cast("int").alias("page"),
                    (F.col("rank") % size).cast("int").alias("pos"))


def pack_pages(pairs_by_day: DataFrame, size: int = 500) -> DataFrame:
    """Per day slice, pages of at most ``size`` pairs in search order.

    One row per (slice_day, page): its hit count and its first and last hit id.
    """
    r = ranked(pairs_by_day, ["slice_day"]).withColumn("page", (F.col("rank") / size).cast("int"))
    return r.groupBy("slice_day", "page").agg(
        F.count(F.lit(1)).cast("int").alias("hits"),
        F.min_by(HIT_ID, "rank").alias("first_hit_id"),
        F.max_by(HIT_ID, "rank").alias("last_hit_id"))
