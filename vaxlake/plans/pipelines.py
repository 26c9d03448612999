"""The lake's pipelines: backfill to bronze, bronze or hits to silver, catalog, merges.

Each pipeline writes its output and returns a lazy DataFrame that reads the
written output back. The ``*_job(spark, base_dir)`` functions write into a
fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaxlake.functions.casts import to_int, to_timestamp_utc
from vaxlake.functions.dates import date_literal, utc_day
from vaxlake.functions.json import to_json_keep_nulls
from vaxlake.operators.filters import INGEST_END, INGEST_START
from vaxlake.operators.merge import day_sizes, folder_exists, merge_batch, merged_silver
from vaxlake.operators.nested import envelope_records, unwrap_envelopes
from vaxlake.operators.paging import count_up_to, ranked
from vaxlake.operators.refine import silver_from_records, silver_rows, typed_hits
from vaxlake.plans.common import hits_table
from vaxlake.plans.dashboard import dose_totals
from vaxlake.plans.ingest import ingest_report, response_hits, resume_points
from vaxlake.schema import RECORD_FIELDS, SILVER_COLUMNS, silver_name
from vaxlake.session import checkpoint_dir, new_work_dir
from vaxlake.sources.bronze import read_envelopes, write_hit_pages
from vaxlake.sources.search import paged_search_scan
from vaxlake.sources.silver import read_silver, register_table, write_silver
from vaxlake.sources.tables import read_table

SILVER_TABLE = "vaccinations_silver"
SILVER_BY_DAY_TABLE = "vaccinations_silver_by_day"
BRONZE_PAGE_SIZE = 500
# Pages that one task packs at least, where a day has that many.
SECTION_PAGES = 20
APP_DAY = "app_day"
EMPTY_DAY = "no-hits"
HIT_KEY = ["slice_day", "hit_id"]
_VERSION_SCHEMA = T.StructType([T.StructField("_source", T.StructType([T.StructField("@version", T.StringType())]))])


# Hits to silver ---------------------------------------------------------------

def hits_to_silver(hits: DataFrame, silver_path: str) -> DataFrame:
    """Refine fetched hits into silver, overwrite the table, and read it back."""
    write_silver(silver_rows(hits), silver_path)
    return read_silver(hits.sparkSession, silver_path)


def silver_partitioned_by_day(hits: DataFrame, path: str, table: str = SILVER_BY_DAY_TABLE) -> DataFrame:
    """Silver plus ``app_day``, written partitioned by it and registered with its partitions.

    A date-range filter on the table prunes to the days it needs when it also
    bounds ``app_day``; days absent from the rows are left as they are.
    """
    rows = silver_rows(hits)
    rows = rows.withColumn(APP_DAY, utc_day(F.col("vacina_dataAplicacao")))
    write_silver(rows, path, partition_by=[APP_DAY])
    table_df = register_table(hits.sparkSession, table, path, partitioned=True)
    return table_df.select(*[f"`{c}`" for c in SILVER_COLUMNS], APP_DAY)


def register_silver(hits: DataFrame, path: str, table: str = SILVER_TABLE) -> DataFrame:
    """Write silver, register it by name, and report what the name resolves to."""
    spark = hits.sparkSession
    write_silver(silver_rows(hits), path)
    registered = register_table(spark, table, path)
    return registered.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table).alias("table_name"), "row_count",
        F.lit(len(registered.columns)).cast("int").alias("column_count"))


def incremental_merge(hits: DataFrame, path: str, days=None) -> DataFrame:
    """Merge the hits one day slice at a time, in day order, as a daily load does.

    Each day adds only rows the table lacks, so re-running a day changes
    nothing. After each day a marker with a digest of its hits is written
    under ``<path>/_merged_days`` (hidden from readers of the table); a load
    that stopped continues with the first unmarked day, and a day whose hits
    have changed since is merged again. The list of days and digests is
    collected on the driver; it is bounded by the calendar.
    """
    spark = hits.sparkSession
    # A NULL would leave no trace in the hash, so a value could change its field unnoticed.
    content = F.xxhash64("hit_id", *[F.coalesce(F.col("source").getField(f), F.lit("\0")) for f in hits.schema["source"].dataType.names])
    found = {r[0]: f"{r[1]}-{r[2]}" for r in hits.groupBy("slice_day").agg(
        F.count(F.lit(1)), F.sum(F.pmod(content, F.lit(2 ** 31)))).collect()}
    days = sorted(found) if days is None else days
    progress = MergeProgress(spark, f"{path.rstrip('/')}/_merged_days")
    todo = [d for d in days if not progress.is_merged(d, found.get(d, EMPTY_DAY))]
    if todo:
        # Stage the input once by day slice, so each day reads only its folder
        # instead of scanning the whole input again.
        staged = new_work_dir(spark, "daily-input")
        hits.where(F.col("slice_day").isin(todo)).write.partitionBy("slice_day").parquet(staged)
        sizes: dict[dt.date, dict] = {}
        typed = typed_hits(spark.read.schema(hits.schema).parquet(staged), keep=["slice_day"])
        for day, app_day, rows in day_sizes(typed, ("slice_day",)).collect():
            sizes.setdefault(day, {})[app_day] = rows
        for day in todo:
            folder = f"{staged}/slice_day={day.isoformat()}"
            if folder_exists(spark, folder):
                day_hits = spark.read.schema(hits.schema).option("basePath", staged).parquet(folder)
                merge_batch(typed_hits(day_hits), path, f"day-{day.isoformat()}", sizes[day])
            progress.mark(day, found.get(day, EMPTY_DAY))
    return merged_silver(spark, path)


class MergeProgress:
    """A folder per merged day, holding an empty file for each digest of the hits merged."""

    def __init__(self, spark: SparkSession, folder: str):
        self.jvm = spark._jvm
        self.folder = self.jvm.org.apache.hadoop.fs.Path(folder)
        self.fs = self.folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def merged(self) -> set[dt.date]:
        if not self.fs.exists(self.folder):
            return set()
        return {dt.date.fromisoformat(s.getPath().getName()) for s in self.fs.listStatus(self.folder)}

    def _marker(self, day: dt.date, digest: str):
        return self.jvm.org.apache.hadoop.fs.Path(self.folder, f"{day.isoformat()}/{digest}")

    def is_merged(self, day: dt.date, digest: str) -> bool:
        return self.fs.exists(self._marker(day, digest))

    def mark(self, day: dt.date, digest: str) -> None:
        self.fs.create(self._marker(day, digest), True).close()


def split_valid_hits(hits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split fetched hits into (valid hits, quarantined hits with a reason).

    Checks in order: a document id is present, the hit id equals it, and
    the application time casts. The first failed check is the reason.
    """
    doc = F.col("source").getField("document_id")
    app = to_timestamp_utc(F.col("source").getField("vacina_dataAplicacao"))
    reason = (F.when(doc.isNull() | (F.trim(doc) == ""), F.lit("missing_document_id"))
              .when(~F.col("hit_id").eqNullSafe(doc), F.lit("id_mismatch"))
              .when(app.isNull(), F.lit("bad_application_time")))
    checked = hits.withColumn("reason", reason)
    valid = checked.where(F.col("reason").isNull()).drop("reason")
    # Fetch times are stored without a zone; they are UTC, read in the UTC session.
    quarantined = checked.where(F.col("reason").isNotNull()).select(
        "hit_id", "slice_day", "page_no", "page_pos", F.col("fetched_at").cast("timestamp").alias("fetched_at"),
        "reason")
    return valid, quarantined


def quarantine_hits(hits: DataFrame, quarantine_path: str, silver_path: str) -> DataFrame:
    """Write failing hits to the quarantine table and the rest to silver; return the quarantine."""
    valid, quarantined = split_valid_hits(hits)
    quarantined.write.mode("overwrite").parquet(quarantine_path)
    write_silver(silver_rows(valid), silver_path)
    return hits.sparkSession.read.parquet(quarantine_path)


# Bronze -----------------------------------------------------------------------

def pack_hit_pages(hits: DataFrame, size: int = BRONZE_PAGE_SIZE, by: tuple[str, ...] = ("slice_day",),
                   once: tuple[str, ...] = ("index_ms", "hit_id", "hit")) -> DataFrame:
    """Pages of at most ``size`` hit texts per day, or per group of ``by``, in search order.

    Input columns: those of ``by``, index_ms, hit_id, hit (JSON text). Rows
    that agree in ``by`` and ``once`` are packed once, with the greatest text.
    Output: those of ``by``, page, hits (array of JSON texts in order).

    Only keys are ranked. The rank cuts large groups into sections that begin
    with a full page, so the texts, which are far larger, are shuffled once,
    by section, and the pages are complete within it.
    """
    by = list(by)
    keys = hits.select(*by, "index_ms", "hit_id", *([F.xxhash64("hit").alias("text_hash")] if "hit" in once else [])).distinct()
    tasks = int(hits.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    section = F.greatest(F.lit(SECTION_PAGES), F.ceil(F.col("group_hits") / (size * tasks))) * size
    # Texts of one key stay together, so a section can't begin between them.
    firsts = (ranked(keys, by, size="group_hits").where(F.col("group_hits") > SECTION_PAGES * size)
              .groupBy(*by, "index_ms", "hit_id", "group_hits").agg(F.min("rank").alias("rank"))
              .where((F.col("rank") > 0) & (F.col("rank") % section == 0)))
    place = F.struct("index_ms", "hit_id")
    starts = firsts.groupBy(*by).agg(F.sort_array(F.collect_list(F.struct(place.alias("place"), (F.col("rank") / size).cast("int").alias("page")))).alias("starts"))
    passed = count_up_to(F.col("starts")["place"], place)
    placed = hits.select(*by, "index_ms", "hit_id", "hit").join(F.broadcast(starts), by, "left").withColumn(
        "first_page", F.coalesce(F.get("starts", passed - 1)["page"], F.lit(0))).drop("starts")
    in_section = Window.partitionBy(*by, "first_page").orderBy("index_ms", "hit_id", F.col("hit").desc())
    this = F.struct(*once)
    fresh = placed.withColumn("fresh", ~this.eqNullSafe(F.lag(this).over(in_section))).where("fresh")
    numbered = fresh.withColumn("position", F.row_number().over(in_section) - 1)
    pages = numbered.groupBy(*by, "first_page", (F.col("position") / size).cast("int").alias("later")).agg(
        F.sort_array(F.collect_list(F.struct("position", "hit"))).alias("items"))
    return pages.select(*by, (F.col("first_page") + F.col("later")).alias("page"), F.transform("items", lambda x: x["hit"]).alias("hits"))


def bronze_records(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Every hit of the bronze files as (slice_day, hit_id, 40 text fields)."""
    envelopes = read_envelopes(spark, bronze_path)
    hits = unwrap_envelopes(envelopes, keep=["slice_day"]).where(F.col("hit").isNotNull())
    return hits.select("slice_day", F.col("hit._id").alias("hit_id"),
                       *[F.col("hit._source").getField(f).alias(silver_name(f)) for f in RECORD_FIELDS])


def one_index_time(hits: DataFrame) -> DataFrame:
    """Fetched hits with ``index_ms``: copies of a hit that were fetched with several index times get the earliest.

    The copies are found by a hash of their content. Few hits, if any, have
    several times, so their table is stored, and Spark can tell how small it is.
    """
    spark = hits.sparkSession
    timed = hits.select("slice_day", "hit_id", "source", F.get("sort_values", 0).try_cast("long").alias("index_ms"),
                        F.xxhash64("source").alias("content"))
    copy = ["slice_day", "hit_id", "content"]
    several = f"{new_work_dir(spark, 'index-times')}/several"
    (timed.groupBy(*copy).agg(F.min("index_ms").alias("first_ms"), F.max("index_ms").alias("last_ms"), F.count("index_ms").alias("known"),
                              F.count(F.lit(1)).alias("copies"))
     .where((F.col("first_ms") < F.col("last_ms")) | ((F.col("known") > 0) & (F.col("known") < F.col("copies"))))
     .select(*copy, "first_ms").write.parquet(several))
    return timed.join(spark.read.parquet(several), copy, "left").select(
        "slice_day", "hit_id", "source", F.coalesce("first_ms", "index_ms").alias("index_ms"))


def bronze_round_trip(hits: DataFrame, bronze_path: str, size: int = BRONZE_PAGE_SIZE) -> DataFrame:
    """Write each distinct hit once as bronze envelopes, then read every hit back."""
    texts = one_index_time(hits).select(
        "slice_day", "hit_id", "index_ms",
        to_json_keep_nulls(F.struct(F.col("hit_id").alias("_id"), F.col("source").alias("_source")))
        .alias("hit"))
    write_hit_pages(pack_hit_pages(texts, size), bronze_path)
    return bronze_records(hits.sparkSession, bronze_path)


def bronze_to_silver(spark: SparkSession, bronze_path: str, silver_path: str) -> DataFrame:
    """Read every bronze file, unwrap both envelope shapes, refine, overwrite silver."""
    envelopes = read_envelopes(spark, bronze_path)
    write_silver(silver_from_records(envelope_records(envelopes)), silver_path)
    return read_silver(spark, silver_path)


def reconcile_bronze_silver(envelopes: DataFrame) -> DataFrame:
    """Per day: distinct hit ids in bronze, distinct document ids in silver, ids missing.

    Silver document ids are the hits' source document ids (casting leaves
    text unchanged), so one pass over the unwrapped hits serves both sides:
    (day, id) keys from both sides are grouped once, with no join.
    """
    hits = unwrap_envelopes(envelopes, keep=["slice_day"])
    keys = hits.select("slice_day", F.explode(F.array(
        F.struct(F.col("hit._id").alias("key"), F.lit(True).alias("bronze")),
        F.struct(F.col("hit._source.document_id").alias("key"), F.lit(False).alias("bronze")))).alias("k"))
    per_key = keys.groupBy("slice_day", F.col("k.key").alias("key")).agg(
        F.max(F.col("k.bronze").cast("int")).alias("in_bronze"),
        F.min(F.col("k.bronze").cast("int")).alias("only_bronze"))
    has_key = F.col("key").isNotNull()
    return per_key.groupBy("slice_day").agg(
        F.count(F.when(has_key & (F.col("in_bronze") == 1), True)).alias("bronze_ids"),
        F.count(F.when(has_key & (F.col("only_bronze") == 0), True)).alias("silver_ids"),
        F.count(F.when(has_key & (F.col("only_bronze") == 1), True)).alias("missing"))


def backfill(responses: DataFrame, bronze_path: str, start=INGEST_START, end=INGEST_END,
             size: int = BRONZE_PAGE_SIZE) -> DataFrame:
    """Store each distinct hit received for the range once, as day-partitioned bronze.

    The responses are what the search source returned (recorded or live);
    only good pages count. A hit received by several runs or retries is
    stored once per day. Days without hits get no files. Returns the stored
    hits read back: slice_day, hit_id, document_id, sort_value, hit.
    """
    in_range = responses.where((F.col("slice_day") >= date_literal(start)) &
                               (F.col("slice_day") < date_literal(end)))
    hits = response_hits(in_range, keep=["slice_day"]).select(
        "slice_day", "hit_id", F.col("sort_value").alias("index_ms"), F.col("hit_text").alias("hit"))
    return store_hits(hits, bronze_path, size)


def newest_hits(hits: DataFrame, key: list[str]) -> DataFrame:
    """One row per ``key``: of several texts of a hit, that of the highest version, then of the latest index time."""
    version = to_int(F.from_json("hit", _VERSION_SCHEMA)["_source"]["@version"])
    others = [c for c in ("index_ms",) if c not in key]
    newest = hits.where(F.col("hit_id").isNotNull()).groupBy(*key).agg(
        F.max(F.struct(version.alias("version"), F.col("index_ms").alias("time"), "hit")).alias("newest"))
    return newest.select(*key, *[F.col("newest.time").alias(c) for c in others], F.col("newest.hit").alias("hit"), "newest")


def store_hits(hits: DataFrame, bronze_path: str, size: int = BRONZE_PAGE_SIZE, key: list[str] = HIT_KEY) -> DataFrame:
    """Bring bronze up to date with ``hits``; read all hits back.

    Input columns: slice_day, hit_id, index_ms, hit (JSON text). Every ``key``
    is stored once, with its newest text: a hit that bronze lacks is added as
    part of a new page, and a day with hits that have changed is written anew.
    Other files stay as they are, so a day can be stored in parts, and storing
    hits again changes nothing. Only the days that ``hits`` touch are read;
    their list is bounded by the calendar.
    """
    spark = hits.sparkSession
    checkpoint_dir(spark)
    received = newest_hits(hits, key).select(*key, "newest").checkpoint()
    days = [r[0] for r in received.select("slice_day").distinct().collect()]
    stored = stored_hits(spark, bronze_path, days).withColumnRenamed("sort_value", "index_ms")
    known = newest_hits(stored, key).select(*key, F.col("newest").alias("known"))
    # Texts are large, so each is carried once.
    new = received.join(known, key, "left").where(F.col("known").isNull() | (F.col("newest") > F.col("known"))).select(
        "slice_day", "hit_id", F.col("newest.time").alias("index_ms"), F.col("newest.hit").alias("hit"),
        F.col("known").isNotNull().alias("known")).checkpoint()
    changed = new.where("known")
    rewritten = [r[0] for r in changed.select("slice_day").distinct().collect()]
    columns = ["slice_day", "hit_id", "index_ms", "hit"]
    in_rewritten = F.col("slice_day").isin(rewritten)
    if rewritten:
        kept = stored.where(in_rewritten).join(changed.select(*key), key, "left_anti")
        write_hit_pages(pack_hit_pages(kept.select(*columns).union(new.where(in_rewritten).select(*columns)), size), bronze_path)
    write_hit_pages(pack_hit_pages(new.where(~in_rewritten).select(*columns), size), bronze_path, mode="append")
    return stored_hits(spark, bronze_path)


def resume_days(source: DataFrame, cursors: DataFrame, bronze_path: str, size: int = BRONZE_PAGE_SIZE) -> DataFrame:
    """Continue stopped days from their cursors and add what bronze lacks.

    ``source`` has the columns of ``store_hits``; ``cursors`` has one row per
    day to continue, with the ``cursor`` (index time in milliseconds) of its
    last stored hit, or NULL to start over. Hits that share the cursor's time
    are read again and those already stored are left as they are. Returns all
    hits in bronze: slice_day, index_ms, hit_id, and whether this call added them.
    """
    spark = source.sparkSession
    key = ["slice_day", "index_ms", "hit_id"]
    checkpoint_dir(spark)
    stored_key = ["slice_day", F.col("sort_value").alias("index_ms"), "hit_id"]
    before = stored_hits(spark, bronze_path).select(*stored_key).withColumn("resumed", F.lit(False)).checkpoint()
    rest = source.join(F.broadcast(cursors), "slice_day").where(F.col("cursor").isNull() | (F.col("index_ms") >= F.col("cursor")))
    missing = rest.join(before, key, "left_anti").select("slice_day", "hit_id", "index_ms", "hit")
    after = store_hits(missing, bronze_path, size, key).select(*stored_key)
    return after.join(before, key, "left").select(*key, F.coalesce("resumed", F.lit(True)).alias("resumed"))


def backfill_from_search(spark: SparkSession, url: str, bronze_path: str, start=INGEST_START,
                         end=INGEST_END, size: int = BRONZE_PAGE_SIZE, **options) -> DataFrame:
    """Backfill a date range from the live search service into bronze."""
    hits = paged_search_scan(spark, url, start, end, **options)
    return store_hits(hits.select("slice_day", "hit_id", "index_ms", "hit"), bronze_path, size)


def resume_from_search(spark: SparkSession, url: str, runs: DataFrame, bronze_path: str, start=INGEST_START,
                       end=INGEST_END, size: int = BRONZE_PAGE_SIZE, **options) -> DataFrame:
    """Finish the days whose latest run did not end well, each from the last cursor that run stored.

    A cursor holds only an index time, so hits of that time are fetched again
    and those already in bronze are skipped. A day without a readable cursor
    starts over. The days collected here are bounded by the calendar.
    """
    points = resume_points(runs, start, end).select("slice_day", F.col("resume_cursor").try_cast("long")).collect()
    return backfill_from_search(spark, url, bronze_path, start, end, size,
                                resume=json.dumps({day.isoformat(): cursor for day, cursor in points}), **options)


def stored_hits(spark: SparkSession, bronze_path: str, days: list[dt.date] | None = None) -> DataFrame:
    """The hits in bronze, or in some of its days, as (slice_day, hit_id, document_id, sort_value, hit JSON)."""
    hits = unwrap_envelopes(read_envelopes(spark, bronze_path, days), keep=["slice_day"])
    hits = hits.where(F.col("hit").isNotNull())
    return hits.select("slice_day", F.col("hit._id").alias("hit_id"),
                       F.col("hit._source.document_id").alias("document_id"),
                       F.get(F.col("hit.sort"), 0).try_cast("long").alias("sort_value"),
                       F.col("_hit_text").alias("hit"))


def end_to_end_refresh(runs: DataFrame, responses: DataFrame, work_dir: str,
                       start=INGEST_START, end=INGEST_END) -> DataFrame:
    """Backfill into bronze, refine bronze into silver, register it, answer dose totals.

    Also writes the per-day ingest report next to bronze. Every step
    overwrites what it wrote before, so a rerun leaves the same files.
    """
    spark = responses.sparkSession
    bronze_path, silver_path = f"{work_dir}/bronze", f"{work_dir}/silver"
    backfill(responses, bronze_path, start, end)
    ingest_report(runs, responses, start, end).write.mode("overwrite").parquet(f"{work_dir}/ingest_report")
    bronze_to_silver(spark, bronze_path, silver_path)
    silver = register_table(spark, SILVER_TABLE, silver_path)
    return dose_totals(silver, start, end)


# Jobs -------------------------------------------------------------------------

def hits_to_silver_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hits_to_silver(hits_table(spark, base_dir), new_work_dir(spark, "silver"))


def silver_partitioned_by_day_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return silver_partitioned_by_day(hits_table(spark, base_dir), new_work_dir(spark, "silver-by-day"))


def register_silver_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write silver, register it as vaccinations_silver, and report its rows and columns."""
    return register_silver(hits_table(spark, base_dir), new_work_dir(spark, "silver"))


def incremental_silver_merge_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load silver one day slice at a time, adding only rows it lacks, resumable."""
    return incremental_merge(hits_table(spark, base_dir), new_work_dir(spark, "silver-merge"))


def quarantine_invalid_hits_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Set aside hits without a usable id or application time, with the reason; refine the rest."""
    work = new_work_dir(spark, "quarantine")
    return quarantine_hits(hits_table(spark, base_dir), f"{work}/quarantine", f"{work}/silver")


def bronze_round_trip_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return bronze_round_trip(hits_table(spark, base_dir), new_work_dir(spark, "bronze"))


def bronze_silver_reconciliation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per bronze day: distinct hit ids, distinct silver document ids, and ids missing from silver."""
    return reconcile_bronze_silver(read_table(spark, base_dir, "bronze_pages"))


def backfill_day_slices_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store every hit of the recorded good responses once as day-partitioned bronze, with its report."""
    work = new_work_dir(spark, "backfill")
    responses = read_table(spark, base_dir, "search_responses")
    runs = read_table(spark, base_dir, "ingest_runs")
    stored = backfill(responses, f"{work}/bronze")
    ingest_report(runs, responses).write.mode("overwrite").parquet(f"{work}/ingest_report")
    return stored


def end_to_end_refresh_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return end_to_end_refresh(read_table(spark, base_dir, "ingest_runs"),
                              read_table(spark, base_dir, "search_responses"),
                              new_work_dir(spark, "refresh"))



def serialize_envelopes(pages: DataFrame) -> DataFrame:
    """Each bronze envelope as its one-line JSON text, the id list kept as JSON strings.

    A null list is written as ``"id": null``; parsing the text gives back the
    exact list.
    """
    return pages.select("object_key", to_json_keep_nulls(F.struct(F.col("id"))).alias("envelope"))


def serialize_envelopes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return serialize_envelopes(read_table(spark, base_dir, "bronze_pages"))
