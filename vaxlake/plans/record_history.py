"""Every state that a dose record has had, kept as a table that each load adds to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaxlake.functions.dates import timestamp_literal
from vaxlake.operators.refine import typed_hits
from vaxlake.plans.analytics import is_deleted, version_order
from vaxlake.plans.changes import EARLIER_LOAD_BEFORE, RECORD, STATE
from vaxlake.plans.common import hits_table
from vaxlake.plans.silver_sql import TYPED_HITS_SQL
from vaxlake.session import new_work_dir

RECORDED = [*STATE, "vacina_descricao_dose", "vacina_nome", "paciente_endereco_uf"]
SPAN = [RECORD, "valid_from", "valid_to", *RECORDED]


def fetched_rows(hits: DataFrame) -> DataFrame:
    """Per record and fetch time ``at``, the row that ranks first, as ``best``: its rank, fetch time and state."""
    rows = typed_hits(hits, keep=["fetched_at"]).where(F.col(RECORD).isNotNull()).withColumn("at", F.col("fetched_at").cast("timestamp"))
    state = F.struct(*[is_deleted().alias(c) if c == "deleted" else F.col(c) for c in RECORDED])
    best = F.struct(F.struct(*version_order()).alias("rank"), F.col("at").alias("fetched"), state.alias("state"))
    return rows.select(RECORD, "at", best.alias("best")).groupBy(RECORD, "at").agg(F.min("best").alias("best"))


def state_spans(fetched: DataFrame) -> DataFrame:
    """The unbroken spans of equal state of each record; ``best`` is the row that ranks first at the end of a span.

    A record's windows run over its fetch times, after equal fetches have been combined.
    """
    by_time = Window.partitionBy(RECORD).orderBy("at")
    current = fetched.select(RECORD, "at", F.min("best").over(by_time).alias("best"))
    before = F.lag("best.state").over(by_time)
    changed = current.withColumn("changed", before.isNull() | ~F.col("best.state").eqNullSafe(before))
    spans = changed.withColumn("span", F.count_if("changed").over(by_time)).groupBy(RECORD, "span").agg(
        F.min("at").alias("valid_from"), F.min("best").alias("best"))
    return spans.select(RECORD, "valid_from", F.lead("valid_from").over(Window.partitionBy(RECORD).orderBy("span")).alias("valid_to"),
                        "best.state.*", "best")


def add_load(hits: DataFrame, path: str, load: int) -> None:
    """Add the ``hits`` of load number ``load`` (from 0) to the history under ``path``.

    Spans that have ended are never read or written again: a load reads only
    the current states that the load before it left, and writes the spans that
    it ended and the new current states. Its hits must have been fetched after
    those of earlier loads. Repeating the last load replaces it.
    """
    fetched = fetched_rows(hits)
    if load:
        stored = hits.sparkSession.read.parquet(f"{path}/load={load - 1}/current=true")
        fetched = fetched.union(stored.select(RECORD, F.col("valid_from").alias("at"), "best"))
    spans = state_spans(fetched)
    spans.withColumn("current", F.col("valid_to").isNull()).write.mode("overwrite").partitionBy("current").parquet(f"{path}/load={load}")


def read_history(spark: SparkSession, path: str, load: int) -> DataFrame:
    """All spans after load number ``load``: those ended so far and the current ones."""
    spans = spark.read.parquet(path)
    return spans.where((F.col("load") <= load) & (~F.col("current") | (F.col("load") == load))).select(SPAN)


def states_at(history: DataFrame, time: Column) -> DataFrame:
    """The state that each record had at ``time``."""
    return history.where((F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time)))


def dose_record_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history of all dose records, built from the loads before May 2022 and those since."""
    path = new_work_dir(spark, "record-history")
    hits = hits_table(spark, base_dir)
    earlier = F.col("fetched_at").cast("timestamp") < timestamp_literal(EARLIER_LOAD_BEFORE)
    add_load(hits.where(earlier), path, 0)
    add_load(hits.where(~earlier), path, 1)
    return read_history(spark, path, 1)


_STATE_SQL = ", ".join(RECORDED)

DOSE_RECORD_HISTORY_SQL = f"""with r as (
  select *, dt_deleted is not null or coalesce(status = 'entered-in-error', false) as deleted
  from ({TYPED_HITS_SQL.replace("from dose_hits", ", fetched_at from dose_hits")}) where document_id is not null),
s as (select r.*, e.fetched_at as seen, row_number() over (partition by r.document_id, e.fetched_at order by version desc nulls last,
    index_timestamp desc nulls last, data_importacao_datalake desc nulls last, status asc nulls last, r.fetched_at) as place
  from (select distinct document_id, fetched_at from r) e join r on r.document_id = e.document_id and r.fetched_at <= e.fetched_at),
c as (select *, lag(row({_STATE_SQL})) over (partition by document_id order by seen) as earlier from s where place = 1)
select document_id, seen as valid_from, lead(seen) over (partition by document_id order by seen) as valid_to, {_STATE_SQL}
from c where row({_STATE_SQL}) is distinct from earlier"""
