"""What changed between two states of the dose records, and bringing a stored copy up to date with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxlake.operators.refine import silver_rows
from vaxlake.plans.analytics import latest_version_per_document
from vaxlake.plans.analytics_sql import LATEST_VERSION_PER_DOCUMENT_SQL
from vaxlake.plans.common import hits_table
from vaxlake.session import new_work_dir

RECORD = "document_id"
STATE = ["version", "status", "vacina_dataAplicacao", "paciente_id", "deleted"]
# The end of the earlier load that the change feed compares with.
EARLIER_LOAD_BEFORE = "2022-05-01 00:00:00"


def record_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Records of ``after`` that are new or differ from ``before``, one row each.

    ``change`` is 'inserted', 'deleted' (marked as deleted since) or 'updated'.
    Both states hold each record once and never lose one, as deleted records
    stay marked. They are compared by one join on the record id, which uses
    the partitioning that both got when the current versions were picked.
    """
    old = before.select(RECORD, F.struct(*STATE).alias("old"))
    both = after.withColumn("new", F.struct(*STATE)).join(old, RECORD, "left").where(~F.col("new").eqNullSafe(F.col("old")))
    change = (F.when(F.col("old").isNull(), "inserted")
              .when(~F.col("old.deleted") & F.col("new.deleted"), "deleted").otherwise("updated"))
    return both.select(RECORD, change.alias("change"), F.col("old.version").alias("version_before"), *STATE)


def apply_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The stored copy with the changed records in place of those with the same id. Applying twice changes nothing."""
    return stored.join(changes, RECORD, "left_anti").unionByName(changes.select(*stored.columns))


def change_feed(hits: DataFrame, loaded_before: str, work_dir: str) -> DataFrame:
    """Write the earlier state, the changes since then, and the copy that they bring up to date.

    They are the folders ``before``, ``changes`` and ``current`` of
    ``work_dir``; the updated copy is a new one, so a failure leaves the old
    copy whole. Returns the changes.
    """
    read = hits.sparkSession.read.parquet
    earlier = hits.where(F.col("fetched_at") < F.lit(loaded_before).cast("timestamp_ntz"))
    latest_version_per_document(silver_rows(earlier)).write.parquet(f"{work_dir}/before")
    stored = read(f"{work_dir}/before")
    record_changes(stored, latest_version_per_document(silver_rows(hits))).write.parquet(f"{work_dir}/changes")
    changes = read(f"{work_dir}/changes")
    apply_changes(stored, changes).write.parquet(f"{work_dir}/current")
    return changes


def silver_change_feed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dose records inserted, updated or deleted by the loads since May 2022."""
    return change_feed(hits_table(spark, base_dir), EARLIER_LOAD_BEFORE, new_work_dir(spark, "change-feed"))


_EARLIER_SQL = LATEST_VERSION_PER_DOCUMENT_SQL.replace(
    "from dose_hits", f"from (select * from dose_hits where fetched_at < timestamp '{EARLIER_LOAD_BEFORE}')")

SILVER_CHANGE_FEED_SQL = f"""select a.document_id, case when b.document_id is null then 'inserted'
    when not b.deleted and a.deleted then 'deleted' else 'updated' end as change,
  b.version as version_before, a.version, a.status, a.vacina_dataAplicacao, a.paciente_id, a.deleted
from ({LATEST_VERSION_PER_DOCUMENT_SQL}) a left join ({_EARLIER_SQL}) b on a.document_id = b.document_id
where b.document_id is null or (a.version, a.status, a.vacina_dataAplicacao, a.paciente_id, a.deleted)
  is distinct from (b.version, b.status, b.vacina_dataAplicacao, b.paciente_id, b.deleted)"""
