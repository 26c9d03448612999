"""The five dashboard questions over a silver table that is named in the catalog."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxlake.operators.filters import INGEST_END, INGEST_START
from vaxlake.operators.refine import silver_rows
from vaxlake.plans import dashboard
from vaxlake.plans.common import hits_table
from vaxlake.plans.pipelines import SILVER_TABLE
from vaxlake.session import configure, new_work_dir
from vaxlake.sources.silver import is_stored, register_table, write_silver

QUESTIONS = {
    "dose_totals": dashboard.dose_totals,
    "doses_by_weekday": dashboard.doses_by_weekday,
    "avg_days_to_second_dose": dashboard.avg_days_to_second_dose,
    "top_vaccine": dashboard.top_vaccine,
    "top_state": dashboard.top_state,
}


def run_dashboard(spark: SparkSession, name: str, table: str, start=INGEST_START, end=INGEST_END,
                  states=None) -> DataFrame:
    """Answer one dashboard question from a catalog table; only the columns it needs are read."""
    configure(spark)
    if name not in QUESTIONS:
        raise ValueError(f"unknown dashboard {name!r}; expected one of {sorted(QUESTIONS)}")
    return QUESTIONS[name](spark.table(table), start, end, states)


def refresh_all_dashboards(spark: SparkSession, table: str, start=INGEST_START, end=INGEST_END, states=None) -> DataFrame:
    """The answers to all five questions as rows of (dashboard, label, quantidade, avg_days).

    ``label`` is the text column of a question's result, NULL where it has
    none; ``quantidade`` holds counts and ``avg_days`` the average.
    """
    answers = []
    for name in QUESTIONS:
        answer = run_dashboard(spark, name, table, start, end, states)
        kinds = {kind: [c for c, k in answer.dtypes if k == kind] for kind in ("string", "bigint", "double")}
        value = lambda kind: F.col(kinds[kind][0]) if kinds[kind] else F.lit(None).cast(kind)
        answers.append(answer.select(F.lit(name).alias("dashboard"), value("string").alias("label"),
                                     value("bigint").alias("quantidade"), value("double").alias("avg_days")))
    return reduce(DataFrame.union, answers)


def stored_silver_table(hits: DataFrame, table: str, path: str, rebuild: bool = False) -> str:
    """Make sure that ``table`` names a stored silver table; build it from ``hits`` at ``path`` only if it doesn't.

    ``rebuild`` replaces a stored table, for instance after new hits have come.
    """
    spark = hits.sparkSession
    if rebuild or not is_stored(spark, table):
        write_silver(silver_rows(hits), path)
        register_table(spark, table, path)
    return table


def refresh_all_dashboards_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All five dashboards from one stored silver table, which later calls in the same catalog use again."""
    name = f"{SILVER_TABLE}_{hashlib.sha256(base_dir.encode()).hexdigest()[:12]}"
    return refresh_all_dashboards(spark, stored_silver_table(hits_table(spark, base_dir), name, new_work_dir(spark, "silver")))


REFRESH_ALL_DASHBOARDS_SQL = f"""
select 'dose_totals' as dashboard, vacina_descricao_dose as label, quantidade, null::double as avg_days from ({dashboard.DOSE_TOTALS_SQL})
union all select 'doses_by_weekday', dias, vacinas_aplicadas, null from ({dashboard.DOSES_BY_WEEKDAY_SQL})
union all select 'avg_days_to_second_dose', null, null, avg_days from ({dashboard.AVG_DAYS_TO_SECOND_DOSE_SQL})
union all select 'top_vaccine', vacina_nome, quantidade, null from ({dashboard.TOP_VACCINE_SQL})
union all select 'top_state', paciente_endereco_uf, quantidade, null from ({dashboard.TOP_STATE_SQL})"""
