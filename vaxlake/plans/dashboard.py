"""The dashboard questions over silver, filtered by application date and state.

Each operator takes a silver DataFrame and filter values: ``start`` and
``end`` (end exclusive) bound the application time, ``states`` lists patient
home states to keep (None keeps all). Results are small, one row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaxlake.functions.dates import elapsed_days, mean_half_up_2dp
from vaxlake.functions.labels import PRIMARY_DOSE_LABELS, dose_category, weekday_label
from vaxlake.operators.filters import (APPLIED_AT, HOME_STATE, INGEST_END, INGEST_START,
                                       filter_dashboard)
from vaxlake.plans.common import silver_table
from vaxlake.plans.silver_sql import SILVER_WINDOW_SQL, category_sql, elapsed_days_sql

DOSE_LABEL = "vacina_descricao_dose"
PATIENT = "paciente_id"
VACCINE = "vacina_nome"


def dose_totals(silver: DataFrame, start=None, end=None, states=None) -> DataFrame:
    """Doses per category: the four mapped categories, other labels as they are."""
    rows = filter_dashboard(silver, start, end, states)
    return (rows.groupBy(dose_category(DOSE_LABEL).alias(DOSE_LABEL))
            .agg(F.count(F.lit(1)).alias("quantidade")))


def doses_by_weekday(silver: DataFrame, start=None, end=None, states=None) -> DataFrame:
    """Doses per UTC weekday of application, Monday first; empty weekdays absent."""
    rows = filter_dashboard(silver, start, end, states)
    counts = (rows.groupBy(weekday_label(APPLIED_AT).alias("dias"))
              .agg(F.count(F.lit(1)).alias("vacinas_aplicadas")))
    # At most eight rows: sorting them in one partition avoids the sampling
    # job a global sort runs to pick range boundaries.
    return counts.repartition(1).sortWithinPartitions(F.col("dias").asc_nulls_last())


def patient_spans(silver: DataFrame, start=None, end=None, states=None) -> DataFrame:
    """Per patient, whole days from their earliest to latest first- or second-dose row.

    Rows are filtered first, so a dose outside the range shortens the span.
    All NULL patient ids form one patient. A plain aggregate (min and max per
    patient) gives the same result as a window plus distinct, with map-side
    partial aggregation and no sort.
    """
    rows = filter_dashboard(silver, start, end, states).where(F.col(DOSE_LABEL).isin(PRIMARY_DOSE_LABELS))
    per_patient = rows.groupBy(PATIENT).agg(F.min(APPLIED_AT).alias("first"),
                                            F.max(APPLIED_AT).alias("last"))
    return per_patient.select(PATIENT, elapsed_days(F.col("first"), F.col("last")).alias("span"))


def avg_days_to_second_dose(silver: DataFrame, start=None, end=None, states=None) -> DataFrame:
    """Mean over patients of their positive span, rounded half up to 2 decimals.

    Patients with a span of 0 are left out; one NULL row when none remain.
    """
    spans = patient_spans(silver, start, end, states).where(F.col("span") > 0)
    totals = spans.agg(F.sum("span").alias("total"), F.count(F.lit(1)).alias("n"))
    return totals.select(mean_half_up_2dp(F.col("total"), F.col("n")).alias("avg_days"))


def _top_group(rows: DataFrame, key: str) -> DataFrame:
    """The group with the most rows; ties go to the smallest key, NULL last."""
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("quantidade"))
    return counts.orderBy(F.col("quantidade").desc(), F.col(key).asc_nulls_last()).limit(1)


def top_vaccine(silver: DataFrame, start=None, end=None, states=None) -> DataFrame:
    """The vaccine name with the most doses (NULL is a name that can win)."""
    return _top_group(filter_dashboard(silver, start, end, states), VACCINE)


def top_state(silver: DataFrame, start=None, end=None, states=None) -> DataFrame:
    """The patient home state, as written, with the most doses."""
    return _top_group(filter_dashboard(silver, start, end, states), HOME_STATE)


def top_vaccine_per_state(silver: DataFrame, start=None, end=None, states=None) -> DataFrame:
    """Per home state (as written, NULL one state), its most used vaccine.

    Counting (state, vaccine) pairs first leaves a small table, so picking
    the best pair per state is a second aggregate, not a sort of the rows.
    """
    rows = filter_dashboard(silver, start, end, states)
    pairs = rows.groupBy(HOME_STATE, VACCINE).agg(F.count(F.lit(1)).alias("n"))
    # min over (-n, name is NULL, name) picks most rows, then smallest name, NULL last.
    best = pairs.groupBy(HOME_STATE).agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col(VACCINE).isNull().alias("null_name"),
                       F.col(VACCINE).alias("name"))).alias("best"),
        F.sum("n").alias("state_total"))
    return best.select(HOME_STATE, F.col("best.name").alias(VACCINE),
                       (-F.col("best.neg_n")).alias("quantidade"), "state_total")


def doses_by_weekday_and_state(silver: DataFrame, start=None, end=None, states=None) -> DataFrame:
    """Doses per (home state as written, UTC weekday)."""
    rows = filter_dashboard(silver, start, end, states)
    return (rows.groupBy(F.col(HOME_STATE).alias("uf"), weekday_label(APPLIED_AT).alias("dias"))
            .agg(F.count(F.lit(1)).alias("vacinas_aplicadas")))


def doses_by_state(silver: DataFrame, start=None, end=None, states=None) -> DataFrame:
    """Doses and distinct patients per home state (trimmed, upper case), ranked.

    rank = 1 + number of states with more doses. The ranking window runs
    over the aggregated states only, a table of a few dozen rows.
    """
    rows = filter_dashboard(silver, start, end, states)
    per_state = rows.groupBy(F.upper(F.trim(F.col(HOME_STATE))).alias("uf")).agg(
        F.count(F.lit(1)).alias("doses"), F.count_distinct(PATIENT).alias("patients"))
    return per_state.withColumn("rank", F.rank().over(Window.orderBy(F.col("doses").desc())))


# Jobs over the tables under a base folder, for the ingest window.

def dose_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return dose_totals(silver_table(spark, base_dir), INGEST_START, INGEST_END)


def dose_totals_for_states_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dose totals per category for patients living in SP or RJ, over the ingest window."""
    return dose_totals(silver_table(spark, base_dir), INGEST_START, INGEST_END, ["SP", "RJ"])


def doses_by_weekday_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return doses_by_weekday(silver_table(spark, base_dir), INGEST_START, INGEST_END)


def avg_days_to_second_dose_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return avg_days_to_second_dose(silver_table(spark, base_dir), INGEST_START, INGEST_END)


def avg_days_to_second_dose_for_state_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days-between-doses average for patients living in SP, over the ingest window."""
    return avg_days_to_second_dose(silver_table(spark, base_dir), INGEST_START, INGEST_END, ["SP"])


def top_vaccine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_vaccine(silver_table(spark, base_dir), INGEST_START, INGEST_END)


def top_state_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_state(silver_table(spark, base_dir), INGEST_START, INGEST_END)


def top_vaccine_per_state_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_vaccine_per_state(silver_table(spark, base_dir), INGEST_START, INGEST_END)


def doses_by_weekday_and_state_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return doses_by_weekday_and_state(silver_table(spark, base_dir), INGEST_START, INGEST_END)


def doses_by_state_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return doses_by_state(silver_table(spark, base_dir), INGEST_START, INGEST_END)


# DuckDB statements of the same results over the fetched-hit table.

DOSE_TOTALS_SQL = f"""select {category_sql('vacina_descricao_dose')} as vacina_descricao_dose,
  count(*) as quantidade
from ({SILVER_WINDOW_SQL}) group by 1"""

DOSE_TOTALS_FOR_STATES_SQL = f"""select {category_sql('vacina_descricao_dose')} as vacina_descricao_dose,
  count(*) as quantidade
from ({SILVER_WINDOW_SQL}) where paciente_endereco_uf in ('SP', 'RJ') group by 1"""

WEEKDAY_CASE_SQL = """case isodow(vacina_dataAplicacao)
  when 1 then '1. Segunda' when 2 then '2. Terça' when 3 then '3. Quarta'
  when 4 then '4. Quinta' when 5 then '5. Sexta' when 6 then '6. Sabádo'
  when 7 then '7. Domingo' end"""

DOSES_BY_WEEKDAY_SQL = f"""select {WEEKDAY_CASE_SQL} as dias, count(*) as vacinas_aplicadas
from ({SILVER_WINDOW_SQL}) group by 1 order by 1"""

_SPANS_SQL = f"""select paciente_id,
  {elapsed_days_sql('min(vacina_dataAplicacao)', 'max(vacina_dataAplicacao)')} as span
from ({SILVER_WINDOW_SQL})
where vacina_descricao_dose in ('1° Dose', '1ª Dose', 'Dose', 'Única', '2° Dose', '2ª Dose') /*extra*/
group by paciente_id"""

_AVG_SQL = """select case when count(*) > 0 then
  floor((200 * sum(span) + count(*)) / (2 * count(*))) / 100.0 end as avg_days
from (/*spans*/) where span > 0"""

AVG_DAYS_TO_SECOND_DOSE_SQL = _AVG_SQL.replace("/*spans*/", _SPANS_SQL.replace("/*extra*/", ""))

AVG_DAYS_TO_SECOND_DOSE_FOR_STATE_SQL = _AVG_SQL.replace(
    "/*spans*/", _SPANS_SQL.replace("/*extra*/", "and paciente_endereco_uf = 'SP'"))

TOP_VACCINE_SQL = f"""select vacina_nome, count(*) as quantidade from ({SILVER_WINDOW_SQL})
group by 1 order by 2 desc, 1 asc nulls last limit 1"""

TOP_STATE_SQL = f"""select paciente_endereco_uf, count(*) as quantidade from ({SILVER_WINDOW_SQL})
group by 1 order by 2 desc, 1 asc nulls last limit 1"""

TOP_VACCINE_PER_STATE_SQL = f"""with pairs as (
  select paciente_endereco_uf, vacina_nome, count(*) as n from ({SILVER_WINDOW_SQL}) group by 1, 2),
ranked as (
  select *, sum(n) over (partition by paciente_endereco_uf) as state_total,
    row_number() over (partition by paciente_endereco_uf order by n desc, vacina_nome asc nulls last) as rn
  from pairs)
select paciente_endereco_uf, vacina_nome, n as quantidade, state_total from ranked where rn = 1"""

DOSES_BY_WEEKDAY_AND_STATE_SQL = f"""select paciente_endereco_uf as uf, {WEEKDAY_CASE_SQL} as dias,
  count(*) as vacinas_aplicadas from ({SILVER_WINDOW_SQL}) group by 1, 2"""

DOSES_BY_STATE_SQL = f"""with s as (
  select upper(trim(paciente_endereco_uf)) as uf, count(*) as doses,
    count(distinct paciente_id) as patients
  from ({SILVER_WINDOW_SQL}) group by 1)
select uf, doses, patients, cast(rank() over (order by doses desc) as integer) as rank from s"""
