"""A stand-in vaccination table derived from a generic events table.

It lets the dashboard operators run against an independent table with a
known derivation, so another engine can repeat the derivation and check the
results. Every column is plain arithmetic on the event row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxlake.plans.dashboard import avg_days_to_second_dose, dose_totals
from vaxlake.plans.silver_sql import category_sql, elapsed_days_sql
from vaxlake.sources.tables import read_table

# Dose label by event_id mod 17, in order; 16 is NULL.
EVENT_DOSE_LABELS = ["1° Dose", "1ª Dose", "Dose", "Única", "2° Dose", "2ª Dose", "3ª Dose",
                     "Dose Adicional", "1º Reforço", "Reforço", "4ª Dose", "2º Reforço",
                     "1º Dose", "Dose Inicial", "1ª Dose", "2ª Dose", None]
# Home state by user_id mod 7 (users with user_id mod 17 = 0 have none).
EVENT_STATES = ["SP", "SP", "SP", "MG", "MG", "RJ", "BA"]


def vaccination_view(events: DataFrame) -> DataFrame:
    """One vaccination row per event row, repeats kept."""
    eid, uid = F.col("event_id"), F.col("user_id")
    labels = F.array(*[F.lit(x).cast("string") for x in EVENT_DOSE_LABELS])
    states = F.array(*[F.lit(x) for x in EVENT_STATES])
    state = F.when(F.pmod(uid, F.lit(17)) == 0, F.lit(None).cast("string")).otherwise(
        F.get(states, F.pmod(uid, F.lit(7)).cast("int")))
    return events.select(
        eid.cast("string").alias("document_id"),
        F.concat(uid.cast("string"), F.lit("-"), F.pmod(eid, F.lit(20)).cast("string")).alias("paciente_id"),
        F.col("ts").alias("vacina_dataAplicacao"),
        F.col("event_type").alias("vacina_nome"),
        state.alias("paciente_endereco_uf"),
        F.get(labels, F.pmod(eid, F.lit(17)).cast("int")).alias("vacina_descricao_dose"))


def events_vaccination_view_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vaccination rows derived by arithmetic from the events table."""
    return vaccination_view(read_table(spark, base_dir, "events"))


def events_dose_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dose totals per category over the vaccination view derived from events."""
    return dose_totals(events_vaccination_view_job(spark, base_dir))


def events_avg_days_to_second_dose_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days-between-doses average over the vaccination view derived from events."""
    return avg_days_to_second_dose(events_vaccination_view_job(spark, base_dir))


EVENTS_VACCINATION_VIEW_SQL = """select cast(event_id as varchar) as document_id,
  cast(user_id as varchar) || '-' || cast(((event_id % 20) + 20) % 20 as varchar) as paciente_id,
  ts as vacina_dataAplicacao, event_type as vacina_nome,
  case when ((user_id % 17) + 17) % 17 = 0 then null
       else ['SP', 'SP', 'SP', 'MG', 'MG', 'RJ', 'BA'][((user_id % 7) + 7) % 7 + 1] end as paciente_endereco_uf,
  ['1° Dose', '1ª Dose', 'Dose', 'Única', '2° Dose', '2ª Dose', '3ª Dose', 'Dose Adicional', '1º Reforço',
   'Reforço', '4ª Dose', '2º Reforço', '1º Dose', 'Dose Inicial', '1ª Dose', '2ª Dose', null][((event_id % 17) + 17) % 17 + 1]
   as vacina_descricao_dose
from events"""

EVENTS_DOSE_TOTALS_SQL = f"""select {category_sql('vacina_descricao_dose')} as vacina_descricao_dose,
  count(*) as quantidade from ({EVENTS_VACCINATION_VIEW_SQL}) group by 1"""

EVENTS_AVG_DAYS_TO_SECOND_DOSE_SQL = f"""with s as (
  select paciente_id, {elapsed_days_sql('min(vacina_dataAplicacao)', 'max(vacina_dataAplicacao)')} as span
  from ({EVENTS_VACCINATION_VIEW_SQL}) where vacina_dataAplicacao is not null
    and vacina_descricao_dose in ('1° Dose', '1ª Dose', 'Dose', 'Única', '2° Dose', '2ª Dose')
  group by 1)
select case when count(*) > 0 then floor((200 * sum(span) + count(*)) / (2 * count(*))) / 100.0 end as avg_days
from s where span > 0"""
