"""DuckDB statements of the data-quality jobs, for the tests to compare against."""

from __future__ import annotations

from vaxlake.plans.silver_sql import SILVER_ROWS_SQL, TYPED_HITS_SQL, _duckdb_typed
from vaxlake.schema import CAST_FIELDS

CAST_DOUBLE_COLUMNS_SQL = """select age_text, case when regexp_matches(trim(age_text),
  '^[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?$') then try_cast(trim(age_text) as double) end as age
from (select distinct source.paciente_idade as age_text from dose_hits where source.paciente_idade is not null)"""

PARSE_US_BIRTH_DATES_SQL = """select birth_text, case when regexp_matches(birth_text, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
  then try_strptime(birth_text, '%m/%d/%Y')::date end as birth_date
from (select distinct source.paciente_dataNascimento as birth_text from dose_hits
      where source.paciente_dataNascimento is not null)"""

PARSE_US_TIMESTAMPS_SQL = """select import_text, case when regexp_matches(import_text,
  '^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
  then try_strptime(import_text, '%m/%d/%Y %H:%M:%S') end as import_time
from (select distinct source.data_importacao_rnds as import_text from dose_hits
      where source.data_importacao_rnds is not null)"""

STRIP_BRACKETS_SQL = """select lot, regexp_replace(lot, '[\\[\\]]', '', 'g') as stripped
from (select distinct source.vacina_lote as lot from dose_hits where source.vacina_lote is not null)"""

CAST_FAILURE_REPORT_SQL = " union all ".join(
    f"""select '{f}' as field, count(*) filter (where t is not null and v is null) as failures,
  count(distinct t) filter (where t is not null and v is null) as distinct_failed
from (select source."{f}" as t, {_duckdb_typed(f, f'source."{f}"')} as v from dose_hits)"""
    for f in CAST_FIELDS)

DUPLICATE_HITS_REPORT_SQL = """with w as (select hit_id, index_name, doc_type, score, sort_values, slice_day,
  page_no, page_pos, fetched_at, source, count(*) as copies from dose_hits group by all),
h as (select slice_day, hit_id, sum(copies) as rows, count(*) as distinct_rows,
  count(distinct source."@version") as versions from w group by 1, 2)
select slice_day, cast(sum(rows) as bigint) as rows, cast(sum(distinct_rows) as bigint) as distinct_rows,
  count(*) as hit_ids, count(*) filter (where distinct_rows > 1) as multi_fetch_ids,
  count(*) filter (where versions > 1) as multi_version_ids from h group by 1"""

SLICE_DAY_MISMATCH_SQL = f"""with r as (select slice_day,
  {_duckdb_typed('vacina_dataAplicacao', 'source.vacina_dataAplicacao')} as app from dose_hits)
select slice_day, count(*) as rows, count(*) filter (where app is null) as null_time,
  count(*) filter (where app is not null and cast(app as date) <> slice_day) as other_day from r group by 1"""

UNMAPPED_DOSE_LABELS_SQL = f"""with mapped(label) as (values ('1° Dose'), ('1ª Dose'), ('Dose'), ('Única'),
  ('2° Dose'), ('2ª Dose'), ('3ª Dose'), ('Dose Adicional'), ('1º Reforço'), ('Reforço'), ('4ª Dose'),
  ('2º Reforço')),
u as (select vacina_descricao_dose as label, count(*) as rows from ({SILVER_ROWS_SQL})
      where vacina_descricao_dose is null or vacina_descricao_dose not in (select label from mapped) group by 1)
select u.label, u.rows, (select min(m.label) from mapped m
  where lower(trim(nfc_normalize(m.label))) = lower(trim(nfc_normalize(u.label)))) as close_to
from u"""

_BAD_IMPORT_SQL = ("(source.data_importacao_rnds is not null and ("
                   + _duckdb_typed("data_importacao_rnds", "source.data_importacao_rnds") + ") is null)")

SOURCE_SYSTEM_QUALITY_SQL = f"""with t as (
  select *, {_BAD_IMPORT_SQL} as bad
  from ({TYPED_HITS_SQL.replace("from dose_hits", ", source from dose_hits")})),
s as (select * exclude (source, bad), max(bad) as bad from t group by all)
select id_sistema_origem, sistema_origem, count(*) as rows, count(distinct paciente_id) as patients,
  count(*) filter (where epoch_us(index_timestamp) - epoch_us(vacina_dataAplicacao) > 604800000000) as late_rows,
  count(*) filter (where vacina_dataAplicacao is null) as no_application_time,
  count(*) filter (where paciente_endereco_uf is null) as no_home_state,
  count(*) filter (where bad) as unreadable_import_time
from s group by 1, 2"""
