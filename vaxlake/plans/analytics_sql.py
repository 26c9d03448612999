"""DuckDB statements of the dose analytics, for the tests to compare against."""

from __future__ import annotations

from vaxlake.plans.silver_sql import (SILVER_ROWS_SQL, SILVER_WINDOW_SQL, category_sql,
                                      elapsed_days_sql)

W = f"({SILVER_WINDOW_SQL})"
S = f"({SILVER_ROWS_SQL})"
CATEGORY_NULL = category_sql("vacina_descricao_dose", keep_unmapped=False)

DOSES_BY_VACCINE_SQL = f"""select vacina_codigo, vacina_nome, vacina_fabricante_nome, count(*) as doses,
  count(*) / sum(count(*)) over () as share from {W} group by 1, 2, 3"""

DOSES_BY_AGE_BAND_SQL = f"""select case
  when paciente_idade is null or paciente_idade < 0 then 'unknown'
  when paciente_idade <= 11 then '0-11' when paciente_idade <= 17 then '12-17'
  when paciente_idade <= 29 then '18-29' when paciente_idade <= 39 then '30-39'
  when paciente_idade <= 49 then '40-49' when paciente_idade <= 59 then '50-59'
  when paciente_idade <= 69 then '60-69' when paciente_idade <= 79 then '70-79'
  else '80+' end as age_band, {CATEGORY_NULL} as category, count(*) as doses
from {W} group by 1, 2"""

DOSES_BY_SEX_AND_RACE_SQL = f"""select paciente_enumSexoBiologico, paciente_racaCor_valor, count(*) as doses,
  count(distinct paciente_id) as patients from {W} group by 1, 2"""

DOSES_BY_PRIORITY_GROUP_SQL = f"""select vacina_grupoAtendimento_codigo, vacina_grupoAtendimento_nome,
  vacina_categoria_nome, count(*) as doses, count(distinct paciente_id) as patients from {W} group by 1, 2, 3"""

TOP_FACILITIES_SQL = f"""with pairs as (
  select estabelecimento_valor, estabelecimento_uf, count(*) as n from {W}
  where estabelecimento_valor is not null group by 1, 2),
f as (
  select estabelecimento_valor, sum(n) as doses,
    arg_min(estabelecimento_uf, (-n, estabelecimento_uf)) filter (where estabelecimento_uf is not null) as uf
  from pairs group by 1)
select estabelecimento_valor, uf, cast(doses as bigint) as doses,
  cast(row_number() over (order by doses desc, estabelecimento_valor) as integer) as rank
from f order by doses desc, estabelecimento_valor limit 10"""

DOSES_BY_FACILITY_MUNICIPALITY_SQL = f"""select estabelecimento_uf, estabelecimento_municipio_codigo,
  count(*) as doses, count(distinct estabelecimento_valor) as facilities,
  count(distinct paciente_id) as patients from {W} group by 1, 2"""

CROSS_STATE_VACCINATIONS_SQL = f"""select upper(trim(paciente_endereco_uf)) as home_uf,
  upper(trim(estabelecimento_uf)) as facility_uf, count(*) as doses from {W}
where upper(trim(paciente_endereco_uf)) <> upper(trim(estabelecimento_uf)) group by 1, 2"""

DOSE_COMPLETION_BY_STATE_SQL = f"""with r as (
  select paciente_id, paciente_endereco_uf, vacina_dataAplicacao, {CATEGORY_NULL} as cat
  from {W} where paciente_id is not null),
p as (
  select paciente_id,
    (array_agg(paciente_endereco_uf order by vacina_dataAplicacao desc,
       paciente_endereco_uf asc nulls last))[1] as uf,
    max(case when cat = 'Primeira Dose' then 1 else 0 end) as f,
    max(case when cat = 'Segunda Dose' then 1 else 0 end) as s,
    max(case when cat in ('Terceira Dose', 'Quarta Dose') then 1 else 0 end) as b
  from r group by 1)
select uf, count(*) as patients, sum(f) as with_first, sum(s) as with_second, sum(b) as with_booster
from p group by 1"""

OVERDUE_SECOND_DOSES_SQL = f"""with r as (
  select paciente_id, paciente_endereco_uf, vacina_dataAplicacao as ts, {CATEGORY_NULL} as cat
  from {W} where paciente_id is not null),
f as (
  select paciente_id, min(ts) as first_dose,
    (array_agg(paciente_endereco_uf order by ts, paciente_endereco_uf asc nulls last))[1] as home_uf
  from r where cat = 'Primeira Dose' group by 1)
select f.paciente_id, first_dose, home_uf,
  {elapsed_days_sql('first_dose', "timestamp '2022-04-01 00:00:00'")} as days_waiting
from f where first_dose < timestamp '2022-02-16 00:00:00'
  and not exists (select 1 from r where r.paciente_id = f.paciente_id
                  and r.cat = 'Segunda Dose' and r.ts > f.first_dose)"""

PATIENT_DOSE_TIMELINE_SQL = f"""with d as (
  select distinct paciente_id, document_id, vacina_dataAplicacao, vacina_descricao_dose from {S}
  where paciente_id is not null and vacina_dataAplicacao is not null),
o as (
  select *, row_number() over w as seq, lag(vacina_dataAplicacao) over w as prev from d
  window w as (partition by paciente_id order by vacina_dataAplicacao, document_id asc nulls last,
               vacina_descricao_dose asc nulls last))
select paciente_id, cast(seq as integer) as seq, document_id, vacina_dataAplicacao,
  vacina_descricao_dose, {elapsed_days_sql('prev', 'vacina_dataAplicacao')} as gap_days from o"""

SECOND_DOSE_INTERVAL_HISTOGRAM_SQL = f"""with r as (
  select paciente_id, vacina_dataAplicacao as ts, {CATEGORY_NULL} as cat from {W}
  where paciente_id is not null),
f as (select paciente_id, min(ts) as first from r where cat = 'Primeira Dose' group by 1),
s as (select f.paciente_id, f.first, min(r.ts) as second from f join r
      on r.paciente_id = f.paciente_id and r.cat = 'Segunda Dose' and r.ts > f.first group by 1, 2)
select cast(floor({elapsed_days_sql('first', 'second')} / 7) as integer) as week, count(*) as patients
from s group by 1"""

LOT_USAGE_SQL = f"""select vacina_nome, vacina_lote, count(*) as doses,
  count(distinct estabelecimento_valor) as facilities,
  min(cast(vacina_dataAplicacao as date)) as first_use, max(cast(vacina_dataAplicacao as date)) as last_use
from {S} where vacina_lote is not null group by 1, 2"""

DOSES_PER_DAY_SQL = f"""select cast(vacina_dataAplicacao as date) as day,
  {category_sql('vacina_descricao_dose')} as category, count(*) as doses,
  count(distinct paciente_id) as patients from {W} group by 1, 2"""

FACILITY_DAILY_LOAD_SQL = f"""with d as (
  select estabelecimento_valor, cast(vacina_dataAplicacao as date) as day, count(*) as doses
  from {W} where estabelecimento_valor is not null group by 1, 2)
select estabelecimento_valor, day, doses, doses / sum(doses) over (partition by day) as share_of_day,
  cast(rank() over (partition by day order by doses desc) as integer) as day_rank from d"""

PATIENTS_BY_DOSE_COUNT_SQL = f"""with p as (
  select paciente_id, count(distinct document_id) as doses from {W}
  where paciente_id is not null group by 1)
select doses, count(*) as patients from p group by 1"""

FILTER_DAY_SQL = f"""select document_id, version, status, vacina_dataAplicacao from {S}
where vacina_dataAplicacao >= timestamp '2022-01-10 00:00:00'
  and vacina_dataAplicacao < timestamp '2022-01-11 00:00:00'"""

LATE_ARRIVAL_LAG_SQL = f"""with r as (
  select cast(vacina_dataAplicacao as date) as day,
    epoch_us(index_timestamp) - epoch_us(vacina_dataAplicacao) as lag from {S}
  where vacina_dataAplicacao is not null and index_timestamp is not null)
select day, count(*) as rows, count(*) filter (where lag > 604800000000) as late_rows,
  cast(floor(max(lag) / 86400000000.0) as integer) as max_lag_days from r group by 1"""

_LATEST_SQL = f"""with r as (select * from {S} where document_id is not null),
o as (select *, row_number() over (partition by document_id order by version desc nulls last,
        index_timestamp desc nulls last, data_importacao_datalake desc nulls last,
        status asc nulls last) as rn from r)
select * from o where rn = 1"""

LATEST_VERSION_PER_DOCUMENT_SQL = f"""select document_id, version, status, vacina_dataAplicacao, paciente_id,
  (dt_deleted is not null or coalesce(status = 'entered-in-error', false)) as deleted
from ({_LATEST_SQL})"""

ACTIVE_DOSE_TOTALS_SQL = f"""select {category_sql('vacina_descricao_dose')} as vacina_descricao_dose,
  count(*) as quantidade from ({_LATEST_SQL})
where not (dt_deleted is not null or coalesce(status = 'entered-in-error', false))
  and vacina_dataAplicacao >= timestamp '2022-01-01 00:00:00'
  and vacina_dataAplicacao < timestamp '2022-04-01 00:00:00' group by 1"""

DOSES_PER_WEEK_BY_MANUFACTURER_SQL = f"""select cast(date_trunc('week', vacina_dataAplicacao) as date) as week_start,
  vacina_fabricante_nome, count(*) as doses, count(distinct paciente_id) as patients from {W} group by 1, 2"""

_AGE_BAND_SQL = """case
  when age is null or age < 0 then 'unknown'
  when age <= 11 then '0-11' when age <= 17 then '12-17' when age <= 29 then '18-29'
  when age <= 39 then '30-39' when age <= 49 then '40-49' when age <= 59 then '50-59'
  when age <= 69 then '60-69' when age <= 79 then '70-79' else '80+' end"""

BOOSTER_UPTAKE_BY_AGE_BAND_SQL = f"""with p as (
  select paciente_id,
    (array_agg(paciente_idade order by vacina_dataAplicacao desc, paciente_idade desc nulls last))[1] as age,
    max(case when {CATEGORY_NULL} in ('Terceira Dose', 'Quarta Dose') then 1 else 0 end) as booster
  from {W} where paciente_id is not null group by 1)
select {_AGE_BAND_SQL} as age_band, count(*) as patients, cast(sum(booster) as bigint) as with_booster,
  sum(booster) / count(*) as booster_share from p group by 1"""

VACCINE_SEQUENCES_SQL = f"""with p as (
  select paciente_id, string_agg(coalesce(cast(vacina_codigo as varchar), '?'), '>' order by vacina_dataAplicacao, document_id) as sequence,
    cast(count(*) as integer) as doses, count(distinct vacina_codigo) > 1 as mixed
  from ({_LATEST_SQL}) where not (dt_deleted is not null or coalesce(status = 'entered-in-error', false))
    and paciente_id is not null and vacina_dataAplicacao is not null group by 1)
select sequence, count(*) as patients, min(doses) as doses, bool_or(mixed) as mixed from p group by 1"""

NOWCAST_RECENT_DAYS_SQL = f"""with d as (
  select datediff('day', date '2022-01-01', cast(min(vacina_dataAplicacao) as date)) as i,
    greatest(datediff('day', cast(min(vacina_dataAplicacao) as date), cast(min(index_timestamp) as date)), 0) as delay
  from {S} where document_id is not null group by document_id
  having min(vacina_dataAplicacao) is not null and min(index_timestamp) is not null),
days as (select range as i from range(90)),
c as (select a.i, b.i as j, (select count(*) from d where d.i = a.i and delay <= b.i) as known from days a, days b),
f as (select c.j, case when sum(c.known) = 0 then 1 else sum(n.known) / sum(c.known) end as factor
  from c join c n on n.i = c.i and n.j = c.j + 1 where c.i + c.j <= 88 group by 1)
select cast(date '2022-01-01' + cast(c.i as integer) as date) as day, known,
  known * coalesce((select product(factor) from f where f.j >= 89 - c.i), 1) as expected,
  (select count(*) from d where d.i = c.i) as final
from c where c.j = 89 - c.i"""

SECOND_DOSE_RETURN_CURVE_SQL = f"""with w as (
  select paciente_id, vacina_dataAplicacao as applied, {CATEGORY_NULL} as category from {W} where paciente_id is not null),
f as (select paciente_id, min(applied) as first from w where category = 'Primeira Dose' group by 1),
p as (select f.paciente_id, first, min(applied) as second from f left join w
  on w.paciente_id = f.paciente_id and category = 'Segunda Dose' and applied > first group by 1, 2),
t as (select second is not null as back, {elapsed_days_sql('first', "coalesce(second, timestamp '2022-04-01 00:00:00')")} as wait from p),
d as (select cast(range as integer) as day, (select count(*) from t where wait >= range) as at_risk,
  (select count(*) from t where back and wait = range) as returned from range(90))
select day, at_risk, returned, 1 - coalesce((select product(1 - e.returned / e.at_risk) from d e
  where e.day <= d.day and e.at_risk > 0), 1) as share_returned from d"""

_STEP_SQL = f"list_position(['Primeira Dose', 'Segunda Dose', 'Terceira Dose', 'Quarta Dose'], {CATEGORY_NULL})"

CONTRADICTORY_DOSE_RECORDS_SQL = f"""with r as (
  select document_id, paciente_id, cast(vacina_dataAplicacao as date) as day, vacina_descricao_dose, {_STEP_SQL} as step
  from ({_LATEST_SQL}) where not (dt_deleted is not null or coalesce(status = 'entered-in-error', false))
    and paciente_id is not null and vacina_dataAplicacao is not null),
c as (select r.document_id, r.paciente_id, r.day, r.vacina_descricao_dose, bool_or(o.day = r.day) as same_day,
    bool_or(coalesce(o.day < r.day and o.step > r.step or o.day > r.day and o.step < r.step, false)) as out_of_order
  from r join r o on o.paciente_id = r.paciente_id and o.document_id <> r.document_id group by all)
select * from c where same_day or out_of_order"""
