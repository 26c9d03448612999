"""DuckDB statements of what the pipelines write and read back, for the tests."""

from __future__ import annotations

from vaxlake.plans.ingest_sql import CLASSIFIED_SQL
from vaxlake.plans.silver_sql import (SILVER_ROWS_SQL, _duckdb_typed, category_sql)
from vaxlake.schema import RECORD_FIELDS, silver_name

HITS_TO_SILVER_SQL = SILVER_ROWS_SQL

INCREMENTAL_SILVER_MERGE_SQL = SILVER_ROWS_SQL

SILVER_PARTITIONED_BY_DAY_SQL = f"select *, cast(vacina_dataAplicacao as date) as app_day from ({SILVER_ROWS_SQL})"

REGISTER_SILVER_TABLE_SQL = f"""select 'vaccinations_silver' as table_name, count(*) as row_count,
  40 as column_count from ({SILVER_ROWS_SQL})"""

QUARANTINE_INVALID_HITS_SQL = f"""select hit_id, slice_day, page_no, page_pos, fetched_at,
  case when source.document_id is null or trim(source.document_id) = '' then 'missing_document_id'
       when hit_id is distinct from source.document_id then 'id_mismatch'
       when ({_duckdb_typed('vacina_dataAplicacao', 'source.vacina_dataAplicacao')}) is null
         then 'bad_application_time' end as reason
from dose_hits where reason is not null"""

BRONZE_ROUND_TRIP_SQL = "select distinct slice_day, hit_id, " + ", ".join(
    f'source."{f}" as "{silver_name(f)}"' for f in RECORD_FIELDS) + " from dose_hits"

# Hits of good pages in the backfill range, one per (slice_day, _id).
_BACKFILL_HITS_SQL = f"""select r.slice_day, h.hit from (select * from ({CLASSIFIED_SQL}) where good
  and slice_day >= date '2022-01-01' and slice_day < date '2022-04-01') r,
  unnest(json_extract(r.vbody, '$.hits.hits[*]')) as h(hit)"""

BACKFILL_DAY_SLICES_SQL = f"""select slice_day, json_extract_string(hit, '$._id') as hit_id,
  min(json_extract_string(hit, '$._source.document_id')) as document_id,
  min(try_cast(json_extract_string(hit, '$.sort[0]') as bigint)) as sort_value, min(hit::varchar) as hit
from ({_BACKFILL_HITS_SQL}) where json_extract_string(hit, '$._id') is not null group by 1, 2"""

def _source_text(field: str) -> str:
    return "json_extract_string(hit, '$._source.\"" + field + "\"')"


_BACKFILL_SILVER_SQL = "select distinct " + ", ".join(
    _duckdb_typed(f, _source_text(f)) + f' as "{silver_name(f)}"' for f in RECORD_FIELDS
) + f" from ({_BACKFILL_HITS_SQL}) b"

END_TO_END_REFRESH_SQL = f"""select {category_sql('vacina_descricao_dose')} as vacina_descricao_dose,
  count(*) as quantidade from ({_BACKFILL_SILVER_SQL})
where vacina_dataAplicacao >= timestamp '2022-01-01 00:00:00'
  and vacina_dataAplicacao < timestamp '2022-04-01 00:00:00' group by 1"""

# Envelope elements of bronze_pages, expanded to hits: an object is one hit,
# an array gives each of its elements; anything else gives a NULL hit.
_ELEMENTS_SQL = """select slice_day, e.el from bronze_pages
  left join lateral unnest(case when id is null or len(id) = 0 then [null::varchar] else id end) as e(el) on true"""

_BRONZE_HITS_SQL = f"""with e as (select slice_day, el, case when json_valid(el) then el end as v from ({_ELEMENTS_SQL})),
o as (select slice_day, v as hit from e where json_type(v) = 'OBJECT'),
a as (select slice_day, h.hit from (select * from e where json_type(v) = 'ARRAY') x,
        unnest(json_extract(x.v, '$[*]')) as h(hit))
select slice_day, hit from o union all select slice_day, hit from a
union all select slice_day, null from e where v is null or json_type(v) not in ('OBJECT', 'ARRAY')"""

BRONZE_SILVER_RECONCILIATION_SQL = f"""with h as ({_BRONZE_HITS_SQL}),
k as (select slice_day, json_extract_string(hit, '$._id') as b, json_extract_string(hit, '$._source.document_id') as s
      from h),
days as (select distinct slice_day from bronze_pages),
bi as (select slice_day, count(distinct b) as bronze_ids from k group by 1),
si as (select slice_day, count(distinct s) as silver_ids from k group by 1),
mi as (select slice_day, count(distinct b) as missing from k k1 where b is not null and not exists
       (select 1 from k k2 where k2.slice_day = k1.slice_day and k2.s = k1.b) group by 1)
select d.slice_day, coalesce(bronze_ids, 0) as bronze_ids, coalesce(silver_ids, 0) as silver_ids,
  coalesce(missing, 0) as missing
from days d left join bi using (slice_day) left join si using (slice_day) left join mi using (slice_day)"""

SERIALIZE_ENVELOPES_SQL = "select object_key, json_object('id', id)::varchar as envelope from bronze_pages"

BRONZE_TO_SILVER_SQL = "select distinct " + ", ".join(
    _duckdb_typed(f, _source_text(f)) + f' as "{silver_name(f)}"' for f in RECORD_FIELDS
) + f" from ({_BRONZE_HITS_SQL}) b"
