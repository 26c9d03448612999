"""DuckDB statements of the ingest-monitoring jobs, for the tests to compare against."""

from __future__ import annotations

from vaxlake.plans.silver_sql import SILVER_WINDOW_SQL

# Only valid JSON reaches the json functions, which raise on malformed text.
_VALID_SQL = "select *, case when json_valid(body) then body end as vbody from search_responses"

GOOD_SQL = "(http_status = 200 and coalesce(json_type(vbody, '$.hits.hits') = 'ARRAY', false))"

CLASSIFIED_SQL = f"""select *, {GOOD_SQL} as good,
  case when {GOOD_SQL} then json_array_length(vbody, '$.hits.hits') end as n_hits
from ({_VALID_SQL})"""

_HITS_SQL = f"""select response_id, run_id, slice_day, request_no, h.pos - 1 as hit_pos, h.hit
from (select * from ({CLASSIFIED_SQL}) where good) r,
  unnest(json_extract(r.vbody, '$.hits.hits[*]')) with ordinality as h(hit, pos)"""

EXTRACT_RESPONSE_HITS_SQL = f"""select response_id, cast(hit_pos as integer) as hit_pos,
  json_extract_string(hit, '$._id') as hit_id,
  json_extract_string(hit, '$._source.document_id') as document_id,
  try_cast(json_extract_string(hit, '$.sort[0]') as bigint) as sort_value
from ({_HITS_SQL})"""

_LAST_CURSOR = ("cast(try_cast(json_extract_string(vbody, '$.hits.hits[' || (n_hits - 1) || '].sort[0]') "
                "as bigint) as varchar)")

PAGE_LAST_CURSOR_SQL = f"""select response_id, run_id, request_no, cast(n_hits as integer) as hits,
  case when n_hits > 0 then {_LAST_CURSOR} end as next_cursor
from ({CLASSIFIED_SQL}) where good"""

SPINE_SQL = ("select cast(d as date) as slice_day from range(date '2022-01-01', date '2022-04-01', "
             "interval 1 day) t(d)")

INGEST_REPORT_SQL = f"""with s as ({SPINE_SQL}),
r as (select slice_day, count(*) as runs, count(*) filter (where outcome is distinct from 'ok') as failed_runs
      from ingest_runs group by 1),
c as (select slice_day, count(*) as responses, count(*) filter (where not good) as error_responses,
        count(*) filter (where good and n_hits > 0) as pages from ({CLASSIFIED_SQL}) group by 1),
h as (select slice_day, count(distinct json_extract_string(hit, '$._id')) as distinct_hits
      from ({_HITS_SQL}) group by 1)
select s.slice_day, coalesce(runs, 0) as runs, coalesce(failed_runs, 0) as failed_runs,
  coalesce(responses, 0) as responses, coalesce(error_responses, 0) as error_responses,
  coalesce(pages, 0) as pages, coalesce(distinct_hits, 0) as distinct_hits
from s left join r using (slice_day) left join c using (slice_day) left join h using (slice_day)"""

DAY_SLICE_SPINE_SQL = f"""with s as ({SPINE_SQL}),
r as (select slice_day, count(*) as runs from ingest_runs group by 1)
select s.slice_day, strftime(s.slice_day, '%Y-%m-%d') as day_token,
  strftime(s.slice_day, '%Y-%m-%d') || 'T00:00:00' as lower_bound,
  strftime(s.slice_day, '%Y-%m-%d') || 'T23:59:59' as upper_bound,
  'date=' || strftime(s.slice_day, '%Y-%m-%d') as partition_path, coalesce(runs, 0) as runs
from s left join r using (slice_day)"""

RESUME_INTERRUPTED_INGEST_SQL = f"""with s as ({SPINE_SQL}),
l as (select * from (select *, row_number() over (partition by slice_day
        order by started_at desc, run_id desc) as rn from ingest_runs) where rn = 1)
select s.slice_day, l.run_id as last_run_id, l.outcome as last_outcome, l.last_cursor as resume_cursor
from s left join l using (slice_day) where l.outcome is distinct from 'ok'"""

RUN_OUTCOMES_BY_DAY_SQL = """select slice_day, count(*) as runs,
  count(*) filter (where outcome = 'ok') as ok, count(*) filter (where outcome = 'timeout') as timeout,
  count(*) filter (where outcome = 'error') as error,
  count(*) filter (where outcome is null or outcome not in ('ok', 'timeout', 'error')) as unknown,
  max(cast(trunc((epoch_us(finished_at) - epoch_us(started_at)) / 1000000.0) as bigint)) as max_seconds,
  count(*) filter (where outcome = 'ok') = 0 as all_failed
from ingest_runs group by 1"""

RETRY_STATISTICS_SQL = f"""select case when good then 'ok' when http_status = 200 then 'bad_body'
  else cast(http_status as varchar) end as outcome, count(*) as responses,
  count(distinct run_id) as runs, count(*) filter (where attempt > 0) as retried
from ({CLASSIFIED_SQL}) group by 1"""

CURSOR_CONTINUITY_CHECK_SQL = f"""with c as (
  select run_id, request_no, search_after,
    case when good and n_hits > 0 then {_LAST_CURSOR} end as cursor from ({CLASSIFIED_SQL})),
e as (select *, last_value(cursor ignore nulls) over (partition by run_id order by request_no
        rows between unbounded preceding and 1 preceding) as expected from c)
select run_id, request_no, expected, search_after as sent from e
where search_after is distinct from expected"""

INCOMPLETE_DAY_SLICES_SQL = f"""with c as (
  select cast(vacina_dataAplicacao as date) as slice_day, count(*) as doses from ({SILVER_WINDOW_SQL}) group by 1),
l as (select slice_day, outcome from (select *, row_number() over (partition by slice_day
        order by started_at desc, run_id desc) as rn from ingest_runs) where rn = 1),
d as (select s.slice_day, dayname(s.slice_day) as weekday, coalesce(doses, 0) as doses, outcome as last_outcome
  from ({SPINE_SQL}) s left join c using (slice_day) left join l using (slice_day)),
u as (select *, median(doses) over (partition by weekday) as usual_doses from d),
q as (select *, case when usual_doses > 0 then doses / usual_doses end as share_of_usual from u)
select slice_day, weekday, doses, usual_doses, share_of_usual, last_outcome,
  cast(row_number() over (order by share_of_usual asc nulls last, slice_day) as integer) as priority from q"""
