"""DuckDB SQL for the silver rows of the fetched-hit table.

Used as an independent statement of what the Spark jobs compute: the tests
run it in DuckDB over the same Parquet tables and compare results. It states
the silver casts in plain SQL, with offsets applied by hand so the result
does not depend on the DuckDB session's time zone.
"""

from __future__ import annotations

from vaxlake.functions.labels import DOSE_CATEGORIES
from vaxlake.schema import (DATE_FIELDS, INT_FIELDS, LONG_FIELDS, RECORD_FIELDS,
                            TIMESTAMP_FIELDS, silver_name)


def _duckdb_typed(field: str, raw: str) -> str:
    t = f"trim({raw})"
    if field in LONG_FIELDS or field in INT_FIELDS:
        sql_type = "bigint" if field in LONG_FIELDS else "integer"
        return (f"try_cast(nullif(regexp_extract({t}, '^([+-]?[0-9]+)(\\.[0-9]*)?$', 1), '') "
                f"as {sql_type})")
    if field in TIMESTAMP_FIELDS:
        iso = ("^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\\.[0-9]+)?)?)?"
               "(Z|[+-][0-9]{2}:[0-9]{2})?$")
        local = f"try_cast(regexp_replace({t}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$', '') as timestamp)"
        offset = (f"case when regexp_matches({t}, '[+-][0-9]{{2}}:[0-9]{{2}}$') then "
                  f"(case when substr({t}, length({t}) - 5, 1) = '-' then -1 else 1 end) * "
                  f"(cast(substr({t}, length({t}) - 4, 2) as integer) * 60 + "
                  f"cast(substr({t}, length({t}) - 1, 2) as integer)) else 0 end")
        return (f"case when regexp_matches({t}, '{iso}') then "
                f"{local} - to_minutes(cast({offset} as bigint)) end")
    if field in DATE_FIELDS:
        return (f"case when regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"then try_cast(substr({t}, 1, 10) as date) end")
    return raw


def _typed_select(source_expr: str) -> str:
    cols = []
    for f in RECORD_FIELDS:
        raw = f'{source_expr}."{f}"'
        cols.append(f'{_duckdb_typed(f, raw)} as "{silver_name(f)}"')
    return ",\n  ".join(cols)


# Typed rows of dose_hits, one per input row (repeats kept).
TYPED_HITS_SQL = f"select\n  {_typed_select('source')}\nfrom dose_hits"

# The silver table: typed rows of dose_hits, identical rows once.
SILVER_ROWS_SQL = f"select distinct * from ({TYPED_HITS_SQL})"

# Silver rows applied in [2022-01-01, 2022-04-01) UTC.
SILVER_WINDOW_SQL = (f"select * from ({SILVER_ROWS_SQL}) "
                     "where vacina_dataAplicacao >= timestamp '2022-01-01 00:00:00' "
                     "and vacina_dataAplicacao < timestamp '2022-04-01 00:00:00'")

def category_sql(column: str, keep_unmapped: bool = True) -> str:
    """The dose category of a label column, looked up in a map made from the label table."""
    labels = {label: category for category, names in DOSE_CATEGORIES.items() for label in names}
    lookup = "map {" + ", ".join(f"'{label}': '{category}'" for label, category in labels.items()) + "}"
    found = f"{lookup}[{column}]"
    return f"coalesce({found}, {column})" if keep_unmapped else found


# Whole 24-hour periods between two timestamps, truncated toward zero.
ELAPSED_DAYS_SQL = "cast(trunc((epoch_us({b}) - epoch_us({a})) / 86400000000.0) as integer)"


def elapsed_days_sql(a: str, b: str) -> str:
    return ELAPSED_DAYS_SQL.format(a=a, b=b)
