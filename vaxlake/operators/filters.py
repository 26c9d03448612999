"""Dashboard filters: an application-date range and an optional list of states."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaxlake.functions.dates import timestamp_literal
from vaxlake.session import configure

# The window the ingest covers: 2022-01-01 to 2022-03-31, end exclusive.
INGEST_START = dt.date(2022, 1, 1)
INGEST_END = dt.date(2022, 4, 1)

APPLIED_AT = "vacina_dataAplicacao"
APP_DAY = "app_day"
HOME_STATE = "paciente_endereco_uf"


def date_range_condition(ts: Column | str, start=None, end=None) -> Column | None:
    """``start <= ts < end``; an unset bound is not checked, and None when neither is set.

    With a bound, NULL times never match.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    cond = None
    if start is not None:
        cond = c >= timestamp_literal(start)
    if end is not None:
        upper = c < timestamp_literal(end)
        cond = upper if cond is None else cond & upper
    return cond


def app_day_condition(start=None, end=None) -> Column:
    """The same range on a day-partitioned table's ``app_day`` column.

    A timestamp predicate does not prune partitions of a derived date
    column, so the filter also bounds the day; both hold for every row the
    timestamp range keeps.
    """
    day = F.col(APP_DAY)
    cond = day.isNotNull()
    if start is not None:
        cond = cond & (day >= F.to_date(timestamp_literal(start)))
    if end is not None:
        cond = cond & (day <= F.to_date(timestamp_literal(end)))
    return cond


def filter_dashboard(df: DataFrame, start=None, end=None, states=None,
                     ts_col: str = APPLIED_AT, state_col: str = HOME_STATE) -> DataFrame:
    """Apply the dashboard filters: date range, then the states if any are given.

    States match exactly (case counts; NULL never matches). The comparison is
    on the raw column so Parquet can push it down to the scan.
    """
    configure(df.sparkSession)  # the bounds are read in the session zone, which must be UTC
    out = df
    cond = date_range_condition(ts_col, start, end)
    if cond is not None:
        out = out.where(cond)
        if APP_DAY in df.columns:
            out = out.where(app_day_condition(start, end))
    if states:
        out = out.where(F.col(state_col).isin(list(states)))
    return out


def filter_day(df: DataFrame, day, ts_col: str = APPLIED_AT) -> DataFrame:
    """Rows applied on one UTC day, midnight to midnight (23:59:59.5 included)."""
    from vaxlake.functions.dates import as_date
    d = as_date(day)
    return df.where(date_range_condition(ts_col, d, d + dt.timedelta(days=1)))
