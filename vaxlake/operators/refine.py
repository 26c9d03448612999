"""Refining raw records into the silver table: casts, names, deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaxlake.functions.casts import cast_expression, field_cast_mode
from vaxlake.schema import RECORD_FIELDS, SILVER_COLUMNS, silver_name
from vaxlake.session import configure


def typed_field(field: str, raw: Column) -> Column:
    """A source field as silver types it."""
    mode = field_cast_mode(field)
    return raw if mode is None else cast_expression(mode, raw)


def typed_record_columns(raw_of) -> list[Column]:
    """The 40 silver columns, given a function from source field name to its raw Column."""
    return [typed_field(f, raw_of(f)).alias(silver_name(f)) for f in RECORD_FIELDS]


def type_records(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Cast the 40 text fields of flat records and give them their silver names.

    One projection: 17 typed columns, 23 unchanged, ``@timestamp`` and
    ``@version`` renamed ``index_timestamp`` and ``version``.
    """
    keep = keep or []
    configure(records.sparkSession)  # casts take the session zone when analysed
    return records.select(*keep, *typed_record_columns(lambda f: F.col(f"`{f}`")))


def typed_hits(hits: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Fetched hits as typed silver columns, one row per hit, repeats kept."""
    keep = keep or []
    configure(hits.sparkSession)  # casts take the session zone when analysed
    src = F.col("source")
    return hits.select(*keep, *typed_record_columns(lambda f: src.getField(f)))


def silver_rows(hits: DataFrame) -> DataFrame:
    """The silver table from fetched hits: typed, identical rows once.

    Deduplication is on all 40 typed columns, so texts that cast to the same
    value merge, while other versions and deleted records stay. It plans as
    a hash aggregate with a map-side partial step, so repeated rows collapse
    before the shuffle.
    """
    return typed_hits(hits).distinct()


def silver_from_records(records: DataFrame) -> DataFrame:
    """The silver table from flat text records: typed, identical rows once."""
    return type_records(records).select(*SILVER_COLUMNS).distinct()
