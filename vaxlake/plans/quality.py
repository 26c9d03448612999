"""Data-quality jobs over the fetched-hit feed: casts, duplicates, labels, days."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaxlake.functions.casts import (parse_us_date, parse_us_timestamp, to_double,
                                     to_timestamp_utc)
from vaxlake.functions.labels import MAPPED_LABELS
from vaxlake.functions.strings import strip_brackets
from vaxlake.operators.refine import typed_field
from vaxlake.plans.common import hits_table, silver_table
from vaxlake.schema import CAST_FIELDS, RECORD_FIELDS, silver_name
from vaxlake.session import configure


def _distinct_texts(hits: DataFrame, field: str, name: str) -> DataFrame:
    text = F.col("source").getField(field)
    return hits.where(text.isNotNull()).select(text.alias(name)).distinct()


def cast_double_values(hits: DataFrame) -> DataFrame:
    ages = _distinct_texts(hits, "paciente_idade", "age_text")
    return ages.select("age_text", to_double(F.col("age_text")).alias("age"))


def parse_us_birth_dates(hits: DataFrame) -> DataFrame:
    texts = _distinct_texts(hits, "paciente_dataNascimento", "birth_text")
    return texts.select("birth_text", parse_us_date(F.col("birth_text")).alias("birth_date"))


def parse_us_timestamps(hits: DataFrame) -> DataFrame:
    texts = _distinct_texts(hits, "data_importacao_rnds", "import_text")
    return texts.select("import_text", parse_us_timestamp(F.col("import_text")).alias("import_time"))


def strip_lot_brackets(hits: DataFrame) -> DataFrame:
    lots = _distinct_texts(hits, "vacina_lote", "lot")
    return lots.select("lot", strip_brackets("lot").alias("stripped"))


def cast_failures(hits: DataFrame) -> DataFrame:
    """Per cast field: rows whose text is present but does not cast, and distinct such texts.

    The 17 (field, text) pairs of a row are unpivoted map-side; only failing
    texts reach the shuffle. Every field gets a row, zeros included.
    """
    src = F.col("source")
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), src.getField(f).alias("text"),
                               typed_field(f, src.getField(f)).isNull().alias("failed"))
                      for f in CAST_FIELDS])
    unpivoted = hits.select(F.explode(pairs).alias("p")).select("p.*")
    failing = unpivoted.where(F.col("text").isNotNull() & F.col("failed"))
    counts = failing.groupBy("field").agg(F.count(F.lit(1)).alias("failures"),
                                          F.count_distinct("text").alias("distinct_failed"))
    # The field list is a 17-row constant, joined as a broadcast.
    fields = hits.sparkSession.createDataFrame([(f,) for f in CAST_FIELDS], "field string")
    return F.broadcast(fields).join(counts, "field", "left").select(
        "field", F.coalesce("failures", F.lit(0)).alias("failures"),
        F.coalesce("distinct_failed", F.lit(0)).alias("distinct_failed"))


def duplicate_hits(hits: DataFrame) -> DataFrame:
    """Per day slice: rows, distinct rows, hit ids, refetched ids and multi-version ids.

    Three aggregates, each smaller than the one before: whole rows (exact
    repeats collapse map-side), then (day, hit id), then day.
    """
    whole = hits.groupBy(*hits.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_hit = whole.groupBy("slice_day", "hit_id").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct(F.col("source").getField("@version")).alias("versions"))
    return per_hit.groupBy("slice_day").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum("distinct_rows").cast("long").alias("distinct_rows"),
        F.count(F.lit(1)).alias("hit_ids"),
        F.count(F.when(F.col("distinct_rows") > 1, True)).alias("multi_fetch_ids"),
        F.count(F.when(F.col("versions") > 1, True)).alias("multi_version_ids"))


def slice_day_mismatch(hits: DataFrame) -> DataFrame:
    """Per day slice: rows, rows without an application time, rows applied on another day."""
    app = to_timestamp_utc(F.col("source").getField("vacina_dataAplicacao"))
    return hits.groupBy("slice_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(app.isNull(), True)).alias("null_time"),
        F.count(F.when(app.isNotNull() & (F.to_date(app) != F.col("slice_day")), True)).alias("other_day"))


def _fold(text: str | None) -> str | None:
    if text is None:
        return None
    return unicodedata.normalize("NFC", text).strip().casefold()


# The mapped labels, folded the same way as the labels they are compared with.
_FOLDED_MAPPED = {}
for _label in MAPPED_LABELS:
    _FOLDED_MAPPED.setdefault(_fold(_label), _label)


@F.pandas_udf(T.StringType())
def _folded(labels: pd.Series) -> pd.Series:
    """NFC-normalised, trimmed, case-folded text (Spark has no NFC function)."""
    return labels.map(_fold)


def close_label(folded: Column) -> Column:
    expr = None
    for key, label in _FOLDED_MAPPED.items():
        expr = F.when(folded == key, F.lit(label)) if expr is None else expr.when(folded == key, F.lit(label))
    return expr


def unmapped_labels(silver: DataFrame) -> DataFrame:
    """Dose labels outside the twelve mapped ones, their rows and the label they resemble.

    The Arrow-batched normaliser runs on the distinct labels after the
    aggregate, a few dozen values, never on the rows.
    """
    configure(silver.sparkSession)  # executors import this module to run the normaliser
    label = F.col("vacina_descricao_dose")
    counts = silver.where(label.isNull() | ~label.isin(MAPPED_LABELS)).groupBy(
        label.alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("label", "rows", close_label(_folded(F.col("label"))).alias("close_to"))


def source_system_quality(hits: DataFrame, late_after_seconds: int = 7 * 24 * 3600) -> DataFrame:
    """Per source system: silver rows, patients, and how many rows arrive late or incomplete.

    Shows which feeding systems send late records (indexed more than a week
    after application), rows without a usable application time, rows
    without a home state, and national import times in a form the silver
    cast does not read. Silver rows, no date filter.
    """
    src = F.col("source")
    raw_import = src.getField("data_importacao_rnds")
    rows = hits.select(
        typed_field("id_sistema_origem", src.getField("id_sistema_origem")).alias("id_sistema_origem"),
        src.getField("sistema_origem").alias("sistema_origem"),
        *[typed_field(f, src.getField(f)).alias(silver_name(f)) for f in RECORD_FIELDS
          if f not in ("id_sistema_origem", "sistema_origem")],
        (raw_import.isNotNull() & typed_field("data_importacao_rnds", raw_import).isNull()).alias("_bad_import"))
    # Identical silver rows count once; the raw-text flag is carried along
    # with its row (it is a function of the raw text, so it can split a row
    # only when two texts cast to the same value).
    silver = rows.groupBy(*[c for c in rows.columns if c != "_bad_import"]).agg(
        F.max("_bad_import").alias("_bad_import"))
    lag_us = F.unix_micros("index_timestamp") - F.unix_micros("vacina_dataAplicacao")
    return silver.groupBy("id_sistema_origem", "sistema_origem").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("paciente_id").alias("patients"),
        F.count(F.when(lag_us > late_after_seconds * 1_000_000, True)).alias("late_rows"),
        F.count(F.when(F.col("vacina_dataAplicacao").isNull(), True)).alias("no_application_time"),
        F.count(F.when(F.col("paciente_endereco_uf").isNull(), True)).alias("no_home_state"),
        F.count(F.when(F.col("_bad_import"), True)).alias("unreadable_import_time"))


def cast_double_columns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct patient-age text and its value as a double, NULL when unreadable."""
    return cast_double_values(hits_table(spark, base_dir))


def parse_us_birth_dates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct birth-date text and its month-first date, NULL for other forms."""
    return parse_us_birth_dates(hits_table(spark, base_dir))


def parse_us_timestamps_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct national import-time text and its month-first timestamp, NULL otherwise."""
    return parse_us_timestamps(hits_table(spark, base_dir))


def strip_brackets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return strip_lot_brackets(hits_table(spark, base_dir))


def cast_failure_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cast field: present values that fail their cast, and how many distinct texts fail."""
    return cast_failures(hits_table(spark, base_dir))


def duplicate_hits_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day slice: rows, distinct rows, hit ids, refetched ids and multi-version ids."""
    return duplicate_hits(hits_table(spark, base_dir))


def slice_day_mismatch_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return slice_day_mismatch(hits_table(spark, base_dir))


def unmapped_dose_labels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dose labels outside the mapped twelve, with counts and the mapped label they resemble."""
    return unmapped_labels(silver_table(spark, base_dir))


def source_system_quality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source system: rows, patients, late rows and rows missing time, state or a readable import time."""
    return source_system_quality(hits_table(spark, base_dir))
