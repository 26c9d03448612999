"""Dose analytics over silver beyond the five dashboard questions.

Operators take a silver DataFrame (already filtered where a date range
applies, see ``vaxlake.operators.filters``). Aggregations are plain
``groupBy`` plans, so repeated keys combine map-side before the shuffle and
a hot key (a mass-vaccination facility, a big state) costs one partial row
per task, not a skewed partition. Ranking windows run only over aggregated
rows (states, facilities of one day), never over the raw doses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaxlake.functions.dates import MICROS_PER_DAY, as_date, date_literal, elapsed_days, timestamp_literal, utc_day
from vaxlake.functions.labels import DOSE_CATEGORIES, FIRST, FOURTH, SECOND, THIRD, age_band, dose_category
from vaxlake.operators.filters import (APPLIED_AT, HOME_STATE, INGEST_END, INGEST_START,
                                       date_range_condition, filter_day)
from vaxlake.plans.common import silver_in_window, silver_table
from vaxlake.plans.dashboard import DOSE_LABEL, PATIENT, VACCINE, patient_spans

FACILITY = "estabelecimento_valor"
FACILITY_STATE = "estabelecimento_uf"
DOCUMENT = "document_id"


# Cut-off for a first dose to count as overdue for its second dose.
OVERDUE_FIRST_DOSE_BEFORE = dt.date(2022, 2, 16)
# A record reaching the index more than this many seconds after application is late.
LATE_AFTER_SECONDS = 7 * 24 * 3600
# The day the single-day listing shows.
LISTED_DAY = dt.date(2022, 1, 10)


def _norm_state(c: str):
    return F.upper(F.trim(F.col(c)))


def doses_by_vaccine(rows: DataFrame) -> DataFrame:
    """Doses per (vaccine code, name, manufacturer) and their share of all rows."""
    groups = rows.groupBy("vacina_codigo", VACCINE, "vacina_fabricante_nome").agg(
        F.count(F.lit(1)).alias("doses"))
    # The total is taken over the aggregated groups, a table of a few dozen rows.
    total = F.sum("doses").over(Window.partitionBy())
    return groups.withColumn("share", F.col("doses") / total)


def doses_by_age_band(rows: DataFrame) -> DataFrame:
    return rows.groupBy(age_band("paciente_idade").alias("age_band"),
                        dose_category(DOSE_LABEL, keep_unmapped=False).alias("category")).agg(
        F.count(F.lit(1)).alias("doses"))


def doses_by_sex_and_race(rows: DataFrame) -> DataFrame:
    return rows.groupBy("paciente_enumSexoBiologico", "paciente_racaCor_valor").agg(
        F.count(F.lit(1)).alias("doses"), F.count_distinct(PATIENT).alias("patients"))


def doses_by_priority_group(rows: DataFrame) -> DataFrame:
    return rows.groupBy("vacina_grupoAtendimento_codigo", "vacina_grupoAtendimento_nome",
                        "vacina_categoria_nome").agg(
        F.count(F.lit(1)).alias("doses"), F.count_distinct(PATIENT).alias("patients"))


def top_facilities(rows: DataFrame, k: int = 10) -> DataFrame:
    """The k facilities with the most doses, with each one's most frequent state.

    Counting (facility, state) pairs first makes the per-facility pick a
    second small aggregate; the top-k is a bounded TakeOrderedAndProject.
    """
    pairs = rows.where(F.col(FACILITY).isNotNull()).groupBy(FACILITY, FACILITY_STATE).agg(
        F.count(F.lit(1)).alias("n"))
    per_facility = pairs.groupBy(FACILITY).agg(
        F.sum("n").alias("doses"),
        # NULL states never win; min over (-n, state) takes most rows, then smallest.
        F.min(F.when(F.col(FACILITY_STATE).isNotNull(),
                     F.struct((-F.col("n")).alias("neg_n"), F.col(FACILITY_STATE).alias("uf"))))
        .alias("best"))
    top = per_facility.orderBy(F.col("doses").desc(), F.col(FACILITY).asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("doses").desc(), F.col(FACILITY).asc()))
    return top.select(FACILITY, F.col("best.uf").alias("uf"), "doses", rank.alias("rank"))


def doses_by_facility_municipality(rows: DataFrame) -> DataFrame:
    return rows.groupBy(FACILITY_STATE, "estabelecimento_municipio_codigo").agg(
        F.count(F.lit(1)).alias("doses"), F.count_distinct(FACILITY).alias("facilities"),
        F.count_distinct(PATIENT).alias("patients"))


def cross_state_vaccinations(rows: DataFrame) -> DataFrame:
    """Doses applied outside the patient's home state, per (home, facility) state pair."""
    home, facility = _norm_state(HOME_STATE), _norm_state(FACILITY_STATE)
    return (rows.where(home.isNotNull() & facility.isNotNull() & (home != facility))
            .groupBy(home.alias("home_uf"), facility.alias("facility_uf"))
            .agg(F.count(F.lit(1)).alias("doses")))


def dose_completion_by_state(rows: DataFrame) -> DataFrame:
    """Per home state: patients with a first dose, a second dose and a booster.

    A patient's state is the home state of their latest row (ties to the
    smallest state, NULL last), picked by one per-patient aggregate.
    """
    cat = dose_category(DOSE_LABEL, keep_unmapped=False)
    ts_key = -F.unix_micros(F.col(APPLIED_AT))
    per_patient = rows.where(F.col(PATIENT).isNotNull()).groupBy(PATIENT).agg(
        F.min(F.struct(ts_key.alias("neg_ts"), F.col(HOME_STATE).isNull().alias("null_uf"),
                       F.col(HOME_STATE).alias("uf"))).alias("latest"),
        F.max((cat == FIRST).cast("int")).alias("first"),
        F.max((cat == SECOND).cast("int")).alias("second"),
        F.max(cat.isin(THIRD, FOURTH).cast("int")).alias("booster"))
    return per_patient.groupBy(F.col("latest.uf").alias("uf")).agg(
        F.count(F.lit(1)).alias("patients"),
        F.sum(F.coalesce("first", F.lit(0))).cast("long").alias("with_first"),
        F.sum(F.coalesce("second", F.lit(0))).cast("long").alias("with_second"),
        F.sum(F.coalesce("booster", F.lit(0))).cast("long").alias("with_booster"))


def overdue_second_doses(rows: DataFrame, first_before=OVERDUE_FIRST_DOSE_BEFORE,
                         as_of=INGEST_END) -> DataFrame:
    """Patients whose first dose came before ``first_before`` with no later second dose."""
    cat = dose_category(DOSE_LABEL, keep_unmapped=False)
    ts = F.col(APPLIED_AT)
    per_patient = rows.where(F.col(PATIENT).isNotNull()).groupBy(PATIENT).agg(
        F.min(F.when(cat == FIRST, F.struct(ts.alias("ts"), F.col(HOME_STATE).isNull().alias("null_uf"),
                                            F.col(HOME_STATE).alias("uf")))).alias("first"),
        F.max(F.when(cat == SECOND, ts)).alias("last_second"))
    first_ts = F.col("first.ts")
    overdue = per_patient.where(
        first_ts.isNotNull() & (first_ts < timestamp_literal(first_before))
        & (F.col("last_second").isNull() | (F.col("last_second") <= first_ts)))
    return overdue.select(PATIENT, first_ts.alias("first_dose"), F.col("first.uf").alias("home_uf"),
                          elapsed_days(first_ts, timestamp_literal(as_of)).alias("days_waiting"))


def patient_dose_timeline(silver: DataFrame) -> DataFrame:
    """Each patient's distinct doses in time order, numbered, with days since the previous.

    The window is partitioned by patient; a patient has a handful of doses,
    and the sort-based window streams rows without holding a partition.
    """
    doses = (silver.where(F.col(PATIENT).isNotNull() & F.col(APPLIED_AT).isNotNull())
             .select(PATIENT, DOCUMENT, APPLIED_AT, DOSE_LABEL).distinct())
    w = Window.partitionBy(PATIENT).orderBy(F.col(APPLIED_AT), F.col(DOCUMENT).asc_nulls_last(),
                                            F.col(DOSE_LABEL).asc_nulls_last())
    previous = F.lag(APPLIED_AT).over(w)
    return doses.select(PATIENT, F.row_number().over(w).alias("seq"), DOCUMENT, APPLIED_AT,
                        DOSE_LABEL, elapsed_days(previous, F.col(APPLIED_AT)).alias("gap_days"))


def second_dose_interval_histogram(rows: DataFrame) -> DataFrame:
    """Patients per whole week between first dose and the next second dose after it.

    One shuffle by patient: the window finds each patient's first dose, and
    the per-patient aggregate after it reuses the same partitioning.
    """
    cat = dose_category(DOSE_LABEL, keep_unmapped=False)
    ts = F.col(APPLIED_AT)
    marked = rows.where(F.col(PATIENT).isNotNull() & cat.isin(FIRST, SECOND)).select(
        PATIENT, ts.alias("ts"), cat.alias("cat"))
    first = F.min(F.when(F.col("cat") == FIRST, F.col("ts"))).over(Window.partitionBy(PATIENT))
    with_first = marked.withColumn("first", first)
    pairs = with_first.where((F.col("cat") == SECOND) & (F.col("ts") > F.col("first"))).groupBy(
        PATIENT).agg(F.min("first").alias("first"), F.min("ts").alias("second"))
    weeks = pairs.select(F.floor(elapsed_days(F.col("first"), F.col("second")) / 7).cast("int").alias("week"))
    return weeks.groupBy("week").agg(F.count(F.lit(1)).alias("patients"))


def lot_usage(silver: DataFrame) -> DataFrame:
    """Per (vaccine name, lot): doses, facilities and first and last UTC day of use."""
    day = utc_day(F.col(APPLIED_AT))
    return silver.where(F.col("vacina_lote").isNotNull()).groupBy(VACCINE, "vacina_lote").agg(
        F.count(F.lit(1)).alias("doses"), F.count_distinct(FACILITY).alias("facilities"),
        F.min(day).alias("first_use"), F.max(day).alias("last_use"))


def doses_per_day(rows: DataFrame) -> DataFrame:
    return rows.groupBy(utc_day(F.col(APPLIED_AT)).alias("day"),
                        dose_category(DOSE_LABEL).alias("category")).agg(
        F.count(F.lit(1)).alias("doses"), F.count_distinct(PATIENT).alias("patients"))


def facility_daily_load(rows: DataFrame) -> DataFrame:
    """Doses per facility per day, the facility's share of the day and its rank that day."""
    per_day = rows.where(F.col(FACILITY).isNotNull()).groupBy(
        FACILITY, utc_day(F.col(APPLIED_AT)).alias("day")).agg(F.count(F.lit(1)).alias("doses"))
    day = Window.partitionBy("day")
    return per_day.select(
        FACILITY, "day", "doses",
        (F.col("doses") / F.sum("doses").over(day)).alias("share_of_day"),
        F.rank().over(day.orderBy(F.col("doses").desc())).alias("day_rank"))


def patients_by_dose_count(rows: DataFrame) -> DataFrame:
    per_patient = rows.where(F.col(PATIENT).isNotNull()).groupBy(PATIENT).agg(
        F.count_distinct(DOCUMENT).alias("doses"))
    return per_patient.groupBy("doses").agg(F.count(F.lit(1)).alias("patients"))


def approx_distinct_patients_by_state(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct patients per home state.

    Fixed-size sketches merge map-side, so the cost does not grow with the
    number of patients; rsd 0.01 keeps estimates well inside 5%.
    """
    return rows.groupBy(_norm_state(HOME_STATE).alias("uf")).agg(
        F.approx_count_distinct(PATIENT, rsd).alias("patients"))


def approx_dose_span_quantiles(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Patient count and approximate 50th, 90th and 99th percentiles of positive spans."""
    spans = patient_spans(rows).where(F.col("span") > 0)
    q = F.percentile_approx("span", [0.5, 0.9, 0.99], accuracy)
    agg = spans.agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("n", *[F.get("q", i).cast("int").alias(name)
                             for i, name in enumerate(["p50", "p90", "p99"])])


def doses_on_day(silver: DataFrame, day=LISTED_DAY) -> DataFrame:
    return filter_day(silver, day).select(DOCUMENT, "version", "status", APPLIED_AT)


def late_arrival_lag(silver: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per UTC application day: rows, rows indexed over a week late, and the largest lag."""
    rows = silver.where(F.col(APPLIED_AT).isNotNull() & F.col("index_timestamp").isNotNull())
    lag_us = F.unix_micros("index_timestamp") - F.unix_micros(APPLIED_AT)
    per_day = rows.groupBy(utc_day(F.col(APPLIED_AT)).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(lag_us > late_after_seconds * 1_000_000, True)).alias("late_rows"),
        F.max(lag_us).alias("max_lag_us"))
    return per_day.select("day", "rows", "late_rows",
                          F.floor(F.col("max_lag_us") / F.lit(MICROS_PER_DAY)).cast("int")
                          .alias("max_lag_days"))


def version_order() -> list[Column]:
    """Sort keys, smallest first, that put the current row of a document before its other rows.

    Order: greatest version (NULL lowest), then latest index time, then
    latest data-lake import, then smallest status with NULL last.
    """
    def desc_key(c):  # NULL lowest: the flag puts NULL after every value in a min
        return [F.col(c).isNull().alias(f"{c}_null"), (-F.col(c).cast("long")).alias(f"{c}_neg")]

    def desc_time(c):
        return [F.col(c).isNull().alias(f"{c}_null"), (-F.unix_micros(c)).alias(f"{c}_neg")]

    return [*desc_key("version"), *desc_time("index_timestamp"), *desc_time("data_importacao_datalake"),
            F.col("status").isNull().alias("status_null"), F.col("status").alias("status_key")]


def latest_versions(silver: DataFrame) -> DataFrame:
    """The current row of each document by ``version_order``, picked by one aggregate (no sort)."""
    row = ["version", "status", APPLIED_AT, PATIENT, "dt_deleted", DOSE_LABEL, "vacina_codigo"]
    key = F.struct(*version_order(), F.struct(*row).alias("row"))
    picked = silver.where(F.col(DOCUMENT).isNotNull()).groupBy(DOCUMENT).agg(F.min(key).alias("k"))
    return picked.select(DOCUMENT, "k.row.*")


def is_deleted() -> Column:
    """A record is deleted when it has a deletion time or was entered in error."""
    return F.col("dt_deleted").isNotNull() | F.coalesce(F.col("status") == "entered-in-error", F.lit(False))


def latest_version_per_document(silver: DataFrame) -> DataFrame:
    """Each document's current version, flagged when deleted or entered in error."""
    return latest_versions(silver).select(DOCUMENT, "version", "status", APPLIED_AT, PATIENT,
                                          is_deleted().alias("deleted"))


def active_dose_totals(silver: DataFrame, start, end) -> DataFrame:
    """Dose totals counting each document once at its latest version, deleted ones out."""
    latest = latest_versions(silver).where(~is_deleted() & date_range_condition(APPLIED_AT, start, end))
    return latest.groupBy(dose_category(DOSE_LABEL).alias(DOSE_LABEL)).agg(
        F.count(F.lit(1)).alias("quantidade"))


def vaccine_sequences(silver: DataFrame) -> DataFrame:
    """People per sequence of vaccine codes received, in time order, such as '86>86>87'; an unknown code is '?'.

    Counts each document at its current version, deleted ones left out. A
    person's doses are gathered and sorted inside one aggregate: there are a
    handful of them. ``mixed`` marks sequences with different known codes.
    """
    doses = latest_versions(silver).where(~is_deleted() & F.col(PATIENT).isNotNull() & F.col(APPLIED_AT).isNotNull())
    people = doses.groupBy(PATIENT).agg(
        F.sort_array(F.collect_list(F.struct(APPLIED_AT, DOCUMENT, "vacina_codigo"))).alias("doses"))
    codes = F.transform("doses", lambda d: F.coalesce(d["vacina_codigo"].cast("string"), F.lit("?")))
    known = F.array_distinct(F.filter("doses.vacina_codigo", lambda c: c.isNotNull()))
    return people.select(F.array_join(codes, ">").alias("sequence"), F.size("doses").alias("doses"), (F.size(known) > 1).alias("mixed")).groupBy(
        "sequence").agg(F.count(F.lit(1)).alias("patients"), F.first("doses").alias("doses"), F.first("mixed").alias("mixed"))


def second_dose_return_curve(rows: DataFrame, start=INGEST_START, end=INGEST_END) -> DataFrame:
    """Estimated share of people back for the second dose by each day after the first (Kaplan-Meier).

    People without a second dose count as waiting until ``end``, so recent
    first doses do not lower the share. ``rows`` are the doses applied from
    ``start`` to ``end``.
    """
    category, at = dose_category(DOSE_LABEL, keep_unmapped=False), F.col(APPLIED_AT)
    doses = rows.where(F.col(PATIENT).isNotNull() & category.isin(FIRST, SECOND)).select(
        PATIENT, at.alias("at"), (category == SECOND).alias("is_second"))
    first = F.min(F.when(~F.col("is_second"), F.col("at"))).over(Window.partitionBy(PATIENT))
    people = doses.withColumn("first", first).where(F.col("first").isNotNull()).groupBy(PATIENT).agg(
        F.min("first").alias("first"), F.min(F.when(F.col("is_second") & (F.col("at") > F.col("first")), F.col("at"))).alias("second"))
    wait = elapsed_days(F.col("first"), F.coalesce("second", timestamp_literal(end)))
    waits = people.groupBy(wait.alias("day")).agg(F.count(F.lit(1)).alias("people"), F.count("second").alias("returned"))
    # The windows run over one row per day of the range.
    length = (as_date(end) - as_date(start)).days
    days = rows.sparkSession.range(length + 1).select(F.col("id").cast("int").alias("day")).join(waits, "day", "left").fillna(0)
    at_risk = F.sum("people").over(Window.orderBy(F.desc("day")))
    stayed = F.when(F.col("at_risk") > 0, 1 - F.col("returned") / F.col("at_risk"))
    share = 1 - F.coalesce(F.product(stayed).over(Window.orderBy("day")), F.lit(1.0))
    return days.withColumn("at_risk", at_risk).select("day", "at_risk", "returned", share.alias("share_returned")).where(F.col("day") < length)


def contradictory_dose_records(silver: DataFrame) -> DataFrame:
    """Dose records of a person that can't all be right: two on one day, or a dose before an earlier step.

    Counts each document at its current version, deleted ones left out. Steps
    are the four dose categories; a record with another label has none and
    can only share a day.
    """
    step = F.array_position(F.array(*[F.lit(c) for c in DOSE_CATEGORIES]), dose_category(DOSE_LABEL, keep_unmapped=False))
    doses = latest_versions(silver).where(~is_deleted() & F.col(PATIENT).isNotNull() & F.col(APPLIED_AT).isNotNull()).select(
        DOCUMENT, PATIENT, utc_day(F.col(APPLIED_AT)).alias("day"), DOSE_LABEL, step.alias("step"))
    person = Window.partitionBy(PATIENT)
    # Both frames grow from the start of their order, so a person with very many records takes linear time.
    before = person.orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    after = person.orderBy(-F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    out_of_order = (F.max("step").over(before) > F.col("step")) | (F.min("step").over(after) < F.col("step"))
    return doses.select(
        DOCUMENT, PATIENT, "day", DOSE_LABEL, (F.count(F.lit(1)).over(Window.partitionBy(PATIENT, "day")) > 1).alias("same_day"),
        F.coalesce(out_of_order, F.lit(False)).alias("out_of_order")).where("same_day or out_of_order")


def nowcast_recent_days(silver: DataFrame, start=INGEST_START, end=INGEST_END) -> DataFrame:
    """Doses known per application day at the end of the range, and how many to expect once late records are in.

    Each day's known doses are scaled by the growth that earlier days showed
    from delay to delay (chain ladder). ``final`` is what arrived up to now.
    The documents shrink to counts per day and delay first; all later steps
    run on that triangle, whose size is set by the length of the range.
    """
    days = (as_date(end) - as_date(start)).days
    documents = silver.where(F.col(DOCUMENT).isNotNull()).groupBy(DOCUMENT).agg(
        F.min(APPLIED_AT).alias("applied"), F.min("index_timestamp").alias("arrived")).where(
        F.col("applied").isNotNull() & F.col("arrived").isNotNull())
    day = F.datediff(utc_day(F.col("applied")), date_literal(start))
    delay = F.greatest(F.datediff(utc_day(F.col("arrived")), utc_day(F.col("applied"))), F.lit(0))
    # Later delays count towards the final number only.
    counted = documents.select(day.alias("day"), F.least(delay, F.lit(days)).alias("delay")).where(
        F.col("day").between(0, days - 1)).groupBy("day", "delay").agg(F.count(F.lit(1)).alias("n"))
    cells = silver.sparkSession.range(days).select(F.col("id").cast("int").alias("day"), F.explode(F.sequence(F.lit(0), F.lit(days))).alias("delay"))
    up_to = Window.partitionBy("day").orderBy("delay")
    triangle = cells.join(counted, ["day", "delay"], "left").select("day", "delay", F.coalesce(F.sum("n").over(up_to), F.lit(0)).alias("known"))
    steps = triangle.withColumn("next", F.lead("known").over(up_to)).where(F.col("day") + F.col("delay") < days - 1)
    growth = steps.groupBy("delay").agg(F.when(F.sum("known") > 0, F.sum("next") / F.sum("known")).otherwise(1.0).alias("factor"))
    to_come = growth.select((days - 1 - F.col("delay")).alias("day"), F.product("factor").over(Window.orderBy(F.desc("delay"))).alias("to_come"))
    per_day = triangle.groupBy("day").agg(F.max(F.when(F.col("delay") == days - 1 - F.col("day"), F.col("known"))).alias("known"),
                                          F.max("known").alias("final"))
    return per_day.join(to_come, "day", "left").select(
        F.date_add(date_literal(start), F.col("day")).alias("day"), "known",
        (F.col("known") * F.coalesce("to_come", F.lit(1.0))).alias("expected"), "final")


def doses_per_week_by_manufacturer(rows: DataFrame) -> DataFrame:
    """Doses and distinct patients per manufacturer per UTC week (weeks start on Monday).

    A supply-planning series: how many doses of each manufacturer's vaccine
    were applied each week.
    """
    week = F.date_trunc("week", F.col(APPLIED_AT)).cast("date")
    return rows.groupBy(week.alias("week_start"), "vacina_fabricante_nome").agg(
        F.count(F.lit(1)).alias("doses"), F.count_distinct(PATIENT).alias("patients"))


def booster_uptake_by_age_band(rows: DataFrame) -> DataFrame:
    """Per age band: patients vaccinated, patients with a booster, and the booster share.

    A patient's band is the age on their latest row (ties to the greatest
    age); a booster is a row of category Terceira or Quarta Dose. One
    per-patient aggregate, then a grouping by band.
    """
    cat = dose_category(DOSE_LABEL, keep_unmapped=False)
    per_patient = rows.where(F.col(PATIENT).isNotNull()).groupBy(PATIENT).agg(
        F.max(F.struct(F.unix_micros(APPLIED_AT).alias("ts"), F.col("paciente_idade").alias("age")))
        .alias("latest"),
        F.max(cat.isin(THIRD, FOURTH).cast("int")).alias("booster"))
    bands = per_patient.groupBy(age_band(F.col("latest.age")).alias("age_band")).agg(
        F.count(F.lit(1)).alias("patients"),
        F.sum(F.coalesce("booster", F.lit(0))).cast("long").alias("with_booster"))
    return bands.withColumn("booster_share", F.col("with_booster") / F.col("patients"))


# Jobs over the tables under a base folder. Windowed jobs keep rows applied
# in the ingest window; the others read all of silver.

def doses_by_vaccine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return doses_by_vaccine(silver_in_window(spark, base_dir))


def doses_by_age_band_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Doses per patient age band and dose category, over the ingest window."""
    return doses_by_age_band(silver_in_window(spark, base_dir))


def doses_by_sex_and_race_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Doses and patients per biological sex and race or colour."""
    return doses_by_sex_and_race(silver_in_window(spark, base_dir))


def doses_by_priority_group_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Doses and patients per priority group and vaccination category."""
    return doses_by_priority_group(silver_in_window(spark, base_dir))


def top_facilities_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_facilities(silver_in_window(spark, base_dir))


def doses_by_facility_municipality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Doses, facilities and patients per facility state and municipality code."""
    return doses_by_facility_municipality(silver_in_window(spark, base_dir))


def cross_state_vaccinations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return cross_state_vaccinations(silver_in_window(spark, base_dir))


def dose_completion_by_state_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return dose_completion_by_state(silver_in_window(spark, base_dir))


def overdue_second_doses_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return overdue_second_doses(silver_in_window(spark, base_dir))


def patient_dose_timeline_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return patient_dose_timeline(silver_table(spark, base_dir))


def second_dose_interval_histogram_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return second_dose_interval_histogram(silver_in_window(spark, base_dir))


def lot_usage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return lot_usage(silver_table(spark, base_dir))


def doses_per_day_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily doses and patients per dose category, over the ingest window."""
    return doses_per_day(silver_in_window(spark, base_dir))


def facility_daily_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return facility_daily_load(silver_in_window(spark, base_dir))


def patients_by_dose_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many patients received each number of distinct doses in the window."""
    return patients_by_dose_count(silver_in_window(spark, base_dir))


def approx_distinct_patients_by_state_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_patients_by_state(silver_in_window(spark, base_dir))


def approx_dose_span_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_dose_span_quantiles(silver_in_window(spark, base_dir))


def filter_day_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return doses_on_day(silver_table(spark, base_dir))


def late_arrival_lag_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_arrival_lag(silver_table(spark, base_dir))


def latest_version_per_document_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current version of each document, flagged when deleted or entered in error."""
    return latest_version_per_document(silver_table(spark, base_dir))


def active_dose_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return active_dose_totals(silver_table(spark, base_dir), INGEST_START, INGEST_END)


def doses_per_week_by_manufacturer_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return doses_per_week_by_manufacturer(silver_in_window(spark, base_dir))


def booster_uptake_by_age_band_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return booster_uptake_by_age_band(silver_in_window(spark, base_dir))


def vaccine_sequences_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return vaccine_sequences(silver_table(spark, base_dir))


def nowcast_recent_days_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return nowcast_recent_days(silver_table(spark, base_dir))


def second_dose_return_curve_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return second_dose_return_curve(silver_in_window(spark, base_dir))


def contradictory_dose_records_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return contradictory_dose_records(silver_table(spark, base_dir))
