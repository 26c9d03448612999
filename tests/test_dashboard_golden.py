"""The dashboard questions on hand-made silver rows covering every label and weekday.

The rows are made up for the test: twenty doses of nine patients, with NULL
patients, NULL states, NULL times, a label with the look-alike ordinal sign
and doses on both edges of the date range.
"""

import datetime as dt

import pytest
from pyspark.sql import Row

from vaxlake.plans import dashboard as d
from vaxlake.schema import SILVER_SCHEMA

T = dt.datetime
GOLDEN = [
    ("d01", "p1", "1ª Dose", T(2022, 1, 3), "A", "SP"),
    ("d02", "p1", "2ª Dose", T(2022, 1, 24), "A", "SP"),
    ("d03", "p1", "Reforço", T(2022, 3, 29), "B", "SP"),
    ("d04", "p2", "1° Dose", T(2022, 1, 5, 23), "B", "RJ"),
    ("d05", "p2", "2° Dose", T(2022, 2, 3, 1), "B", "RJ"),
    ("d06", "p3", "Única", T(2022, 1, 7), "C", "MG"),
    ("d07", "p3", "Dose Adicional", T(2022, 3, 12), "A", "MG"),
    ("d08", "p4", "Dose", T(2022, 1, 9), "A", "SP"),
    ("d09", "p4", "1ª Dose", T(2022, 1, 19), "A", "SP"),
    ("d10", "p5", "1ª Dose", T(2022, 2, 1, 8), "C", None),
    ("d11", "p5", "2ª Dose", T(2022, 2, 2, 7), "C", None),
    ("d12", "p6", "3ª Dose", T(2022, 1, 10), "A", "SP"),
    ("d13", "p6", "4ª Dose", T(2022, 3, 31, 23, 59, 59, 500000), "A", "SP"),
    ("d14", "p7", "1º Reforço", T(2022, 1, 1), "B", "RJ"),
    ("d15", "p7", "2º Reforço", T(2022, 4, 1), "B", "RJ"),
    ("d16", "p8", "1º Dose", T(2022, 2, 6), None, "BA"),
    ("d17", "p8", None, T(2022, 3, 6), "C", "BA"),
    ("d18", "p9", "1ª Dose", None, "A", "SP"),
    ("d19", None, "1ª Dose", T(2022, 2, 7), "B", "MG"),
    ("d20", None, "2ª Dose", T(2022, 2, 11), "C", "MG"),
]
START, END = dt.date(2022, 1, 1), dt.date(2022, 4, 1)


@pytest.fixture(scope="module")
def silver(spark):
    rows = []
    for doc, patient, label, ts, vaccine, state in GOLDEN:
        values = {f.name: None for f in SILVER_SCHEMA.fields}
        values.update(document_id=doc, paciente_id=patient, vacina_descricao_dose=label,
                      vacina_dataAplicacao=ts, vacina_nome=vaccine, paciente_endereco_uf=state)
        rows.append(Row(**values))
    return spark.createDataFrame(rows, SILVER_SCHEMA)


def as_dict(df):
    return {r[0]: r[1] for r in df.collect()}


def test_dose_totals(silver):
    assert as_dict(d.dose_totals(silver, START, END)) == {
        "Primeira Dose": 7, "Segunda Dose": 4, "Terceira Dose": 4, "Quarta Dose": 1, "1º Dose": 1, None: 1}


def test_doses_by_weekday_ordered_monday_first(silver):
    rows = d.doses_by_weekday(silver, START, END).collect()
    assert [r[0][:2] for r in rows] == ["1.", "2.", "3.", "4.", "5.", "6.", "7."]
    assert [r[1] for r in rows] == [4, 2, 3, 2, 2, 2, 3]
    assert rows[5][0] == "6. Sabádo"


def test_doses_by_weekday_null_time_is_its_own_group(silver):
    rows = d.doses_by_weekday(silver).collect()
    assert [r[1] for r in rows] == [4, 2, 3, 2, 3, 2, 3, 1]
    assert rows[-1][0] is None


def test_avg_days_to_second_dose(silver):
    assert d.avg_days_to_second_dose(silver, START, END).collect()[0][0] == 15.75
    assert d.avg_days_to_second_dose(silver, START, END, ["SP"]).collect()[0][0] == 15.5


def test_top_vaccine_and_state(silver):
    assert tuple(d.top_vaccine(silver, START, END).first()) == ("A", 7)
    assert tuple(d.top_state(silver, START, END).first()) == ("SP", 7)
    # A tie between C and the NULL name goes to the name.
    assert tuple(d.top_vaccine(silver, START, END, ["BA"]).first()) == ("C", 1)


def test_state_without_rows(silver):
    assert d.avg_days_to_second_dose(silver, START, END, ["ZZ"]).collect() == [(None,)]
    for q in (d.dose_totals, d.doses_by_weekday, d.top_vaccine, d.top_state):
        assert q(silver, START, END, ["ZZ"]).count() == 0


def test_half_up_rounding_is_exact(spark):
    # Two patients with spans 1 and 1.01 days cannot occur; use spans whose
    # mean is 201/200 days: 200 patients, 199 with 1 day and 1 with 2 days.
    rows = []
    for i in range(200):
        days = 2 if i == 0 else 1
        rows.append((f"p{i}", "1ª Dose", T(2022, 1, 3)))
        rows.append((f"p{i}", "2ª Dose", T(2022, 1, 3) + dt.timedelta(days=days)))
    df = spark.createDataFrame(rows, "paciente_id string, vacina_descricao_dose string, "
                                     "vacina_dataAplicacao timestamp")
    assert d.avg_days_to_second_dose(df).first()[0] == 1.01


def test_span_counts_whole_days_not_calendar_days(spark):
    df = spark.createDataFrame([("p", "1ª Dose", T(2022, 1, 1, 23)), ("p", "2ª Dose", T(2022, 1, 3, 1))],
                               "paciente_id string, vacina_descricao_dose string, vacina_dataAplicacao timestamp")
    assert d.patient_spans(df).first()["span"] == 1


def test_q3_plan_has_no_window_and_no_python(silver):
    plan = d.avg_days_to_second_dose(silver, START, END)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "Python" not in plan


def test_aggregate_form_equals_window_form(spark, data_root):
    """The per-patient aggregate equals min/max windows per patient plus a distinct."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from vaxlake.functions.dates import elapsed_days
    from vaxlake.functions.labels import PRIMARY_DOSE_LABELS
    from vaxlake.operators.filters import filter_dashboard
    from vaxlake.plans.common import silver_table
    silver = silver_table(spark, f"{data_root}/sf0.01")
    rows = filter_dashboard(silver, START, END).where(F.col("vacina_descricao_dose").isin(PRIMARY_DOSE_LABELS))
    w = Window.partitionBy("paciente_id")
    windowed = rows.select("paciente_id", elapsed_days(F.min("vacina_dataAplicacao").over(w),
                                                       F.max("vacina_dataAplicacao").over(w)).alias("span")).distinct()
    kept = windowed.where("span > 0").agg(F.sum("span"), F.count(F.lit(1))).first()
    total, n = kept
    expected = ((200 * total + n) // (2 * n)) / 100.0
    assert d.avg_days_to_second_dose(silver, START, END).first()[0] == expected
    assert sorted(d.patient_spans(silver, START, END).collect(), key=str) == sorted(windowed.collect(), key=str)


def test_weekday_name(spark):
    from vaxlake.functions.labels import weekday_name
    df = spark.createDataFrame([(T(2022, 1, 3),), (None,)], "ts timestamp")
    assert [r[0] for r in df.select(weekday_name("ts")).collect()] == ["Monday", None]
