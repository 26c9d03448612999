"""The approximate queries against exact brute-force answers."""

import pytest
from pyspark.sql import functions as F

from vaxlake.plans import analytics
from vaxlake.plans.common import silver_in_window
from vaxlake.plans.dashboard import patient_spans


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_distinct_patients_estimate_within_tolerance(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    got = {r["uf"]: r["patients"] for r in analytics.approx_distinct_patients_by_state_job(spark, base).collect()}
    rows = silver_in_window(spark, base)
    exact = {r[0]: r[1] for r in rows.groupBy(F.upper(F.trim("paciente_endereco_uf"))).agg(
        F.count_distinct("paciente_id")).collect()}
    assert set(got) == set(exact)
    for uf, n in exact.items():
        tolerance = 2 if n < 40 else 0.05 * n
        assert abs(got[uf] - n) <= tolerance, (uf, got[uf], n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_span_quantiles_within_one_percent_of_rank(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    row = analytics.approx_dose_span_quantiles_job(spark, base).first()
    spans = sorted(r["span"] for r in patient_spans(silver_in_window(spark, base)).where("span > 0").collect())
    n = len(spans)
    assert row["n"] == n
    for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        value = row[name]
        # Some rank at which the sorted spans hold this value lies within 1% of n of q*n.
        ranks = [i for i, s in enumerate(spans) if s == value]
        assert ranks and min(abs(i - q * n) for i in ranks) <= max(0.01 * n, 1), (name, value)


def test_span_quantiles_empty(spark):
    empty = spark.createDataFrame([], "paciente_id string, vacina_descricao_dose string, vacina_dataAplicacao timestamp")
    row = analytics.approx_dose_span_quantiles(empty).first()
    assert tuple(row) == (0, None, None, None)
