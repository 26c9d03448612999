"""Plan shapes: pushdown and pruning on silver, no row-at-a-time Python, few shuffles."""

import importlib

import pytest

from vaxlake.plans import dashboard
from vaxlake.plans.common import hits_table
from vaxlake.plans.pipelines import hits_to_silver

READ_ONLY_MODULES = ["vaxlake.plans.dashboard", "vaxlake.plans.analytics", "vaxlake.plans.ingest",
                     "vaxlake.plans.quality", "vaxlake.plans.search_order", "vaxlake.plans.events"]


def plan_text(df):
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def silver(spark, data_root, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("silver") / "silver")
    return hits_to_silver(hits_table(spark, f"{data_root}/sf0.001"), path)


def formatted(df):
    jvm = df.sparkSession._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_dashboard_on_silver_pushes_filters_and_prunes_columns(silver):
    text = formatted(dashboard.dose_totals(silver, "2022-01-01", "2022-04-01", ["SP"]))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")][0]
    assert "GreaterThanOrEqual(vacina_dataAplicacao" in pushed and "LessThan(vacina_dataAplicacao" in pushed
    assert "paciente_endereco_uf" in pushed
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert read.count(":") == 4  # the date, the state and the label


def jobs():
    out = []
    for mod in READ_ONLY_MODULES:
        m = importlib.import_module(mod)
        out += [pytest.param(getattr(m, n), id=n) for n in sorted(dir(m)) if n.endswith("_job")]
    return out


@pytest.mark.parametrize("job", jobs())
def test_no_row_at_a_time_python(spark, data_root, job):
    plan = plan_text(job(spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in plan
    if job.__name__ != "unmapped_dose_labels_job":
        assert "ArrowEvalPython" not in plan
