"""The dashboards over the catalog table equal the operators on rebuilt silver."""

import pytest
from pyspark.errors import ParseException

from vaxlake.plans import dashboard
from vaxlake.plans.catalog_dashboards import QUESTIONS, run_dashboard
from vaxlake.plans.common import hits_table, silver_table
from vaxlake.plans.pipelines import register_silver
from tests.conftest import normalized


@pytest.fixture(scope="module")
def table(spark, data_root, tmp_path_factory):
    register_silver(hits_table(spark, f"{data_root}/odd"), str(tmp_path_factory.mktemp("cat") / "silver"),
                    table="dashboard_silver").collect()
    return "dashboard_silver"


@pytest.mark.parametrize("name", sorted(QUESTIONS))
@pytest.mark.parametrize("states", [None, ["SP", "RJ"], ["ZZ"]])
def test_catalog_equals_rebuilt_silver(spark, data_root, table, name, states):
    got = run_dashboard(spark, name, table, "2022-01-01", "2022-04-01", states).collect()
    expected = getattr(dashboard, name)(silver_table(spark, f"{data_root}/odd"), "2022-01-01", "2022-04-01", states).collect()
    assert normalized(got) == normalized(expected)
    if name == "doses_by_weekday":
        assert [r[0] for r in got] == [r[0] for r in expected]


def test_rejects_unknown_names(spark, table):
    with pytest.raises(ValueError):
        run_dashboard(spark, "drop_everything", table)
    with pytest.raises(ParseException):
        run_dashboard(spark, "dose_totals", "t; drop table x")
