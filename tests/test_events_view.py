"""The stand-in view over the events table, against figures computed independently."""

import pytest

from vaxlake.plans import events

# Expected results over the whole events table: dose totals per category and
# the days-between-doses average.
EXPECTED = {
    "sf0.01": ({"Primeira Dose": 2944, "Segunda Dose": 1764, "Terceira Dose": 2352, "Quarta Dose": 1176,
                "1º Dose": 588, "Dose Inicial": 588, None: 588}, 12.47),
    "sf0.1": ({"Primeira Dose": 29414, "Segunda Dose": 17648, "Terceira Dose": 23528, "Quarta Dose": 11764,
               "1º Dose": 5882, "Dose Inicial": 5882, None: 5882}, 12.81),
}


@pytest.mark.parametrize("folder", sorted(EXPECTED))
def test_events_figures(spark, data_root, folder):
    totals, avg_days = EXPECTED[folder]
    base = f"{data_root}/{folder}"
    assert {r[0]: r[1] for r in events.events_dose_totals_job(spark, base).collect()} == totals
    assert events.events_avg_days_to_second_dose_job(spark, base).first()[0] == avg_days


WEEKDAYS_TOPS = {
    "sf0.01": ([1677, 1654, 1317, 1367, 1356, 1364, 1265], ("signup", 2017), ("SP", 4148)),
    "sf0.1": ([16637, 16719, 13440, 13304, 13360, 13197, 13343], ("signup", 20302), ("SP", 40497)),
}


@pytest.mark.parametrize("folder", sorted(WEEKDAYS_TOPS))
def test_events_weekdays_and_tops(spark, data_root, folder):
    from vaxlake.plans import dashboard
    weekdays, top_vaccine, top_state = WEEKDAYS_TOPS[folder]
    view = events.events_vaccination_view_job(spark, f"{data_root}/{folder}")
    assert [r[1] for r in dashboard.doses_by_weekday(view).collect()] == weekdays
    assert tuple(dashboard.top_vaccine(view).first()) == top_vaccine
    assert tuple(dashboard.top_state(view).first()) == top_state
