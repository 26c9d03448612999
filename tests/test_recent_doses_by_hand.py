"""Change feed, nowcast, vaccine sequences and incomplete days on made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from tests.conftest import found
from vaxlake.plans import analytics as a
from vaxlake.plans.catalog_dashboards import refresh_all_dashboards, stored_silver_table
from vaxlake.plans.changes import apply_changes, record_changes
from vaxlake.plans.common import hits_table

T, D = dt.datetime, dt.date


def test_changes_turn_one_state_into_the_next(silver):
    same = dict(doc="same", version=1, patient=None, at=T(2022, 1, 1))
    before = silver(same, dict(doc="gone", version=1, status="final"), dict(doc="moved", version=1, patient="p"),
                    dict(doc="back", version=1, status="entered-in-error"), dict(doc="Case", version=1))
    after = silver(same, same, dict(doc="gone", version=1, status="final"), dict(doc="gone", version=2, status="entered-in-error"),
                   dict(doc="moved", version=1, patient="p"), dict(doc="moved", version=-2 ** 31, patient="old"), dict(doc="moved", version=2, patient=None),
                   dict(doc="back", version=2, status="final"), dict(doc="Case", version=1), dict(doc="case", dt_deleted="2022"))
    old, new = map(a.latest_version_per_document, (before, after))
    changes = record_changes(old, new)
    assert found(changes, "document_id", "change", "version_before", "version") == {
        ("gone", "deleted", 1, 2), ("moved", "updated", 1, 2), ("back", "updated", 1, 2), ("case", "inserted", None, None)}
    assert found(apply_changes(old, changes)) == found(apply_changes(apply_changes(old, changes), changes)) == found(new)


def test_nowcast_scales_recent_days_by_earlier_growth(silver):
    """Over three days: day 0 doubles after one delay day and grows by half after the second."""
    arrivals = {1: [0, 0, 1, 1, 2, 2], 2: [0, 0, 0, 1], 3: [0, 5]}
    rows = silver(*[dict(doc=f"{day}-{i}", at=T(2022, 1, day, 12), indexed=T(2022, 1, day + late, 1))
                    for day, delays in arrivals.items() for i, late in enumerate(delays)],
                  dict(doc="1-0", at=T(2022, 1, 1, 13), indexed=T(2022, 1, 9)), dict(doc=None, at=T(2022, 1, 1), indexed=T(2022, 1, 1)),
                  dict(doc="no arrival", at=T(2022, 1, 1)), dict(doc="too late", at=T(2022, 1, 4), indexed=T(2022, 1, 4)))
    # From delay 0 to 1: (4 + 4) / (2 + 3); from 1 to 2: 6 / 4.
    got = {r["day"].day: (r["known"], round(r["expected"], 9), r["final"]) for r in a.nowcast_recent_days(rows, "2022-01-01", "2022-01-04").collect()}
    assert got == {1: (6, 6.0, 6), 2: (4, 6.0, 4), 3: (1, round(8 / 5 * 6 / 4, 9), 2)}


def test_vaccine_sequences_follow_time_then_document(silver):
    rows = silver(
        dict(patient="a", doc="2", at=T(2022, 1, 1), vacina_codigo=87), dict(patient="a", doc="1", at=T(2022, 1, 1), vacina_codigo=86),
        dict(patient="b", doc="3", at=T(2022, 2, 1), vacina_codigo=87), dict(patient="b", doc="4", at=T(2022, 1, 1), vacina_codigo=86),
        dict(patient="c", doc="5", at=T(2022, 1, 1), vacina_codigo=None), dict(patient="c", doc="6", at=T(2022, 1, 2), vacina_codigo=86),
        dict(patient="d", doc="7", version=1, at=T(2022, 1, 1), vacina_codigo=1), dict(patient="d", doc="7", version=2, at=T(2022, 1, 1), vacina_codigo=2),
        dict(patient="e", doc="8", at=T(2022, 1, 1), vacina_codigo=1, status="entered-in-error"), dict(patient=None, doc="9", at=T(2022, 1, 1)),
        dict(patient="f", doc="10", at=None))
    assert found(a.vaccine_sequences(rows), "sequence", "patients", "doses", "mixed") == {
        ("86>87", 2, 2, True), ("?>86", 1, 2, False), ("2", 1, 1, False)}


def test_dashboards_are_answered_again_without_the_hits(spark, data_root, tmp_path):
    table = stored_silver_table(hits_table(spark, f"{data_root}/sf0.001"), "silver_for_dashboards", str(tmp_path / "silver"))
    first = found(refresh_all_dashboards(spark, table))
    stored_silver_table(hits_table(spark, f"{data_root}/sf0.001").limit(0), table, str(tmp_path / "unused"))
    again = refresh_all_dashboards(spark, table)
    assert found(again) == first and not (tmp_path / "unused").exists()
    assert all(str(tmp_path) in f for f in again.inputFiles())
    totals = {name: sum(r[2] for r in first if r[0] == name) for name in ("dose_totals", "doses_by_weekday")}
    assert totals["dose_totals"] == totals["doses_by_weekday"] > 0
    some = refresh_all_dashboards(spark, table, "2022-01-01", "2022-02-01", ["SP"])
    assert 0 < sum(r[2] for r in found(some) if r[0] == "dose_totals") < totals["dose_totals"]
    stored_silver_table(hits_table(spark, f"{data_root}/sf0.001").limit(0), table, str(tmp_path / "empty"), rebuild=True)
    assert {r[0] for r in found(refresh_all_dashboards(spark, table))} == {"avg_days_to_second_dose"}
