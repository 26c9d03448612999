"""Dose reports on small made-up silver rows, with results worked out by hand."""

import datetime as dt

from tests.conftest import found
from vaxlake.plans import analytics as a

T = dt.datetime


def test_latest_version_breaks_ties_in_order(silver):
    early, late = T(2022, 1, 1), T(2022, 1, 2)
    rows = silver(
        dict(doc="by version", version=2, indexed=early, patient="right"),
        dict(doc="by version", version=1, indexed=late, patient="wrong"),
        dict(doc="null version", version=None, indexed=late, patient="wrong"),
        dict(doc="null version", version=0, indexed=early, patient="right"),
        dict(doc="by index time", version=1, indexed=late, imported=early, patient="right"),
        dict(doc="by index time", version=1, indexed=early, imported=late, patient="wrong"),
        dict(doc="by import", version=1, indexed=late, imported=None, patient="wrong"),
        dict(doc="by import", version=1, indexed=late, imported=early, status="z", patient="right"),
        dict(doc="by status", version=1, status=None, patient="wrong"),
        dict(doc="by status", version=1, status="final", patient="wrong"),
        dict(doc="by status", version=1, status="entered-in-error", patient="right"),
        dict(doc=None, version=9, patient="wrong"))
    assert found(a.latest_versions(rows), "document_id", "paciente_id") == {
        (d, "right") for d in ("by version", "null version", "by index time", "by import", "by status")}


def test_overdue_second_doses(silver):
    rows = silver(
        dict(patient="tied states", label="1ª Dose", at=T(2022, 1, 10, 6), home="SP"),
        dict(patient="tied states", label="Dose", at=T(2022, 1, 10, 6), home="RJ"),
        dict(patient="tied states", label="Única", at=T(2022, 1, 10, 6), home=None),
        dict(patient="second came first", label="2ª Dose", at=T(2022, 2, 1), home="SP"),
        dict(patient="second came first", label="1ª Dose", at=T(2022, 2, 15, 23, 59, 59), home=None),
        dict(patient="same moment", label="1ª Dose", at=T(2022, 1, 1), home="BA"),
        dict(patient="same moment", label="2ª Dose", at=T(2022, 1, 1), home="BA"),
        dict(patient="too recent", label="1ª Dose", at=T(2022, 2, 16), home="BA"),
        dict(patient="complete", label="1ª Dose", at=T(2022, 1, 1), home="BA"),
        dict(patient="complete", label="2° Dose", at=T(2022, 1, 1, 0, 0, 1), home="BA"),
        dict(patient="booster only", label="Reforço", at=T(2022, 1, 1), home="BA"),
        dict(patient=None, label="1ª Dose", at=T(2022, 1, 1), home="BA"))
    assert found(a.overdue_second_doses(rows), "paciente_id", "home_uf", "days_waiting") == {
        ("tied states", "RJ", 80), ("second came first", None, 44), ("same moment", "BA", 90)}


def test_completion_counts_patients_in_the_state_of_their_latest_dose(silver):
    rows = silver(
        dict(patient="moved", label="1ª Dose", at=T(2022, 1, 1), home="SP"),
        dict(patient="moved", label="2ª Dose", at=T(2022, 2, 1), home="RJ"),
        dict(patient="tied", label="Única", at=T(2022, 2, 1), home=None),
        dict(patient="tied", label="Reforço", at=T(2022, 2, 1), home="SP"),
        dict(patient="homeless", label="4ª Dose", at=T(2022, 2, 1), home=None),
        dict(patient="homeless", label="4ª Dose", at=T(2022, 1, 1), home="SP"),
        dict(patient="unknown label", label="1º Dose", at=T(2022, 2, 1), home="RJ"),
        dict(patient=None, label="1ª Dose", at=T(2022, 2, 1), home="RJ"))
    assert found(a.dose_completion_by_state(rows)) == {("RJ", 2, 1, 1, 0), ("SP", 1, 1, 0, 1), (None, 1, 0, 0, 1)}


def test_top_facilities_rank_and_state(silver):
    states = {5: ["SP", "RJ", "RJ"], 3: ["SP", "BA"], 4: [None, None], 2: [None, "MG"], None: ["SP"] * 4}
    rows = silver(*[dict(doc=f"{f}-{i}", facility=f, facility_uf=s) for f, all_ in states.items()
                    for i, s in enumerate(all_)])
    ranked = {(5, "RJ", 3, 1), (2, "MG", 2, 2), (3, "BA", 2, 3), (4, None, 2, 4)}
    assert found(a.top_facilities(rows)) == ranked
    assert found(a.top_facilities(rows, k=3)) == {r for r in ranked if r[3] <= 3}


def test_patient_timeline_numbers_distinct_doses(silver):
    rows = silver(
        dict(patient="p", doc="b", label="2ª Dose", at=T(2022, 1, 31)),
        dict(patient="p", doc="b", label="2ª Dose", at=T(2022, 1, 31), version=2),
        dict(patient="p", doc="a", label="1ª Dose", at=T(2022, 1, 1)),
        dict(patient="p", doc=None, label="Reforço", at=T(2022, 1, 31)),
        dict(patient="p", doc="no time", at=None),
        dict(patient=None, doc="no patient", at=T(2022, 1, 1)))
    assert found(a.patient_dose_timeline(rows), "seq", "document_id", "gap_days") == {
        (1, "a", None), (2, "b", 30), (3, None, 0)}


def test_second_dose_intervals_in_whole_weeks(silver):
    first = dict(label="1ª Dose", at=T(2022, 1, 1))
    rows = silver(
        dict(first, patient="one week"), dict(patient="one week", label="2ª Dose", at=T(2022, 1, 8)),
        dict(patient="one week", label="2ª Dose", at=T(2022, 3, 1)),
        dict(first, patient="six days"), dict(patient="six days", label="2ª Dose", at=T(2022, 1, 7)),
        dict(first, patient="again six days"), dict(patient="again six days", label="2ª Dose", at=T(2022, 1, 7)),
        dict(first, patient="same moment"), dict(patient="same moment", label="2ª Dose", at=T(2022, 1, 1)),
        dict(patient="no first dose", label="2ª Dose", at=T(2022, 1, 8)))
    assert found(a.second_dose_interval_histogram(rows)) == {(1, 1), (0, 2)}


def test_lots_without_a_code_are_left_out(silver):
    lot = dict(vacina_nome="V", vacina_lote="L1")
    rows = silver(
        dict(lot, facility=1, at=T(2022, 1, 2, 23, 59)), dict(lot, facility=1, at=T(2022, 1, 5)),
        dict(lot, facility=None, at=None), dict(lot, vacina_nome=None, facility=2, at=None),
        dict(lot, vacina_lote=None, facility=3, at=T(2022, 1, 1)))
    assert found(a.lot_usage(rows)) == {
        ("V", "L1", 3, 1, dt.date(2022, 1, 2), dt.date(2022, 1, 5)), (None, "L1", 1, 1, None, None)}


def test_facility_load_shares_ranks_between_ties(silver):
    doses = {(1, 3): 2, (2, 3): 2, (3, 3): 1, (1, 4): 1, (None, 3): 5}
    rows = silver(*[dict(facility=f, at=T(2022, 1, day, i)) for (f, day), n in doses.items() for i in range(n)])
    third, fourth = dt.date(2022, 1, 3), dt.date(2022, 1, 4)
    assert found(a.facility_daily_load(rows)) == {
        (1, third, 2, 0.4, 1), (2, third, 2, 0.4, 1), (3, third, 1, 0.2, 3), (1, fourth, 1, 1.0, 1)}


def test_cross_state_doses_ignore_case_and_spaces(silver):
    pairs = [("SP", "RJ"), (" sp", "rj "), ("SP", "sp"), (None, "RJ"), ("SP", None), ("RJ", "SP")]
    rows = silver(*[dict(home=h, facility_uf=f) for h, f in pairs])
    assert found(a.cross_state_vaccinations(rows)) == {("SP", "RJ", 2), ("RJ", "SP", 1)}


def test_patients_by_number_of_documents(silver):
    rows = silver(*[dict(patient=p, doc=d) for p, d in
                    [("a", "1"), ("a", "1"), ("a", "2"), ("b", "3"), ("c", "4"), (None, "5")]])
    assert found(a.patients_by_dose_count(rows)) == {(2, 1), (1, 2)}


def test_late_arrivals_by_application_day(silver):
    rows = silver(
        dict(at=T(2022, 1, 1), indexed=T(2022, 1, 8)), dict(at=T(2022, 1, 1), indexed=T(2022, 1, 8, 0, 0, 1)),
        dict(at=T(2022, 1, 2, 12), indexed=T(2022, 1, 2)), dict(at=T(2022, 1, 3), indexed=None))
    assert found(a.late_arrival_lag(rows)) == {(dt.date(2022, 1, 1), 2, 1, 7), (dt.date(2022, 1, 2), 1, 0, -1)}
