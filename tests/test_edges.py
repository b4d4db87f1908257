"""Hand-worked cases at the band edges and for the deliberate quirks of the
feature definitions.  All rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from tests.tables import appointment, make_tables, patient, ts
from visitlens.params import StudyParams, add_months
from visitlens.plans.study import Study

PARAMS = StudyParams(start=datetime(2015, 1, 1), as_of=datetime(2020, 1, 1))


def _study(spark, **rows):
    return Study(make_tables(spark, **rows), PARAMS)


def test_window_end_clamps_to_month_end():
    p = StudyParams(start=datetime(2013, 1, 31), as_of=datetime(2015, 3, 31))
    assert p.end == datetime(2015, 2, 28)
    assert add_months(datetime(2016, 2, 29, 10, 30), -12) == datetime(2015, 2, 28, 10, 30)
    assert PARAMS.end == datetime(2019, 1, 1)


def test_window_bounds_are_strict(spark):
    rows = [appointment(1, 1, when="2015-01-01 00:00"), appointment(2, 1, when="2015-01-01 00:00:01"),
            appointment(3, 1, when="2019-01-01 00:00"), appointment(4, 1, when="2018-12-31 23:59"),
            appointment(5, 1, when=None), appointment(6, 1, deleted="n"), appointment(7, 1, deleted="N "),
            appointment(8, 1, deleted="Y"), appointment(9, 1, deleted=None)]
    ids = sorted(r["appt_id"] for r in _study(spark, appointment=rows).live_rows.collect())
    assert ids == [2, 4, 6, 7]


def test_outcome_labels_keep_swapped_names(spark):
    rows = [appointment(1, 1, kept="N", resched="Y", cancel="N"),
            appointment(2, 1, kept="N", resched="N", cancel="Y"),
            appointment(3, 1, kept="N", resched="N", cancel="N"),
            appointment(4, 1, kept=None, resched="N", cancel="N"),
            appointment(5, 1, kept="y ", resched="N", cancel="N"),
            appointment(6, 1, kept="1", resched="Y", cancel="Y")]
    got = {r["appt_id"]: (r["appt_kept"], r["appt_can"], r["appt_resch"], r["appt_no_show"])
           for r in _study(spark, appointment=rows).base_rows.collect()}
    assert got == {1: (0, 1, 0, 0), 2: (0, 0, 1, 0), 3: (0, 0, 0, 1), 4: (0, 0, 0, 0),
                   5: (1, 0, 0, 0), 6: (1, 1, 1, 0)}


def test_calendar_edges(spark):
    rows = [appointment(1, 1, when="2016-03-31 11:59", created="2016-03-30 23:59"),
            appointment(2, 1, when="2016-10-01 12:00", created="2016-09-17 08:00"),
            appointment(3, 1, when="2016-01-05 13:59", created="2015-12-21 08:00"),
            appointment(4, 1, when="2016-01-07 14:00", created="2016-01-08 08:00"),
            appointment(5, 1, when="2016-01-08 18:59", created=None),
            appointment(6, 1, when="2016-01-09 19:00", created="2016-01-09 20:00")]
    got = {r["appt_id"]: r for r in _study(spark, appointment=rows).base_rows.collect()}
    assert [got[i]["time_of_day"] for i in range(1, 7)] == [
        "Morning", "Noon", "Noon", "Late noon", "Late noon", "Evening"]
    assert got[1]["season"] == "Winter" and got[2]["season"] == " fall"
    assert [got[i]["days_made_in_advance"] for i in range(1, 7)] == [1, 2, 3, None, None, 0]
    # 2016-01-07 is a Thursday, 2016-01-08 a Friday, 2016-01-10 a Sunday.
    assert got[4]["weekday_5"] == 1
    assert got[5]["weekend"] == 1
    for r in got.values():
        assert sum(r[c] for c in ("weekday_1", "weekday_2", "weekday_3", "weekday_4",
                                  "weekday_5", "weekend")) == 1


def test_history_worked_example(spark):
    rows = [appointment(1, 1, provider=7, when="2015-02-28 09:00", kept="Y"),
            appointment(2, 1, provider=7, when="2015-03-01 09:00", kept="N"),
            appointment(3, 1, provider=8, when="2015-03-01 15:00", kept="Y"),
            appointment(4, 1, provider=8, when="2016-02-29 10:00", kept="N"),
            appointment(5, 1, provider=None, when="2016-03-01 10:00", kept="Y")]
    got = {r["appt_id"]: r for r in _study(spark, appointment=rows).history_rows.collect()}
    cols = ("previous_appointments", "appointment_within_year", "days_last_appointment",
            "last_appt_kept", "last_appt_no_show", "first_appt_w_prov")
    expected = {1: (0, 0, None, 0, 0, 0), 2: (1, 1, 1, 1, 0, 1), 3: (1, 1, 1, 0, 0, 0),
                4: (3, 2, 3, 1, 0, 1), 5: (4, 1, 1, 0, 1, 0)}
    assert {i: tuple(got[i][c] for c in cols) for i in got} == expected
    assert got[4]["kept_perc"] == Decimal("0.666666")
    assert got[1]["kept_perc"] is None and got[1]["no_prev_appt"] == 1


def _one_patient_tables(**patient_fields):
    return dict(appointment=[appointment(1, 1, location=5)],
                patient=[patient(1, **patient_fields)],
                clinic_site=[(5, "North Clinic ")],
                site_coord=[("north clinic", "MAIN", 42.0, -71.0)],
                zip_profile=[("02110", 70000.0, 43.0, -71.0)])


@pytest.mark.parametrize("income,band", [("20000.4", 1), ("20000.5", 2), ("0", 3), ("0.0", None),
                                         ("$35,000", None), ("1e5", 3), (" 15000 ", 1), (None, 3)])
def test_income_imputation_and_band(spark, income, band):
    s = _study(spark, **_one_patient_tables(income=income))
    assert [r["income"] for r in s.patient_profile.collect()] == [band]


def test_distance_and_bands(spark):
    s = _study(spark, **_one_patient_tables(born="1996-12-31"))
    rows = s._banded(s.attach_patients).collect()
    assert len(rows) == 1
    assert rows[0]["distance"] == pytest.approx(69.0941, abs=1e-3)
    assert rows[0]["appt_dist"] == 2


def test_reason_classes(spark):
    reasons = ["Office, Visit", "BH-", "BH ", "BH", "BH-Intake", "Routine dental", "Denied", "WCC 4yr"]
    rows = [appointment(i + 1, 1, reason=r, location=5) for i, r in enumerate(reasons)]
    tables = _one_patient_tables()
    tables["appointment"] = rows
    got = {r["appt_reason"]: r for r in _study(spark, **tables).reasoned_appointments.collect()}
    assert got["Office Visit"]["appt_reason_off_visit"] == 1
    assert got["BH-"]["appt_reason_bh"] == 1 and got["BH "]["appt_reason_bh"] == 1
    assert got["BH"]["appt_reason_bh"] == 0 and got["BH-Intake"]["appt_reason_bh"] == 0
    assert got["Routine dental"]["appt_reason_dental"] == 1 and got["Routine dental"]["appt_reason_rout"] == 1
    assert got["Denied"]["appt_reason_dental"] == 1
    assert got["WCC 4yr"]["appt_reason_wc"] == 1


def test_event_codes(spark):
    codes = [(1, "V22.1", "ICD9"), (2, "59400", "CPT"), (3, "59400", "ICD9"), (4, "250.00", "CPT"),
             (5, "305.10", "ICD9"), (6, "305.1 ", "icd9 "), (7, " 250.00", "ICD9")]
    got = {r["event_code_id"]: r for r in _study(spark, event_code=codes).event_code_flags.collect()}
    assert set(got) == {1, 2, 6}
    assert got[1]["preg"] == 1 and got[2]["preg"] == 1 and got[6]["tobacco"] == 1


def test_event_cutoff_is_strict(spark):
    tables = _one_patient_tables()
    tables.update(event_code=[(1, "250.00", "ICD9")], person_link=[(1, 100, "Y")],
                  clinical_event=[(100, 1, ts("2013-01-01 00:00")), (100, 1, ts("2012-12-31 23:59:59"))])
    got = _study(spark, **tables).patient_events.collect()
    assert [r["start_date"] for r in got] == [ts("2012-12-31 23:59:59")]


def test_policy_as_of_pick(spark):
    tables = _one_patient_tables()
    tables["appointment"] = [appointment(1, 1, when="2017-03-01 09:00", location=5),
                             appointment(2, 1, when="2017-06-01 09:00", location=5),
                             appointment(3, 1, when="2017-09-01 09:00", location=5)]
    tables["payer"] = [(1, "A", 10, "Medicaid"), (2, "B", 11, "Self Pay"), (3, "C", 12, "Commercial ")]
    tables["coverage"] = [(1, 1, ts("2017-03-01 00:00"), None, "N"),
                          (1, 2, ts("2017-04-01 00:00"), None, "N"),
                          (1, 3, ts("2017-06-01 00:00:01"), ts("2017-09-01 00:00"), "n")]
    got = {r["appt_id"]: r["insurance"] for r in _study(spark, **tables).keyed_features.collect()}
    assert got == {1: 2, 2: 2, 3: 2}


def test_unknown_provider_and_clinical_merge(spark):
    tables = _one_patient_tables()
    tables["appointment"] = [appointment(1, 1, provider=99, location=5)]
    tables.update(event_code=[(1, "250.00", "ICD9")], person_link=[(1, 100, "Y")],
                  clinical_event=[(100, 1, ts("2010-01-01 00:00"))])
    s = _study(spark, **tables)
    row = s.training_table.collect()[0]
    assert row["prov_fam_prac"] is None and row["appt_prov_usual_loc"] == 0
    assert row["diabetes"] == 0
    tables["diagnosis_entry"] = [(1, "problem", "305.1", None)]
    row = _study(spark, **tables).training_table.collect()[0]
    assert row["diabetes"] == 1


def test_identical_rows_are_kept(spark):
    tables = _one_patient_tables()
    tables["appointment"] = [appointment(1, 1, location=5, when="2017-03-01 09:00"),
                             appointment(2, 1, location=5, when="2017-03-01 09:00")]
    rows = _study(spark, **tables).training_table.collect()
    assert len(rows) == 2 and rows[0] == rows[1]


def test_duplicate_site_points_multiply_rows(spark):
    tables = _one_patient_tables()
    tables["site_coord"] = [("north clinic", "main", 42.0, -71.0), ("NORTH CLINIC", "main", 45.0, -71.0)]
    assert _study(spark, **tables).history_stage.count() == 2


def test_monday_week_start(spark):
    params = StudyParams(start=datetime(2015, 1, 1), as_of=datetime(2020, 1, 1), week_start="monday")
    # 2016-01-04 is a Monday, 2016-01-09 a Saturday, 2016-01-10 a Sunday.
    rows = [appointment(1, 1, when="2016-01-04 09:00"), appointment(2, 1, when="2016-01-09 09:00"),
            appointment(3, 1, when="2016-01-10 09:00"), appointment(4, 1, when="2016-01-08 09:00")]
    got = {r["appt_id"]: r for r in Study(make_tables(spark, appointment=rows), params).base_rows.collect()}
    assert got[1]["weekday_1"] == 1
    assert got[2]["weekend"] == 1 and got[3]["weekend"] == 1
    assert got[4]["weekday_5"] == 1
