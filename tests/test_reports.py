"""Reports and recency flags with values set by hand, run as queries over written tables.

All rows are made up for the tests."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.tables import appointment, d, make_tables, patient, ts
from visitlens.plans import jobs
from visitlens.sources.tables import TABLE_NAMES

MISSED = {"kept": "N"}


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    visits = [
        appointment(1, 1, when="2017-03-01 09:00", reason="Flu, shot", **MISSED),
        appointment(2, 1, when="2018-03-01 09:00", reason="FLU SHOT "),
        appointment(3, 2, when="2018-06-01 09:00", reason="flu shot"),
        appointment(4, 2, when="2019-06-01 09:00", reason=None, **MISSED),
        appointment(5, 3, when="2019-06-01 09:00", reason="deleted patient", **MISSED),
    ]
    policies = [
        # From the second visit's midnight on, the newer policy counts; the third one starts a minute too late.
        (1, 50, ts("2015-01-01"), None, "N"), (1, 51, ts("2018-03-01"), ts("2018-03-02"), "n "), (1, 52, ts("2018-03-01 00:01"), None, "N"),
        # Two policies that start together: the lower code. One that has ended at midnight, one deleted, one of no counted type.
        (2, 52, ts("2016-01-01"), ts("2019-06-01"), "N"), (2, 51, ts("2016-01-01"), ts("2019-06-01"), "N"),
        (2, 50, ts("2017-01-01"), None, "Y"), (2, 53, ts("2017-01-01"), None, "N"),
    ]
    tables = make_tables(
        spark, appointment=visits, patient=[patient(1), patient(2), patient(3, deleted="Y")],
        provider=[(1, None, "Dentist", None), (2, "x", "DENTIST  ", None), (3, None, " dentist", None), (4, None, None, None)],
        event_code=[(10, "V22.1", "ICD9"), (11, "99213", "CPT")], person_link=[(1, 101, "Y"), (2, 102, "Y")],
        clinical_event=[(101, 10, ts("2016-03-01 00:00")), (101, 11, ts("2018-01-01")), (102, 10, ts("2017-06-01 00:00:01"))],
        coverage=policies, payer=[(50, "a", 1, "Commercial"), (51, "b", 2, "MEDICAID"), (52, "c", 3, "Medicare "), (53, "d", 4, "Self Pay")],
        diagnosis_entry=[(1, "problem", "250.00", None), (1, "assessment", "250.00", d("2018-01-01")), (1, "assessment", "250.10", None),
                         (2, "problem", "V22.0", None), (2, "problem", "999", None)])
    folder = tmp_path_factory.mktemp("clinic")
    for name in TABLE_NAMES:
        getattr(tables, name).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_recent_pregnancy(spark, tables_dir):
    """Patient 1's event is exactly two years before the second visit's day, patient 2's a second less than two years before the last."""
    got = {r.appt_id: r.preg for r in jobs.recent_pregnancy(spark, tables_dir).collect()}
    assert got == {1: 1, 2: 0, 3: 1, 4: 1}


def test_specialty_frequency(spark, tables_dir):
    got = jobs.specialty_frequency(spark, tables_dir).collect()
    assert (got[0].specialty, got[0].n) == ("dentist", 2)
    assert {(r.specialty, r.n) for r in got} == {("dentist", 2), (" dentist", 1), (None, 1)}


def test_no_show_rate_by_reason(spark, tables_dir):
    got = {r.reason: (r.n, r.no_show_rate) for r in jobs.no_show_rate_by_reason(spark, tables_dir).collect()}
    assert got == {"flu shot": (3, Decimal("0.333333")), None: (1, Decimal("1.000000"))}


def test_union_clinical_sources(spark, tables_dir):
    rows = jobs.union_clinical_sources(spark, tables_dir).collect()
    assert sorted((r.patient_id, r.diabetes, r.preg, r.pain) for r in rows) == [(1, 1, 0, 0), (2, 0, 1, 0)]


def test_insurance_on_the_visit_day(spark, tables_dir):
    """Both ways to find a visit's policy agree."""
    own = {r.appt_id: r.insurance for r in jobs.insurance_code(spark, tables_dir).collect()}
    assert own == {1: 1, 2: 2, 3: 2, 4: 0}
    attached = {r.appt_id: r.insurance_type for r in jobs.attach_provider_and_payer(spark, tables_dir).collect()}
    assert attached == {1: 1, 2: 2, 3: 2}
