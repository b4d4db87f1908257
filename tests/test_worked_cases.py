"""Worked cases with expected values set by hand.  All rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from tests.tables import appointment, make_tables, patient, ts
from visitlens.operators import bands, providers
from visitlens.params import StudyParams
from visitlens.plans.study import Study

PARAMS = StudyParams(start=datetime(2015, 1, 1), as_of=datetime(2020, 1, 1))


def _study(spark, **rows):
    return Study(make_tables(spark, **rows), PARAMS)


def _values(spark, expression, values, kind):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i INT, v {kind}")
    return [r.x for r in rows.selectExpr("i", f"{expression} AS x").orderBy("i").collect()]


def test_band_edges(spark):
    assert _values(spark, bands.family_size_band("v"), [1, 2, 12, 0, -1, None], "INT") == [1, 2, 2, None, None, None]
    assert _values(spark, bands.age_band("v"), [17, 18, 24, 25, 44, 45, 64, 65, None], "INT") == [1, 2, 2, 3, 3, 4, 4, 5, 5]
    assert _values(spark, bands.visit_frequency_band("v"), [0, 1, 2, 40], "BIGINT") == [0, 1, 2, 2]
    assert _values(spark, bands.distance_band("v"), [0.0, 6.0, 6.5, 7.0, 90.0, 90.1, None], "DOUBLE") == [1, 1, 0, 2, 2, 3, 0]
    rates = [Decimal(x) for x in ("0", "0.000999", "0.001", "0.2", "0.20005", "0.2001", "0.6", "0.600001", "1")]
    assert _values(spark, bands.rate_band("v", "true"), rates, "DECIMAL(38,6)") == [1, 4, 2, 2, 4, 3, 3, 4, 4]
    assert _values(spark, bands.rate_band("v", "false"), rates[:1], "DECIMAL(38,6)") == [4]


def test_demographic_codes_and_live_patients(spark):
    people = [patient(1, ethnicity="hispanic or latino ", race="WHITE", language="Spanish; Castilian", sex="m"),
              patient(2, ethnicity=None, race="Hispanic or Latino", language=" English", sex="F"),
              patient(3, ethnicity="Hispanic/Latino", race="Black/African American", language="english", sex=None),
              patient(4, deleted="Y"), patient(5)]
    visits = [appointment(i, i) for i in (1, 2, 3, 4)] + [appointment(9, 5, deleted="Y")]
    s = _study(spark, appointment=visits, patient=people)
    got = {r.pat_id: (r.ethnicity, r.race, r.language, r.gender) for r in s.patient_profile.collect()}
    assert got == {1: (1, 2, 3, 1), 2: (1, 4, 4, 0), 3: (1, 1, 1, 0)}


def test_specialties_and_usual_site(spark):
    rows = [(7, "Family Practice ", None, 1), (8, "Family Practice Nurse", "Pediatric DENTIST", 2),
            (9, None, "family practice, OBGYN", None), (10, "Internal Medicine", "Physician Assistant", 1)]
    visits = [appointment(1, 1, provider=7, location=1), appointment(2, 1, provider=8, location=1, when="2017-03-02 09:00"),
              appointment(3, 1, provider=99, location=1, when="2017-03-03 09:00"), appointment(4, 1, provider=9, when="2017-03-04 09:00")]
    s = _study(spark, appointment=visits, patient=[patient(1, resp=8)], provider=rows)
    got = {r.prov_id: [c for c, v in r.asDict().items() if v == 1 and c.startswith("prov_") and c not in ("prov_id", "prov_usual_location_id")]
           for r in s.specialty_flags.collect()}
    assert got == {7: ["prov_fam_prac"], 8: ["prov_dent"], 9: ["prov_fam_prac", "prov_obgy"],
                   10: ["prov_phys_asst", "prov_intrnl_med"]}
    assert sorted(r.prov_id for r in s.providers_with_appointments.collect()) == [7, 8, 9]
    keyed = {r.appt_id: (r.appt_prov_usual_loc, r.prov_fam_prac, r.appt_w_resp_prov) for r in s.keyed_features.collect()}
    assert keyed == {1: (1, 1, 0), 2: (0, 0, 1), 3: (0, None, 0), 4: (0, 1, 0)}


@pytest.mark.parametrize("threshold", ["-1", "10485760"])
def test_provider_join_with_and_without_broadcast(spark, threshold):
    rows = spark.createDataFrame([(i, 7 if i % 3 else None) for i in range(60)], "id INT, appt_provider_id LONG")
    attrs = spark.createDataFrame([(7, "a"), (8, "b")], "prov_id LONG, kind STRING")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        got = {r.id: (r.kind, r._known_provider) for r in providers.with_provider(rows, attrs, "id").collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == {i: ("a", True) if i % 3 else (None, False) for i in range(60)}


def test_latest_policy_ties_take_the_lowest_code(spark):
    start = ts("2016-01-01")
    policies = [(1, 30, start, None, "N"), (1, 20, start, None, "n"), (1, 10, ts("2015-01-01"), None, "N"),
                (1, 10, ts("2017-03-01"), ts("2017-03-01"), "N"), (1, 10, ts("2017-03-02"), None, "N")]
    payers = [(10, "A", 1, "Commercial"), (20, "B", 2, "medicaid "), (30, "C", 3, "Medicare"), (40, "D", 4, "Self Pay")]
    s = _study(spark, appointment=[appointment(1, 1)], patient=[patient(1)], coverage=policies, payer=payers)
    assert [(r.policy_start_dt, r.insurance_type) for r in s.latest_policy.collect()] == [(start, 2)]
    assert s.active_policies.count() == 3


def test_many_visits_on_one_day_are_numbered_from_the_newest(spark):
    visits = [appointment(i, 1, when="2017-03-01 00:00") for i in range(1, 301)] + [appointment(900, 1, when="2017-03-02 00:00")]
    got = {r.appt_id: r.rownum for r in _study(spark, appointment=visits).history_rows.collect()}
    assert got == {900: 1} | {i: 302 - i for i in range(1, 301)}


def test_clinical_sources_are_one_set(spark):
    entries = [(1, "problem", "250.00 ", None), (1, "assessment", "250.01", None), (1, "problem", "250.00", None), (2, "problem", "v22.1", None)]
    s = _study(spark, diagnosis_entry=entries)
    assert {r.patient_id: (r.diabetes, r.preg) for r in s.clinical_rollup.collect()} == {1: (1, 0), 2: (0, 1)}
