"""Reference audit on hand-worked tables."""

from __future__ import annotations

from tests.tables import appointment, make_tables, patient
from visitlens.operators.references import audit_references


def audit(tables):
    return {(r.table_name, r.column_name): tuple(r)[2:] for r in audit_references(tables, "main").collect()}


def test_references(spark):
    got = audit(make_tables(
        spark,
        appointment=[appointment(1, 5), appointment(1, 5), appointment(2, 6, deleted="Y"), appointment(3, None), appointment(4, 9)],
        patient=[patient(5, zip_code="02110-1234"), patient(6, zip_code=" 2110"), patient(6, zip_code=None, deleted="Y")],
        zip_profile=[("02110", 1.0, None, None), ("02110 ", 2.0, None, None)],
        clinic_site=[(1, "North "), (2, " North"), (3, None)],
        site_coord=[("NORTH", "Main ", 1.0, 1.0), ("north", "legacy", 1.0, 1.0)],
        person_link=[(5, 50, "y "), (5, 51, "Y"), (6, 60, "N")]))
    assert len(got) == 13
    assert got["appointment", "appt_patient_id"] == (5, 1, 1, 1)
    assert got["appointment", "appt_location_id"] == (5, 0, 0, 0)
    assert got["appointment", "appt_provider_id"] == (5, 0, 5, 0)
    assert got["patient", "pat_zip"] == (3, 1, 1, 1)
    assert got["patient", "pat_id"] == (3, 0, 2, 1)
    assert got["clinic_site", "location_display_name"] == (3, 1, 1, 0)
    assert got["coverage", "patient_id"] == (0, 0, 0, 0)
