"""Declared schemas of the twelve clinic tables.

The warehouse extract is read with these schemas rather than inferred ones,
so a drifted file fails loudly and only the declared columns are scanned.
"""

from __future__ import annotations

from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

_TYPES = {
    "BIGINT": LongType(), "INT": IntegerType(), "DOUBLE": DoubleType(), "STRING": StringType(),
    "DATE": DateType(), "TIMESTAMP_NTZ": TimestampNTZType(),
}


def _ddl(text: str) -> StructType:
    """A flat, all-nullable schema from ``name TYPE, ...`` text."""
    fields = []
    for item in text.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


APPOINTMENT = _ddl(
    "appt_id BIGINT, appt_patient_id BIGINT, appt_provider_id BIGINT, appt_location_id BIGINT, "
    "appt_date TIMESTAMP_NTZ, appt_begintime TIMESTAMP_NTZ, appt_create_timestamp TIMESTAMP_NTZ, "
    "appt_kept_ind STRING, appt_rescheduled_ind STRING, appt_cancel_ind STRING, "
    "appt_delete_ind STRING, appt_reason STRING")

PATIENT = _ddl(
    "pat_id BIGINT, pat_responsible_provider_id BIGINT, pat_date_of_birth DATE, pat_income STRING, "
    "pat_family_size INT, pat_zip STRING, pat_ethnicity STRING, pat_race STRING, "
    "pat_language STRING, pat_sex STRING, pat_delete_ind STRING")

PROVIDER = _ddl(
    "prov_id BIGINT, prov_specialty_1 STRING, prov_specialty_unscrubbed STRING, "
    "prov_usual_location_id BIGINT")

CLINIC_SITE = _ddl("location_id BIGINT, location_display_name STRING")

SITE_COORD = _ddl("name STRING, source STRING, lat DOUBLE, long DOUBLE")

ZIP_PROFILE = _ddl("zip STRING, income DOUBLE, lat DOUBLE, lng DOUBLE")

EVENT_CODE = _ddl("event_code_id BIGINT, code_value STRING, code_set STRING")

PERSON_LINK = _ddl("pat_id BIGINT, person_id BIGINT, active_ind STRING")

CLINICAL_EVENT = _ddl("person_id BIGINT, event_code_id BIGINT, start_date TIMESTAMP_NTZ")

COVERAGE = _ddl(
    "patient_id BIGINT, payer_name_id BIGINT, policy_start_dt TIMESTAMP_NTZ, "
    "policy_end_dt TIMESTAMP_NTZ, payer_delete_ind STRING")

PAYER = _ddl(
    "payer_name_id BIGINT, payer_name STRING, payer_type_id BIGINT, payer_type_name STRING")

DIAGNOSIS_ENTRY = _ddl(
    "patient_id BIGINT, entry_source STRING, icd9_code STRING, entry_date DATE")

SCHEMAS: dict[str, StructType] = {
    "appointment": APPOINTMENT,
    "patient": PATIENT,
    "provider": PROVIDER,
    "clinic_site": CLINIC_SITE,
    "site_coord": SITE_COORD,
    "zip_profile": ZIP_PROFILE,
    "event_code": EVENT_CODE,
    "person_link": PERSON_LINK,
    "clinical_event": CLINICAL_EVENT,
    "coverage": COVERAGE,
    "payer": PAYER,
    "diagnosis_entry": DIAGNOSIS_ENTRY,
}
