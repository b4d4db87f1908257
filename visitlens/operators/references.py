"""Audit of the references between the clinic tables.

A reference without a target row loses training rows, one with several multiplies them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.functions.text import norm, text_eq
from visitlens.sources.tables import ClinicTables


def audit_reference(rows: DataFrame, column: str, targets: DataFrame, target: str) -> DataFrame:
    """(n, n_null, n_unmatched, n_multiplied) of the values ``column`` among the values ``target``.

    Both sides are counted per value first, so a value that very many rows hold is one row in the
    join.  Empty tables give zeros."""
    asked = rows.groupBy(F.expr(column).alias("value")).agg(F.count("*").alias("held"))
    found = targets.groupBy(F.expr(target).alias("value")).agg(F.count("*").alias("matches"))
    total = "coalesce(sum({}), 0L) AS {}".format
    return asked.join(found, "value", "left").selectExpr(
        total("held", "n"), total("if(value IS NULL, held, 0L)", "n_null"),
        total("if(value IS NOT NULL AND matches IS NULL, held, 0L)", "n_unmatched"),
        total("if(matches > 1, held, 0L)", "n_multiplied"))


def audit_references(t: ClinicTables, site_source: str) -> DataFrame:
    """One row per reference (table_name, column_name), over whole tables, deleted rows included."""
    points = t.site_coord.where(text_eq("source", site_source))
    active = t.person_link.where(text_eq("active_ind", "Y"))
    references = [
        ("appointment", "appt_patient_id", None, t.patient, "pat_id"),
        ("appointment", "appt_provider_id", None, t.provider, "prov_id"),
        ("appointment", "appt_location_id", None, t.clinic_site, "location_id"),
        ("patient", "pat_id", None, active, "pat_id"),
        ("patient", "pat_responsible_provider_id", None, t.provider, "prov_id"),
        ("patient", "pat_zip", norm("substring(pat_zip, 1, 5)"), t.zip_profile, norm("zip")),
        ("provider", "prov_usual_location_id", None, t.clinic_site, "location_id"),
        ("clinic_site", "location_display_name", norm("location_display_name"), points, norm("name")),
        ("clinical_event", "person_id", None, active, "person_id"),
        ("clinical_event", "event_code_id", None, t.event_code, "event_code_id"),
        ("coverage", "patient_id", None, t.patient, "pat_id"),
        ("coverage", "payer_name_id", None, t.payer, "payer_name_id"),
        ("diagnosis_entry", "patient_id", None, t.patient, "pat_id"),
    ]
    audits = [audit_reference(getattr(t, table), value or column, targets, target)
              .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*")
              for table, column, value, targets, target in references]
    return reduce(DataFrame.unionByName, audits)
