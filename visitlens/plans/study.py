"""The feature job as one lazy plan.

``Study`` holds the input tables and parameters and exposes every stage of
the job as a DataFrame property.  Nothing runs until an action; a stage used
by several later ones is one plan fragment, and Spark reuses its exchanges.

Grains, from fine to coarse:

* **row**: one study-window visit (copies kept), exchanged once by slot.
* **slot**, a patient's visits of one day within an hour: history, profile,
  insurance and provider lookups are attached here, so a patient with a huge
  number of visits never forms one large join or window partition at the row
  grain.
* **patient**, **provider**, **code**: profile, specialty and diagnosis
  rollups, each reduced by aggregation before it is joined.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from visitlens.functions import rules
from visitlens.functions.geo import haversine_miles
from visitlens.functions.text import flag, select_exprs, with_exprs
from visitlens.operators import (appointments, coverage, diagnoses, history, patients,
                                 providers, reasons, sites)
from visitlens.operators.appointments import DAY_FLAG_COLUMNS, LABEL_COLUMNS
from visitlens.operators.bands import age_band, distance_band, rate_band, visit_frequency_band
from visitlens.params import DEFAULT_PARAMS, StudyParams
from visitlens.sources.tables import ClinicTables

RATE_COLUMNS = ("kept_perc", "can_perc", "resch_perc", "no_show_perc")
LAST_COLUMNS = ("last_appt_kept", "last_appt_can", "last_appt_resc", "last_appt_no_show")

BASE_STAGE_COLUMNS = (
    "pat_id", "appt_id", "rownum", "appt_provider_id", "appt_location_id", *LABEL_COLUMNS,
    "appt_reason", "appt_date", "time_of_day", *DAY_FLAG_COLUMNS, "days_made_in_advance", "season",
)
PRIOR_HISTORY_COLUMNS = ("pat_id", "appt_id", "rownum", *history.HISTORY_COLUMNS)
HISTORY_STAGE_COLUMNS = (
    "pat_id", "appt_id", "appt_provider_id", "appt_location_id", "previous_appointments",
    *LABEL_COLUMNS, "appt_reason", "appt_date", "time_of_day", *DAY_FLAG_COLUMNS, "season",
    "days_made_in_advance", "days_last_appointment", "first_appt_w_prov", "appt_within_year",
    *LAST_COLUMNS, *RATE_COLUMNS, "no_prev_appt", "appt_lat", "appt_lng",
)
ATTACH_PATIENT_COLUMNS = (
    "pat_id", "appt_id", "appt_provider_id", "appt_location_id", "appt_reason", "appt_date",
    "previous_appointments", "distance", *LABEL_COLUMNS, "time_of_day", *DAY_FLAG_COLUMNS, "season",
    "days_made_in_advance", "days_last_appointment", "appt_within_year", *LAST_COLUMNS,
    *RATE_COLUMNS, "first_appt_w_prov", "appt_w_resp_prov", "age", "income", "pat_family_size",
    "ethnicity", "race", "language", "gender", *rules.EVENT_CONDITIONS, "preg",
)
FEATURE_COLUMNS = (
    "pat_id", "appt_id", "appt_provider_id", "appt_location_id", "appt_reason", "appt_date",
    *LABEL_COLUMNS, "appt_dist", "time_of_day", "season", *DAY_FLAG_COLUMNS,
    "days_made_in_advance", "days_last_appointment", "appt_within_year", *LAST_COLUMNS,
    "kept_perc", "can_perc", "resch_perc", "no_show_perc", "first_appt_w_prov", "appt_w_resp_prov",
    "pat_age", "income", "pat_family_size", "ethnicity", "race", "language", "gender",
    *rules.EVENT_CONDITIONS, "preg",
)
# The 57 columns of the training table, in table order.
TRAINING_COLUMNS = (
    *LABEL_COLUMNS, "appt_dist", "time_of_day", "season", *DAY_FLAG_COLUMNS,
    "days_made_in_advance", "days_last_appointment", "appt_within_year", *LAST_COLUMNS,
    "kept_perc", "resch_perc", "can_perc", "no_show_perc", "first_appt_w_prov", "appt_w_resp_prov",
    "pat_age", "income", "pat_family_size", "ethnicity", "race", "language", "gender",
    *rules.MERGED_CONDITIONS, *rules.REASON_COLUMNS, "appt_prov_usual_loc",
    *rules.SPECIALTY_COLUMNS, "insurance",
)
KEY_COLUMNS = ("pat_id", "appt_id", "appt_provider_id", "appt_reason", "appt_date")
KEYED_COLUMNS = (*KEY_COLUMNS, *TRAINING_COLUMNS)
CLINICAL_COLUMNS = tuple(f"clin_{c}" for c in rules.MERGED_CONDITIONS)


ZERO_RATE = "CAST(0 AS DECIMAL(38,6))"


class Study:
    """All stages of one feature run over a set of clinic tables."""

    def __init__(self, tables: ClinicTables, params: StudyParams = DEFAULT_PARAMS):
        self.t = tables
        self.params = params

    # ---- appointments -------------------------------------------------
    @cached_property
    def window_rows(self) -> DataFrame:
        return appointments.appointment_window(self.t.appointment, self.params)

    @cached_property
    def live_rows(self) -> DataFrame:
        """W: live appointments strictly inside the study window."""
        return appointments.live_window_appointments(self.t.appointment, self.params)

    @cached_property
    def base_rows(self) -> DataFrame:
        return appointments.base_features(self.live_rows, self.params)

    @cached_property
    def history_rows(self) -> DataFrame:
        """Every W row with rownum and history (NULL patients included)."""
        return history.history_rows(self.base_rows)

    @cached_property
    def base_stage(self) -> DataFrame:
        return select_exprs(self.history_rows, {c: ("appt_day" if c == "appt_date" else c)
                                                for c in BASE_STAGE_COLUMNS})

    @cached_property
    def prior_history(self) -> DataFrame:
        return self.history_rows.select(*PRIOR_HISTORY_COLUMNS)

    @cached_property
    def site_points(self) -> DataFrame:
        return sites.site_points(self.t.clinic_site, self.t.site_coord, self.params.site_source)

    def _history_stage_of(self, rows: DataFrame) -> DataFrame:
        located = sites.locate_appointments(rows, self.site_points)
        return with_exprs(located, {
            "appt_date": "appt_day",
            "appt_within_year": visit_frequency_band("appointment_within_year"),
        })

    @cached_property
    def history_stage(self) -> DataFrame:
        return self._history_stage_of(self.history_rows).select(*HISTORY_STAGE_COLUMNS).distinct()

    # ---- patients -----------------------------------------------------
    @cached_property
    def visit_patients(self) -> DataFrame:
        return patients.visit_patients(self.live_rows)

    @cached_property
    def patients_with_appointments(self) -> DataFrame:
        return patients.patients_with_appointments(self.t.patient, self.visit_patients)

    @cached_property
    def zip_enriched(self) -> DataFrame:
        return patients.zip_enrich(self.patients_with_appointments, self.t.zip_profile)

    @cached_property
    def event_code_flags(self) -> DataFrame:
        return diagnoses.event_code_flags(self.t.event_code)

    def qualifying_events(self, cutoff=None) -> DataFrame:
        return diagnoses.qualifying_events(self.t.clinical_event, self.event_code_flags,
                                           cutoff or self.params.events_before)

    @cached_property
    def active_links(self) -> DataFrame:
        return diagnoses.active_links(self.t.person_link, self.visit_patients)

    @cached_property
    def patient_events(self) -> DataFrame:
        return diagnoses.patient_events(self.qualifying_events(), self.active_links)

    def event_rollup(self, cutoff=None) -> DataFrame:
        return diagnoses.event_diagnosis_rollup(self.qualifying_events(cutoff), self.active_links)

    @cached_property
    def patient_profile(self) -> DataFrame:
        return patients.patient_profile(self.zip_enriched, self.event_rollup())

    @cached_property
    def patient_visits(self) -> DataFrame:
        """Window visits of live patients, before anything is attached."""
        return self.base_rows.join(self.patients_with_appointments.select("pat_id"), "pat_id", "left_semi")

    # ---- diagnoses from the problem list and assessments -------------
    @cached_property
    def clinical_code_flags(self) -> DataFrame:
        return diagnoses.clinical_code_flags(self.t.diagnosis_entry)

    @cached_property
    def clinical_rollup(self) -> DataFrame:
        return diagnoses.clinical_diagnosis_rollup(self.clinical_code_flags)

    # ---- appointment-patient rows -------------------------------------
    @cached_property
    def _live_profiles(self) -> DataFrame:
        """Profiles of all live patients.  They meet the visits in a join
        anyway; reading the visits before, to leave out patients without any,
        would cost more than it saves."""
        enriched = patients.zip_enrich(patients.live_patients(self.t.patient), self.t.zip_profile)
        links = diagnoses.active_links(self.t.person_link)
        return patients.patient_profile(enriched, diagnoses.event_diagnosis_rollup(self.qualifying_events(), links))

    def _with_profile(self, slots: DataFrame) -> DataFrame:
        """Attach the patient profile (inner)."""
        return slots.join(self._live_profiles, "pat_id")

    def _with_insurance(self, slots: DataFrame) -> DataFrame:
        """Insurance type on the visit's day: the newest qualifying policy in force at midnight."""
        covered = slots.join(coverage.policies_by_patient(self.t.coverage, self.t.payer), "pat_id", "left")
        return with_exprs(covered, {"insurance_type": coverage.insurance_type_on("appt_day")}).drop("policies")

    def _with_clinical(self, slots: DataFrame) -> DataFrame:
        clinical = select_exprs(self.clinical_rollup, {
            "pat_id": "patient_id", **{f"clin_{c}": c for c in rules.MERGED_CONDITIONS}})
        return slots.join(clinical, "pat_id", "left")

    @staticmethod
    def _patient_columns(df: DataFrame) -> DataFrame:
        """Columns of an appointment-patient row that need both sides."""
        exprs = {
            "distance": haversine_miles("appt_lat", "appt_lng", "pat_lat", "pat_lng"),
            "appt_w_resp_prov": flag("appt_provider_id = pat_responsible_provider_id"),
            "age": "CAST(year(appt_day) - year(pat_date_of_birth) AS INT)",
            "preg": flag("preg_date > CAST(add_months(appt_day, -24) AS TIMESTAMP_NTZ)"),
        }
        exprs.update({c: f"coalesce({c}, {ZERO_RATE})" for c in RATE_COLUMNS})
        return with_exprs(df, exprs)

    @cached_property
    def _appointment_patient_pairs(self) -> DataFrame:
        """History rows paired with profile rows, before deduplication."""
        rows = history.history_rows(self.base_rows, patient_lookup=self._with_profile,
                                    include_null_patients=False)
        return self._patient_columns(self._history_stage_of(rows))

    @cached_property
    def attach_patients(self) -> DataFrame:
        return self._appointment_patient_pairs.select(*ATTACH_PATIENT_COLUMNS).distinct()

    @cached_property
    def attach_patients_with_points(self) -> DataFrame:
        """attach_patients keeping the site and ZIP points that gave each distance."""
        return self._appointment_patient_pairs.select(
            *ATTACH_PATIENT_COLUMNS, "appt_lat", "appt_lng", "pat_lat", "pat_lng").distinct()

    @staticmethod
    def _banded(df: DataFrame) -> DataFrame:
        """Distance, rate and age bands replace the raw values."""
        enough_year = "appt_within_year = 2"
        return with_exprs(df, {
            "appt_dist": distance_band("distance"),
            "kept_perc": rate_band("kept_perc", "previous_appointments > 1"),
            "can_perc": rate_band("can_perc", enough_year),
            "resch_perc": rate_band("resch_perc", enough_year),
            "no_show_perc": rate_band("no_show_perc", enough_year),
            "pat_age": age_band("age"),
        })

    @cached_property
    def patient_appointment_features(self) -> DataFrame:
        return self._banded(self.attach_patients).select(*FEATURE_COLUMNS)

    @cached_property
    def reasoned_appointments(self) -> DataFrame:
        return reasons.reasoned_appointments(self.patient_appointment_features)

    # ---- providers ----------------------------------------------------
    @cached_property
    def specialty_flags(self) -> DataFrame:
        return providers.specialty_flags(self.t.provider)

    @cached_property
    def providers_with_appointments(self) -> DataFrame:
        return providers.providers_with_appointments(self.specialty_flags, self.patient_visits)

    # ---- coverage -----------------------------------------------------
    @cached_property
    def appointment_keys(self) -> DataFrame:
        return self.patient_visits.selectExpr("appt_id", "pat_id", "appt_day AS appt_date").distinct()

    @cached_property
    def _day_policies(self) -> DataFrame:
        """Live policies in force per (pat_id, appt_date).  Coverage depends
        only on the patient and the day, so the interval join runs on
        distinct patient-days (at most one per study day for any patient)
        and visits pick the result up by an equi-join on (patient, day)."""
        days = self.appointment_keys.select("pat_id", "appt_date").distinct()
        return coverage.active_policies(days, self.t.coverage)

    def _per_visit(self, day_rows: DataFrame) -> DataFrame:
        keys = self.appointment_keys
        return keys.join(day_rows, ["pat_id", "appt_date"])

    @cached_property
    def active_policies(self) -> DataFrame:
        return self._per_visit(self._day_policies)

    @cached_property
    def payer_types(self) -> DataFrame:
        return self._per_visit(coverage.payer_types(self._day_policies, self.t.payer))

    @cached_property
    def latest_policy(self) -> DataFrame:
        typed = coverage.payer_types(self._day_policies, self.t.payer)
        return self._per_visit(coverage.latest_policy(typed, ["pat_id", "appt_date"]))

    @cached_property
    def provider_and_payer(self) -> DataFrame:
        """reasoned_appointments with provider classes and insurance type, which
        reach a visit together with its history."""
        rows = history.history_rows(
            self._without_reason_text(self.base_rows), provider_attrs=self.specialty_flags,
            patient_lookup=lambda slots: self._with_insurance(self._with_profile(slots)), include_null_patients=False)
        rows = self._patient_columns(self._history_stage_of(rows.filter("appt_reason IS NOT NULL")))
        rows = with_exprs(rows, self._provider_classes())
        return rows.select(*ATTACH_PATIENT_COLUMNS, *rules.SPECIALTY_COLUMNS, "insurance_type").distinct()

    @staticmethod
    def _provider_classes() -> dict[str, str]:
        """Classes of a visit's provider, NULL for an unknown one."""
        return {c: f"CAST(CASE WHEN coalesce(_prov_has_row, false) THEN _prov_{c} END AS INT)" for c in rules.SPECIALTY_COLUMNS}

    @staticmethod
    def _without_reason_text(rows: DataFrame) -> DataFrame:
        """Rows of one appt_id are copies, so the text isn't needed to tell rows
        apart; only whether there is one travels on."""
        return with_exprs(rows, {"appt_reason": "CASE WHEN appt_reason IS NOT NULL THEN '' END"})

    # ---- the assembled feature rows -----------------------------------
    @cached_property
    def keyed_features(self) -> DataFrame:
        """The 57 training columns plus five identifiers, one distinct row per
        kept feature row, before the clinical merge; the clinical rollup
        columns ride along (they are a function of the patient)."""
        return self._keyed_rows(with_exprs(self.base_rows, reasons.reason_flag_exprs()))

    def _keyed_rows(self, base: DataFrame) -> DataFrame:
        """Keyed rows of visits whose reasons are classified already."""
        rows = self._feature_rows(base).filter("appt_reason IS NOT NULL")
        return rows.select(*KEYED_COLUMNS, *CLINICAL_COLUMNS).distinct()

    def _feature_rows(self, base: DataFrame) -> DataFrame:
        rows = history.history_rows(
            base, provider_attrs=self.specialty_flags,
            patient_lookup=lambda slots: self._with_clinical(self._with_insurance(self._with_profile(slots))),
            include_null_patients=False, upcoming_from=self.params.upcoming_from)
        rows = self._banded(self._patient_columns(self._history_stage_of(rows)))
        prov = self._provider_classes()
        prov["appt_prov_usual_loc"] = flag("coalesce(_prov_has_row, false) AND _prov_prov_usual_location_id = appt_location_id")
        prov["insurance"] = "CAST(coalesce(insurance_type, 0) AS INT)"
        return with_exprs(rows, prov)

    @cached_property
    def training_table(self) -> DataFrame:
        return self.identified_training_rows.select(*TRAINING_COLUMNS)

    @cached_property
    def identified_training_rows(self) -> DataFrame:
        """The training rows with the visit, patient and day they belong to."""
        merged = {c: diagnoses.merged_flag(c, f"clin_{c}") for c in rules.MERGED_CONDITIONS}
        classified = with_exprs(self.base_rows, reasons.reason_flag_exprs())
        rows = self._keyed_rows(self._without_reason_text(classified))
        return select_exprs(rows, {c: c for c in ("appt_id", "pat_id", "appt_date", *TRAINING_COLUMNS)} | merged)

    @cached_property
    def upcoming_rows(self) -> DataFrame:
        """Booked visits that are still to come, with the features of the training
        rows and their patients' earlier visits and no-shows.

        Visits without a reason stay.  A visit whose site or ZIP has several
        points has a row for each.  Needs ``params.upcoming()``."""
        merged = {c: diagnoses.merged_flag(c, f"clin_{c}") for c in rules.MERGED_CONDITIONS}
        classified = with_exprs(self.base_rows, reasons.reason_flag_exprs())
        rows = self._feature_rows(self._without_reason_text(classified)).filter("appt_can = 0 AND appt_resch = 0")
        keys = ("appt_id", "pat_id", "appt_location_id", "appt_ts", "previous_appointments", "previous_no_shows")
        return select_exprs(rows, {c: c for c in (*keys, *TRAINING_COLUMNS)} | merged).distinct()
