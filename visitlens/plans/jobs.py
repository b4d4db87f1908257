"""Runnable queries: each takes a session and the folder of a Parquet clinic
extract (``<dir>/<table>.parquet``) and returns a DataFrame.

They share the ``Study`` plan with the default study parameters, so every
query reads the whole extract and its work grows with it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.functions import rules
from visitlens.functions.text import flag, norm, select_exprs
from visitlens.operators import appointments as appt_ops
from visitlens.operators import bands
from visitlens.operators import diagnoses as diag_ops
from visitlens.operators import patients as pat_ops
from visitlens.operators import providers as provider_ops
from visitlens.operators import reasons as reason_ops
from visitlens.operators import sites as site_ops
from visitlens.operators.history import RATE_TYPE
from visitlens.operators.references import audit_references
from visitlens.params import DEFAULT_PARAMS, RECENT_PREGNANCY_CUTOFF, StudyParams, add_months
from visitlens.plans.drift import feature_drift
from visitlens.plans.no_show import compare_groups, rank_upcoming, score_no_shows, scored_training_rows
from visitlens.plans.refresh import refresh_training_table, stage_snapshot
from visitlens.plans.study import KEYED_COLUMNS, ZERO_RATE, Study
from visitlens.sources import store
from visitlens.sources.tables import read_tables


def study(spark: SparkSession, tables_dir: str, params: StudyParams = DEFAULT_PARAMS) -> Study:
    return Study(read_tables(spark, tables_dir), params)


def _hist(spark, tables_dir, *cols, **exprs) -> DataFrame:
    out = {c: c for c in ("pat_id", "appt_id", "rownum", *cols)}
    out.update(exprs)
    return select_exprs(study(spark, tables_dir).history_rows, out)


# ---- appointments -----------------------------------------------------------

def appointment_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appointment rows strictly inside the study window, whatever their delete flag."""
    return study(spark, tables_dir).window_rows


def drop_inactive_appointments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appointment rows whose delete flag marks them live, over the whole table."""
    t = read_tables(spark, tables_dir)
    return appt_ops.drop_inactive(t.appointment, "appt_delete_ind", "N")


def live_window_appointments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live appointments strictly inside the study window; the base of every visit feature."""
    return study(spark, tables_dir).live_rows


def outcome_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept, cancel-named, reschedule-named and no-show labels per window visit (the cancel and reschedule names are swapped by definition)."""
    w = study(spark, tables_dir).live_rows
    return select_exprs(w, {"appt_id": "appt_id", **appt_ops.outcome_exprs()})


def clean_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reason text with commas removed, as every reason class sees it."""
    w = study(spark, tables_dir).live_rows
    return select_exprs(w, {"appt_id": "appt_id", "appt_reason": appt_ops.clean_reason_expr()})


def time_of_day_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Morning / Noon / Late noon / Evening from the scheduled hour."""
    w = study(spark, tables_dir).live_rows
    return select_exprs(w, {"appt_id": "appt_id", "time_of_day": appt_ops.time_of_day_expr()})


def weekday_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar date and one-hot day-of-week flags, Sunday as day 1; days 6 and 7 form 'weekend'."""
    s = study(spark, tables_dir)
    exprs = {"appt_id": "appt_id", "appt_date": "to_date(appt_date)"}
    exprs.update(appt_ops.day_flag_exprs(s.params.week_start))
    return select_exprs(s.live_rows, exprs)


def lead_time_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Band of calendar days between booking and visit (0, 1, 2-14, above 14; NULL when unknown or negative)."""
    w = study(spark, tables_dir).live_rows
    return select_exprs(w, {"appt_id": "appt_id", "days_made_in_advance": appt_ops.lead_time_expr()})


def season_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season label by calendar quarter."""
    w = study(spark, tables_dir).live_rows
    return select_exprs(w, {"appt_id": "appt_id", "season": appt_ops.season_expr()})


def appointment_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each patient's window visits numbered newest first by timestamp, then appt_id."""
    return _hist(spark, tables_dir)


def appointment_base_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifiers, labels, cleaned reason, calendar features and sequence number per window visit."""
    return study(spark, tables_dir).base_stage


# ---- history ------------------------------------------------------------------

def prior_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every history feature of each window visit from the patient's strictly earlier-dated visits."""
    return study(spark, tables_dir).prior_history


def seen_provider_before(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 when the patient saw the same provider on an earlier day (named first_appt_w_prov)."""
    return _hist(spark, tables_dir, "first_appt_w_prov")


def previous_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels of the immediately preceding visit when it lies on an earlier day, else 0."""
    return _hist(spark, tables_dir, "last_appt_kept", "last_appt_can", "last_appt_resc",
                 "last_appt_no_show")


def days_since_last_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Band of calendar days since the latest earlier-dated visit."""
    return _hist(spark, tables_dir, "days_last_appointment")


def prior_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct earlier-dated appointments of the patient."""
    return _hist(spark, tables_dir, "previous_appointments")


def trailing_year_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier-dated visits within the trailing calendar year, copies counted."""
    return _hist(spark, tables_dir, "appointment_within_year")


def prior_outcome_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of earlier-dated visits with each label, truncated to six decimals."""
    return _hist(spark, tables_dir, "kept_perc", "can_perc", "resch_perc", "no_show_perc")


def no_history_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 when the visit has no earlier-dated visit of the same patient."""
    return _hist(spark, tables_dir, "no_prev_appt")


def visit_frequency_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing-year visit count banded 0 / 1 / 2+."""
    return _hist(spark, tables_dir, appt_within_year=bands.visit_frequency_band("appointment_within_year"))


def outcome_rate_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-level bands of the prior outcome rates."""
    enough_year = "appointment_within_year >= 2"

    def r(c):
        return f"coalesce({c}, {ZERO_RATE})"
    return _hist(spark, tables_dir,
                 kept_perc=bands.rate_band(r("kept_perc"), "previous_appointments > 1"),
                 resch_perc=bands.rate_band(r("resch_perc"), enough_year),
                 can_perc=bands.rate_band(r("can_perc"), enough_year),
                 no_show_perc=bands.rate_band(r("no_show_perc"), enough_year))


def snapshot_location(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A table's folder; each extract and set of parameters has its own."""
    run = hashlib.sha256(f"{tables_dir.rstrip('/')} {DEFAULT_PARAMS}".encode()).hexdigest()[:16]
    return f"{store.shared_root(spark)}/visitlens/{run}/{name}"


def appointment_history_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persist the history stage as a new version and return the rows read
    back from it."""
    df = study(spark, tables_dir).prior_history
    return stage_snapshot(df, snapshot_location(spark, tables_dir, "appointment_history"))


# ---- sites and the history stage --------------------------------------------

def locate_appointments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site coordinates of each window visit through the site's display name and geocoding source."""
    s = study(spark, tables_dir)
    return site_ops.locate_appointments(s.live_rows, s.site_points).select(
        "appt_id", "appt_location_id", "appt_lat", "appt_lng")


def appointment_history_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct visit rows combining base features, history, visit-frequency band and site point."""
    return study(spark, tables_dir).history_stage


# ---- patients -------------------------------------------------------------

def patients_with_appointments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live patient records with at least one window visit."""
    return study(spark, tables_dir).patients_with_appointments


def family_size_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Family size banded 1 / above 1 / unknown."""
    p = study(spark, tables_dir).patients_with_appointments
    return select_exprs(p, {"pat_id": "pat_id", "pat_family_size": bands.family_size_band("pat_family_size")})


def demographic_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer codes for ethnicity, race, language and sex."""
    p = study(spark, tables_dir).patients_with_appointments
    return select_exprs(p, {"pat_id": "pat_id", **pat_ops.demographic_exprs()})


def zip_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ZIP income and coordinates by the first five characters of the patient's ZIP."""
    return study(spark, tables_dir).zip_enriched.select("pat_id", "zip_income", "pat_lat", "pat_lng")


def impute_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-dollar income, taking the ZIP's income when the own text is missing or zero."""
    z = study(spark, tables_dir).zip_enriched
    return select_exprs(z, {"pat_id": "pat_id", "income": pat_ops.imputed_income_expr()})


def income_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imputed income banded 1-20,000 / 20,001-60,000 / above."""
    z = select_exprs(study(spark, tables_dir).zip_enriched,
                     {"pat_id": "pat_id", "_income": pat_ops.imputed_income_expr()})
    return select_exprs(z, {"pat_id": "pat_id", "income": bands.income_band("_income")})


def patient_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct patient profile rows: demographics, bands, ZIP point and event-based diagnosis flags."""
    return study(spark, tables_dir).patient_profile


def event_code_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of the tracked conditions with one flag per condition."""
    return study(spark, tables_dir).event_code_flags


def patient_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged coded events older than the cutoff, linked to window patients by active person links."""
    return study(spark, tables_dir).patient_events


def event_diagnosis_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per patient: any qualifying event of five conditions and the latest pregnancy event."""
    return study(spark, tables_dir).event_rollup()


# ---- appointment-patient rows ------------------------------------------------

def attach_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visit history rows paired with live patient profiles, with distance, age and recency flags."""
    return study(spark, tables_dir).attach_patients


def travel_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site and ZIP points with their distance, per appointment-patient pair."""
    s = study(spark, tables_dir)
    pairs = s.attach_patients_with_points
    return pairs.select("appt_id", "pat_id", "appt_lat", "appt_lng", "pat_lat", "pat_lng", "distance")


def distance_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Travel distance banded up to 6 / 7-90 / above 90 miles, 0 otherwise."""
    return study(spark, tables_dir).patient_appointment_features.select("appt_id", "pat_id", "appt_dist")


def age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age from calendar years, banded in five levels."""
    return study(spark, tables_dir).patient_appointment_features.select("appt_id", "pat_id", "pat_age")


def responsible_provider_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 when the visit is with the patient's responsible provider."""
    return study(spark, tables_dir).attach_patients.select("appt_id", "pat_id", "appt_w_resp_prov")


def recent_pregnancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pregnancy recency with events up to the run's clock, so that events
    after the study start are visible."""
    s = study(spark, tables_dir)
    keys = s.appointment_keys
    # Decide once per (patient, day), then reach the visits by (patient, day).
    days = keys.select("pat_id", "appt_date").distinct()
    preg = s.event_rollup(RECENT_PREGNANCY_CUTOFF).selectExpr("pat_id AS _preg_pat", "preg_date")
    recent = "preg_date > CAST(add_months(appt_date, -24) AS TIMESTAMP_NTZ)"
    flags = select_exprs(days.join(preg, days["pat_id"] == preg["_preg_pat"], "left"),
                         {"pat_id": "pat_id", "appt_date": "appt_date", "preg": flag(recent)})
    return keys.join(flags, ["pat_id", "appt_date"]).select("appt_id", "pat_id", "appt_date", "preg")


def patient_appointment_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appointment-patient rows with distance, rate and age bands in place of raw values."""
    return study(spark, tables_dir).patient_appointment_features


def reason_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight classes of each distinct cleaned reason text."""
    return reason_ops.reason_flags(study(spark, tables_dir).patient_visits)


def reasoned_appointments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appointment-patient rows with a reason, with its classes."""
    r = study(spark, tables_dir).reasoned_appointments
    return r.select("appt_id", "pat_id", "appt_reason", *rules.REASON_COLUMNS)


# ---- providers and coverage ------------------------------------------------

def specialty_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight specialty classes per provider from curated and raw specialty texts."""
    return study(spark, tables_dir).specialty_flags


def providers_with_appointments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Specialty rows of providers seen in appointment-patient rows."""
    return study(spark, tables_dir).providers_with_appointments


def _reasoned_with_providers(s: Study) -> DataFrame:
    return provider_ops.with_provider(s.reasoned_appointments, s.specialty_flags, spread_by="pat_id, appt_date")


def usual_location_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 when a reasoned visit is at its provider's usual site."""
    joined = _reasoned_with_providers(study(spark, tables_dir))
    return select_exprs(joined, {"appt_id": "appt_id", "pat_id": "pat_id",
                                 "appt_prov_usual_loc": flag("prov_usual_location_id = appt_location_id")})


def active_policies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live policies in force at midnight of each visit day."""
    return study(spark, tables_dir).active_policies.select(
        "appt_id", "pat_id", "payer_name_id", "policy_start_dt", "policy_end_dt")


def payer_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active policies of a Commercial, Medicaid or Medicare payer, with the insurance code."""
    return study(spark, tables_dir).payer_types.select(
        "appt_id", "pat_id", "payer_name_id", "policy_start_dt", "insurance_type")


def latest_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per visit, the qualifying policy that started most recently."""
    return study(spark, tables_dir).latest_policy.select("appt_id", "policy_start_dt", "insurance_type")


def insurance_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insurance code per visit, 0 without a qualifying policy."""
    s = study(spark, tables_dir)
    keys = s.appointment_keys.select("appt_id").distinct()
    latest = s.latest_policy.selectExpr("appt_id AS _lp_appt", "insurance_type")
    joined = keys.join(latest, keys["appt_id"] == latest["_lp_appt"], "left")
    return select_exprs(joined, {"appt_id": "appt_id", "insurance": "CAST(coalesce(insurance_type, 0) AS INT)"})


def attach_provider_and_payer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider classes and insurance type per reasoned visit."""
    rows = study(spark, tables_dir).provider_and_payer
    return rows.select("appt_id", "pat_id", *rules.SPECIALTY_COLUMNS, "insurance_type")


# ---- clinical diagnoses and the training table --------------------------------

def clinical_code_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Condition flags of problem-list and assessment entries, per source."""
    return study(spark, tables_dir).clinical_code_flags


def union_clinical_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct flagged diagnosis rows whatever their source."""
    return diag_ops.union_clinical_sources(study(spark, tables_dir).clinical_code_flags)


def clinical_diagnosis_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per patient, whether any flagged diagnosis entry shows each condition."""
    return study(spark, tables_dir).clinical_rollup


def keyed_appointment_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 57 training columns with five identifiers, before the clinical merge."""
    return study(spark, tables_dir).keyed_features.select(*KEYED_COLUMNS)


def attach_clinical_diagnoses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each keyed row's clinical diagnosis flags, NULL without flagged entries."""
    k = study(spark, tables_dir).keyed_features
    return k.select("appt_id", "pat_id", *[f"clin_{c}" for c in rules.MERGED_CONDITIONS])


def merge_diagnosis_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event and clinical flags merged; a patient without flagged entries gets 0 for all six."""
    k = study(spark, tables_dir).keyed_features
    exprs = {"appt_id": "appt_id", "pat_id": "pat_id"}
    exprs.update({c: diag_ops.merged_flag(c, f"clin_{c}") for c in rules.MERGED_CONDITIONS})
    return select_exprs(k, exprs)


def appointment_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full reload of the training table; returns the rows that this run wrote."""
    location = snapshot_location(spark, tables_dir, "appointment_training_table")
    return spark.read.parquet(refresh_training_table(study(spark, tables_dir), location))


def appointment_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training rows as a lazy plan, without writing them."""
    return study(spark, tables_dir).training_table


# ---- the no-show model, on the appointments of partner clinics ----------------

def partner_study(spark: SparkSession, tables_dir: str, params: StudyParams = DEFAULT_PARAMS) -> Study:
    return Study(read_tables(spark, tables_dir, "partner_appointment"), params)


def _partner_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = partner_study(spark, tables_dir).identified_training_rows
    return stage_snapshot(rows, snapshot_location(spark, tables_dir, "no_show_rows"))


TEST_FROM = add_months(DEFAULT_PARAMS.end, -12)


def no_show_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """No-show probability of every training row, learned from all but the study's last year."""
    return score_no_shows(_partner_training_rows(spark, tables_dir), TEST_FROM)


def no_show_model_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted and actual no-show rates per patient group in the study's last year, to see whether the model wrongs one."""
    return compare_groups(scored_training_rows(_partner_training_rows(spark, tables_dir), TEST_FROM))


def upcoming_no_show_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booked visits that are still to come, ranked per clinic and day by how likely they are missed."""
    upcoming = partner_study(spark, tables_dir, DEFAULT_PARAMS.upcoming()).upcoming_rows
    # Written first, so that the features are planned and computed apart from the model.
    upcoming = stage_snapshot(upcoming, snapshot_location(spark, tables_dir, "upcoming_rows"))
    return rank_upcoming(upcoming, _partner_training_rows(spark, tables_dir))


def training_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each training feature has moved from its first year's distribution, to tell when to retrain."""
    run = study(spark, tables_dir)
    return feature_drift(run.identified_training_rows, run.params.start.year)


# ---- profiling reports ------------------------------------------------------

def specialty_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Providers per raw specialty text, most frequent first."""
    p = read_tables(spark, tables_dir).provider
    return (p.groupBy(F.expr(norm("prov_specialty_unscrubbed")).alias("specialty"))
            .agg(F.expr("count(1) AS n")).orderBy(F.desc("n")))


def no_show_rate_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """No-show rate and row count per reason over appointment-patient rows."""
    ap = study(spark, tables_dir).attach_patients
    grouped = ap.groupBy(F.expr(norm("appt_reason")).alias("reason")).agg(
        F.expr("count(1) AS n"), F.expr("sum(appt_no_show) AS _no_shows"))
    rate = f"CAST(CAST((_no_shows * 1000000) div n AS DECIMAL(38,0)) / 1000000 AS {RATE_TYPE})"
    return select_exprs(grouped, {"reason": "reason", "n": "n", "no_show_rate": rate}).orderBy(F.desc("n"))


def reference_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References between the tables that find no row or several, to be looked at before a reload."""
    return audit_references(read_tables(spark, tables_dir), DEFAULT_PARAMS.site_source)
