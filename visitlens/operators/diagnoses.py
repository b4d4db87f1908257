"""Diagnosis operators: condition flags of coded events and of problem-list
and assessment entries, their per-patient rollups, and the merge used by the
training table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.functions import rules
from visitlens.functions.text import any_of, flag, like_any, select_exprs, text_eq, text_in
from visitlens.operators.appointments import ts_literal


def _condition_match(code: str, condition: str) -> str | None:
    parts = []
    if rules.CONDITION_PATTERNS[condition]:
        parts.append(like_any(code, rules.CONDITION_PATTERNS[condition]))
    if rules.CONDITION_EXACT[condition]:
        parts.append(text_in(code, rules.CONDITION_EXACT[condition]))
    return any_of(parts) if parts else None


def _any_condition(code: str) -> str:
    return any_of(m for m in (_condition_match(code, c) for c in rules.CONDITION_ORDER) if m is not None)


def condition_flag_exprs(code: str, with_cpt: bool) -> dict[str, str]:
    cols = {}
    for condition in rules.CONDITION_ORDER:
        match = _condition_match(code, condition)
        if condition == "preg" and with_cpt:
            match = any_of([match, text_in(code, rules.PREGNANCY_CPT_CODES)])
        cols[condition] = flag(match)
    return cols


def event_code_flags(event_code: DataFrame) -> DataFrame:
    """Codes of the tracked conditions: ICD9 codes matching a condition rule,
    or the delivery CPT codes in the CPT set.  One row per code id."""
    code = "code_value"
    keep = any_of([f"{text_eq('code_set', rules.ICD9_CODE_SET)} AND ({_any_condition(code)})",
                   f"{text_in(code, rules.PREGNANCY_CPT_CODES)} AND {text_eq('code_set', rules.CPT_CODE_SET)}"])
    exprs = {"event_code_id": "event_code_id"}
    exprs.update(condition_flag_exprs(code, with_cpt=True))
    return select_exprs(event_code.filter(keep), exprs)


def qualifying_events(clinical_event: DataFrame, code_flags: DataFrame, cutoff: datetime) -> DataFrame:
    """Events strictly older than the cutoff whose code is flagged.  The code
    dictionary is fixed, so the flagged codes are broadcast and routine codes
    drop before any shuffle."""
    return (clinical_event.filter(f"start_date < {ts_literal(cutoff)}")
            .join(F.broadcast(code_flags), "event_code_id"))


def active_links(person_link: DataFrame, w_patients: DataFrame | None = None) -> DataFrame:
    """Distinct active (patient, person) links, of patients with window visits only if these are given."""
    links = person_link.filter(text_eq("active_ind", "Y")).select("pat_id", "person_id").distinct()
    return links if w_patients is None else links.join(w_patients, "pat_id", "left_semi")


def patient_events(events: DataFrame, links: DataFrame) -> DataFrame:
    """Distinct (pat_id, person_id, event_code_id, start_date)."""
    distinct_events = events.select("person_id", "event_code_id", "start_date").distinct()
    return distinct_events.join(links, "person_id").select(
        "pat_id", "person_id", "event_code_id", "start_date")


def event_diagnosis_rollup(events: DataFrame, links: DataFrame) -> DataFrame:
    """Per patient: any event of five conditions, and the latest pregnancy
    event.  Events are first reduced per person (partial aggregation absorbs a
    person with very many events), then carried over the links."""
    per_person = events.groupBy("person_id").agg(
        *[F.expr(f"max({c}) AS {c}") for c in rules.EVENT_CONDITIONS],
        F.expr("max(CASE WHEN preg = 1 THEN start_date END) AS preg_date"))
    return (per_person.join(links, "person_id")
            .groupBy("pat_id")
            .agg(*[F.expr(f"CAST(max({c}) AS INT) AS {c}") for c in rules.EVENT_CONDITIONS],
                 F.expr("max(preg_date) AS preg_date")))


def clinical_code_flags(diagnosis_entry: DataFrame) -> DataFrame:
    """Distinct (patient_id, entry_source, eight flags) of entries whose code
    matches a condition rule; no code-set, date or delete filter."""
    code = "icd9_code"
    exprs = {"patient_id": "patient_id", "entry_source": "entry_source"}
    exprs.update(condition_flag_exprs(code, with_cpt=False))
    return select_exprs(diagnosis_entry.filter(_any_condition(code)), exprs).distinct()


def union_clinical_sources(code_flags: DataFrame) -> DataFrame:
    """Distinct (patient_id, flags) whatever the source."""
    return code_flags.select("patient_id", *rules.CONDITION_ORDER).distinct()


def clinical_diagnosis_rollup(code_flags: DataFrame) -> DataFrame:
    """Per patient, the maximum of each flag over all flagged entries.
    Distinct before a max changes nothing, so it reads the per-source flags
    directly and lets partial aggregation do the reduction."""
    return (code_flags.groupBy("patient_id")
            .agg(*[F.expr(f"CAST(max({c}) AS INT) AS {c}") for c in rules.CONDITION_ORDER]))


def merged_flag(event_flag: str, clinical_flag: str) -> str:
    """1 if event + clinical flag exceeds 0.  A NULL clinical flag (no
    flagged entry for the patient) makes the sum unknown, which gives 0."""
    return flag(f"{event_flag} + {clinical_flag} > 0")
