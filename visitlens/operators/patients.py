"""Patient profile operators: live patients with study visits, demographic
codes, ZIP enrichment, income imputation and banding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.functions import rules
from visitlens.functions.text import (any_of, cases, flag, norm, select_exprs, sql_str, text_eq,
                                      text_in, with_exprs)
from visitlens.operators.bands import family_size_band, income_band

DEMOGRAPHIC_COLUMNS = ("ethnicity", "race", "language", "gender")


def visit_patients(w: DataFrame) -> DataFrame:
    """Distinct non-NULL patient ids of window rows (partial aggregation
    collapses a hot patient before the exchange)."""
    return w.selectExpr("appt_patient_id AS pat_id").filter("pat_id IS NOT NULL").distinct()


def live_patients(patients: DataFrame) -> DataFrame:
    return patients.filter(text_eq("pat_delete_ind", "N"))


def patients_with_appointments(patients: DataFrame, w_patients: DataFrame) -> DataFrame:
    """Live patient rows whose id has at least one window visit, each once."""
    return live_patients(patients).join(w_patients, "pat_id", "left_semi")


def _coded(c: str, codes, other: int) -> str:
    return cases([(text_in(c, values), str(code)) for code, values in codes], otherwise=str(other), cast="int")


def demographic_exprs() -> dict[str, str]:
    hispanic = any_of([text_in("pat_ethnicity", rules.HISPANIC_ETHNICITY),
                       text_in("pat_race", rules.HISPANIC_RACE)])
    return {
        "ethnicity": flag(hispanic),
        "race": _coded("pat_race", rules.RACE_CODES, rules.RACE_OTHER),
        "language": _coded("pat_language", rules.LANGUAGE_CODES, rules.LANGUAGE_OTHER),
        "gender": flag(text_eq("pat_sex", rules.MALE)),
    }


def zip_enrich(patients: DataFrame, zip_profile: DataFrame) -> DataFrame:
    """Left join on the first five characters of the ZIP (trailing blanks
    ignored).  The ZIP profile is a fixed reference list, so it is broadcast;
    a ZIP listed twice gives the patient two rows."""
    zips = select_exprs(zip_profile, {"_zip_key": norm("zip"), "zip_income": "income",
                                      "pat_lat": "lat", "pat_lng": "lng"})
    keyed = with_exprs(patients, {"_zip_key": norm("substring(pat_zip, 1, 5)")})
    return keyed.join(F.broadcast(zips), "_zip_key", "left").drop("_zip_key")


def imputed_income_expr() -> str:
    """Whole-dollar income: the ZIP's income when the own text is NULL, '0'
    or '0.00'; otherwise the own text read as a plain or exponent number
    (other text gives NULL), rounded half away from zero."""
    unreported = f"pat_income IS NULL OR {text_in('pat_income', rules.UNREPORTED_INCOME)}"
    parsed = (f"CASE WHEN trim(pat_income) RLIKE {sql_str(rules.NUMBER_REGEX)} "
              f"THEN try_cast(trim(pat_income) AS DOUBLE) END")
    return (f"CASE WHEN {unreported} THEN try_cast(round(zip_income, 0) AS BIGINT) "
            f"ELSE try_cast(round({parsed}, 0) AS BIGINT) END")


PROFILE_COLUMNS = (
    "pat_id", "pat_responsible_provider_id", "pat_date_of_birth", "pat_lat", "pat_lng", "income",
    "pat_family_size", "ethnicity", "race", "language", "gender",
)


def profile_rows(enriched: DataFrame) -> DataFrame:
    """Banded and coded profile columns of ZIP-enriched patient rows."""
    exprs = {c: c for c in ("pat_id", "pat_responsible_provider_id", "pat_date_of_birth", "pat_lat", "pat_lng")}
    exprs["_income"] = imputed_income_expr()
    exprs["pat_family_size"] = family_size_band("pat_family_size")
    exprs.update(demographic_exprs())
    banded = select_exprs(enriched, exprs)
    return with_exprs(banded, {"income": income_band("_income")}).select(*PROFILE_COLUMNS)


def patient_profile(enriched: DataFrame, event_rollup: DataFrame) -> DataFrame:
    """Distinct profile rows with event-based diagnosis flags (0 without
    qualifying events) and the latest pregnancy event date."""
    joined = profile_rows(enriched).join(event_rollup, "pat_id", "left")
    exprs = {c: c for c in PROFILE_COLUMNS}
    exprs.update({c: f"CAST(coalesce({c}, 0) AS INT)" for c in rules.EVENT_CONDITIONS})
    exprs["preg_date"] = "preg_date"
    return select_exprs(joined, exprs).distinct()
