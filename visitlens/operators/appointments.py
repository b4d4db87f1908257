"""Appointment-level operators: the study window, outcome labels and the
calendar features of each visit.

All of them are narrow projections and filters; none shuffles.  The window
bounds are literals compared with the raw ``appt_date`` column, so they reach
the Parquet scan as pushed filters.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from visitlens.functions.rules import SEASONS
from visitlens.functions.text import all_of, cases, flag, select_exprs, text_eq, text_in
from visitlens.params import MONDAY, StudyParams

LABEL_COLUMNS = ("appt_kept", "appt_can", "appt_resch", "appt_no_show")
DAY_FLAG_COLUMNS = ("weekday_1", "weekday_2", "weekday_3", "weekday_4", "weekday_5", "weekend")


def ts_literal(value: datetime) -> str:
    """A zone-less timestamp literal."""
    return f"TIMESTAMP_NTZ '{value.strftime('%Y-%m-%d %H:%M:%S.%f')}'"


def window_condition(params: StudyParams, column: str = "appt_date") -> str:
    return f"{column} > {ts_literal(params.start)} AND {column} < {ts_literal(params.end)}"


def appointment_window(appointments: DataFrame, params: StudyParams) -> DataFrame:
    """Rows with ``start < appt_date < end`` on the full timestamp; NULL dates drop."""
    return appointments.filter(window_condition(params))


def drop_inactive(df: DataFrame, indicator: str, live_value: str) -> DataFrame:
    """Keep rows whose indicator equals ``live_value`` (case and trailing blanks
    ignored); NULL and any other value drop."""
    return df.filter(text_eq(indicator, live_value))


def live_window_appointments(appointments: DataFrame, params: StudyParams) -> DataFrame:
    """Live (not deleted) appointments inside the study window, copies kept."""
    return appointments.filter(f"{window_condition(params)} AND {text_eq('appt_delete_ind', 'N')}")


def outcome_exprs() -> dict[str, str]:
    """The four outcome labels.

    ``appt_can`` comes from the reschedule indicator and ``appt_resch`` from
    the cancel indicator; the swapped names are part of the training table's
    definition.  No-show needs all three indicators known and none set.
    """
    kept = text_in("appt_kept_ind", ["Y", "1"])
    can = text_eq("appt_rescheduled_ind", "Y")
    resch = text_eq("appt_cancel_ind", "Y")
    known = all_of(f"{c} IS NOT NULL" for c in ("appt_kept_ind", "appt_rescheduled_ind", "appt_cancel_ind"))
    return {
        "appt_kept": flag(kept),
        "appt_can": flag(can),
        "appt_resch": flag(resch),
        "appt_no_show": flag(f"{known} AND NOT ({kept}) AND NOT ({can}) AND NOT ({resch})"),
    }


def clean_reason_expr() -> str:
    """Reason text with every comma removed; NULL stays NULL."""
    return "replace(appt_reason, ',', '')"


def time_of_day_expr() -> str:
    hour = "hour(appt_date)"
    return cases([(f"{hour} < 12", "'Morning'"), (f"{hour} BETWEEN 12 AND 13", "'Noon'"),
                  (f"{hour} BETWEEN 14 AND 18", "'Late noon'"), (f"{hour} > 18", "'Evening'")])


def day_number(day: str, week_start: str) -> str:
    """Day of the week numbered 1..7 from the configured first day."""
    if week_start == MONDAY:
        return f"(pmod(dayofweek({day}) - 2, 7) + 1)"
    return f"dayofweek({day})"


def day_flag_exprs(week_start: str) -> dict[str, str]:
    """One-hot days 1..5 and ``weekend`` for days 6 and 7 of the week."""
    dw = day_number("to_date(appt_date)", week_start)
    flags = {f"weekday_{i}": flag(f"{dw} = {i}") for i in range(1, 6)}
    flags["weekend"] = flag(f"{dw} BETWEEN 6 AND 7")
    return flags


def lead_time_expr() -> str:
    """Calendar days from booking to visit: 0, 1, 2-14, above 14; else NULL."""
    n = "datediff(to_date(appt_date), to_date(appt_create_timestamp))"
    return cases([(f"{n} = 0", "0"), (f"{n} = 1", "1"), (f"{n} BETWEEN 2 AND 14", "2"), (f"{n} > 14", "3")],
                 cast="int")


def season_expr() -> str:
    month = "month(appt_date)"
    return cases([(f"{month} BETWEEN {first} AND {last}", f"'{label}'") for first, last, label in SEASONS])


def base_features(w: DataFrame, params: StudyParams) -> DataFrame:
    """Per-row labels, cleaned reason and calendar features of window rows.

    ``appt_ts`` keeps the scheduled timestamp (it orders a patient's visits);
    ``appt_day`` is its calendar date.
    """
    exprs = {"pat_id": "appt_patient_id", "appt_id": "appt_id",
             "appt_provider_id": "appt_provider_id", "appt_location_id": "appt_location_id",
             "appt_ts": "appt_date", "appt_day": "to_date(appt_date)"}
    exprs.update(outcome_exprs())
    exprs["appt_reason"] = clean_reason_expr()
    exprs["time_of_day"] = time_of_day_expr()
    exprs.update(day_flag_exprs(params.week_start))
    exprs["days_made_in_advance"] = lead_time_expr()
    exprs["season"] = season_expr()
    return select_exprs(w, exprs)
