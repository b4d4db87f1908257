"""Appointment reason classes.

Each class is a deterministic function of the comma-free reason text, so it is
evaluated inline on every row (patterns cost less than a shuffle to a table
of distinct reasons and back).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from visitlens.functions import rules
from visitlens.functions.text import flag, like_any, sql_str, with_exprs


def reason_flag_exprs(reason: str = "appt_reason") -> dict[str, str]:
    cols = {name: flag(like_any(reason, patterns)) for name, patterns in rules.REASON_PATTERNS.items()}
    cols["appt_reason_bh"] = flag(f"{reason} RLIKE {sql_str(rules.BH_REASON_REGEX)}")
    return {name: cols[name] for name in rules.REASON_COLUMNS}


def reason_flags(rows: DataFrame) -> DataFrame:
    """One row per distinct non-NULL reason text with its eight classes."""
    reasons = rows.select("appt_reason").filter("appt_reason IS NOT NULL").distinct()
    return with_exprs(reasons, reason_flag_exprs())


def reasoned_appointments(rows: DataFrame) -> DataFrame:
    """Rows with a reason, classes attached; NULL reasons leave here (they
    still counted in other rows' history upstream)."""
    return with_exprs(rows.filter("appt_reason IS NOT NULL"), reason_flag_exprs())
