"""Per-appointment history from the same patient's earlier-dated visits.

Every history feature of a visit looks only at the patient's visits on
*strictly earlier calendar days*, and a visit's number counts the patient's
later visits.  Both come from sums over *slots*: a patient's visits of one
day within one hour.  So the work splits into two grains:

* the **slot** grain: one row per (patient, day, slot) with its row count,
  distinct appointment ids, label sums and the labels of its newest visit.
  Windows over a patient's slots give the running counts, the trailing-year
  count, the previous visit day and its last outcome.  The study window is at
  most ``window_months`` long, so a placeholder patient with a third of all
  rows still forms a small window partition.
* the **row** grain: visits are numbered within their slot and pick up its
  features with one equi-join, then their own provider's columns with
  another.  Visits are exchanged once, by slot, so that even one patient's
  visits of one day spread over several tasks.

Slots follow each other as the visits do, so adding the rows of later slots
to a visit's number within its own gives its number among all.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.functions.text import cases, flag, with_exprs
from visitlens.operators.providers import with_provider

RATE_TYPE = "decimal(38,6)"
HISTORY_COLUMNS = (
    "first_appt_w_prov", "last_appt_kept", "last_appt_can", "last_appt_resc", "last_appt_no_show",
    "days_last_appointment", "previous_appointments", "appointment_within_year",
    "kept_perc", "can_perc", "resch_perc", "no_show_perc", "no_prev_appt",
)

_LAST_LABELS = (("last_appt_kept", "appt_kept"), ("last_appt_can", "appt_can"),
                ("last_appt_resc", "appt_resch"), ("last_appt_no_show", "appt_no_show"))
_RATES = (("kept_perc", "appt_kept"), ("can_perc", "appt_can"),
          ("resch_perc", "appt_resch"), ("no_show_perc", "appt_no_show"))
_LABELS = tuple(label for _, label in _LAST_LABELS)

# Visits without a time of day all lie on midnight, so these are told apart by
# ranges of their ids, 16 for each doubling; all others by their hour.
SLOT = ("CASE WHEN appt_ts = CAST(appt_day AS TIMESTAMP_NTZ) THEN CAST(log2(greatest(appt_id, 1)) * 16 AS INT) "
         "ELSE 1024 + hour(appt_ts) END")
# Orders the visits of a slot by time, then id, in one number.
_ORDER_IN_SLOT = ("CAST((minute(appt_ts) * 60 + extract(SECOND FROM appt_ts)) * 1000000 AS DECIMAL(10,0)) "
                  "* 18446744073709551616 + coalesce(appt_id, -9223372036854775808)")


def day_key(day: str) -> str:
    """yyyymmdd as an integer."""
    return f"(year({day}) * 10000 + month({day}) * 100 + dayofmonth({day}))"


def number_within_slot(base: DataFrame, slot_keys: list[str]) -> DataFrame:
    """Number each slot's rows newest first by timestamp, then by appt_id.
    This is the only window over raw rows."""
    order = f"PARTITION BY {', '.join(slot_keys)} ORDER BY appt_ts DESC, appt_id DESC"
    return with_exprs(base, {"_r_in_slot": f"row_number() OVER ({order})"})


def slot_totals(base: DataFrame, slot_keys: list[str]) -> DataFrame:
    """One row per slot.  Rows with equal ids are copies of one visit, so they
    share a slot and distinct ids add up across slots.  Labels travel as the
    bits of one number, which keeps every aggregation a hash aggregation."""
    bits = " + ".join(f"{label} * {1 << i}" for i, label in enumerate(_LABELS))
    missed = "count_if(appt_no_show > 0) AS _s_missed"
    visits = (base.selectExpr(*slot_keys, "appt_id", *_LABELS, f"{bits} AS _bits", f"{_ORDER_IN_SLOT} AS _order")
              .repartition(*slot_keys).groupBy(*slot_keys, "appt_id")
              .agg(F.expr("count(1) AS _n"), *[F.expr(f"sum({c}) AS {c}") for c in _LABELS],
                   F.expr("max(_bits) AS _bits"), F.expr("max(_order) AS _order")))
    return visits.groupBy(*slot_keys).agg(
        F.expr("sum(_n) AS _s_rows"), F.expr("count(1) AS _s_ids"), F.expr(missed), *[F.expr(f"sum({c}) AS _s_{c}") for c in _LABELS],
        F.expr("max_by(_bits, _order) AS _s_last"))


def provider_days(rows: DataFrame, slot_keys: list[str], provider_attrs: DataFrame | None = None) -> DataFrame:
    """Distinct (slot, appt_provider_id) pairs with whether the patient saw
    that provider on an earlier day, plus optional provider attributes
    (``provider_attrs`` keyed by ``prov_id``), prefixed ``_prov_``.

    The pairs are reduced map-side before their exchange, and the window over
    one (patient, provider) pair has at most one row per slot."""
    pairs = (rows.filter("appt_provider_id IS NOT NULL")
             .select(*slot_keys, "appt_provider_id").distinct())
    pairs = pairs.withColumn(
        "_prov_seen_before",
        F.expr("min(appt_day) OVER (PARTITION BY pat_id, appt_provider_id) < appt_day"))
    if provider_attrs is not None:
        attrs = provider_attrs.withColumnsRenamed(
            {c: f"_prov_{c}" for c in provider_attrs.columns if c != "prov_id"})
        pairs = (with_provider(pairs, attrs, spread_by="pat_id, appt_day")
                 .withColumnRenamed("_known_provider", "_prov_has_row"))
    return pairs


def slot_history(slots: DataFrame, patient: list[str], past: str = "true") -> DataFrame:
    """Window features over each patient's slots; only ``past`` slots are
    history to later ones.

    Every frame starts at the patient's first slot, so the windows take time
    in proportion to the slots.  yyyymmdd keys: 9999 below a day is the same
    date one calendar year back (Feb 29 lands on Feb 28), so what lies 10000
    or more below is older than the trailing year."""
    slots = with_exprs(slots.repartition(*patient), {"_day_key": day_key("appt_day")})
    own = f"PARTITION BY {', '.join(patient)}"
    earlier = f"OVER ({own} ORDER BY _day_key RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    before_year = f"OVER ({own} ORDER BY _day_key RANGE BETWEEN UNBOUNDED PRECEDING AND 10000 PRECEDING)"
    so_far = f"OVER ({own} ORDER BY _day_key, _slot ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    exprs = {
        "_so_far": f"sum(_s_rows) {so_far}",
        "_all_rows": f"sum(_s_rows) OVER ({own})",
        "_day_start": f"coalesce(sum(_s_rows) {earlier}, 0)",
        "_prev_rows": f"coalesce(sum(if({past}, _s_rows, 0)) {earlier}, 0)",
        "_prev_ids": f"coalesce(sum(if({past}, _s_ids, 0)) {earlier}, 0)",
        "_prev_missed": f"coalesce(sum(if({past}, _s_missed, 0)) {earlier}, 0)",
        "_old_rows": f"coalesce(sum(if({past}, _s_rows, 0)) {before_year}, 0)",
        "_prev_day": f"max(if({past}, appt_day, NULL)) {earlier}",
        "_prev_last": f"max_by(_s_last, if({past}, _day_key * 2048L + _slot, NULL)) {earlier}",
    }
    exprs.update({f"_prev_{c}": f"sum(if({past}, _s_{c}, 0)) {earlier}" for c in _LABELS})
    features = with_exprs(slots, exprs).drop(*[c for c in slots.columns if c.startswith("_s_")], "_day_key")
    if "_no_pat" in patient:
        # Rows without a patient are numbered together but have no history.
        features = with_exprs(features, {
            **{c: f"CASE WHEN _no_pat THEN 0 ELSE {c} END" for c in ("_prev_rows", "_prev_ids", "_prev_missed", "_old_rows")},
            **{c: f"CASE WHEN NOT _no_pat THEN {c} END" for c in ("_prev_day", "_prev_last")}})
    return features


def _truncated_rate(count_col: str, rows_col: str) -> str:
    """count / rows truncated toward zero to six decimals; NULL without rows."""
    return (f"CASE WHEN {rows_col} > 0 THEN CAST(CAST(({count_col} * 1000000) div {rows_col} "
            f"AS DECIMAL(38,0)) / 1000000 AS {RATE_TYPE}) END")


def gap_band(gap: str) -> str:
    return cases([(f"{gap} = 1", "1"), (f"{gap} BETWEEN 2 AND 14", "2"),
                  (f"{gap} > 14", "3")], cast="int")


def attach_slot_features(rows: DataFrame, features: DataFrame, slot_keys: list[str]) -> DataFrame:
    """Join numbered rows to their slot's features and derive the row-level
    history columns.  Extra slot-level columns pass through."""
    joined = with_exprs(rows.join(features, slot_keys), {"rownum": "CAST(_all_rows - _so_far + _r_in_slot AS INT)"})
    # The oldest visit of a day is the one that follows the previous day's.
    follows = "_so_far - _r_in_slot = _day_start AND _prev_last IS NOT NULL"
    exprs = {out: f"CASE WHEN {follows} THEN (_prev_last div {1 << i}) % 2 ELSE 0 END"
             for i, (out, _) in enumerate(_LAST_LABELS)}
    exprs = {out: f"CAST({text} AS INT)" for out, text in exprs.items()}
    exprs["days_last_appointment"] = gap_band("datediff(appt_day, _prev_day)")
    exprs["previous_appointments"] = "CAST(_prev_ids AS BIGINT)"
    exprs["previous_no_shows"] = "CAST(_prev_missed AS BIGINT)"
    exprs["appointment_within_year"] = "CAST(_prev_rows - _old_rows AS BIGINT)"
    for out, label in _RATES:
        exprs[out] = _truncated_rate(f"_prev_{label}", "_prev_rows")
    exprs["no_prev_appt"] = flag("_prev_rows = 0")
    internal = [c for c in joined.columns if c.startswith("_prev_")]
    return with_exprs(joined, exprs).drop("_r_in_slot", "_so_far", "_all_rows", "_day_start", "_old_rows", *internal)


def attach_providers(rows: DataFrame, pairs: DataFrame, slot_keys: list[str]) -> DataFrame:
    """Left join rows to their (slot, provider) pair.  Rows are dealt out by
    slot already, and each receives only its own provider's columns."""
    joined = rows.join(pairs, [*slot_keys, "appt_provider_id"], "left")
    return with_exprs(joined, {"first_appt_w_prov": flag("coalesce(_prov_seen_before, false)")}).drop("_prov_seen_before")


def history_rows(base: DataFrame, provider_attrs: DataFrame | None = None,
                 patient_lookup=None, include_null_patients: bool = True,
                 upcoming_from: datetime | None = None) -> DataFrame:
    """Base rows with ``rownum`` and every history column.

    ``patient_lookup`` receives the slot table, keyed by (pat_id, appt_day)
    among others, and may join columns of the patient or the day while slots
    are partitioned by patient; what it adds reaches every row of the slot.
    Provider attributes arrive as ``_prov_<column>`` with ``_prov_has_row``.

    With ``upcoming_from``, a midnight, only the visits from then on are
    returned, and none of them is history to another.
    """
    patient = ["pat_id"]
    if include_null_patients:
        # A flag of its own lets null patients meet each other in ordinary joins.
        patient.append("_no_pat")
        base = with_exprs(base, {"_no_pat": "pat_id IS NULL", "pat_id": "coalesce(pat_id, 0)"})
        known = base.filter("NOT _no_pat")
    else:
        base = known = base.filter("pat_id IS NOT NULL")
    slot_keys = [*patient, "appt_day", "_slot"]
    base, known = (with_exprs(df, {"_slot": SLOT}) for df in (base, known))
    past = "true"
    features = slot_totals(base, slot_keys)
    if upcoming_from:
        past = f"appt_day < DATE'{upcoming_from:%Y-%m-%d}'"
        base = base.filter(f"NOT ({past})")
    features = slot_history(features, patient, past)
    if patient_lookup is not None:
        features = patient_lookup(features)
    rows = attach_slot_features(number_within_slot(base, slot_keys), features, slot_keys)
    rows = attach_providers(rows, provider_days(known, slot_keys, provider_attrs), slot_keys)
    if include_null_patients:
        rows = with_exprs(rows, {"pat_id": "CASE WHEN NOT _no_pat THEN pat_id END"}).drop("_no_pat")
    return rows.drop("_slot")
