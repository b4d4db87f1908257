"""Insurance coverage at the visit: an interval join of policies with visit
days, payer-type filtering, and an as-of pick of the newest policy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.functions import rules
from visitlens.functions.text import cases, norm, select_exprs, sql_str, text_eq


def live_policies(coverage: DataFrame) -> DataFrame:
    return (coverage.filter(f"{text_eq('payer_delete_ind', 'N')} AND policy_start_dt IS NOT NULL")
            .select("patient_id", "payer_name_id", "policy_start_dt", "policy_end_dt"))


def active_policies(keys: DataFrame, coverage: DataFrame, day_col: str = "appt_date") -> DataFrame:
    """Each (key row, live policy) pair where the policy is in force at
    midnight of the visit day: start <= midnight and (end > midnight or
    open-ended).  Equi-join on the patient with a range residual."""
    keyed = keys.withColumn("_midnight", F.expr(f"CAST({day_col} AS TIMESTAMP_NTZ)"))
    pol = live_policies(coverage)
    cond = ((keyed["pat_id"] == pol["patient_id"])
            & F.expr("policy_start_dt <= _midnight AND (policy_end_dt IS NULL OR policy_end_dt > _midnight)"))
    return keyed.join(pol, cond).drop("_midnight", "patient_id")


def insurance_type_expr() -> str:
    return cases([(f"{norm('payer_type_name')} = {sql_str(name.lower())}", str(code))
                  for name, code in rules.INSURANCE_TYPES], cast="int")


def qualifying_payers(payer: DataFrame) -> DataFrame:
    """Plans of an insurance type (fixed reference list, broadcast)."""
    names = ", ".join(sql_str(n.lower()) for n, _ in rules.INSURANCE_TYPES)
    qualifying = payer.filter(f"payer_type_id IS NOT NULL AND {norm('payer_type_name')} IN ({names})")
    return select_exprs(qualifying, {"_payer_id": "payer_name_id", "insurance_type": insurance_type_expr()})


def payer_types(active: DataFrame, payer: DataFrame) -> DataFrame:
    payers = qualifying_payers(payer)
    return (active.join(F.broadcast(payers), active["payer_name_id"] == payers["_payer_id"])
            .drop("_payer_id"))


def latest_policy(typed: DataFrame, key_cols: list[str]) -> DataFrame:
    """Per key, the policy with the latest start; ties to the lowest
    insurance type.  Planned as a per-group top-1."""
    keys = ", ".join(key_cols)
    rank = (f"row_number() OVER (PARTITION BY {keys} "
            f"ORDER BY policy_start_dt DESC, insurance_type ASC)")
    return typed.withColumn("_rank", F.expr(rank)).filter("_rank = 1").drop("_rank")


def policies_by_patient(coverage: DataFrame, payer: DataFrame) -> DataFrame:
    """(pat_id, policies): each patient's live policies of an insurance type.

    Policies that start together and have one type are one, in force until the
    last of them ends, so a patient has few, however many rows it has."""
    typed = payer_types(live_policies(coverage), payer)
    merged = typed.groupBy("patient_id", "policy_start_dt", "insurance_type").agg(
        F.expr("max(coalesce(policy_end_dt, TIMESTAMP_NTZ'9999-12-31 23:59:59')) AS policy_end_dt"))
    # Compared as a whole, the greatest policy started last and has the lowest type.
    policy = "struct(policy_start_dt AS start, -insurance_type AS order, policy_end_dt AS end)"
    return merged.groupBy(F.col("patient_id").alias("pat_id")).agg(F.expr(f"collect_list({policy}) AS policies"))


def insurance_type_on(day: str) -> str:
    """Type of the newest of ``policies`` in force at midnight of a day; NULL without one."""
    midnight = f"CAST({day} AS TIMESTAMP_NTZ)"
    return f"-array_max(filter(policies, p -> p.start <= {midnight} AND p.end > {midnight})).order"
