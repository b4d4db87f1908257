"""Plan checks: built-in expressions only, no pair-producing joins, history
without a self-join, and filters reaching the Parquet scan."""

from __future__ import annotations

import os

import pytest

from visitlens.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def extract(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", ["appointment_training_rows", "prior_history", "attach_patients",
                                  "patient_profile", "latest_policy", "no_show_rate_by_reason"])
def test_no_python_or_pairwise_operators(spark, extract, name):
    plan = _plan(getattr(jobs, name)(spark, extract))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned


def test_history_has_no_patient_self_join(spark, extract):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(jobs.prior_history(spark, extract))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # Joins in the history plan are all on (patient, day) keys or lookups;
    # none pairs a visit with the same patient's other visits.
    assert "appt_day" in plan
    for line in plan.splitlines():
        if "Join" in line and "[pat_id" in line and "appt_day" not in line:
            pytest.fail(f"patient-only join in history: {line.strip()}")


def test_window_filter_reaches_scan(spark, extract):
    plan = _plan(jobs.live_window_appointments(spark, extract))
    assert "PushedFilters" in plan
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "GreaterThan(appt_date" in scan and "LessThan(appt_date" in scan


def test_scan_reads_only_needed_columns(spark, extract):
    plan = _plan(jobs.specialty_frequency(spark, extract))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "ReadSchema: struct<prov_specialty_unscrubbed:string>" in scan


@pytest.mark.parametrize("name", ["latest_policy", "active_policies", "payer_types", "insurance_code", "reason_flags",
                                  "providers_with_appointments"])
def test_lookups_read_no_clinical_tables(spark, extract, name):
    plan = _plan(getattr(jobs, name)(spark, extract))
    assert "clinical_event" not in plan and "zip_profile" not in plan


def test_history_reads_the_appointments_three_times_at_most(spark, extract):
    assert _plan(jobs.prior_history(spark, extract)).count("FileScan") <= 3


def test_reason_text_is_in_no_exchange_of_the_training_table(spark, extract):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = jobs.appointment_training_rows(spark, extract)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "replace(appt_reason" in plan and " AS appt_reason#" in plan
    assert "THEN  END AS appt_reason#" in plan


@pytest.mark.parametrize("name", ["prior_history", "appointment_training_rows"])
def test_history_is_summed_up_by_hashing(spark, extract, name):
    plan = _plan(getattr(jobs, name)(spark, extract))
    assert "HashAggregate" in plan and "SortAggregate" not in plan
