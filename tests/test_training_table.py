"""Laws of the training table on the odd extract: the 57 columns in order,
one day flag per row, no-show exclusive of other labels, value domains, and a
rerun of the full reload that gives the same rows."""

from __future__ import annotations

import os

import pytest

from visitlens.plans import jobs
from visitlens.plans.study import TRAINING_COLUMNS

DOMAINS = {
    "appt_dist": {0, 1, 2, 3}, "days_made_in_advance": {0, 1, 2, 3, None},
    "days_last_appointment": {1, 2, 3, None}, "appt_within_year": {0, 1, 2},
    "kept_perc": {1, 2, 3, 4}, "resch_perc": {1, 2, 3, 4}, "can_perc": {1, 2, 3, 4},
    "no_show_perc": {1, 2, 3, 4}, "pat_age": {1, 2, 3, 4, 5}, "income": {1, 2, 3, None},
    "pat_family_size": {1, 2, None}, "race": {1, 2, 3, 4}, "language": {1, 2, 3, 4},
    "insurance": {0, 1, 2, 3}, "time_of_day": {"Morning", "Noon", "Late noon", "Evening"},
    "season": {"Winter", "Spring", "Summer", " fall"},
}
DAY_FLAGS = ("weekday_1", "weekday_2", "weekday_3", "weekday_4", "weekday_5", "weekend")


@pytest.fixture(scope="module")
def rows(spark, data_root):
    df = jobs.appointment_training_rows(spark, os.path.join(data_root, "odd"))
    assert tuple(df.columns) == TRAINING_COLUMNS
    return df.collect()


def test_column_count():
    assert len(TRAINING_COLUMNS) == 57


def test_laws(rows):
    assert rows
    for r in rows:
        assert sum(r[c] for c in DAY_FLAGS) == 1
        if r["appt_no_show"] == 1:
            assert r["appt_kept"] == r["appt_can"] == r["appt_resch"] == 0
        for c, allowed in DOMAINS.items():
            assert r[c] in allowed, (c, r[c])


def test_full_reload_is_repeatable(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    first = sorted(map(tuple, jobs.appointment_training_table(spark, folder).collect()), key=str)
    second = sorted(map(tuple, jobs.appointment_training_table(spark, folder).collect()), key=str)
    assert first == second
    assert len(first) == jobs.appointment_training_rows(spark, folder).count()


def test_result_ignores_shuffle_partition_count(spark, data_root):
    folder = os.path.join(data_root, "odd")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, jobs.keyed_appointment_features(spark, folder).collect()), key=str)
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = sorted(map(tuple, jobs.keyed_appointment_features(spark, folder).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert a == b


def test_history_snapshot_reads_back_what_was_computed(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    computed = sorted(map(tuple, jobs.prior_history(spark, folder).collect()), key=str)
    written = sorted(map(tuple, jobs.appointment_history_snapshot(spark, folder).collect()), key=str)
    assert computed == written
