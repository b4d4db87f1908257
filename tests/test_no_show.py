"""The no-show model on made-up rows in which one feature decides most outcomes."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.tables import appointment, make_tables, patient
from visitlens.params import StudyParams
from visitlens.plans.no_show import PATIENT_GROUPS, FEATURES, compare_groups, rank_upcoming, score_no_shows, scored_training_rows
from visitlens.plans.study import LABEL_COLUMNS, Study

TEST_FROM = datetime(2019, 1, 1)


@pytest.fixture(scope="module")
def visits(spark):
    late = F.expr("int(id % 3 = 0)")
    # One visit in ten turns out against the signal.
    outcome = F.expr("int((id % 3 = 0) <> (id % 10 = 7))")
    values = {c: F.lit(None).cast("int") for c in FEATURES} | {c: F.lit(0) for c in LABEL_COLUMNS}
    values |= {"season": F.lit("Winter"), "time_of_day": F.lit(None).cast("string"),
               "days_made_in_advance": late, "appt_no_show": outcome, "appt_kept": 1 - outcome}
    return spark.range(600).select(
        F.col("id").alias("appt_id"), (F.col("id") % 50).alias("pat_id"),
        F.expr("date_add(date '2018-01-01', int(id))").alias("appt_date"), *[v.alias(c) for c, v in values.items()])


def test_later_visits_are_scored_better_than_by_a_constant(visits):
    rows = score_no_shows(visits, TEST_FROM).collect()
    assert len(rows) == 600 and {r.split for r in rows if r.appt_date.year == 2018} == {"train"}
    test = [r for r in rows if r.split == "test"]
    assert len(test) == 235
    rate = sum(r.appt_no_show for r in test) / len(test)
    error = sum((r.score - r.appt_no_show) ** 2 for r in test) / len(test)
    assert error < 0.6 * rate * (1 - rate)


def test_outcomes_are_no_features():
    assert len(FEATURES) == 53 and not set(FEATURES) & set(LABEL_COLUMNS)


def test_nothing_to_learn_from(visits):
    later = visits.where("appt_date >= '2019-01-01'")
    assert {r.score for r in score_no_shows(later, TEST_FROM).collect()} == {None}
    assert score_no_shows(visits.limit(0), TEST_FROM).count() == 0


def test_groups_split_the_same_rows(visits):
    scored = scored_training_rows(visits.withColumn("race", F.expr("int(appt_id % 4)")).withColumn("gender", F.expr("if(appt_id % 5 = 0, NULL, 1)")), TEST_FROM)
    test = scored.where("split = 'test'").collect()
    groups = compare_groups(scored).collect()
    assert len(groups) == 4 + 2 + (len(PATIENT_GROUPS) - 2)
    for attribute in PATIENT_GROUPS:
        own = [g for g in groups if g.attribute == attribute]
        assert sum(g.n for g in own) == len(test)
        assert sum(g.n * g.no_show_rate for g in own) == pytest.approx(sum(r.appt_no_show for r in test))
        assert sum(g.n * g.mean_score for g in own) == pytest.approx(sum(r.score for r in test))
    missing = next(g for g in groups if g.attribute == "gender" and g.value is None)
    assert missing.no_show_rate == pytest.approx(sum(r.appt_no_show for r in test if r.gender is None) / missing.n)


def test_upcoming_visits(spark):
    """Made-up patients: 1 misses every second visit, 2 is new, 3 is deleted."""
    missed = {"kept": "N", "resched": "N", "cancel": "N"}
    rows = [appointment(i, 1, when=f"2019-0{i}-03 09:00", created="2019-01-01", **(missed if i % 2 else {})) for i in range(1, 9)]
    rows += [rows[0], appointment(20, 1, when="2015-05-01 09:00", **missed), appointment(21, 1, when="2019-05-05", deleted="Y", **missed)]
    open_ = {"kept": "N", "created": "2020-06-01", "reason": None}
    rows += [appointment(30, 1, when="2020-07-01 00:00", **open_), appointment(31, 1, when="2020-07-01 10:00", location=None, **open_),
             appointment(32, 1, when="2020-08-02 10:00", **open_), appointment(32, 1, when="2020-08-02 10:00", **open_),
             appointment(33, 2, when="2020-08-02 11:00", **open_), appointment(34, 3, when="2020-08-02 11:00", **open_),
             appointment(35, 1, when="2020-08-02 12:00", **(open_ | {"cancel": "Y"})), appointment(36, 2, when="2020-06-30 23:00", **open_)]
    tables = make_tables(spark, appointment=rows, patient=[patient(1), patient(2), patient(3, deleted="Y")])
    params = StudyParams(start=datetime(2016, 1, 1), as_of=datetime(2020, 7, 1))
    got = {r.appt_id: r for r in rank_upcoming(Study(tables, params.upcoming()).upcoming_rows, Study(tables, params).identified_training_rows).collect()}
    assert {i: (r.previous_appointments, r.previous_no_shows) for i, r in got.items()} == {30: (8, 4), 31: (8, 4), 32: (8, 4), 33: (1, 1)}
    assert all(0 <= r.score <= 1 and r.days_made_in_advance == 3 for r in got.values())
    assert (got[30].call_rank, got[31].call_rank) == (1, 1)
    later = [got[32], got[33]]
    assert sorted(later, key=lambda r: (-r.score, r.appt_id)) == sorted(later, key=lambda r: r.call_rank)
