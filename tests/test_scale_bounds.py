"""The history windows run over a patient's hours with visits, so their partitions are
bounded by the length of the study window, whatever the patient's visit count, and one
busy day spreads over several groups; the command line writes a finished version."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from visitlens.__main__ import main
from tests.tables import make_tables
from visitlens.operators import history
from visitlens.params import StudyParams
from visitlens.plans import jobs
from visitlens.plans.study import Study
from visitlens.sources import store

SLOT_KEYS = ["pat_id", "appt_day", "_slot"]
PARAMS = StudyParams(start=datetime(2016, 1, 1), as_of=datetime(2020, 7, 1))


def _slotted(spark, tables_dir):
    s = jobs.study(spark, tables_dir)
    return s, s.base_rows.filter("pat_id IS NOT NULL").withColumn("_slot", F.expr(history.SLOT))


def test_window_rows_per_patient_bounded_by_study(spark, data_root):
    """A patient's windows run over hours of study days, not over visits."""
    s, rows = _slotted(spark, os.path.join(data_root, "sf0.1"))
    per_patient = history.slot_totals(rows, SLOT_KEYS).groupBy("pat_id").count()
    biggest = per_patient.agg(F.max("count")).first()[0]
    study_days = (s.params.end - s.params.start).days + 1
    visits = rows.groupBy("pat_id").count().agg(F.max("count")).first()[0]
    assert biggest < visits and biggest <= study_days * 24


def test_busy_day_spreads_over_slots(spark):
    """One patient's 20,000 visits of a day, most without a time of day and some of them copies, are
    numbered in many groups, yet in one order."""
    day = datetime(2017, 3, 1)
    visits = [(i, day + (timedelta(minutes=i * 7 % 600 + 480) if i % 4 == 0 else timedelta())) for i in range(500_000, 520_000)]
    visits += visits[:300] + [(1, day - timedelta(days=1, hours=-3)), (2, day + timedelta(days=2))]
    rows = [(i, 5, 7, 1, at, None, None, "Y", "N", "N", "N", None) for i, at in visits]
    tables = make_tables(spark, appointment=rows)
    numbers = {}
    for r in Study(tables, PARAMS).history_rows.select("appt_id", "appt_ts", "rownum", "last_appt_kept").collect():
        numbers[r.rownum] = (r.appt_ts, r.appt_id, r.last_appt_kept)
    assert sorted(numbers) == list(range(1, len(visits) + 1))
    newest_first = [numbers[n][:2] for n in sorted(numbers)]
    assert newest_first == sorted(((at, i) for i, at in visits), reverse=True)
    # Only the first visit of each later day follows one of an earlier day.
    assert sorted(n for n in numbers if numbers[n][2]) == [1, len(visits) - 1]

    base = Study(tables, PARAMS).base_rows.withColumn("_slot", F.expr(history.SLOT))
    groups = [r["count"] for r in base.where(F.col("appt_day") == day.date()).groupBy(*SLOT_KEYS).count().collect()]
    assert len(groups) >= 10 and max(groups) < 16_000


def test_command_line_full_reload(spark, data_root):
    target = os.path.join(tempfile.mkdtemp(prefix="cli-"), "train")
    main(["--tables", os.path.join(data_root, "sf0.001"), "--target", target,
          "--start", "2016-01-01", "--as-of", "2020-07-01"])
    written = store.read_current(spark, target)
    assert written.count() == jobs.appointment_training_rows(spark, os.path.join(data_root, "sf0.001")).count()
