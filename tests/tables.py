"""Small in-memory clinic tables for tests.

All rows built here are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import SparkSession

from visitlens.sources.schemas import SCHEMAS
from visitlens.sources.tables import TABLE_NAMES, ClinicTables, from_frames


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def d(text: str) -> date:
    return date.fromisoformat(text)


def appointment(appt_id, patient, provider=7, location=1, when="2017-03-01 09:00", begin=None,
                created=None, kept="Y", resched="N", cancel="N", deleted="N", reason="Office Visit"):
    return (appt_id, patient, provider, location, ts(when) if when else None,
            ts(begin) if begin else None, ts(created) if created else None,
            kept, resched, cancel, deleted, reason)


def patient(pat_id, resp=None, born="1980-06-01", income="50000", family=3, zip_code="02110",
            ethnicity=None, race=None, language=None, sex="F", deleted="N"):
    return (pat_id, resp, d(born) if born else None, income, family, zip_code, ethnicity, race,
            language, sex, deleted)


def make_tables(spark: SparkSession, **rows) -> ClinicTables:
    """ClinicTables from lists of tuples in declared column order; tables not
    given are empty."""
    frames = {}
    for name in TABLE_NAMES:
        frames[name] = spark.createDataFrame(rows.get(name, []), SCHEMAS[name])
    return from_frames(**frames)
