"""Full reloads of the job's outputs into versioned locations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from visitlens.plans.study import Study
from visitlens.sources import store


def refresh_training_table(study: Study, target: str) -> str:
    """Write the 57-column training rows as a new version of ``target`` and
    return the version's path; it becomes current once fully written."""
    return store.write_version(study.training_table, target)


def stage_snapshot(df: DataFrame, location: str) -> DataFrame:
    """Persist an intermediate stage for reuse and return the rows read back
    from this written copy."""
    return store.replace_table(df, location)
