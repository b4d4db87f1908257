"""Reading the clinic extract.

``ClinicTables`` bundles the twelve inputs as DataFrames.  They can come from
Parquet files with declared schemas (``read_tables``) or from any DataFrames a
caller already has, for example a partitioned JDBC read (``from_frames``).
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from visitlens.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class ClinicTables:
    appointment: DataFrame
    patient: DataFrame
    provider: DataFrame
    clinic_site: DataFrame
    site_coord: DataFrame
    zip_profile: DataFrame
    event_code: DataFrame
    person_link: DataFrame
    clinical_event: DataFrame
    coverage: DataFrame
    payer: DataFrame
    diagnosis_entry: DataFrame


TABLE_NAMES = tuple(f.name for f in fields(ClinicTables))


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the extract with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str, appointments: str = "appointment") -> ClinicTables:
    """All twelve tables of a Parquet extract folder (``<dir>/<name>.parquet``).

    ``appointments`` names the file of the appointments, for an extract with several."""
    tables = {name: read_table(spark, tables_dir, name) for name in TABLE_NAMES if name != "appointment"}
    visits = spark.read.schema(SCHEMAS["appointment"]).parquet(table_path(tables_dir, appointments))
    return ClinicTables(appointment=visits, **tables)


def from_frames(**frames: DataFrame) -> ClinicTables:
    """Tables from caller-supplied DataFrames, projected to the declared columns."""
    missing = [n for n in TABLE_NAMES if n not in frames]
    if missing:
        raise ValueError(f"missing tables: {missing}")
    return ClinicTables(**{n: frames[n].select(*SCHEMAS[n].fieldNames()) for n in TABLE_NAMES})
