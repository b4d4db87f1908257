"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``; only a local session without one gets a new folder."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = tempfile.mkdtemp(prefix="visitlens-shared-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


class WrittenTable:
    """The rows of a DataFrame, computed once and read back from the shared folder.

    This cuts the lineage, and a lost executor costs no finished work."""

    def __init__(self, df: DataFrame):
        self._session = df.sparkSession
        self._path = f"{shared_folder(self._session)}/{uuid.uuid4().hex}"
        df.write.parquet(self._path)
        self.rows = self._session.read.schema(df.schema).parquet(self._path)

    def remove(self) -> None:
        """Remove the files that this table wrote; call it once nothing reads ``rows`` any more."""
        context = self._session.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def written(df: DataFrame) -> DataFrame:
    """The rows of a ``WrittenTable`` that stays, since a result reads it."""
    return WrittenTable(df).rows


class ScratchTables:
    """Written tables that are removed together at the end of a ``with`` block.

    What the block leaves behind must not read them any more, so write its result with ``written``."""

    def __init__(self):
        self._tables: list[WrittenTable] = []

    def write(self, df: DataFrame) -> DataFrame:
        self._tables.append(WrittenTable(df))
        return self._tables[-1].rows

    def __enter__(self) -> ScratchTables:
        return self

    def __exit__(self, *error) -> None:
        for table in self._tables:
            table.remove()
