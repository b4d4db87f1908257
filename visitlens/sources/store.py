"""Versioned table store for stage snapshots and the training table.

A write goes to a version folder of its own under the table's location and,
when it has finished, leaves a mark with the time.  Readers take the version
with the latest mark, so they see either the previous rows or the new ones,
never a mix; a stopped write leaves an unmarked folder that no reader picks.

A location keeps its newest ``KEPT_VERSIONS`` versions.  A session that reloads
a table again and again removes its own older ones, so whoever reads a version
has until that many newer ones are finished.  Versions of other sessions are
never removed; ``superseded_versions`` names them for a retention policy.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Folder of empty files that name the finished versions.
FINISHED = "_finished"
KEPT_VERSIONS = 3

# Versions that this process has written and not removed.
_own_versions: set[str] = set()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh folder of its own."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="visitlens-store-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _marks(spark: SparkSession, location: str) -> list[tuple[str, str]]:
    """(mark, version folder) of each finished write, in the order in which they finished."""
    fs, marks = _fs(spark, f"{location.rstrip('/')}/{FINISHED}")
    if not fs.exists(marks):
        return []
    names = sorted(status.getPath().getName() for status in fs.listStatus(marks))
    return [(name, name.split("-", 1)[1]) for name in names]


def finished_versions(spark: SparkSession, location: str) -> list[str]:
    """Version folders of a table location, in the order in which their writes finished."""
    return [version for _, version in _marks(spark, location)]


def superseded_versions(spark: SparkSession, location: str, keep: int = KEPT_VERSIONS) -> list[str]:
    """Paths of all versions older than the newest ``keep``, oldest first."""
    return [f"{location.rstrip('/')}/{version}" for version in finished_versions(spark, location)[:-keep]]


def current_version(spark: SparkSession, location: str) -> str | None:
    versions = finished_versions(spark, location)
    return f"{location.rstrip('/')}/{versions[-1]}" if versions else None


def _expire_own_versions(spark: SparkSession, location: str, keep: int) -> None:
    """Remove what this process wrote beyond the newest ``keep`` versions.

    The mark goes first, so that no reader picks a version that is about to go."""
    for mark, version in _marks(spark, location)[:-keep]:
        path = f"{location.rstrip('/')}/{version}"
        if path in _own_versions:
            for own in (f"{location.rstrip('/')}/{FINISHED}/{mark}", path):
                fs, hpath = _fs(spark, own)
                fs.delete(hpath, True)
            _own_versions.discard(path)


def write_version(df: DataFrame, location: str, keep: int = KEPT_VERSIONS) -> str:
    """Write ``df`` as a new version of the table at ``location``; the write
    that finishes last is the current version."""
    if keep < 1:
        raise ValueError("keep at least the version that is written")
    name = f"v{uuid.uuid4().hex}"
    path = f"{location.rstrip('/')}/{name}"
    df.write.mode("errorifexists").parquet(path)
    fs, mark = _fs(df.sparkSession, f"{location.rstrip('/')}/{FINISHED}/{time.time_ns():020d}-{name}")
    fs.create(mark).close()
    _own_versions.add(path)
    _expire_own_versions(df.sparkSession, location, keep)
    return path


def read_current(spark: SparkSession, location: str) -> DataFrame:
    path = current_version(spark, location)
    if path is None:
        raise FileNotFoundError(f"no finished version under {location}")
    return spark.read.parquet(path)


def replace_table(df: DataFrame, location: str) -> DataFrame:
    """Full reload: write a new version and return the rows of that version,
    whatever other runs have written meanwhile."""
    return df.sparkSession.read.parquet(write_version(df, location))
