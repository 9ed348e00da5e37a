"""Parquet storage of per-study tables that a run replaces as a whole."""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from cellforge.session import ensure_checkpoint_dir


STUDY_FILES = 16


def write_partitioned(df: DataFrame, path: str, key: str = "dataset_id") -> None:
    """Write ``df`` to a new folder, partitioned by study.

    Rows are clustered by study and by a share of its rows before writing, so each study is written by up to
    ``STUDY_FILES`` tasks: no task writes a whole large study, and not every task writes every study. A cell's rows stay together,
    which packs them better. Rows with a ``part`` are dealt out that way already and are written, without it, where they are.
    """
    if "part" in df.columns:
        df.drop("part").write.partitionBy(key).parquet(path)
        return
    plain = ["cell_id"] if "cell_id" in df.columns else [f.name for f in df.schema if isinstance(f.dataType, AtomicType) and f.name != key]
    share = F.pmod(F.xxhash64(*plain), F.lit(STUDY_FILES)) if plain else F.lit(0)
    df.repartition(F.col(key), share).write.partitionBy(key).parquet(path)


def versions(spark: SparkSession, folder: str, whole: bool = True) -> list[int]:
    """Numbers of a table's versions in ``folder``: those that were written to their end, or all."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(folder, "*", *(["_SUCCESS"] if whole else [])))
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    paths = [status.getPath().getParent() if whole else status.getPath() for status in found]
    return [int(path.getName()) for path in paths]


def last_version(spark: SparkSession, folder: str) -> DataFrame | None:
    """The last version that was written to its end, or None before the first."""
    whole = versions(spark, folder)
    return spark.read.parquet(os.path.join(folder, str(max(whole)))) if whole else None


def write_version(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as the next version of a table and return it as stored. Readers see the version before until this one is whole."""
    path = os.path.join(folder, str(max(versions(df.sparkSession, folder, whole=False), default=0) + 1))
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class StudyStore:
    """Tables of studies under one folder. A run replaces all tables of the studies that it processed in one step.

    Each run writes its rows to new folders (``<table>/version=...``). Then one small table in ``manifest`` tells which version
    holds each study; readers use the last manifest that was written to its end. So they see all of a run or nothing of it, and a
    processed study without rows is empty. Two runs that end at once can't both write the next manifest: the second one fails.
    Older versions stay on disk.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def studies(self) -> DataFrame | None:
        """Rows (dataset_id, version), or None before the first run."""
        return last_version(self.spark, os.path.join(self.root, "manifest"))

    def replace(self, tables: dict[str, DataFrame], studies: DataFrame) -> None:
        """Store ``tables`` as all that there is of ``studies`` (their ``dataset_id``); other studies stay as they are."""
        version, before = f"v{uuid.uuid4().hex}", self.studies()
        for name, table in tables.items():
            write_partitioned(table, os.path.join(self.root, name, f"version={version}"))
        now = studies.select("dataset_id").distinct().withColumn("version", F.lit(version))
        if before is not None:
            now = now.unionByName(before.join(now.select("dataset_id"), "dataset_id", "left_anti"))
        write_version(now.coalesce(1), os.path.join(self.root, "manifest"))

    def read(self, table: str) -> DataFrame | None:
        """The current rows of a table, or None when no study ever had any."""
        studies, folder = self.studies(), os.path.join(self.root, table)
        if studies is None or not exists(self.spark, folder):
            return None
        try:
            stored = self.spark.read.parquet(folder)
        except AnalysisException:
            return None
        versions = [row["version"] for row in studies.select("version").distinct().collect()]  # no more than there were runs
        return stored.where(F.col("version").isin(versions)).join(F.broadcast(studies), ["dataset_id", "version"], "left_semi").drop("version")


def append(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def append_new(df: DataFrame, path: str, keys: list[str]) -> None:
    """Append the rows whose ``keys`` aren't stored yet."""
    stored = read_or_none(df.sparkSession, path)
    append(df if stored is None else df.join(stored.select(keys), keys, "left_anti"), path)


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table at ``path``, or None when nothing (or only an empty table) was stored there."""
    if not exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def fresh_work_dir(spark: SparkSession, label: str) -> str:
    """A new folder under the session's checkpoint folder for one run's stored outputs."""
    return os.path.join(ensure_checkpoint_dir(spark), label, uuid.uuid4().hex)


def table_folder(spark: SparkSession, name: str, out_dir: str | None) -> str:
    """The folder of a stored table under ``out_dir``, or a new one under the session's checkpoint folder."""
    return os.path.join(out_dir, name) if out_dir else fresh_work_dir(spark, name)


def write_report(df: DataFrame, name: str, out_dir: str | None = None) -> str:
    """Store what a job sets aside in a new folder and return its path."""
    path = os.path.join(out_dir, name, uuid.uuid4().hex) if out_dir else fresh_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return path
