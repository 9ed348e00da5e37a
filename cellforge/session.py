"""Spark session helpers shared by jobs, tests and scripts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every cellforge session relies on: AQE for runtime re-planning and
# skew splitting, UTC timestamps, and a modest broadcast threshold that AQE
# checks against measured sizes.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

OPEN_FILES = 4  # bucket files that a task writes at once before it sorts the rest of its rows


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "cellforge") -> SparkSession:
    """A local session for tests and small runs, with a private checkpoint folder."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    # Python workers import the package from where this checkout lives.
    package_root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    builder = builder.config("spark.executorEnv.PYTHONPATH", package_root)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a private one only when none is set.

    On a cluster ``spark.checkpoint.dir`` names shared storage and is used as is.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise RuntimeError("spark.checkpoint.dir must name a folder that all machines share")
    folder = tempfile.mkdtemp(prefix="cellforge-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def shuffle_partitions(spark: SparkSession) -> int:
    """How many partitions the session gives a shuffle."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def stage_table(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh folder under the checkpoint folder and read it back.

    Used to cut long lineages between the steps of a multi-step job. The
    write is one job; the returned DataFrame scans the written files.
    """
    spark = df.sparkSession
    base = ensure_checkpoint_dir(spark)
    path = os.path.join(base, "stages", uuid.uuid4().hex)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def keep(df: DataFrame, how: str = "cache") -> DataFrame:
    """Keep an intermediate result for reuse: ``cache`` (persist), ``table`` (written) or ``none``."""
    if how == "cache":
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        kept.count()
        return kept
    if how == "table":
        return stage_table(df)
    if how == "none":
        return df
    raise ValueError(f"unknown materialize mode: {how}")


def stage_bucketed(df: DataFrame, keys: list[str], buckets: int | None = None) -> DataFrame:
    """Write ``df`` bucketed by ``keys`` (files under the checkpoint folder) and read it back as a table.

    Later aggregations and joins on ``keys`` read co-located buckets and skip
    the shuffle of the large table; the bucket count defaults to the session's
    shuffle partitions.
    """
    spark = df.sparkSession
    n = buckets or shuffle_partitions(spark)
    token = uuid.uuid4().hex
    path = os.path.join(ensure_checkpoint_dir(spark), "stages", token)
    name = f"cellforge_stage_{token}"
    # Rows mostly come bucket by bucket: a task has few files open at a time and needs no sort by bucket.
    writers = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(writers)
    spark.conf.set(writers, str(OPEN_FILES))
    try:
        df.write.bucketBy(n, *keys).option("path", path).saveAsTable(name)
    finally:
        spark.conf.set(writers, before)
    return spark.table(name)
