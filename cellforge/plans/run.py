"""Drive studies through ingest (1), quality control (2) and curation (3), with resume.

Each stage stores its output per study under a work folder; a later run can
start at any stage and uses what earlier runs stored. A study stops at its
first failed stage; the others go on. Progress (the highest stage each study
has passed) is itself a stored table, so a restarted driver picks it up.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.operators import curate as CU
from cellforge.plans.ingest import StoredTables, ingest_studies, requested_ids
from cellforge.plans.qc_run import run_qc
from cellforge.plans.storage import StudyStore, fresh_work_dir
from cellforge.sources.tables import RawTables

CURATION_ATTEMPTS = 3


def _stored_ids(store: StudyStore, table: str) -> DataFrame | None:
    df = store.read(table)
    return None if df is None else df.select(F.col("dataset_id").alias("source_id")).distinct()


def curate_stage(spark: SparkSession, base_dir: str, qc_cells: DataFrame, out_dir: str, studies: DataFrame) -> None:
    """Store QC cells with harmonised metadata targets and ontology terms, as all that there is of ``studies``."""
    t = RawTables(spark, base_dir)
    mapped = CU.apply_column_map(t.annotations, CU.match_columns(t.annotations))
    cur = CU.curated_cells(mapped, CU.map_ontology(mapped, t.ontology_terms)).drop("attrs").withColumnRenamed(
        "cell_name", "cell_id")
    out = qc_cells.join(cur, ["dataset_id", "cell_id"], "left")
    StudyStore(spark, out_dir).replace({"cells": out}, studies)


def run_studies(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                requested: list[str] | None = None, start_stage: int = 1) -> DataFrame:
    """Run stages ``start_stage``..3 for the requested studies; one status row per requested id."""
    work_dir = work_dir or fresh_work_dir(spark, "runs")
    ingest_dir, qc_dir, cur_dir = (os.path.join(work_dir, s) for s in ("ingest", "qc", "curate"))
    ingested, checked, progress = StudyStore(spark, ingest_dir), StudyStore(spark, qc_dir), StudyStore(spark, work_dir)
    raw = RawTables(spark, base_dir)
    ids = requested_ids(spark, raw.studies, requested).persist()
    outcome = ids.select("source_id", F.lit(0).alias("passed"), F.lit(None).cast("string").alias("reason"))

    def as_stored(df):
        return df.withColumnRenamed("source_id", "dataset_id")

    def fail(df, stage, ids_failed, reason_col):
        failed = ids_failed.select("source_id", F.lit(stage).alias("_fs"), reason_col.alias("_fr"))
        df = df.join(failed, "source_id", "left")
        return df.withColumn("reason", F.coalesce("reason", "_fr")).drop("_fs", "_fr")

    # Stage 1: ingest.
    if start_stage <= 1:
        status = ingest_studies(spark, base_dir, ingest_dir, requested)
        outcome = fail(outcome, 1, status.where(F.col("status") != "ingested"), F.col("reason"))
        outcome = outcome.withColumn("passed", F.when(F.col("reason").isNull(), 1).otherwise(0))
    else:
        have = _stored_ids(ingested, "counts")
        ok = ids.join(have, "source_id", "left_semi") if have is not None else ids.limit(0)
        outcome = fail(outcome, start_stage, ids.join(ok, "source_id", "left_anti"), F.lit("missing_input"))
    outcome = outcome.persist()
    outcome.count()

    # Stage 2: quality control on the stored ingest output.
    if start_stage <= 2:
        alive = outcome.where(F.col("reason").isNull()).select("source_id")
        if alive.count() > 0 and ingested.read("counts") is not None:
            stored = StoredTables(spark, base_dir, ingest_dir)
            qc_status = run_qc(spark, base_dir, qc_dir, tables=stored, studies=as_stored(ids)).withColumnRenamed("dataset_id", "source_id")
            qc_status = qc_status.join(alive, "source_id", "left_semi")
            reason = F.coalesce(F.col("reason"), F.when(F.col("kept_cells") == 0, F.lit("no_cells")))
            failed = qc_status.select("source_id", reason.alias("reason")).where(F.col("reason").isNotNull())
            outcome = fail(outcome, 2, failed, F.col("reason"))
        outcome = outcome.withColumn("passed", F.when(F.col("reason").isNull(), 2).otherwise(F.col("passed")))
    else:
        have = _stored_ids(checked, "cells")
        alive = outcome.where(F.col("reason").isNull()).select("source_id")
        missing = alive if have is None else alive.join(have, "source_id", "left_anti")
        outcome = fail(outcome, 3, missing, F.lit("missing_input"))
    outcome = outcome.persist()
    outcome.count()

    # Stage 3: curation of the stored QC cells, retried a few times.
    alive = outcome.where(F.col("reason").isNull()).select(F.col("source_id").alias("dataset_id"))
    qc_cells = checked.read("cells")
    if qc_cells is not None:
        qc_cells = qc_cells.join(alive, "dataset_id", "left_semi")
        have = qc_cells.select(F.col("dataset_id").alias("source_id")).distinct()
    else:
        have = None
    missing = alive.withColumnRenamed("dataset_id", "source_id")
    missing = missing if have is None else missing.join(have, "source_id", "left_anti")
    outcome = fail(outcome, 3, missing, F.lit("missing_input"))
    if qc_cells is not None:
        for attempt in range(CURATION_ATTEMPTS):
            try:
                curate_stage(spark, base_dir, qc_cells, cur_dir, as_stored(ids))
                break
            except Exception:
                if attempt == CURATION_ATTEMPTS - 1:
                    raise
    outcome = outcome.withColumn("passed", F.when(F.col("reason").isNull(), 3).otherwise(F.col("passed")))

    # Progress: highest stage passed in this run or before it.
    before = progress.read("progress")
    result = outcome
    if before is not None:
        result = result.join(before.select(F.col("dataset_id").alias("source_id"),
                                           F.col("last_stage").alias("_before")), "source_id", "left")
    else:
        result = result.withColumn("_before", F.lit(0))
    result = result.select(
        "source_id",
        F.greatest(F.col("passed"), F.coalesce("_before", F.lit(0))).cast("int").alias("last_stage"),
        F.when(F.col("reason").isNull(), "done").otherwise("failed").alias("status"),
        "reason").persist()
    result.count()
    stored = as_stored(result)
    progress.replace({"progress": stored.select("dataset_id", "last_stage"),
                      "rejects": stored.where("reason is not null").select("dataset_id", "reason")}, stored)
    return result
