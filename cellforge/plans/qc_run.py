"""Run the QC chain and store its outputs per study."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.jobs.qc import QC_COLUMNS
from cellforge.operators.qc import QcChain, QcThresholds
from cellforge.plans.storage import StudyStore, fresh_work_dir
from cellforge.sources.tables import RawTables


def qc_rejects(chain: QcChain) -> DataFrame:
    """Studies the chain cannot process: no integral count layer, or an unknown species."""
    no_layer = chain.layer_choice.where(F.col("count_layer").isNull()).select(
        "dataset_id", F.lit("no_count_layer").alias("reason"))
    unknown = chain.species.where(F.col("species") == "unknown").select(
        "dataset_id", F.lit("unknown_species").alias("reason"))
    return no_layer.unionByName(unknown)


def qc_counts(chain: QcChain) -> DataFrame:
    """The QC'd matrix (dataset_id, cell_id, ensembl_id, count) without zeros, with its cells' part."""
    names = chain.cells.select("dataset_id", "sample_id", "cell_index", "cell_id")
    return chain.of_cells(chain.kept_entries.where("count <> 0"), names).select("dataset_id", "part", "cell_id", "ensembl_id", "count")


def run_qc(spark: SparkSession, base_dir: str, out_dir: str, thresholds: QcThresholds | None = None,
           materialize: str = "table", tables: RawTables | None = None, studies: DataFrame | None = None) -> DataFrame:
    """QC every study and store the QC'd counts, cells and genes partitioned by study.

    A re-run replaces all stored rows of the studies it processed, and of
    ``studies`` (dataset_id) that have no entries now. Returns the per-study
    outcome (kept cells, or the reject reason).
    """
    chain = QcChain(tables or RawTables(spark, base_dir), thresholds, materialize=materialize)
    cells = chain.cells
    rejects = qc_rejects(chain)
    processed = chain.layer_choice.select("dataset_id")
    StudyStore(spark, out_dir).replace({
        "cells": cells.select(*QC_COLUMNS),
        "genes": chain.kept_genes_mt.select("dataset_id", "line_no", "ensembl_id", "mt", "n_cells"),
        "counts": qc_counts(chain),
        "rejects": rejects,
    }, processed if studies is None else processed.union(studies.select("dataset_id")))
    kept = cells.groupBy("dataset_id").agg(F.count("*").alias("kept_cells"))
    studies = chain.layer_choice.select("dataset_id")
    return (studies.join(kept, "dataset_id", "left").join(rejects.select("dataset_id", "reason"), "dataset_id", "left")
            .select("dataset_id", F.coalesce("kept_cells", F.lit(0)).alias("kept_cells"), "reason"))


def qc_clean_matrix(spark: SparkSession, base_dir: str, out_dir: str | None = None, thresholds: QcThresholds | None = None) -> DataFrame:
    """Run and store the QC, and return the stored counts: one row for each kept cell and kept gene with a count."""
    out_dir = out_dir or fresh_work_dir(spark, "qc")
    run_qc(spark, base_dir, out_dir, thresholds)
    counts = StudyStore(spark, out_dir).read("counts")
    columns = ["dataset_id", "cell_id", "ensembl_id", "count"]
    return counts.select(columns) if counts is not None else spark.createDataFrame([], "dataset_id string, cell_id string, ensembl_id string, count bigint")
