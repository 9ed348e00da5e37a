"""Publish QC'd studies as registered artifacts with their manifest features."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.jobs.qc import QC_COLUMNS
from cellforge.operators import curate as CU
from cellforge.operators.qc import QcChain
from cellforge.plans.storage import StudyStore, append_new
from cellforge.sources.tables import RawTables

ARTIFACT_SCHEMA = ("artifact_id string, dataset_id string, description string, species string, n_cells bigint, "
                   "n_genes bigint, validated boolean, n_features bigint")


def artifacts(chain: QcChain, features: DataFrame, symbol_hits: DataFrame) -> DataFrame:
    """One artifact row per study with kept cells: content fingerprint, sizes, validation, feature count."""
    cells = chain.cells.select(*QC_COLUMNS)
    genes = chain.kept_genes_mt.select("dataset_id", "line_no", "ensembl_id", "mt", "n_cells")
    fp = CU.fingerprint(cells).withColumnRenamed("artifact_id", "fc").join(
        CU.fingerprint(genes).withColumnRenamed("artifact_id", "fg"), "dataset_id", "left")
    fp = fp.select("dataset_id", F.sha2(F.concat_ws("|", "fc", F.coalesce("fg", F.lit(""))), 256).alias(
        "artifact_id"))
    per = cells.groupBy("dataset_id", "species").agg(F.count("*").alias("n_cells"))
    registry = symbol_hits.where(F.col("ensembl_id").isNotNull()).select("species", "ensembl_id").distinct().withColumn(
        "known", F.lit(True))
    g = genes.join(chain.study_species.select("dataset_id", "species"), "dataset_id").join(
        F.broadcast(registry), ["species", "ensembl_id"], "left")
    gstat = g.groupBy("dataset_id").agg(F.count("*").alias("n_genes"),
                                        F.bool_and(F.col("known").isNotNull()).alias("validated"))
    nfeat = features.groupBy(F.col("source_id").alias("dataset_id")).agg(F.count("*").alias("n_features"))
    out = per.join(fp, "dataset_id").join(gstat, "dataset_id", "left").join(nfeat, "dataset_id", "left")
    return out.select(
        "artifact_id", "dataset_id", F.col("dataset_id").alias("description"), "species",
        F.col("n_cells").cast("bigint"), F.coalesce("n_genes", F.lit(0)).cast("bigint").alias("n_genes"),
        F.coalesce("validated", F.lit(True)).alias("validated"),
        F.coalesce("n_features", F.lit(0)).cast("bigint").alias("n_features"))


def publish_registry(spark: SparkSession, base_dir: str, registry_dir: str | None = None,
                     tables: RawTables | None = None) -> DataFrame:
    """Artifacts of the QC'd studies; with ``registry_dir`` also publish them.

    Publishing writes the QC'd data first, then appends only artifacts whose
    fingerprint is not registered yet, the manifest features not seen before
    and the species' unseen gene ids. A second run appends nothing.
    """
    t = tables or RawTables(spark, base_dir)
    chain = QcChain(t)
    feats = CU.artifact_features(t.studies)
    arts = artifacts(chain, feats, t.symbol_hits)
    if registry_dir is None:
        return arts
    arts = arts.persist()
    StudyStore(spark, os.path.join(registry_dir, "data")).replace({
        "cells": chain.cells.select(*QC_COLUMNS),
        "genes": chain.kept_genes_mt.select("dataset_id", "line_no", "ensembl_id", "mt"),
    }, chain.layer_choice)
    append_new(arts, os.path.join(registry_dir, "artifacts"), ["artifact_id"])
    published = feats.join(arts.select(F.col("dataset_id").alias("source_id")), "source_id", "left_semi")
    append_new(published, os.path.join(registry_dir, "artifact_features"), ["source_id", "feature", "dtype", "value"])
    append_new(CU.register_genes(chain.kept_genes_mt, chain.study_species, t.symbol_hits), os.path.join(registry_dir, "genes"), ["species", "ensembl_id"])
    return arts
