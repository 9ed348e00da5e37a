"""Ingest manifest studies into stored per-study count, cell and gene tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.operators import matrix as M
from cellforge.operators.parts import PART_CELL, PART_GENE, Parts
from cellforge.plans.storage import StudyStore
from cellforge.sources.tables import RawTables


def requested_ids(spark: SparkSession, studies: DataFrame, requested: list[str] | None) -> DataFrame:
    """Distinct trimmed requested ids (default: every manifest id)."""
    if requested is None:
        return studies.select(F.trim("source_id").alias("source_id")).distinct()
    return spark.createDataFrame([(r,) for r in requested], "source_id string").select(
        F.trim("source_id").alias("source_id")).distinct()


def ingest_status(t: RawTables, requested: list[str] | None = None) -> DataFrame:
    """One row per requested id: ingested or rejected, with sizes and the metadata verdict."""
    spark = t.spark
    req = requested_ids(spark, t.studies, requested)
    manifest = t.studies.select(F.trim("source_id").alias("source_id")).distinct().withColumn("in_manifest",
                                                                                              F.lit(True))
    per_study = Parts(t.entries).distinct(t.entries).groupBy("dataset_id", "sample_id").agg(F.count("*").alias("n")).groupBy("dataset_id").agg(
        F.count("sample_id").alias("n_samples"), F.sum("n").alias("n_entries"))
    cells = M.study_cells(t.entries, t.barcodes)
    n_cells = cells.groupBy("dataset_id").agg(F.count("*").alias("n_cells"))
    n_genes = M.feature_lines(t.features).groupBy("dataset_id").agg(F.count("*").alias("n_genes"))
    names = t.annotations.select("dataset_id", "cell_name").distinct()
    matched = names.join(cells.select("dataset_id", F.col("cell_id").alias("cell_name"), F.lit(1).alias("hit")),
                         ["dataset_id", "cell_name"], "left")
    meta = matched.groupBy("dataset_id").agg(F.bool_and(F.col("hit").isNotNull()).alias("metadata_attached"))
    out = (req.join(manifest, "source_id", "left")
           .join(per_study.withColumnRenamed("dataset_id", "source_id"), "source_id", "left")
           .join(n_cells.withColumnRenamed("dataset_id", "source_id"), "source_id", "left")
           .join(n_genes.withColumnRenamed("dataset_id", "source_id"), "source_id", "left")
           .join(meta.withColumnRenamed("dataset_id", "source_id"), "source_id", "left"))
    ok = F.col("in_manifest").isNotNull() & F.col("n_entries").isNotNull()
    reason = F.when(F.col("in_manifest").isNull(), "unknown_study").when(F.col("n_entries").isNull(), "no_matrix")
    return out.select(
        "source_id",
        F.when(ok, "ingested").otherwise("rejected").alias("status"),
        reason.alias("reason"),
        F.when(ok, F.col("n_samples")).cast("bigint").alias("n_samples"),
        F.when(ok, F.coalesce("n_cells", F.lit(0))).cast("bigint").alias("n_cells"),
        F.when(ok, F.coalesce("n_genes", F.lit(0))).cast("bigint").alias("n_genes"),
        F.when(ok, F.col("n_entries")).cast("bigint").alias("n_entries"),
        F.when(ok, F.coalesce("metadata_attached", F.lit(False))).alias("metadata_attached"),
    )


def ingest_studies(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                   requested: list[str] | None = None) -> DataFrame:
    """Ingest requested studies; with ``out_dir``, store counts, cells and genes partitioned by study.

    The stored tables of all requested studies are replaced in one step, so a
    second run or a resumed run leaves the same tables as one run, and a study
    that is rejected now keeps no rows of an earlier run. Metadata is
    attached only to studies whose every metadata cell name is one of their cells.
    """
    t = RawTables(spark, base_dir)
    status = ingest_status(t, requested)
    if out_dir is None:
        return status
    status = status.persist()
    ok = status.where(F.col("status") == "ingested").select(F.col("source_id").alias("dataset_id"))
    entries = t.entries.join(F.broadcast(ok), "dataset_id", "left_semi")
    parts = Parts(entries)
    counts = (
        parts.distinct(entries)
        .join(parts.cells(M.barcode_lines(t.barcodes)), PART_CELL)
        .join(parts.genes(M.feature_lines(t.features).select("dataset_id", "gene_index", "gene_name")), PART_GENE)
        .select("dataset_id", "part", "sample_id", "layer", "gene_index", "cell_index", "value",
                F.concat("sample_id", F.lit("__"), "barcode").alias("cell_id"), "gene_name")
    )
    attached = M.attach_metadata(entries, t.barcodes, t.annotations)
    cells = M.study_cells(entries, t.barcodes).join(attached.select("dataset_id", "cell_id", "attrs"),
                                                    ["dataset_id", "cell_id"], "left").select(
        "dataset_id", "sample_id", F.col("cell_index").alias("line_no"), "barcode", "cell_id", "attrs")
    genes = M.feature_lines(t.features).join(F.broadcast(ok), "dataset_id", "left_semi").select(
        "dataset_id", F.col("gene_index").alias("line_no"), "feature_id", "symbol", "feature_type", "gene_name")
    rejects = status.where(F.col("status") == "rejected").select(F.col("source_id").alias("dataset_id"), "reason")
    StudyStore(spark, out_dir).replace({"genes": genes, "cells": cells, "counts": counts, "rejects": rejects},
                                       status.select(F.col("source_id").alias("dataset_id")))
    return status


class StoredTables(RawTables):
    """Raw-table view of stored ingest outputs, so later stages read what ingest wrote.

    Vocabularies (symbol hits, mitochondrial ids, ontology terms) and the
    manifest still come from the raw folder.
    """

    def __init__(self, spark: SparkSession, base_dir: str, ingest_dir: str):
        super().__init__(spark, base_dir)
        self.store = StudyStore(spark, ingest_dir)

    @property
    def entries(self) -> DataFrame:
        return self.store.read("counts").select(
            "dataset_id", "sample_id", "layer", "gene_index", "cell_index", "value")

    @property
    def barcodes(self) -> DataFrame:
        return self.store.read("cells").select(
            "dataset_id", "sample_id", "line_no", "barcode", F.lit(None).cast("string").alias("extra"))

    @property
    def features(self) -> DataFrame:
        return self.store.read("genes").select(
            "dataset_id", "line_no", "feature_id", "symbol", "feature_type")
