"""Load the matrices of selected catalog datasets, subset them and merge them into one matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.functions.columns import cell_id
from cellforge.jobs.catalog import SUBSTRING_DEFAULTS
from cellforge.operators import catalog as C
from cellforge.operators import curate as CU
from cellforge.operators import matrix as M
from cellforge.sources.tables import RawTables


def load_selection(spark: SparkSession, base_dir: str, selected: DataFrame, predicate: str | None = None,
                   genes: list[str] | None = None, layer: str = "X") -> DataFrame:
    """One long matrix over the selected studies: cells passing ``predicate``, genes in ``genes``.

    ``selected`` holds the chosen study ids (dataset_id). The predicate is
    Spark SQL over the curation targets (sex, tissue_original, ...); cells
    without attached metadata fail it. Genes are named by their per-study
    unique names; cell keys stay distinct across studies.
    """
    t = RawTables(spark, base_dir)
    ids = selected.select("dataset_id").distinct()
    entries = t.entries.join(ids, "dataset_id", "left_semi")
    names = M.unique_feature_names(t.features.join(ids, "dataset_id", "left_semi"))
    merged = M.merge_datasets(entries, t.barcodes, names, layer)
    if genes is not None:
        merged = merged.where(F.col("gene_name").isin(list(genes)))
    if predicate is not None:
        attached = M.attach_metadata(entries, t.barcodes, t.annotations).where("attached AND attrs IS NOT NULL")
        ann = t.annotations.join(ids, "dataset_id", "left_semi")
        targets = CU.apply_column_map(ann, CU.match_columns(ann)).withColumnRenamed("cell_name", "cell_id").drop(
            "attrs")
        passing = attached.join(targets, ["dataset_id", "cell_id"]).where(F.expr(predicate)).select(
            "dataset_id", F.concat(F.col("dataset_id"), F.lit(":"), F.col("cell_id")).alias("cell_key"))
        merged = merged.join(passing, ["dataset_id", "cell_key"], "left_semi")
    return merged


def selected_studies(tables: RawTables, wanted: dict[str, list[str]], least_cells: int = 0, most_cells: int | None = None) -> DataFrame:
    """The studies (dataset_id) that hold the matrices of browser datasets with the wanted facets and more than ``least_cells`` cells."""
    leaves = C.facet_filter_substring(C.inherit_parent(tables.portal_entries), wanted)
    index = C.build_catalog_index(tables.portal_entries).where((F.col("portal") == "browser") & (F.col("cell_count") > least_cells))
    if most_cells is not None:
        index = index.where(F.col("cell_count") < most_cells)
    chosen = index.join(leaves, "name", "left_semi").select("entry_id", "portal")
    return tables.catalog_studies.join(chosen, ["entry_id", "portal"], "left_semi").select("dataset_id").distinct()


def load_catalog_selection(spark: SparkSession, base_dir: str, wanted: dict[str, list[str]] | None = None,
                           predicate: str | None = None, genes: list[str] | None = None) -> DataFrame:
    """One merged matrix of the browser datasets with the wanted facets.

    ``predicate`` (over the curation targets) and ``genes`` cut it down; cells without attached metadata fail any predicate.
    """
    return load_selection(spark, base_dir, selected_studies(RawTables(spark, base_dir), wanted or SUBSTRING_DEFAULTS), predicate, genes)
