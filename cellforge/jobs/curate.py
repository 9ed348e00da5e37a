"""Curation jobs: column matching, ontology mapping, validation, registry snapshots and exports.

Verdicts, snapshots and reports are stored under ``out_dir``, or in a new folder under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.functions.columns import cell_id, feature_name
from cellforge.jobs.qc import qc_cells
from cellforge.operators import curate as CU
from cellforge.operators import genes as G
from cellforge.operators import matrix as M
from cellforge.plans.storage import append, read_or_none, table_folder, write_report, write_version
from cellforge.session import stage_table
from cellforge.sources.tables import RawTables

DEFAULT_FACET_COLUMNS = ["tissue_original", "sex", "disease_original"]
DEFAULT_SUBSET_PREDICATE = "lower(trim(sex)) IN ('female', 'f')"
DEFAULT_SUBSET_KEYS = ["orig.ident"]
# Human and mouse spellings of a marker gene and a mitochondrial gene.
DEFAULT_SUBSET_GENES = ["A1BG", "MT-CO1", "Actb", "mt-Co1"]
STRINGIFIED_COLUMNS = ["n_genes", "total_counts", "pct_counts_mt", "sample_cell_count", "is_primary"]


def _mapped(t: RawTables) -> DataFrame:
    return CU.apply_column_map(t.annotations, CU.match_columns(t.annotations))


def match_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each study's metadata column for each of the nine curation targets."""
    return CU.match_columns(RawTables(spark, base_dir).annotations)


def apply_column_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells with matched metadata copied into the target columns."""
    return _mapped(RawTables(spark, base_dir))


def map_ontology(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best ontology term of each distinct raw label of five fields."""
    t = RawTables(spark, base_dir)
    return CU.map_ontology(_mapped(t), t.ontology_terms)


def standalone_gene_tables(t: RawTables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Species by markers, those of them that are known, and mapped genes without repeats, from all feature lines."""
    species = G.species_by_markers(t.features)
    known = species.where(F.col("species") != "unknown")
    deduped = G.dedupe_genes(G.map_gene_ids(t.features, species, t.symbol_hits))
    return species, known, deduped


def validate_terms(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Metadata values and gene ids missing from the registries. The table ``validated`` tells which studies have none."""
    t = RawTables(spark, base_dir)
    mapped = _mapped(t)
    cells = CU.curated_cells(mapped, CU.map_ontology(mapped, t.ontology_terms))
    _, known, deduped = standalone_gene_tables(t)
    invalid = stage_table(CU.validate_terms(cells, t.ontology_terms, deduped, known, t.symbol_hits))
    studies = t.annotations.select("dataset_id").union(t.features.select("dataset_id")).distinct()
    failed = invalid.select("dataset_id", F.lit(False).alias("validated")).distinct()
    verdicts = studies.join(failed, "dataset_id", "left").select("dataset_id", F.coalesce("validated", F.lit(True)).alias("validated"))
    write_version(verdicts, table_folder(spark, "validated", out_dir))
    return invalid


def register_terms(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """New snapshot of the ontology terms, with matched raw labels added as synonyms."""
    t = RawTables(spark, base_dir)
    terms = CU.register_terms(t.ontology_terms, CU.map_ontology(_mapped(t), t.ontology_terms))
    return write_version(terms, table_folder(spark, "ontology_terms", out_dir))


def register_genes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gene ids used by the studies that the species' registry lacks. They are appended to the table ``gene_registry``, which counts as known in later runs."""
    t = RawTables(spark, base_dir)
    _, known, deduped = standalone_gene_tables(t)
    folder, used = table_folder(spark, "gene_registry", out_dir), CU.register_genes(deduped, known, t.symbol_hits)
    stored = read_or_none(spark, folder)
    new = stage_table(used if stored is None else used.join(stored, ["species", "ensembl_id"], "left_anti"))
    append(new, folder)
    return new


def stringify_obs(spark: SparkSession, base_dir: str) -> DataFrame:
    """QC'd cell table with attributes as text in the registry's export spelling."""
    return CU.stringify_obs(qc_cells(spark, base_dir), STRINGIFIED_COLUMNS)


def artifact_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manifest features labelling each study's artifact."""
    return CU.artifact_features(RawTables(spark, base_dir).studies)


def cell_facet_counts(spark: SparkSession, base_dir: str, organism: str = "human",
                      columns: list[str] | None = None, out_dir: str | None = None) -> DataFrame:
    """Cells per combination of curated metadata values for studies of one organism. Columns that curation doesn't fill are reported."""
    t = RawTables(spark, base_dir)
    columns = columns or DEFAULT_FACET_COLUMNS
    usable = [c for c in columns if c in CU.COPIED_TARGETS]
    ignored = [(c,) for c in columns if c not in usable]
    write_report(spark.createDataFrame(ignored, "ignored_column string"), "cell_facet_counts", out_dir)
    species = G.species_by_markers(t.features).where(F.col("species") == organism).select("dataset_id")
    cells = _mapped(t).join(F.broadcast(species), "dataset_id", "left_semi")
    return cells.groupBy(*usable).agg(F.count("*").alias("num"))


def subset_dataset(spark: SparkSession, base_dir: str, predicate: str = DEFAULT_SUBSET_PREDICATE,
                   keep_keys: list[str] | None = None, genes: list[str] | None = None) -> DataFrame:
    """Layer-X entries of cells meeting a metadata predicate, for a listed set of genes."""
    t = RawTables(spark, base_dir)
    keep_keys = DEFAULT_SUBSET_KEYS if keep_keys is None else keep_keys
    genes = DEFAULT_SUBSET_GENES if genes is None else genes
    attached = M.attach_metadata(t.entries, t.barcodes, t.annotations).where(F.col("attached") & F.col(
        "attrs").isNotNull())
    targets = _mapped(t).withColumnRenamed("cell_name", "cell_id").drop("attrs")
    cells = attached.join(targets, ["dataset_id", "cell_id"]).where(F.expr(predicate))
    keys = F.array(*[F.lit(k) for k in keep_keys]) if keep_keys else F.array().cast("array<string>")
    cells = cells.select("dataset_id", "cell_id",
                         F.map_filter("attrs", lambda k, v: F.array_contains(keys, k)).alias("kept_attrs"))
    lines = M.feature_lines(t.features).where(F.col("gene_name").isin(list(genes))).select(
        "dataset_id", "gene_index", "gene_name")
    e = M.distinct_layer(t.entries, "X").join(F.broadcast(lines), ["dataset_id", "gene_index"])
    e = e.join(M.barcode_lines(t.barcodes), ["dataset_id", "sample_id", "cell_index"]).withColumn(
        "cell_id", cell_id())
    return e.join(cells, ["dataset_id", "cell_id"]).select("dataset_id", "cell_id", "gene_name", "value",
                                                          "kept_attrs")


def curate_datasets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells with the nine harmonised targets and five ontology columns, plus each study's verdict."""
    t = RawTables(spark, base_dir)
    mapped = _mapped(t)
    omap = CU.map_ontology(mapped, t.ontology_terms)
    cells = CU.curated_cells(mapped, omap)
    _, known, deduped = standalone_gene_tables(t)
    invalid = CU.validate_terms(cells, t.ontology_terms, deduped, known, t.symbol_hits)
    verdict = invalid.select("dataset_id").distinct().withColumn("validated", F.lit(False))
    return cells.join(verdict, "dataset_id", "left").withColumn(
        "validated", F.coalesce("validated", F.lit(True))).drop("attrs")


ARTIFACT_FEATURES_SQL = """
WITH r AS (SELECT DISTINCT * EXCLUDE (source_id), trim(source_id) AS source_id FROM studies),
cat AS (UNPIVOT (SELECT source_id, data_type, species, diseases, tissue_type, has_raw_data, library_protocol,
                        pubmed_id, publication_title FROM r)
        ON data_type, species, diseases, tissue_type, has_raw_data, library_protocol, pubmed_id, publication_title
        INTO NAME feature VALUE raw),
boo AS (UNPIVOT (SELECT source_id, has_disease_status, has_cell_type, has_gender, has_age FROM r)
        ON has_disease_status, has_cell_type, has_gender, has_age INTO NAME feature VALUE raw)
SELECT DISTINCT source_id, feature, 'cat' AS dtype, trim(raw) AS value FROM cat WHERE trim(raw) <> ''
UNION
SELECT DISTINCT source_id, feature, 'bool',
       CASE WHEN lower(trim(raw)) IN ('true', 't', 'yes', 'y', '1') THEN 'true' ELSE 'false' END
FROM boo WHERE lower(trim(raw)) IN ('true', 't', 'yes', 'y', '1', 'false', 'f', 'no', 'n', '0')
"""
