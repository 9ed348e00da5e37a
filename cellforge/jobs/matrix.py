"""Matrix jobs: labelling, packing, previews, name clean-ups, merges and exports of the long count table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.operators import matrix as M
from cellforge.operators import qc as Q
from cellforge.plans.storage import fresh_work_dir
from cellforge.session import stage_table
from cellforge.sources.tables import RawTables

# Default markers of the marker gate and gene list of the subset job: human and
# mouse spellings of a housekeeping-style and a mitochondrial gene.
DEFAULT_INCLUDE_MARKERS = ["MT-CO1", "mt-Co1"]
DEFAULT_EXCLUDE_MARKERS = ["A2M", "Gapdh"]


def read_mtx_triplets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long count table of every study and layer, labelled with barcodes and gene names."""
    t = RawTables(spark, base_dir)
    return M.label_entries(t.entries, t.barcodes, t.features)


def cell_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Initial cell table: sample, total count and detected genes per barcode line (layer X)."""
    t = RawTables(spark, base_dir)
    return M.cell_totals(t.entries, t.barcodes)


def pack_rows(spark: SparkSession, base_dir: str, layer: str = "X") -> DataFrame:
    """Row-compressed form: one sparse row of gene indices and values per cell."""
    return M.pack_rows(RawTables(spark, base_dir).entries, layer)


def preview_matrix(spark: SparkSession, base_dir: str, k: int = 6, m: int = 4) -> DataFrame:
    """Top-left corner of each study's matrix, zeros included."""
    t = RawTables(spark, base_dir)
    return M.preview_matrix(t.entries, t.barcodes, t.features, k, m)


def log_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-normalised layer of each study's count layer."""
    entries = RawTables(spark, base_dir).entries
    return M.log_normalize(Q.count_layer_entries(entries, Q.pick_count_layer(entries)))


def unique_feature_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-study unique gene names (name, name.1, name.2, ...)."""
    return M.unique_feature_names(RawTables(spark, base_dir).features)


def select_feature_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gene-expression lines of multi-modal feature files."""
    return M.select_feature_type(RawTables(spark, base_dir).features)


def clean_gene_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three gene-name clean-ups of different sources."""
    return M.clean_gene_names(RawTables(spark, base_dir).features)


def merge_datasets(spark: SparkSession, base_dir: str, layer: str = "X", study_ids: list[str] | None = None
                   ) -> DataFrame:
    """All studies' samples as one long matrix with a shared, unique gene axis."""
    t = RawTables(spark, base_dir)
    return M.merge_datasets(t.entries, t.barcodes, M.unique_feature_names(t.features), layer, study_ids)


def attach_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells with their metadata, attached all or nothing per study."""
    t = RawTables(spark, base_dir)
    return M.attach_metadata(t.entries, t.barcodes, t.annotations)


def metadata_strays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every metadata cell name that keeps its study's metadata from being attached."""
    t = RawTables(spark, base_dir)
    return M.metadata_strays(t.entries, t.barcodes, t.annotations)


def unattached_studies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Studies whose metadata does not attach, with up to six stray cell names, smallest first."""
    t = RawTables(spark, base_dir)
    v = M.metadata_verdict(M.study_cells(t.entries, t.barcodes), t.annotations)
    return v.where("NOT attached").select("dataset_id", "n_strays", "first_strays")


def largest_modality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sample, the modality with the largest matrix."""
    t = RawTables(spark, base_dir)
    return M.largest_modality(t.entries, t.barcodes, t.features)


def align_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gene-by-sample summed counts of each study, zeros filled."""
    t = RawTables(spark, base_dir)
    return M.align_samples(t.entries, M.unique_feature_names(t.features))


def pick_barcode_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """The barcode column of two-column barcode files."""
    return M.pick_barcode_column(RawTables(spark, base_dir).barcodes)


def strip_barcode_suffix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Barcodes without -1 in samples where every barcode ends with -1."""
    return M.strip_barcode_suffix(RawTables(spark, base_dir).barcodes)


def read_sample_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cell names of per-sample count tables, prefixed by the sample accession."""
    return M.read_sample_counts(RawTables(spark, base_dir).barcodes)


def marker_gate(spark: SparkSession, base_dir: str, include: list[str] | None = None,
                exclude: list[str] | None = None) -> DataFrame:
    """Cells expressing all include markers and no exclude marker."""
    t = RawTables(spark, base_dir)
    inc = DEFAULT_INCLUDE_MARKERS if include is None else include
    exc = DEFAULT_EXCLUDE_MARKERS if exclude is None else exclude
    return M.marker_gate(t.entries, t.barcodes, t.features, inc, exc)


def write_mtx_triplets(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each sample's 10x-style files under ``out_dir``, or a new folder under the checkpoint folder, and return their lines."""
    t = RawTables(spark, base_dir)
    lines = stage_table(M.mtx_triplet_lines(t.entries, t.barcodes, t.features))
    M.write_mtx_triplets(lines, out_dir or fresh_work_dir(spark, "mtx"))
    text = F.when(F.col("role") == "matrix", F.split("text", "\n")).otherwise(F.array("text"))
    return lines.select("dataset_id", "sample_id", "role", F.explode(text).alias("text"))


METADATA_STRAYS_SQL = """
WITH cells AS (
  SELECT DISTINCT b.dataset_id, b.sample_id || '__' || b.barcode AS cell_name FROM cell_barcodes b
  SEMI JOIN matrix_entries m ON m.dataset_id = b.dataset_id AND m.sample_id = b.sample_id),
names AS (
  SELECT dataset_id, cell_name, count(DISTINCT coalesce(list_sort(map_entries(attrs))::VARCHAR, 'none')) AS n_variants
  FROM cell_annotations GROUP BY ALL)
SELECT n.dataset_id, n.cell_name, c.cell_name IS NOT NULL AS in_matrix, n_variants
FROM names n LEFT JOIN cells c USING (dataset_id, cell_name) WHERE c.cell_name IS NULL OR n_variants > 1
"""

READ_MTX_TRIPLETS_SQL = """
SELECT DISTINCT ON (e.dataset_id, e.sample_id, e.layer, e.gene_index, e.cell_index)
  e.dataset_id, e.sample_id, e.layer, e.sample_id || '__' || b.barcode AS cell_id, b.barcode, e.gene_index,
  CASE WHEN f.symbol IS NULL OR f.symbol = '' THEN f.feature_id ELSE f.symbol END AS gene_name, e.value
FROM matrix_entries e
JOIN (SELECT DISTINCT ON (dataset_id, sample_id, line_no) * FROM cell_barcodes) b
  ON b.dataset_id = e.dataset_id AND b.sample_id = e.sample_id AND b.line_no = e.cell_index
JOIN (SELECT DISTINCT ON (dataset_id, line_no) * FROM gene_features) f
  ON f.dataset_id = e.dataset_id AND f.line_no = e.gene_index
"""

CELL_TOTALS_SQL = """
WITH e AS (SELECT DISTINCT ON (dataset_id, sample_id, gene_index, cell_index) * FROM matrix_entries WHERE layer = 'X'),
c AS (SELECT dataset_id, sample_id, cell_index, sum(value) AS s,
             count(*) FILTER (WHERE NOT isnan(value) AND NOT isinf(value) AND value > 0) AS n
      FROM e GROUP BY ALL)
SELECT b.dataset_id, b.sample_id || '__' || b.barcode AS cell_id, b.sample_id AS orig_ident,
       coalesce(c.s, 0.0) AS n_count_rna, coalesce(c.n, 0)::BIGINT AS n_feature_rna
FROM (SELECT DISTINCT ON (dataset_id, sample_id, line_no) * FROM cell_barcodes) b
LEFT JOIN c ON c.dataset_id = b.dataset_id AND c.sample_id = b.sample_id AND c.cell_index = b.line_no
"""

CLEAN_GENE_NAMES_SQL = r"""
WITH f AS (SELECT DISTINCT ON (dataset_id, line_no) dataset_id, line_no,
             CASE WHEN symbol IS NULL OR symbol = '' THEN feature_id ELSE symbol END AS name FROM gene_features)
SELECT dataset_id, line_no, name,
       CASE WHEN strpos(name, '|') > 0 THEN regexp_extract(name, '\|([^|]*)$', 1) ELSE name END AS after_pipe,
       CASE WHEN regexp_matches(name, '[-_]ENS') THEN regexp_extract(name, '^(.*?)[-_]ENS', 1) ELSE name END
         AS before_ens,
       upper(name) AS upper
FROM f
"""

STRIP_BARCODE_SUFFIX_SQL = """
WITH b AS (SELECT DISTINCT ON (dataset_id, sample_id, line_no) * FROM cell_barcodes),
v AS (SELECT dataset_id, sample_id, bool_and(ends_with(barcode, '-1')) AS stripped FROM b GROUP BY ALL)
SELECT b.dataset_id, b.sample_id, b.line_no,
       CASE WHEN v.stripped THEN split_part(b.barcode, '-', 1) ELSE b.barcode END AS barcode_out, v.stripped
FROM b JOIN v USING (dataset_id, sample_id)
"""

PACK_ROWS_SQL = """
WITH e AS (SELECT DISTINCT ON (dataset_id, sample_id, gene_index, cell_index) * FROM matrix_entries
           WHERE layer = 'X' AND (value <> 0 OR isnan(value)))
SELECT dataset_id, sample_id, cell_index, list(gene_index ORDER BY gene_index) AS indices,
       list(value ORDER BY gene_index) AS "values"
FROM e GROUP BY ALL
"""


def export_layout(spark: SparkSession, base_dir: str, convention: str = "anndata", layer: str = "X") -> DataFrame:
    """Each study's matrix in an object convention: packed major-axis rows and minor-axis names."""
    t = RawTables(spark, base_dir)
    return M.export_layout(t.entries, t.barcodes, t.features, convention, layer)


def import_layout(spark: SparkSession, base_dir: str, convention: str = "loom") -> DataFrame:
    """Long entries rebuilt from a study's tables in an object convention (exported from the raw tables)."""
    t = RawTables(spark, base_dir)
    return M.import_layout(M.export_layout(t.entries, t.barcodes, t.features, convention), convention)
