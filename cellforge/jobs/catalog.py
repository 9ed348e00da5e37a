"""Catalog jobs: snapshot, summaries, flattening, tree expansion, facet searches and download plans.

Snapshots and reports are stored under ``out_dir``, or in a new folder under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.operators import catalog as C
from cellforge.plans.storage import table_folder, write_report, write_version
from cellforge.sources.tables import RawTables

# Default wanted values of each search, as a user of the catalogs would start.
SUBSTRING_DEFAULTS = {"body_parts": ["lung", "brain"], "diseases": ["carcinoma"], "organisms": ["homo sapiens"]}
EXACT_DEFAULTS = {"body_parts": ["brain"], "organisms": ["homo sapiens"]}
TOKEN_DEFAULTS = {"organisms": ["homo sapiens"], "body_parts": ["lung", "blood"], "sexes": ["female"]}
NESTED_DEFAULTS = {"organisms": ["homo sapiens"], "sexes": ["male"], "diseases": ["normal"]}
UNMATCHED_DEFAULTS = {"organisms": ["homo sapiens", "danio rerio", "felis catus"], "body_parts": ["lung", "gill"]}


def _entries(spark, base_dir) -> DataFrame:
    return RawTables(spark, base_dir).portal_entries


def build_catalog_index(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deduplicated catalog with parsed cell counts and tokenised facets, stored as the next snapshot."""
    return write_version(C.build_catalog_index(_entries(spark, base_dir)), table_folder(spark, "catalog_index", out_dir))


def cell_count_range(spark: SparkSession, base_dir: str, lo: int | None = 1000, hi: int | None = 100_000
                     ) -> DataFrame:
    """Catalog entries with a cell count strictly inside (lo, hi)."""
    return C.cell_count_range(C.build_catalog_index(_entries(spark, base_dir)), lo, hi)


def facet_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facet value frequencies per portal, most frequent first."""
    return C.facet_counts(C.build_catalog_index(_entries(spark, base_dir)))


def facet_cross_counts(spark: SparkSession, base_dir: str, facets: list[str] | None = None) -> DataFrame:
    """Census datasets per combination of facet values."""
    return C.facet_cross_counts(C.build_catalog_index(_entries(spark, base_dir)), facets)


def sample_cell_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each atlas sample's cell types in first-seen order."""
    return C.sample_cell_types(_entries(spark, base_dir))


def normalize_catalog_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised catalog spellings."""
    return C.normalize_catalog_values(_entries(spark, base_dir))


def flatten_census_datasets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Census datasets as display rows."""
    return C.flatten_census_datasets(_entries(spark, base_dir))


def flatten_projects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Project records as text rows per catalog."""
    return C.flatten_projects(_entries(spark, base_dir))


def dedupe_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """First listing of each project across catalogs."""
    return C.dedupe_first(_entries(spark, base_dir))


def union_catalogs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Census and project rows stacked by column name."""
    return C.union_catalogs(_entries(spark, base_dir))


def expand_collections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leaf datasets of the cell-browser collection tree."""
    return C.expand_collections(_entries(spark, base_dir))


def inherit_parent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nested browser leaves with facets inherited from their top-level collection."""
    return C.inherit_parent(_entries(spark, base_dir))


def enrich_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Browser leaves with file names, matrix kind and descriptive text."""
    return C.enrich_catalog(_entries(spark, base_dir))


def celltype_composition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cell-type composition of each browser leaf."""
    return C.celltype_composition(_entries(spark, base_dir))


def facet_filter_substring(spark: SparkSession, base_dir: str, wanted: dict | None = None, out_dir: str | None = None) -> DataFrame:
    """Browser leaves whose facets contain any wanted text; texts that no leaf contains are reported."""
    leaves, wanted = C.inherit_parent(_entries(spark, base_dir)), wanted or SUBSTRING_DEFAULTS
    write_report(C.unmatched_substrings(leaves, wanted), "facet_filter_substring", out_dir)
    return C.facet_filter_substring(leaves, wanted)


def facet_filter_exact(spark: SparkSession, base_dir: str, wanted: dict | None = None) -> DataFrame:
    """Browser leaves whose facet elements equal a wanted value."""
    return C.facet_filter_exact(C.inherit_parent(_entries(spark, base_dir)), wanted or EXACT_DEFAULTS)


def facet_filter_tokens(spark: SparkSession, base_dir: str, wanted: dict | None = None) -> DataFrame:
    """Census datasets selected by facet tokens."""
    return C.facet_filter_tokens(_entries(spark, base_dir), wanted or TOKEN_DEFAULTS)


def facet_filter_nested(spark: SparkSession, base_dir: str, wanted: dict | None = None) -> DataFrame:
    """Project entries selected by nested facet tokens."""
    return C.facet_filter_nested(_entries(spark, base_dir), wanted or NESTED_DEFAULTS)


def unmatched_filter_values(spark: SparkSession, base_dir: str, wanted: dict | None = None) -> DataFrame:
    """Requested census facet values that match no entry."""
    return C.unmatched_filter_values(_entries(spark, base_dir), wanted or UNMATCHED_DEFAULTS)


def facet_filter_cascade(spark: SparkSession, base_dir: str, species=("Homo sapiens",), protocol=("Smart-seq2",),
                         tissue=("lung",)) -> DataFrame:
    """Atlas samples by species, protocol and tissue with per-step fallback."""
    return C.facet_filter_cascade(_entries(spark, base_dir), species, protocol, tissue)


def composition_filter(spark: SparkSession, base_dir: str, sra=None, srs=None, species=("Mus musculus",),
                       protocol=("Smart-seq2",), tissue=None) -> DataFrame:
    """Cluster composition of atlas samples matching all given lists."""
    return C.composition_filter(_entries(spark, base_dir), sra, srs, species, protocol, tissue)


def asset_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Census download plan with safe, unique file names."""
    return C.asset_plan(_entries(spark, base_dir))


def find_datasets_to_download(spark: SparkSession, base_dir: str, wanted: dict | None = None,
                              lo: int = 1000, hi: int = 100_000) -> DataFrame:
    """Download plan of census datasets selected by facets and a cell-count range."""
    entries = _entries(spark, base_dir)
    chosen = C.facet_filter_tokens(entries, wanted or TOKEN_DEFAULTS)
    counts = C.build_catalog_index(entries).where(F.col("portal") == "census")
    in_range = C.cell_count_range(counts, lo, hi).select("entry_id")
    return C.asset_plan(entries).join(chosen.join(in_range, "entry_id"), "entry_id", "left_semi")


def project_file_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Project object-file download rows, one per url."""
    return C.project_file_plan(_entries(spark, base_dir))


def record_files(spark: SparkSession, base_dir: str, extensions=("rds", "rdata", "h5ad")) -> DataFrame:
    """Files of open repository records with wanted extensions."""
    return C.record_files(_entries(spark, base_dir), list(extensions) if extensions is not None else None)


_LATEST = """(SELECT * FROM portal_entries QUALIFY row_number() OVER (PARTITION BY portal, entry_id, catalog
              ORDER BY crawled_at DESC, page, page_pos) = 1)"""

SAMPLE_CELL_TYPES_SQL = f"""
SELECT entry_id, split_part(entry_id, '_', 1) AS sra,
       CASE WHEN strpos(entry_id, '_') > 0 THEN substr(entry_id, strpos(entry_id, '_') + 1) END AS srs,
       coalesce((SELECT nullif(string_agg(t, ', ' ORDER BY p), '') FROM
                 (SELECT t, min(p) AS p FROM (SELECT unnest(list_transform(composition, lambda x: x.cell_type)) AS t,
                                                      generate_subscripts(composition, 1) AS p) WHERE t IS NOT NULL
                  GROUP BY t)), 'None') AS cell_types
FROM {_LATEST} WHERE portal = 'atlas'
"""

DEDUPE_FIRST_SQL = """
SELECT entry_id, catalog, page, page_pos FROM portal_entries
WHERE portal = 'projects' AND NOT coalesce(internal, false)
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY catalog NULLS FIRST, page, page_pos, crawled_at) = 1
"""

FACET_FILTER_CASCADE_SQL = f"""
WITH r AS (SELECT entry_id, organisms[1] AS species, assays[1] AS protocol, body_parts[1] AS tissue,
                  CASE WHEN regexp_matches(trim(replace(cell_count, ',', '')), '^[0-9]+$')
                       THEN trim(replace(cell_count, ',', ''))::BIGINT END AS cells
           FROM {_LATEST} WHERE portal = 'atlas'),
s1 AS (SELECT * FROM r WHERE NOT EXISTS (SELECT 1 FROM r WHERE species = 'Homo sapiens') OR species = 'Homo sapiens'),
s2 AS (SELECT * FROM s1 WHERE NOT EXISTS (SELECT 1 FROM s1 WHERE protocol = 'Smart-seq2') OR protocol = 'Smart-seq2'),
s3 AS (SELECT * FROM s2 WHERE NOT EXISTS (SELECT 1 FROM s2 WHERE tissue = 'lung') OR tissue = 'lung')
SELECT entry_id, species, protocol, tissue, cells FROM s3
"""

CELL_COUNT_RANGE_SQL = """
WITH k AS (SELECT * FROM portal_entries WHERE NOT coalesce(internal, false)
           QUALIFY row_number() OVER (PARTITION BY portal, entry_id
                                      ORDER BY crawled_at DESC, catalog NULLS FIRST, page, page_pos) = 1),
c AS (SELECT portal, entry_id, CASE WHEN regexp_matches(trim(replace(cell_count, ',', '')), '^[0-9]+$')
                                    THEN trim(replace(cell_count, ',', ''))::BIGINT END AS cell_count FROM k)
SELECT * FROM c WHERE cell_count > 1000 AND cell_count < 100000
"""

FACET_FILTER_TOKENS_SQL = f"""
WITH r AS (SELECT entry_id,
  list_filter(list_transform(flatten(list_transform(coalesce(organisms, []), lambda e: string_split(coalesce(e, ''), ', '))),
              lambda t: lower(trim(t))), lambda t: t <> '') AS o,
  list_filter(list_transform(flatten(list_transform(coalesce(body_parts, []), lambda e: string_split(coalesce(e, ''), ', '))),
              lambda t: lower(trim(t))), lambda t: t <> '') AS b,
  list_filter(list_transform(flatten(list_transform(coalesce(sexes, []), lambda e: string_split(coalesce(e, ''), ', '))),
              lambda t: lower(trim(t))), lambda t: t <> '') AS s
  FROM {_LATEST} WHERE portal = 'census'),
f AS (SELECT *, list_has_any(o, ['homo sapiens']) AS po, list_has_any(b, ['lung', 'blood']) AS pb,
             list_has_any(s, ['female']) AS ps FROM r)
SELECT DISTINCT entry_id FROM f
WHERE (po OR NOT (SELECT bool_or(po) FROM f)) AND (pb OR NOT (SELECT bool_or(pb) FROM f))
  AND (ps OR NOT (SELECT bool_or(ps) FROM f))
"""


def attach_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Atlas clusters labelled with cell type, sample, tissue and species; no-SRS samples kept whole."""
    return C.attach_clusters(_entries(spark, base_dir))


def filter_cell_types(spark: SparkSession, base_dir: str, cell_types=("All",)) -> DataFrame:
    """Atlas clusters of wanted cell types, 'Unknown' and 'None' turned into null."""
    return C.filter_cell_types(C.attach_clusters(_entries(spark, base_dir)), list(cell_types))
