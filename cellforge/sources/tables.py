"""Fixed-schema readers for the raw single-cell landing tables.

Each table is one Parquet dataset under a base folder (``<base>/<name>.parquet``).
Reading with an explicit schema keeps jobs stable when a file carries extra or
reordered columns, and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_B = T.BooleanType()
_TS = T.TimestampType()
_SA = T.ArrayType(_S)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "studies": _schema(
        ("source_id", _S), ("file_type", _S), ("meta_file_pattern", _S), ("manual_download_dir", _S),
        ("data_type", _S), ("species", _S), ("diseases", _S), ("tissue_type", _S), ("has_raw_data", _S),
        ("library_protocol", _S), ("pubmed_id", _S), ("publication_title", _S), ("has_disease_status", _S),
        ("has_cell_type", _S), ("has_gender", _S), ("has_age", _S),
    ),
    "matrix_entries": _schema(
        ("dataset_id", _S), ("sample_id", _S), ("layer", _S), ("gene_index", _L), ("cell_index", _L), ("value", _D),
    ),
    "cell_barcodes": _schema(("dataset_id", _S), ("sample_id", _S), ("line_no", _L), ("barcode", _S), ("extra", _S)),
    "gene_features": _schema(
        ("dataset_id", _S), ("line_no", _L), ("feature_id", _S), ("symbol", _S), ("feature_type", _S),
    ),
    "cell_annotations": _schema(("dataset_id", _S), ("cell_name", _S), ("attrs", T.MapType(_S, _S))),
    "symbol_hits": _schema(("species", _S), ("symbol", _S), ("hit_rank", _I), ("ensembl_id", _S)),
    "mito_ids": _schema(("species", _S), ("ensembl_id", _S)),
    "ontology_terms": _schema(("ontology", _S), ("ontology_id", _S), ("name", _S), ("synonyms", _SA)),
    "portal_entries": _schema(
        ("entry_id", _S), ("portal", _S), ("catalog", _S), ("internal", _B), ("page", _I), ("page_pos", _I),
        ("name", _S), ("is_collection", _B), ("short_label", _S), ("title", _S), ("description", _S),
        ("cell_count", _S), ("organisms", _SA), ("body_parts", _SA), ("diseases", _SA), ("projects", _SA),
        ("assays", _SA), ("sexes", _SA), ("cell_types", _SA), ("dev_stages", _SA), ("suspension_types", _SA),
        ("tags", _SA),
        ("composition", T.ArrayType(_schema(("cluster", _S), ("cell_type", _S), ("cells", _S)))),
        ("assets", T.ArrayType(_schema(("filetype", _S), ("url", _S), ("name", _S), ("checksum", _S)))),
        ("doi", _S), ("access_right", _S), ("license", _S), ("updated_at", _TS), ("crawled_at", _TS),
    ),
    "sample_records": _schema(
        ("gsm_id", _S), ("series_id", _S), ("platform_id", _S), ("title", _S), ("source_name", _S),
        ("description", _S), ("characteristics", _SA), ("organism", _S), ("molecule", _S),
        ("library_strategy", _S), ("extract_protocol", _S), ("data_processing", _S),
        ("supplementary_files", _S), ("pubmed_ids", _S), ("submitted_at", _TS),
        ("runs", T.ArrayType(_schema(("experiment", _S), ("run", _S)))),
    ),
    "file_listing": _schema(
        ("dataset_id", _S), ("path", _S), ("size", _L), ("modified_at", _TS), ("md5", _S), ("stage", _S),
        ("status", _S), ("attempt", _I),
    ),
    "read_records": _schema(
        ("run_id", _S), ("file_name", _S), ("read_pos", _L), ("name", _S), ("seq", _S), ("qual", _S), ("flag", _I),
    ),
    "catalog_studies": _schema(("entry_id", _S), ("portal", _S), ("dataset_id", _S)),
    "landed_text": _schema(("dataset_id", _S), ("path", _S), ("line_no", _L), ("text", _S)),
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class RawTables:
    """Lazy accessors for every raw table under one base folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def studies(self) -> DataFrame:
        return self.read("studies")

    @cached_property
    def entries(self) -> DataFrame:
        return self.read("matrix_entries")

    @cached_property
    def barcodes(self) -> DataFrame:
        return self.read("cell_barcodes")

    @cached_property
    def features(self) -> DataFrame:
        return self.read("gene_features")

    @cached_property
    def annotations(self) -> DataFrame:
        return self.read("cell_annotations")

    @cached_property
    def symbol_hits(self) -> DataFrame:
        return self.read("symbol_hits")

    @cached_property
    def mito_ids(self) -> DataFrame:
        return self.read("mito_ids")

    @cached_property
    def ontology_terms(self) -> DataFrame:
        return self.read("ontology_terms")

    @cached_property
    def portal_entries(self) -> DataFrame:
        return self.read("portal_entries")

    @cached_property
    def sample_records(self) -> DataFrame:
        return self.read("sample_records")

    @cached_property
    def file_listing(self) -> DataFrame:
        return self.read("file_listing")

    @cached_property
    def read_records(self) -> DataFrame:
        return self.read("read_records")

    @cached_property
    def catalog_studies(self) -> DataFrame:
        return self.read("catalog_studies")

    @cached_property
    def landed_text(self) -> DataFrame:
        return self.read("landed_text")
