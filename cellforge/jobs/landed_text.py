"""Jobs over the lines of landed text files: cell metadata, series matrices, catalog pages and reads.

What a job can't use goes into a table of rejects in a new folder under ``out_dir``, or under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellforge.operators import landed_text as L
from cellforge.plans.storage import StudyStore, fresh_work_dir, write_report
from cellforge.session import stage_table
from cellforge.sources.tables import RawTables


def read_cell_metadata(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cells and their attributes from every metadata file that the manifest's patterns name."""
    tables = RawTables(spark, base_dir)
    rows, missing = L.read_cell_metadata(tables.landed_text, tables.studies)
    write_report(missing, "read_cell_metadata", out_dir)
    return rows


def read_series_matrix(spark: SparkSession, base_dir: str, platform: str | None = None) -> DataFrame:
    """Samples of all series matrix files, or of one platform, which must occur."""
    rows = L.read_series_matrix(RawTables(spark, base_dir).landed_text)
    if platform is None:
        return rows
    rows = rows.where(rows["platform_id"] == platform)
    if rows.isEmpty():
        raise ValueError(f"no series matrix is of platform {platform}")
    return rows


def read_series_expression(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Expression values of all series matrix files; those without counts are reported, as other files must be read for them."""
    rows, without = L.read_series_expression(RawTables(spark, base_dir).landed_text)
    write_report(without, "read_series_expression", out_dir)
    return rows


def read_catalog_pages(spark: SparkSession, base_dir: str, catalogs: list[str] | None = None, out_dir: str | None = None) -> DataFrame:
    """Projects on the saved pages of the public catalogs."""
    rows, broken = L.read_catalog_pages(RawTables(spark, base_dir).landed_text, catalogs)
    write_report(broken, "read_catalog_pages", out_dir)
    return rows


def read_fastq(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reads of all landed FASTQ files."""
    rows, damaged = L.read_fastq(RawTables(spark, base_dir).landed_text)
    write_report(damaged, "read_fastq", out_dir)
    return rows


def read_file_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """What decides whether each read file can be aligned, over the registered reads and the landed FASTQ text."""
    tables = RawTables(spark, base_dir)
    landed, damaged = L.read_fastq(tables.landed_text)
    write_report(damaged, "read_file_report", out_dir)
    columns = ["run_id", "file_name", "name", "seq", "qual"]
    return L.read_file_report(tables.read_records.where("flag is null").select(columns).union(landed.select(columns)), damaged)


def ingest_bulk_studies(spark: SparkSession, base_dir: str, condition: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Load the counts in series matrix files, store them with their samples by series, and return them with each sample's condition.

    A re-run on the same ``out_dir`` replaces all that is stored of the series whose files have landed.
    """
    lines, root = RawTables(spark, base_dir).landed_text, out_dir or fresh_work_dir(spark, "bulk")
    counts, samples, rejects = L.bulk_counts(lines, condition)
    samples = stage_table(samples)
    store = StudyStore(spark, root)
    key = ["dataset_id", "path", "gsm_id"]
    store.replace({"samples": samples, "counts": counts.join(samples.select(key), ["path", "gsm_id"]), "rejects": rejects}, L.series_lines(lines))
    stored, told = store.read("counts"), store.read("samples")
    columns = ["series_id", "platform_id", "gsm_id", "gene_id", "count", "condition"]
    if stored is None or told is None:
        return spark.createDataFrame([], "series_id string, platform_id string, gsm_id string, gene_id string, count bigint, condition string")
    landed = L.series_lines(lines).select("dataset_id").distinct()
    return stored.join(told, key).join(landed, "dataset_id", "left_semi").select(columns)
