"""Sequencing-read jobs: read lengths, read roles, layouts and alignment-to-read conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellforge.operators import reads as R
from cellforge.sources.tables import RawTables


def fastq_read_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read length of each FASTQ file from its first 2,500 records."""
    return R.fastq_read_length(RawTables(spark, base_dir).read_records)


def assign_read_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Index, barcode and cDNA roles of each droplet run's read files, with standard names."""
    return R.assign_read_roles(R.fastq_read_length(RawTables(spark, base_dir).read_records))


def detect_paired(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each alignment file is paired-end."""
    return R.detect_paired(RawTables(spark, base_dir).read_records)


def alignments_to_reads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read pairs restored from alignment records."""
    return R.alignments_to_reads(RawTables(spark, base_dir).read_records)


def prepare_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Layout of each sequencing run before alignment."""
    return R.prepare_runs(RawTables(spark, base_dir).read_records)


FASTQ_READ_LENGTH_SQL = """
SELECT run_id, file_name, max(length(seq))::INTEGER AS read_length FROM read_records
WHERE flag IS NULL AND read_pos <= 2500 GROUP BY ALL
"""

ALIGNMENTS_TO_READS_SQL = """
WITH a AS (SELECT DISTINCT file_name, name, flag, seq, qual, read_pos FROM read_records
           WHERE flag IS NOT NULL AND flag & 256 = 0 AND flag & 2048 = 0 AND (flag & 64 <> 0 OR flag & 128 <> 0)),
m AS (SELECT file_name, name, CASE WHEN flag & 64 <> 0 THEN 1 ELSE 2 END AS mate,
             CASE WHEN flag & 16 <> 0 THEN reverse(translate(seq, 'ACGT', 'TGCA')) ELSE seq END AS seq,
             CASE WHEN flag & 16 <> 0 THEN reverse(qual) ELSE qual END AS qual FROM a),
g AS (SELECT file_name, name FROM m GROUP BY ALL
      HAVING count(*) FILTER (WHERE mate = 1) = 1 AND count(*) FILTER (WHERE mate = 2) = 1)
SELECT m.* FROM m SEMI JOIN g USING (file_name, name)
"""
