"""Operators over sequencing read records (FASTQ files and alignment files as tables).

Each record carries its file, 1-based position and, for alignments, the flag
bits. All work is grouping by file, run or read name; nothing needs per-row
Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FASTQ_HEAD_RECORDS = 2_500  # records read to measure a FASTQ file's read length
BAM_HEAD_RECORDS = 100_000  # records read to tell paired from single-end alignments
INDEX_READ_LENGTHS = [8, 10]
BARCODE_READ_LENGTHS = [26, 28]
# Alignment flag bits.
FLAG_PAIRED, FLAG_REVERSE, FLAG_MATE1, FLAG_MATE2 = 1, 16, 64, 128
FLAG_SECONDARY, FLAG_SUPPLEMENTARY = 256, 2048
DROPLET_NAME = r"_S[0-9]+_L[0-9]{3}_R[12]_[0-9]{3}"


def _bit(flag: str, bit: int):
    return (F.col(flag).bitwiseAND(F.lit(bit))) != 0


def fastq_read_length(reads: DataFrame, head: int = FASTQ_HEAD_RECORDS) -> DataFrame:
    """Longest sequence among each FASTQ file's first ``head`` records."""
    fq = reads.where(F.col("flag").isNull() & (F.col("read_pos") <= head))
    return fq.groupBy("run_id", "file_name").agg(F.max(F.length("seq")).cast("int").alias("read_length"))


def assign_read_roles(lengths: DataFrame) -> DataFrame:
    """Index (I1), barcode (R1) and cDNA (R2) roles of a droplet run's files, from read lengths."""
    is_index = F.col("read_length").isin(INDEX_READ_LENGTHS)
    runs = lengths.withColumn("is_index", is_index)
    w = Window.partitionBy("run_id", "is_index").orderBy("file_name")
    runs = runs.withColumn("nonidx_pos", F.when(~F.col("is_index"), F.row_number().over(w)))
    per_run = runs.groupBy("run_id").agg(
        F.count_if(~F.col("is_index")).alias("n_nonidx"),
        F.count_if(~F.col("is_index") & F.col("read_length").isin(BARCODE_READ_LENGTHS)).alias("n_bc"),
        F.min(F.when(~F.col("is_index") & F.col("read_length").isin(BARCODE_READ_LENGTHS), F.col("file_name")))
        .alias("bc_file"),
    )
    runs = runs.join(per_run, "run_id")
    guessed = F.col("n_bc") != 1
    r1_file = F.when(guessed, F.lit(None)).otherwise(F.col("bc_file"))
    # R1: the single barcode-length file, else the first non-index file.
    is_r1 = F.when(guessed, F.col("nonidx_pos") == 1).otherwise(F.col("file_name") == r1_file)
    runs = runs.withColumn("is_r1", F.coalesce(is_r1, F.lit(False)) & ~F.col("is_index"))
    # R2: the first non-index file that is not R1.
    w2 = Window.partitionBy("run_id").orderBy(F.col("is_index"), F.col("is_r1"), F.col("file_name"))
    runs = runs.withColumn("rest_pos", F.when(~F.col("is_index") & ~F.col("is_r1"), F.row_number().over(w2)))
    enough = F.col("n_nonidx") >= 2
    role = (F.when(~enough, F.lit(None))
            .when(F.col("is_index"), "I1").when(F.col("is_r1"), "R1")
            .when(F.col("rest_pos") == F.min("rest_pos").over(Window.partitionBy("run_id")), "R2"))
    out = runs.withColumn("role", role)
    return out.select(
        "run_id", "file_name", "read_length", "role",
        F.when(F.col("role").isNotNull(), F.concat("run_id", F.lit("_S1_L001_"), "role", F.lit("_001.fastq.gz")))
        .alias("new_name"),
        F.when(enough, guessed).alias("guessed"),
    )


def detect_paired(reads: DataFrame, head: int = BAM_HEAD_RECORDS) -> DataFrame:
    """Whether each alignment file holds paired reads, from its first ``head`` records."""
    aln = reads.where(F.col("flag").isNotNull())
    return aln.groupBy("run_id", "file_name").agg(
        F.coalesce(F.bool_or(F.when(F.col("read_pos") <= head, _bit("flag", FLAG_PAIRED))), F.lit(False))
        .alias("paired"))


def reverse_complement(seq):
    return F.reverse(F.translate(seq, "ACGT", "TGCA"))


def alignments_to_reads(reads: DataFrame) -> DataFrame:
    """Read pairs from alignment records: mates matched by name, secondary records skipped, strands restored."""
    aln = reads.where(F.col("flag").isNotNull() & ~_bit("flag", FLAG_SECONDARY) & ~_bit("flag", FLAG_SUPPLEMENTARY))
    mate = F.when(_bit("flag", FLAG_MATE1), 1).when(_bit("flag", FLAG_MATE2), 2)
    aln = aln.withColumn("mate", mate).where(F.col("mate").isNotNull())
    rev = _bit("flag", FLAG_REVERSE)
    aln = aln.select(
        "file_name", "name", "mate",
        F.when(rev, reverse_complement(F.col("seq"))).otherwise(F.col("seq")).alias("seq"),
        F.when(rev, F.reverse("qual")).otherwise(F.col("qual")).alias("qual"),
    )
    pairs = aln.groupBy("file_name", "name").agg(
        F.count_if(F.col("mate") == 1).alias("n1"), F.count_if(F.col("mate") == 2).alias("n2"))
    good = pairs.where((F.col("n1") == 1) & (F.col("n2") == 1)).select("file_name", "name")
    return aln.join(good, ["file_name", "name"], "left_semi")


def prepare_runs(reads: DataFrame, head: int = BAM_HEAD_RECORDS) -> DataFrame:
    """Per run: file count and layout (aligned, droplet, paired, single or not ready)."""
    files = reads.select("run_id", "file_name").distinct()
    f, r = F.col("file_name"), F.col("run_id")
    per = files.groupBy("run_id").agg(
        F.count("*").alias("n_files"),
        F.count_if(f.endswith(".bam")).alias("bam"),
        F.count_if(f.contains("_R1_") & f.rlike(DROPLET_NAME)).alias("r1"),
        F.count_if(f.contains("_R2_") & f.rlike(DROPLET_NAME)).alias("r2"),
        F.count_if(f.endswith("_1.fastq.gz")).alias("m1"),
        F.count_if(f.endswith("_2.fastq.gz")).alias("m2"),
        F.count_if(f == F.concat(r, F.lit(".fastq.gz"))).alias("single"),
    )
    layout = (F.when(F.col("bam") > 0, "aligned")
              .when((F.col("r1") > 0) & (F.col("r2") > 0), "droplet")
              .when((F.col("m1") == 1) & (F.col("m2") == 1), "paired")
              .when(F.col("single") == 1, "single")
              .otherwise("not_ready"))
    bam_reads = reads.where(F.col("file_name").endswith(".bam") & (F.col("read_pos") <= head))
    paired = bam_reads.groupBy("run_id").agg(
        F.coalesce(F.bool_or((F.coalesce(F.col("flag"), F.lit(0)).bitwiseAND(F.lit(FLAG_PAIRED))) != 0),
                   F.lit(False)).alias("any_paired"))
    out = per.withColumn("layout", layout).join(paired, "run_id", "left")
    return out.select("run_id", F.col("n_files").cast("bigint"), "layout",
                      F.when(F.col("layout") == "aligned", F.coalesce("any_paired", F.lit(False))).alias("paired"))
