"""cellforge: single-cell RNA-seq ingest, quality control and curation as Spark jobs.

Count matrices are long tables (one row per stored entry) keyed by study,
sample, cell and gene, so one job handles any number of studies. Every
operator is a plain function over DataFrames; the job entry points take a
SparkSession and the folder holding the raw Parquet tables.
"""

__version__ = "0.1.0"
