"""From raw documents to token ids: quality filter, line and near-duplicate removal, decontamination, encoding.

Each stage takes the session, the documents left so far and the folder of the other tables, and returns a DataFrame. Stages are
written as Parquet in between, so a lost machine costs one stage at most.

No stage fails on null or empty texts, repeated rows, empty tables or further columns. Documents without words share nothing with
others, so only the quality filter can drop them; rows that repeat an id are judged alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.llm.checked_bpe import encode_and_decode
from cellforge.llm.common import documents, tokenizer_text
from cellforge.llm.decontaminate import find_benchmark_passages
from cellforge.llm.line_chunks import drop_repeated_chunks
from cellforge.llm.quality import fit_quality, keep_good
from cellforge.llm.shingle_join import similar_documents
from cellforge.session import stage_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents that a model fitted on the quality labels rejects."""
    return keep_good(docs, fit_quality(docs, spark.read.parquet(f"{base_dir}/labels.parquet")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut multi-line chunks that another document keeps; the recorded length follows the text."""
    cut = drop_repeated_chunks(docs)
    if "n_chars" not in docs.columns:
        return cut.select(docs.columns)
    length = F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of near duplicates, keep the document with the smallest id."""
    others = similar_documents(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    found = find_benchmark_passages(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of each document (little-endian unsigned 32-bit integers), and the text that they decode to."""
    return encode_and_decode(docs, tokenizer_text())


STAGES = [
    ("quality", keep_good_documents),
    ("lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = documents(spark, base_dir)
    for _, stage in STAGES[:-1]:
        docs = stage_table(stage(spark, docs, base_dir))
    return STAGES[-1][1](spark, docs, base_dir)
