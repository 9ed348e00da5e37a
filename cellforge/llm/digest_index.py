"""Exact duplicates by a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest, so each new batch meets it in a sort-merge anti-join without
moving the index, and only digests that it lacks are appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.llm.common import ascii_lower, documents, partitions, work_folder
from cellforge.session import stage_table


class DigestIndex:
    """Digests of all texts seen so far, each with the id of the document that keeps the text.

    ``location`` is a folder that outlives the session; opening it again needs the same ``buckets``. Two batches must not
    be added at the same time.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int) -> None:
        self.spark, self.buckets = spark, buckets
        self.name = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {self.name} (digest BINARY, keep_id BIGINT) USING PARQUET "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'"
        )

    def table(self) -> DataFrame:
        return self.spark.table(self.name)

    def add(self, batch: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
        """Add a batch and tell for each of its rows which document keeps the text.

        Texts are equal when identical after lower-casing A-Z. A text that an earlier batch brought stays with the document
        that keeps it; among equal texts new in this batch the largest id stays. Returns doc_id, keep_id, group_size (equal
        texts in this batch), kept, text_sha256. A null text counts as empty. Rows that repeat an id with its text share one
        fate; a row without an id is kept only if no row of its text has one. Other columns of the batch are not read, and
        an empty batch gives no rows.
        """
        text = ascii_lower(F.coalesce(F.col(text_column), F.lit("")))
        digests = stage_table(batch.select(F.col(id_column).cast("bigint").alias("doc_id"), F.unhex(F.sha2(text, 256)).alias("digest")))
        groups = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        fresh = groups.select("digest", "keep_id").hint("merge").join(self.table(), "digest", "left_anti")
        fresh.repartition(self.buckets, "digest").select("digest", "keep_id").write.insertInto(self.name)
        keepers = stage_table(self.table().join(groups.select("digest", "group_size").hint("merge"), "digest"))
        return digests.join(keepers.hint("merge"), "digest").select(
            "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as the first batch of a new index: which one keeps each text, and how many share it."""
    return DigestIndex(spark, work_folder(spark, "digest_index"), partitions(spark)).add(documents(spark, base_dir))
