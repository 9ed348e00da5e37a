"""Column expressions and small helpers that the text operators share."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.session import ensure_checkpoint_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The table of documents in a folder of Parquet tables."""
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else; plain ASCII texts take the faster built-in."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under the session's shared checkpoint folder."""
    return os.path.join(ensure_checkpoint_dir(spark), name, uuid.uuid4().hex)


def partitions(spark: SparkSession) -> int:
    """How many partitions the session gives a shuffle."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def tokenizer_text(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """A tokenizer file's text, from ``folder`` or else the folder that TOKENIZER_DIR names. Only the driver reads it."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
