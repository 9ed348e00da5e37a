"""Build small raw-table folders from hand-written rows, for boundary tests."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

from cellforge.sources.tables import SCHEMAS


def write_tables(spark: SparkSession, tables: dict[str, list[tuple]]) -> str:
    """Write each given table (rows in schema order) and empty copies of the rest; return the folder."""
    folder = tempfile.mkdtemp(prefix="cellforge-test-")
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def entry(ds, sample, gene, cell, value, layer="X"):
    return (ds, sample, layer, gene, cell, float(value))


def barcodes(ds, sample, n, prefix="AAAC"):
    return [(ds, sample, i, f"{prefix}{i:012d}-1", None) for i in range(1, n + 1)]


def features(ds, names, ids=None):
    return [(ds, i + 1, (ids[i] if ids else f"ID{i + 1}"), n, "Gene Expression") for i, n in enumerate(names)]
