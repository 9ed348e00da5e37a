"""Re-runs, file names, titles and numbers that reach stored results."""

import datetime

import pytest
from pyspark.sql import functions as F
from cellforge.operators.matrix import _number_text
from cellforge.operators.samples import resolve_runs
from cellforge.plans.storage import StudyStore, fresh_work_dir, write_partitioned
from cellforge.sources.tables import SCHEMAS


def rows(spark, table, *given):
    """Rows of a raw table from dicts; other columns are null."""
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(g.get(f.name) for f in schema) for g in given], schema)


def test_every_run_of_a_sample_has_its_smallest_title(spark):
    run = lambda name: [{"experiment": "X1", "run": name}]
    records = rows(spark, "sample_records", *({"gsm_id": "GSM1", "series_id": "GSE1", "platform_id": "P", "title": t, "runs": run(r)} for t, r in (("b", "R1"), ("a", "R2"))))
    assert {(r["run"], r["title"]) for r in resolve_runs(records)[0].collect()} == {("R1", "a"), ("R2", "a")}


def test_numbers_have_no_exponent(spark):
    values = [1e-7, 0.5, 3.0, 12345678.5, 1.5e-10]
    texts = spark.createDataFrame([(v,) for v in values], "v double").select(_number_text(F.col("v"))).collect()
    assert [t[0] for t in texts] == ["0.0000001", "0.5", "3", "12345678.5", "0.00000000015"]


def test_a_second_run_repeats_no_rejects_and_spreads_a_study(spark):
    folder = fresh_work_dir(spark, "stored")
    rejects = spark.createDataFrame([("GSE1", "no files")], "dataset_id string, reason string")
    store = StudyStore(spark, folder)
    store.replace({"rejects": rejects}, rejects)
    store.replace({"rejects": rejects}, rejects)
    assert store.read("rejects").count() == 1
    cells = spark.range(1000).select(F.lit("GSE1").alias("dataset_id"), "id")
    merge = "spark.sql.adaptive.coalescePartitions.enabled"  # merges partitions as small as these
    spark.conf.set(merge, "false")
    try:
        write_partitioned(cells, f"{folder}/cells")
    finally:
        spark.conf.set(merge, "true")
    stored = spark.read.parquet(f"{folder}/cells")
    assert stored.count() == 1000 and len(stored.inputFiles()) > 1


def test_a_run_replaces_its_studies_and_no_others(spark):
    store = StudyStore(spark, fresh_work_dir(spark, "stored"))
    table = lambda *rows: spark.createDataFrame(rows, "dataset_id string, n int")
    read = lambda: sorted(tuple(r) for r in store.read("cells").select("dataset_id", "n").collect())
    assert store.read("cells") is None
    store.replace({"cells": table(("A", 1), ("A", 2), ("B", 3))}, table(("A", 0), ("B", 0)))
    store.replace({"cells": table(("C", 4))}, table(("A", 0), ("C", 0)))  # A has no rows now
    assert read() == [("B", 3), ("C", 4)]
    broken = table(("B", 5), ("C", 6)).withColumn("n", F.when(F.col("n") == 6, F.raise_error(F.lit("made-up failure")).cast("int")).otherwise(F.col("n")))
    with pytest.raises(Exception, match="made-up failure"):
        store.replace({"cells": broken}, table(("B", 0), ("C", 0)))
    assert read() == [("B", 3), ("C", 4)]
    store.replace({"cells": table(("B", 7))}, table(("B", 0), ("C", 0)))
    assert read() == [("B", 7)]
