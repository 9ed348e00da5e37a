from pyspark.sql import functions as F
from cellforge.operators import matrix as M
from cellforge.operators import parts as P
from tables import barcodes, entry, features, write_tables
from cellforge.sources.tables import RawTables


def tables(spark):
    """Made-up entries of two studies, one of them stored twice."""
    rows = [entry(d, "S", g, c, g * c) for d in ("A", "B") for c in range(1, 41) for g in range(1, 6)]
    folder = write_tables(spark, {
        "matrix_entries": [*rows, rows[0]], "cell_barcodes": [b for d in ("A", "B") for b in barcodes(d, "S", 40)],
        "gene_features": [f for d in ("A", "B") for f in features(d, [f"{d}{g}" for g in range(1, 6)])]})
    return RawTables(spark, folder)


def test_labels_come_to_the_entries(spark, monkeypatch):
    """However small the tables that may be broadcast, only the scan's rows are dealt out, and once."""
    monkeypatch.setattr(P, "TASK_ENTRIES", 40)
    t, before = tables(spark), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    labelled = M.label_entries(t.entries, t.barcodes, t.features)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = labelled._jdf.queryExecution().executedPlan().toString()
        rows = labelled.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "gene_index" in line]
    assert not moved
    assert sorted((r.dataset_id, r.gene_name, int(r.value)) for r in rows) == sorted(
        (d, f"{d}{g}", g * c) for d in ("A", "B") for c in range(1, 41) for g in range(1, 6))


def test_tasks_follow_the_entries(spark):
    t = tables(spark)
    parts = P.Parts(t.entries, 20)
    sizes = parts.distinct(t.entries).groupBy(F.spark_partition_id()).count().collect()
    assert parts.tasks == 21 and sum(r["count"] for r in sizes) == 400 and max(r["count"] for r in sizes) < 80
