import os
from cellforge.plans.ingest import ingest_studies
from cellforge.plans.publish import publish_registry
from cellforge.plans.run import run_studies
from cellforge.plans.storage import StudyStore


def test_ingest_twice_leaves_same_tables(spark, sf0001, tmp_path):
    out = str(tmp_path / "ingest")
    first = ingest_studies(spark, sf0001, out).collect()
    store = StudyStore(spark, out)
    n1 = {t: store.read(t).count() for t in ["counts", "cells", "genes"]}
    second = ingest_studies(spark, sf0001, out).collect()
    n2 = {t: store.read(t).count() for t in ["counts", "cells", "genes"]}
    assert sorted(first) == sorted(second) and n1 == n2


def test_publish_twice_adds_nothing(spark, sf001, tmp_path):
    reg = str(tmp_path / "registry")
    publish_registry(spark, sf001, reg)
    n1 = [spark.read.parquet(f"{reg}/{t}").count() for t in ["artifacts", "artifact_features", "genes"]]
    publish_registry(spark, sf001, reg)
    n2 = [spark.read.parquet(f"{reg}/{t}").count() for t in ["artifacts", "artifact_features", "genes"]]
    assert n1 == n2 and n1[0] > 0


def test_run_studies_resumes_from_stored_outputs(spark, sf0001, tmp_path):
    work = str(tmp_path / "work")
    full = {r.source_id: (r.last_stage, r.status) for r in run_studies(spark, sf0001, work).collect()}
    resumed = {r.source_id: (r.last_stage, r.status, r.reason)
               for r in run_studies(spark, sf0001, work, start_stage=3).collect()}
    for sid, (stage, status) in full.items():
        assert resumed[sid][0] == stage
        if status == "done":
            assert resumed[sid][1] == "done"
        else:
            assert resumed[sid][2] == "missing_input"
