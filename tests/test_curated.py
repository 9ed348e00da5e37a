"""Stored QC'd counts, metadata strays, registration of curated studies and expression by cell type."""

import duckdb
import pytest

from cellforge.jobs import matrix, qc
from cellforge.operators.qc import QcThresholds
from cellforge.plans import qc_run
from compare import assert_same


@pytest.fixture(scope="module")
def checked(spark, sf001, tmp_path_factory):
    """The folder of a QC run, its cells and its counts."""
    out = str(tmp_path_factory.mktemp("qc"))
    return out, qc.qc_cells(spark, sf001).toPandas(), qc_run.qc_clean_matrix(spark, sf001, out).toPandas()


def test_stored_counts_add_up_to_the_cells_totals(checked):
    _, cells, counts = checked
    assert len(counts) and not counts.duplicated(["dataset_id", "cell_id", "ensembl_id"]).any() and (counts["count"] != 0).all()
    sums = counts.groupby(["dataset_id", "cell_id"])["count"].agg(total="sum", n=lambda c: (c > 0).sum())
    want = cells.set_index(["dataset_id", "cell_id"])[["total_counts", "n_features"]]
    assert sums.sort_index().values.tolist() == want[want["total_counts"] > 0].sort_index().values.tolist()


def test_a_stricter_run_leaves_no_old_counts(spark, sf001, checked):
    assert qc_run.qc_clean_matrix(spark, sf001, checked[0], QcThresholds(min_genes=10**6)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_strays_match_reference_sql_and_the_verdict(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    strays = matrix.metadata_strays(spark, base)
    assert_same(strays, base, matrix.METADATA_STRAYS_SQL)
    attached = {r["dataset_id"] for r in matrix.attach_metadata(spark, base).where("attached").select("dataset_id").distinct().collect()}
    assert not attached & {r["dataset_id"] for r in strays.collect()}
