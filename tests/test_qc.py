import math

import pytest
from pyspark.sql import functions as F

from cellforge.jobs import qc
from cellforge.operators import qc as Q
from compare import assert_same
from tables import barcodes, entry, features, write_tables


def test_qc_cells_matches_reference_sql(spark, sf001):
    assert_same(qc.qc_cells(spark, sf001), sf001, qc.QC_CELLS_SQL)


def test_qc_sample_summary_matches_reference_sql(spark, sf001):
    assert_same(qc.qc_sample_summary(spark, sf001), sf001, qc.QC_SAMPLE_SUMMARY_SQL)


def test_qc_cells_on_odd_tables(spark, data_root):
    odd = data_root.rstrip("/") + "/odd"
    assert_same(qc.qc_cells(spark, odd), odd, qc.QC_CELLS_SQL)


def test_integral_test_and_layer_choice(spark):
    rows = [
        entry("D1", "S", 1, 1, 0.5), entry("D1", "S", 1, 1, 3.0, "b"), entry("D1", "S", 1, 1, 2.0, "a"),
        entry("D2", "S", 1, 1, 3.0000001), entry("D2", "S", 1, 2, -2.0),
        entry("D3", "S", 1, 1, 2.9999999), entry("D3", "S", 1, 2, float("nan")),
        entry("D4", "S", 1, 1, float("inf")), entry("D4", "S", 1, 2, 0.25, "raw"),
    ]
    base = write_tables(spark, {"matrix_entries": rows})
    got = {r.dataset_id: (r.count_layer, r.layers) for r in qc.pick_count_layer(spark, base).collect()}
    assert got["D1"] == ("a", ["X", "a", "b"])
    assert got["D2"][0] == "X"
    assert got["D3"][0] is None
    assert got["D4"][0] == "X"


def _study(n_cells, genes_per_cell, mito_of=None):
    """A human study whose cell i expresses the first genes_per_cell[i] genes with count 1."""
    names = ["A1BG"] + [f"G{i}" for i in range(1, 400)]
    ids = [f"ENSG{i:011d}" for i in range(400)]
    ents = []
    for c in range(1, n_cells + 1):
        for g in range(1, genes_per_cell[c - 1] + 1):
            ents.append(entry("D", "S1", g, c, 1.0))
    hits = [("human", n, 1, ids[i]) for i, n in enumerate(names)]
    return names, ids, ents, hits


def test_cell_filter_boundary(spark):
    names, ids, ents, hits = _study(2, [199, 200])
    base = write_tables(spark, {"matrix_entries": ents, "cell_barcodes": barcodes("D", "S1", 2),
                                "gene_features": features("D", names, ids), "symbol_hits": hits})
    kept = qc.filter_cells(spark, base).collect()
    assert [r.n_genes for r in kept] == [200]


def test_mito_filter_boundary(spark):
    names = ["A1BG", "MTX", "G2"]
    ids = ["ENSG00000000001", "ENSG00000000002", "ENSG00000000003"]
    # cell 1: 5 of 100 counts mitochondrial; cell 2: 4 of 100.
    ents = [entry("D", "S1", 2, 1, 5), entry("D", "S1", 1, 1, 95), entry("D", "S1", 2, 2, 4),
            entry("D", "S1", 1, 2, 96), entry("D", "S1", 3, 1, 0), entry("D", "S1", 3, 2, 0)]
    base = write_tables(spark, {"matrix_entries": ents, "cell_barcodes": barcodes("D", "S1", 2),
                                "gene_features": features("D", names, ids),
                                "symbol_hits": [("human", n, 1, i) for n, i in zip(names, ids)],
                                "mito_ids": [("human", ids[1]), ("human", ids[1])]})
    kept = qc.filter_mito(spark, base, max_pct=5.0)
    chain_kept = Q.QcChain(__import__("cellforge.sources.tables", fromlist=["RawTables"]).RawTables(spark, base),
                           Q.QcThresholds(min_genes=1, min_cells=1, max_pct_mt=5.0), materialize="none")
    pct = {r.cell_index: r.pct_counts_mt for r in chain_kept.cell_metrics.collect()}
    assert pct == {1: 5.0, 2: 4.0}
    assert [r.cell_index for r in chain_kept.kept_by_mito_filter.collect()] == [2]
    assert kept.count() == 0  # default thresholds drop both cells at the gene filter


def test_first_hit_null_drops_gene_and_dedupe_keeps_first_line(spark):
    names = ["A1BG", "SYM1", "SYM2", "SYM3"]
    hits = [("human", "A1BG", 1, "ENSG1"), ("human", "SYM1", 1, None), ("human", "SYM1", 2, "ENSG9"),
            ("human", "SYM2", 1, "ENSG5"), ("human", "SYM3", 1, "ENSG5")]
    base = write_tables(spark, {"gene_features": features("D", names), "symbol_hits": hits})
    mapped = {r.line_no: r.ensembl_id for r in qc.map_gene_ids(spark, base).collect()}
    assert mapped == {1: "ENSG1", 3: "ENSG5", 4: "ENSG5"}
    deduped = sorted(r.line_no for r in qc.dedupe_genes(spark, base).collect())
    assert deduped == [1, 3]


def test_species_rules(spark):
    feats = (features("A", ["ENSG1", "ENSG2", "ENSMUSG3"], ["ENSG1", "ENSG2", "ENSMUSG3"])
             + features("B", ["Actb", "Gapdh", "x"]) + features("C", ["zzz", "A2M", "Actb"]))
    base = write_tables(spark, {"gene_features": feats})
    got = {r.dataset_id: (r.name_kind, r.species) for r in qc.species_by_markers(spark, base).collect()}
    assert got == {"A": ("ensembl", "unknown"), "B": ("symbol", "mouse"), "C": ("symbol", "unknown")}


def test_matrix_summary_example(spark):
    # Matrix [[0, 2], [0, 6]] (genes x cells) stored sparse: mean 2, median of stored values 4.
    ents = [entry("D", "S", 1, 1, 2.0), entry("D", "S", 2, 1, 6.0), entry("D", "S", 1, 2, 0.0),
            entry("D", "S", 2, 2, 1.0), entry("D", "S", 1, 2, 0.0)]
    base = write_tables(spark, {"matrix_entries": ents, "cell_barcodes": barcodes("D", "S", 2),
                                "gene_features": features("D", ["a", "b"])})
    r = qc.matrix_summary(spark, base).collect()[0]
    assert (r.n_cells, r.n_genes) == (2, 2)
    assert math.isclose(r.mean, 9.0 / 4)
    assert math.isclose(r.median, 1.5)


def test_percentile_interpolation(spark):
    cells = spark.createDataFrame([("D", t, t) for t in [1, 2, 7, 20]], "dataset_id string, total_counts long, "
                                                                         "n_features long")
    r = Q.qc_percentiles(cells).collect()[0]
    assert math.isclose(r.counts_p2_5, 1.075) and math.isclose(r.counts_p97_5, 19.025)
    a = Q.approx_qc_percentiles(cells).collect()[0]
    assert a.n_cells == 4 and a.counts_p2_5 in (1.0, 2.0)


@pytest.mark.parametrize("partitions", [1, 7])
def test_results_do_not_depend_on_partitioning(spark, sf0001, partitions):
    from cellforge.sources.tables import RawTables

    class Repartitioned(RawTables):
        @property
        def entries(self):
            return super().entries.repartition(partitions, F.rand(3))

    base = Q.sample_summary(Q.QcChain(RawTables(spark, sf0001)).cells).collect()
    other = Q.sample_summary(Q.QcChain(Repartitioned(spark, sf0001)).cells).collect()
    assert sorted(base) == sorted(other)
