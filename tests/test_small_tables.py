"""Jobs over small hand-made tables, with results worked out by hand."""

import datetime
import math

import pytest

from cellforge.jobs import catalog, curate, matrix, qc
from cellforge.sources.tables import SCHEMAS
from tables import barcodes, entry, features, write_tables

NAN = float("nan")
EARLY, LATE = datetime.datetime(2020, 1, 1), datetime.datetime(2020, 1, 2)


def raw(table, **values):
    """A row of a raw table; columns that aren't given are null."""
    return tuple(values.get(f.name) for f in SCHEMAS[table])


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


@pytest.fixture(scope="module")
def cells(spark):
    """Study D: four cells with counts, one of them with a NaN, and an empty cell. Study M: features of several types."""
    entries = [
        entry("D", "S1", 1, 1, 5), entry("D", "S1", 1, 1, 5), entry("D", "S1", 2, 1, 1), entry("D", "S1", 3, 1, 4),
        entry("D", "S1", 1, 2, 3), entry("D", "S1", 3, 2, 2), entry("D", "S1", 1, 3, NAN), entry("D", "S1", 3, 3, 1),
        entry("D", "S2", 1, 1, 7), entry("D", "S2", 1, 2, 0), entry("M", "xGSM12_a", 1, 1, 1),
    ]
    names, ids = ["A1BG", "MTX", "G2", "G3"], ["ENSG1", "ENSG2", "ENSG3", "ENSG4"]
    typed = [("M", 1, "i1", "q1", "Antibody"), ("M", 2, "i2", "q2", "Gene Expression"), ("M", 3, "i3", "q3", None)]
    return write_tables(spark, {
        "matrix_entries": entries, "gene_features": features("D", names, ids) + typed,
        "cell_barcodes": barcodes("D", "S1", 3) + barcodes("D", "S2", 2) + [("M", "xGSM12_a", 1, "1", "AACC"), ("M", "xGSM12_a", 2, "2", None)],
        "symbol_hits": [("human", n, 1, i) for n, i in zip(names, ids)], "mito_ids": [("human", "ENSG2"), ("human", "ENSG2"), ("mouse", "ENSG3")]})


def name(sample, cell):
    return f"{sample}__AAAC{cell:012d}-1"


def test_clean_up_steps(spark, cells):
    left = rows(qc.drop_nonfinite(spark, cells).where("dataset_id = 'D'"), "sample_id", "cell_index", "gene_index", "value")
    assert left == [("S1", 1, 1, 5.0), ("S1", 1, 2, 1.0), ("S1", 1, 3, 4.0), ("S1", 2, 1, 3.0), ("S1", 2, 3, 2.0), ("S2", 1, 1, 7.0), ("S2", 2, 1, 0.0)]
    sizes = qc.drop_empty(spark, cells).where("dataset_id = 'D'")
    assert rows(sizes, "genes_before", "genes_after", "cells_before", "cells_after") == [(4, 3, 4, 3)]


def test_species_and_mitochondrial_genes(spark, cells):
    assert rows(qc.flag_mito(spark, cells), "line_no", "mt") == [(1, False), (2, True), (3, False), (4, False)]
    assert rows(qc.species_by_majority(spark, cells)) == [("D", 4, 0, "human")]


def test_filters_and_metrics(spark, cells):
    assert rows(qc.filter_genes(spark, cells, min_cells=2, min_genes=1), "line_no", "n_cells") == [(1, 3), (3, 2)]
    low = {"min_genes": 1, "min_cells": 1}
    assert rows(qc.cell_qc_metrics(spark, cells, **low)) == [
        ("D", name("S1", 1), 3, 10, 1, 10.0), ("D", name("S1", 2), 2, 5, 0, 0.0), ("D", name("S2", 1), 1, 7, 0, 0.0)]
    genes = {r["ensembl_id"]: r for r in qc.gene_qc_metrics(spark, cells, **low).collect()}
    found = {i: (r["mt"], r["n_cells_by_counts"], r["total_counts"], round(r["mean_counts"], 6), round(r["pct_dropout_by_counts"], 4)) for i, r in genes.items()}
    assert found == {"ENSG1": (False, 3, 15, 5.0, 0.0), "ENSG2": (True, 1, 1, 0.333333, 66.6667), "ENSG3": (False, 2, 6, 2.0, 33.3333)}


def test_sample_sizes_and_primary_flags(spark, cells):
    low = {"min_genes": 1, "min_cells": 1, "max_pct_mt": 10.1}
    assert rows(qc.sample_cell_count(spark, cells, **low), "cell_id", "sample_cell_count") == [(name("S1", 1), 2), (name("S1", 2), 2), (name("S2", 1), 1)]
    assert rows(qc.sample_cell_count(spark, cells, **low | {"max_pct_mt": 10.0}), "cell_id", "sample_cell_count") == [(name("S1", 2), 1), (name("S2", 1), 1)]
    flags = qc.primary_flags(spark, cells, **low, mapped_genes_over=2, min_features=2, min_sample_cells=2)
    assert rows(flags, "dataset_id", "n_genes_mapped", "is_primary1", "n_cells", "n_primary2", "n_primary") == [("D", 3, True, 3, 2, 2)]


def test_log_counts_use_size_factors(spark, cells):
    got = {(r["sample_id"], r["cell_index"], r["gene_index"]): r["value"] for r in matrix.log_normalize(spark, cells).where("dataset_id = 'D'").collect()}
    mean = (10 + 5 + 7) / 3
    want = {(s, c, g): math.log2(v / (total / mean) + 1) for s, c, g, v, total in (
        ("S1", 1, 1, 5, 10), ("S1", 1, 2, 1, 10), ("S1", 1, 3, 4, 10), ("S1", 2, 1, 3, 5), ("S1", 2, 3, 2, 5), ("S2", 1, 1, 7, 7))}
    assert got == pytest.approx(want)


def test_samples_share_one_gene_axis(spark, cells):
    aligned = matrix.align_samples(spark, cells).where("dataset_id = 'D'")
    assert rows(aligned, "gene_name", "sample_id", "count") == [
        ("A1BG", "S1", 8.0), ("A1BG", "S2", 7.0), ("G2", "S1", 7.0), ("G2", "S2", 0.0), ("MTX", "S1", 1.0), ("MTX", "S2", 0.0)]


def test_feature_types_and_barcode_columns(spark, cells):
    of_m = lambda df, *columns: rows(df.where("dataset_id = 'M'"), *columns)
    assert of_m(matrix.select_feature_type(spark, cells), "line_no") == [(2,)]
    assert of_m(matrix.largest_modality(spark, cells), "modality", "n_genes", "n_cells") == [("Gene Expression", 2, 2)]
    assert of_m(matrix.pick_barcode_column(spark, cells), "line_no", "chosen", "cell_label") == [(1, 2, "AACC"), (2, 2, None)]
    assert of_m(matrix.read_sample_counts(spark, cells), "cell_name") == [("xGSM12__1",), ("xGSM12__2",)]


@pytest.fixture(scope="module")
def files(spark):
    """Landed files, their manifest, read records, and entries of all portals."""
    def landed(study, path, status="ok", attempt=1, when=EARLY, md5=None):
        return raw("file_listing", dataset_id=study, path=path, status=status, attempt=attempt, modified_at=when, md5=md5, stage="download", size=1)

    def listed(portal, entry_id, **values):
        return raw("portal_entries", portal=portal, entry_id=entry_id, internal=False, page=1, page_pos=1, crawled_at=EARLY, **{"name": entry_id} | values)

    asset = lambda filetype, url, file, checksum=None: (filetype, url, file, checksum)
    return write_tables(spark, {
        "studies": [raw("studies", source_id=s, file_type=t, data_type=d) for s, t, d in (
            (" A ", "10 X", None), ("B", "10x", "single"), ("C", "seurat", "Bulk RNA"), ("E", "weird", None), ("F", "anndata", None))],
        "file_listing": [
            landed("A", "/a/s1_matrix.mtx.gz"), landed("A", "/a/s1_barcodes.tsv.gz"), landed("A", "/a/s1_genes.tsv.gz"), landed("B", "/b/all.tar.gz"),
            landed("A", "/a/s2_matrix.mtx.gz"), landed("A", "/a/s2_genes.tsv.gz"), landed("A", "/a/s2_barcodes.tsv.gz"),
            landed("A", "/a/s2_barcodes.tsv.gz", "failed", 2), landed("A", "/a/s2_barcodes.tsv.gz", "ok", 1, LATE),
            *(landed("R", f"/r/{path}.fastq.gz") for path in ("R1/R1_1", "R1/R1_2", "R2/R2", "R3/x_S1_L001_R1_001", "R3/x_S1_L001_R2_001", "R4/R4_1", "R4/R4")),
            landed("rec", "/x/same.rds", md5="AB"), landed("rec", "/x/other.txt", md5="00"), landed("rec", "/x/other.txt", md5="CD", attempt=2), landed("rec", "/x/none.h5ad")],
        "read_records": [raw("read_records", run_id="r", file_name=f, read_pos=p, name="n", flag=flag) for f, p, flag in (
            ("late.bam", 1, 0), ("late.bam", 100_001, 1), ("pair.bam", 1, 16), ("pair.bam", 100_000, 3), ("text.fastq", 1, None))],
        "portal_entries": [
            listed("records", "rec", title="t", doi="10.5281/zenodo.1", access_right="open", assets=[
                asset(None, "u1", "same.rds", "md5:ab"), asset(None, "u2", "other.txt", "md5:ef"), asset(None, "u3", "none.h5ad", "md5:01"), asset(None, "u4", "away.RData", "md5:02")]),
            listed("records", "closed", doi="10.5281/zenodo.2", access_right="closed", assets=[asset(None, "u5", "x.rds")]),
            listed("census", "c1", title="One", cell_count=" 1,200 ", organisms=["Homo sapiens", "Mus musculus"], body_parts=["lung, left", ""], assays=["SMART-seq2"], assets=[asset("h5ad", "h", None)]),
            listed("census", "c2", title="Two", cell_count="many", organisms=["Homo sapiens"], name="a/b/c"),
            listed("projects", "p1", catalog="x", title="P", organisms=["homo sapiens|Mus musculus"], sexes=["male, female"], diseases=["Normal"], assets=[
                asset("H5AD.gz", "v1", None), asset("csv", "v2", "t.csv"), asset("loom", "v1", "again"), asset("rds", "", "no url")]),
            listed("projects", "p2", catalog="x", organisms=["homo sapiens"], sexes=["female"], diseases=["normal"]),
            listed("browser", "top", is_collection=True, short_label="Top", organisms=["human"], body_parts=["brain"]),
            listed("browser", "top/leaf", short_label="Leaf", organisms=[], body_parts=["eye"], composition=[("k1", None, "1,000"), ("k2", "rod", "x")]),
            listed("browser", "alone", short_label="Alone")]})


def test_census_rows(spark, files):
    flat = rows(catalog.flatten_census_datasets(spark, files), "entry_id", "organisms", "body_parts", "sexes", "rds_url", "h5ad_url", "cell_count")
    assert flat == [("c1", "Homo sapiens, Mus musculus", "lung, left, ", "", None, "h", 1200), ("c2", "Homo sapiens", "", "", None, None, None)]
    counts = catalog.facet_counts(spark, files).where("portal = 'census'")
    assert rows(counts, "facet", "value", "num") == [
        ("assays", "smart-seq2", 1), ("body_parts", "left", 1), ("body_parts", "lung", 1), ("organisms", "homo sapiens", 2), ("organisms", "mus musculus", 1)]
    wanted = {"organisms": ["Homo Sapiens", "Felis catus", "Felis catus"], "body_parts": ["lung", "lung, left"]}
    assert rows(catalog.unmatched_filter_values(spark, files, wanted)) == [("body_parts", "lung, left"), ("organisms", "Felis catus")]
    spelled = catalog.normalize_catalog_values(spark, files).where("portal = 'census'")
    assert rows(spelled, "entry_id", "protocol", "cells", "organism_key", "safe_name") == [
        ("c1", "Smart-seq2", 1200, "homo_sapiens", "c1"), ("c2", None, None, "homo_sapiens", "a_b_c")]


def test_project_rows(spark, files):
    assert rows(catalog.facet_filter_nested(spark, files)) == [("p1", "x")]
    assert rows(catalog.union_catalogs(spark, files), "portal", "entry_id", "catalog", "title") == [
        ("census", "c1", None, "One"), ("census", "c2", None, "Two"), ("projects", "p1", "x", "P"), ("projects", "p2", "x", "")]
    assert rows(catalog.project_file_plan(spark, files), "entry_id", "url", "file_name") == [("p1", "v1", "p1.H5AD.gz")]


def test_browser_leaves(spark, files):
    (leaf,) = catalog.inherit_parent(spark, files).collect()
    assert (leaf["name"], leaf["short_label"], leaf["sub_label"], leaf["organisms"], leaf["body_parts"]) == ("top/leaf", "Top", "Leaf", ["human|parent"], ["eye"])
    assert rows(catalog.celltype_composition(spark, files), "name", "cell_type", "num") == [("alone", None, None), ("top/leaf", "k1", 1000), ("top/leaf", "rod", None)]


def test_atlas_compositions(spark):
    atlas = lambda entry_id, assay, organism: raw("portal_entries", portal="atlas", entry_id=entry_id, crawled_at=EARLY, assays=[assay], organisms=[organism], body_parts=["lung"], composition=[("0", "T cell", "1,234")])
    folder = write_tables(spark, {"portal_entries": [atlas("SRA1_SRS1", "SMART-seq2", "Mus musculus"), atlas("SRA1_SRS2", "10x chromium", "Mus musculus"), atlas("SRA2_SRS3", "Smart-seq2", "Homo sapiens")]})
    assert rows(catalog.composition_filter(spark, folder), "sra", "srs", "cluster", "cell_type", "cells") == [("SRA1", "SRS1", "0", "T cell", 1234)]
    assert catalog.composition_filter(spark, folder, srs=["SRS3"]).count() == 0


def test_subsets_and_new_genes(spark, tmp_path):
    cell = [f"S__{b[3]}" for b in barcodes("D", "S", 2)]
    folder = write_tables(spark, {
        "matrix_entries": [entry("D", "S", g, c, 10 * g + c) for g in (1, 2) for c in (1, 2)], "cell_barcodes": barcodes("D", "S", 2),
        "gene_features": features("D", ["A1BG", "other"]) + features("E", ["ENSG7", "ENSG8"], ["ENSG7", "ENSG8"]),
        "cell_annotations": [("D", cell[0], {"sex": " Female", "orig.ident": "a", "more": "x"}), ("D", cell[1], {"sex": "male", "orig.ident": "b"})],
        "symbol_hits": [("human", "A1BG", 1, "ENSG1"), ("human", "X", 1, "ENSG7")]})
    (kept,) = curate.subset_dataset(spark, folder).collect()
    assert tuple(kept) == ("D", cell[0], "A1BG", 11.0, {"orig.ident": "a"})
    assert rows(curate.register_genes(spark, folder, out_dir=str(tmp_path))) == [("human", "ENSG8")]
    assert rows(curate.register_genes(spark, folder, out_dir=str(tmp_path))) == []
    assert rows(spark.read.parquet(f"{tmp_path}/gene_registry")) == [("human", "ENSG8")]
