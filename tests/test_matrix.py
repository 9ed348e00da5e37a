import glob
import gzip
import os

import pandas as pd

from cellforge.jobs import matrix
from cellforge.operators import matrix as M
from compare import assert_same
from tables import barcodes, entry, features, write_tables


def test_labelled_entries_match_reference_sql(spark, sf001):
    assert_same(matrix.read_mtx_triplets(spark, sf001), sf001, matrix.READ_MTX_TRIPLETS_SQL)


def test_cell_totals_match_reference_sql(spark, sf001):
    assert_same(matrix.cell_totals(spark, sf001), sf001, matrix.CELL_TOTALS_SQL)


def test_pack_rows_match_reference_sql(spark, sf001):
    assert_same(matrix.pack_rows(spark, sf001), sf001, matrix.PACK_ROWS_SQL)


def test_name_cleanups_and_suffixes(spark, sf001):
    assert_same(matrix.clean_gene_names(spark, sf001), sf001, matrix.CLEAN_GENE_NAMES_SQL)
    assert_same(matrix.strip_barcode_suffix(spark, sf001), sf001, matrix.STRIP_BARCODE_SUFFIX_SQL)


def test_make_unique_skips_names_in_use(spark):
    df = spark.createDataFrame([("D", 1, "a"), ("D", 2, "a"), ("D", 3, "a.1"), ("D", 4, "a"), ("D", 5, "b"),
                                ("E", 1, "a"), ("E", 2, "a")], "dataset_id string, line_no long, name string")
    got = {(r.dataset_id, r.line_no): r.unique_name for r in M.make_unique(df, ["dataset_id"], ["line_no"]).collect()}
    assert got == {("D", 1): "a", ("D", 2): "a.2", ("D", 3): "a.1", ("D", 4): "a.3", ("D", 5): "b",
                   ("E", 1): "a", ("E", 2): "a.1"}


def _make_unique_brute(names):
    taken, out, next_k = set(names), [], {}
    seen = set()
    for n in names:
        if n not in seen:
            seen.add(n)
            out.append(n)
            continue
        k = next_k.get(n, 1)
        while f"{n}.{k}" in taken:
            k += 1
        out.append(f"{n}.{k}")
        taken.add(f"{n}.{k}")
        next_k[n] = k + 1
    return out


def test_unique_feature_names_brute_force(spark, sf001):
    got = matrix.unique_feature_names(spark, sf001).toPandas().sort_values(["dataset_id", "line_no"])
    for ds, part in got.groupby("dataset_id"):
        assert list(part["unique_name"]) == _make_unique_brute(list(part["name"]))
        assert part["unique_name"].is_unique


def test_strip_suffix_only_when_all_end_in_minus_one(spark):
    rows = [("D", "S1", 1, "AA-1", None), ("D", "S1", 2, "CC-2", None), ("D", "S2", 1, "GG-1", None)]
    base = write_tables(spark, {"cell_barcodes": rows})
    got = {(r.sample_id, r.line_no): r.barcode_out for r in matrix.strip_barcode_suffix(spark, base).collect()}
    assert got == {("S1", 1): "AA-1", ("S1", 2): "CC-2", ("S2", 1): "GG"}


def test_attach_metadata_all_or_nothing(spark):
    ents = [entry("D", "S", 1, 1, 1), entry("D", "S", 1, 2, 1), entry("E", "S", 1, 1, 1)]
    bars = barcodes("D", "S", 2) + barcodes("E", "S", 1)
    ann = [("D", f"S__{bars[0][3]}", {"k": "v"}), ("E", f"S__{bars[2][3]}", {"k": "v"}),
           ("E", "S__STRAY", {"k": "w"})]
    base = write_tables(spark, {"matrix_entries": ents, "cell_barcodes": bars, "cell_annotations": ann})
    got = {(r.dataset_id, r.cell_id): (r.attached, r.attrs, r.n_strays)
           for r in matrix.attach_metadata(spark, base).collect()}
    assert got[("D", f"S__{bars[0][3]}")] == (True, {"k": "v"}, 0)
    assert got[("D", f"S__{bars[1][3]}")] == (True, None, 0)
    assert got[("E", f"S__{bars[2][3]}")] == (False, None, 1)


def test_merge_preserves_finite_totals(spark, sf001):
    merged = matrix.merge_datasets(spark, sf001).toPandas()
    raw = pd.read_parquet(f"{sf001}/matrix_entries.parquet")
    raw = raw[raw.layer == "X"].drop_duplicates(["dataset_id", "sample_id", "gene_index", "cell_index"])
    finite = lambda s: s[~s.isin([float("inf"), float("-inf")]) & s.notna()].sum()
    for ds, part in merged.groupby("dataset_id"):
        assert abs(finite(part["value"]) - finite(raw[raw.dataset_id == ds]["value"])) < 1e-6
    assert merged.groupby(["cell_key", "gene_name"]).size().max() == 1


def test_write_mtx_triplets_round_trip(spark, sf0001, tmp_path):
    out = str(tmp_path / "mtx")
    lines = matrix.write_mtx_triplets(spark, sf0001, out)
    back = spark.read.text(out)
    assert back.count() == lines.count()
    stored = {(r["dataset_id"], r["sample_id"]) for r in lines.select("dataset_id", "sample_id").distinct().collect()}
    folders = glob.glob(f"{out}/dataset_id=*/sample_id=*")
    assert len(folders) == len(stored)
    for folder in folders:
        assert sorted(os.listdir(folder)) == ["barcodes.tsv.gz", "features.tsv.gz", "matrix.mtx.gz"]
        text = {name: gzip.open(f"{folder}/{name}", "rt").read().splitlines() for name in os.listdir(folder)}
        banner, size, *entries = text["matrix.mtx.gz"]
        assert banner == M.MTX_BANNER
        assert size == f"{len(text['features.tsv.gz'])} {len(text['barcodes.tsv.gz'])} {len(entries)}"


def test_marker_gate_ignores_markers_absent_from_sample(spark):
    names = ["MT-CO1", "A2M", "X"]
    ents = [entry("D", "S", 1, 1, 1), entry("D", "S", 3, 2, 1), entry("D", "S", 1, 3, 1), entry("D", "S", 2, 3, 1)]
    base = write_tables(spark, {"matrix_entries": ents, "cell_barcodes": barcodes("D", "S", 3),
                                "gene_features": features("D", names)})
    got = sorted(r.cell_id for r in matrix.marker_gate(spark, base).collect())
    assert got == [f"S__{barcodes('D', 'S', 3)[0][3]}"]


def test_layout_round_trip(spark, sf0001):
    from cellforge.sources.tables import RawTables
    from pyspark.sql import functions as F

    t = RawTables(spark, sf0001)
    names = M.unique_feature_names(t.features).select("dataset_id", F.col("line_no").alias("gene_index"),
                                                      F.col("unique_name").alias("gene_name"))
    cells = M.study_cells(t.entries, t.barcodes).select("dataset_id", "sample_id", "cell_index", "cell_id")
    want = (M.distinct_layer(t.entries, "X").where(F.col("value") != 0).join(cells, ["dataset_id", "sample_id",
                                                                                    "cell_index"])
            .join(names, ["dataset_id", "gene_index"]).select("dataset_id", "cell_id", "gene_name", "value"))
    def rows(df):
        return sorted(((a, b, c, "nan" if v != v else v) for a, b, c, v in df.collect()), key=str)

    want_rows = rows(want)
    for convention in ["anndata", "loom"]:
        back = M.import_layout(M.export_layout(t.entries, t.barcodes, t.features, convention), convention)
        assert rows(back) == want_rows
