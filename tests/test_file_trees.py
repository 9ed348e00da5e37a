"""Files in trees of JSON objects, catalog selections, and matrices stored in tiles."""

import json

from pyspark.sql import functions as F

from cellforge.operators import catalog as C
from cellforge.operators import matrix as M
from cellforge.plans import catalog_load
from cellforge.sources.tables import RawTables


def test_files_at_any_depth(spark):
    # A made-up tree: files in lists at two depths, one as a plain object, keys with odd characters, and a broken tree.
    tree = {"species": {"Homo sapiens": {"organ": {"lung, left": [{"name": "a.h5ad", "format": "h5ad", "url": "u1", "size": 5}, {"url": "u2"}]}}, "mouse": [{"name": "b"}]},
            "report": {"url": "u3", "name": "c.pdf"}, "none": {}, "note": "text"}
    rows = C.flatten_file_tree(spark.createDataFrame([("p", "c", "matrices", json.dumps(tree)), ("q", "c", "matrices", '{"a": [{"url"'), ("r", "c", "matrices", None)],
                                                     "entry_id string, catalog string, tree string, text string")).collect()
    assert {r["path"]: (r["name"], r["url"]) for r in rows} == {
        "species.Homo sapiens.organ.lung, left.0": ("a.h5ad", "u1"), "species.Homo sapiens.organ.lung, left.1": (None, "u2"), "species.mouse.0": ("b", None), "report": ("c.pdf", "u3")}
    assert len(rows) == 4 and next(r for r in rows if r["url"] == "u1")["attributes"]["size"] == "5"


def test_selected_studies_belong_to_matching_datasets(spark, sf001):
    t = RawTables(spark, sf001)
    every = {r["dataset_id"] for r in catalog_load.selected_studies(t, {"organisms": ["s"]}).collect()}
    links = {r["dataset_id"] for r in t.catalog_studies.where("portal = 'browser'").collect()}
    assert every and every <= links
    assert not catalog_load.selected_studies(t, {"organisms": ["s"]}, most_cells=1).collect()
    rows = catalog_load.load_catalog_selection(spark, sf001, {"organisms": ["s"]}, predicate=None)
    assert {r["dataset_id"] for r in rows.select("dataset_id").distinct().collect()} == every & {r["dataset_id"] for r in t.entries.where("layer = 'X'").select("dataset_id").distinct().collect()}


def test_long_genes_are_stored_in_tiles(spark, sf0001):
    t = RawTables(spark, sf0001)
    tables = M.export_layout(t.entries, t.barcodes, t.features, "loom", tile=50)
    sizes = tables.where("part = 'rows'").select(F.size("indices").alias("n"), "dataset_id", "key")
    assert sizes.agg(F.max("n")).first()[0] <= 50 and sizes.groupBy("dataset_id", "key").count().agg(F.max("count")).first()[0] > 1
    assert tables.where("part = 'axis'").groupBy("dataset_id", "position").count().where("count > 1").isEmpty()
    whole = M.import_layout(M.export_layout(t.entries, t.barcodes, t.features, "anndata"), "anndata").where("value = value")
    back = M.import_layout(tables, "loom").where("value = value")
    assert back.exceptAll(whole).isEmpty() and back.count() == whole.count()
