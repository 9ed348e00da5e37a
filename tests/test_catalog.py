import pandas as pd

from cellforge.jobs import catalog
from cellforge.operators import catalog as C
from compare import assert_same


def test_catalog_queries_match_reference_sql(spark, sf001):
    for name in ["sample_cell_types", "dedupe_first", "facet_filter_cascade", "cell_count_range",
                 "facet_filter_tokens"]:
        assert_same(getattr(catalog, name)(spark, sf001), sf001, getattr(catalog, name.upper() + "_SQL"))


def test_cell_count_range_is_exclusive(spark):
    idx = spark.createDataFrame([("census", "a", 1000), ("census", "b", 1500), ("census", "c", 2000),
                                 ("census", "d", None)], "portal string, entry_id string, cell_count long")
    assert [r.entry_id for r in C.cell_count_range(idx, 1000, 2000).collect()] == ["b"]


def test_substring_and_exact_facets(spark):
    rows = spark.createDataFrame([("x/a", ["brain|parent"]), ("x/b", ["forebrain"]), ("x/c", ["lung"])],
                                 "name string, body_parts array<string>")
    assert sorted(r.name for r in C.facet_filter_substring(rows, {"body_parts": ["Brain"]}).collect()) == ["x/a",
                                                                                                           "x/b"]
    assert [r.name for r in C.facet_filter_exact(rows, {"body_parts": ["brain"]}).collect()] == ["x/a"]
    # A facet that matches nowhere is ignored.
    assert C.facet_filter_exact(rows, {"body_parts": ["gill"]}).count() == 3


def test_cross_counts_count_each_combination_once(spark):
    idx = spark.createDataFrame([("census", "e1", ["Human", "human"], ["lung", "liver"], ["male", "female"])],
                                "portal string, entry_id string, organisms array<string>, body_parts array<string>, "
                                "sexes array<string>")
    got = C.facet_cross_counts(idx).collect()
    assert len(got) == 4 and all(r.num == 1 for r in got)


def _expand_brute(nodes):
    """Replace collections by their children until only leaves remain (plain recursion)."""
    kids = {}
    for name in nodes:
        if "/" in name:
            kids.setdefault(name.rsplit("/", 1)[0], []).append(name)
    out, todo = [], [n for n in nodes if "/" not in n]
    while todo:
        n = todo.pop()
        if nodes[n]:
            todo.extend(kids.get(n, []))
        else:
            out.append(n)
    return sorted(out)


def test_expand_collections_brute_force(spark, data_root):
    for sf in ["sf0.01", "sf0.1", "odd"]:
        base = f"{data_root}/{sf}"
        nodes_df = C.browser_nodes(spark.read.parquet(f"{base}/portal_entries.parquet")).toPandas()
        nodes = {r.name: r.is_collection is not None and not pd.isna(r.is_collection)
                 for r in nodes_df.itertuples()}
        got = sorted(r.name for r in catalog.expand_collections(spark, base).collect())
        assert got == _expand_brute(nodes)


def test_asset_plan_names_are_unique_per_type(spark, sf001):
    plan = catalog.asset_plan(spark, sf001).toPandas()
    assert not plan.duplicated(["filetype", "file_name"]).any()
    assert plan["file_name"].str.match(r"^[A-Za-z.][A-Za-z0-9._]*\.(rds|h5ad)$").all()
