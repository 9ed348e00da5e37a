from pyspark.sql import functions as F

from cellforge.jobs import curate
from cellforge.operators import curate as CU
from compare import assert_same


def test_match_columns_examples(spark):
    ann = spark.createDataFrame([("D", "c1", {"is_primary1": "1", "is_primary": "T", "celltype": "x", "gender": "F"})],
                                "dataset_id string, cell_name string, attrs map<string,string>")
    got = {r.target: (r.matched_column, r.score) for r in CU.match_columns(ann).collect()}
    assert got["is_primary"] == ("is_primary", 100)
    assert got["cell_type_original"][0] == "celltype"
    assert got["sex"][0] is None


def test_partial_score_rounding(spark):
    df = spark.createDataFrame([("abcdefgh", "abcdefgx"), ("", "abc"), ("abc", "xxabcxx")], "a string, b string")
    got = [r.s for r in df.select(CU.partial_score(F.col("a"), F.col("b")).alias("s")).collect()]
    assert got == [88, 0, 100]


def test_ontology_methods(spark):
    terms = spark.createDataFrame([("tissue", "T:2", "lung", ["pulmo"]), ("tissue", "T:1", "lung tissue", []),
                                   ("tissue", "T:3", "liver", [])],
                                  "ontology string, ontology_id string, name string, synonyms array<string>")
    cells = spark.createDataFrame([(" Lung ",), ("PULMO",), ("lung  tisue",), ("kidney",), (None,)],
                                  "tissue_original string")
    for c in ["assay", "cell_type_original", "development_stage_original", "disease_original"]:
        cells = cells.withColumn(c, F.lit(None).cast("string"))
    got = {r.label: (r.ontology_id, r.method) for r in CU.map_ontology(cells, terms).where("field = 'tissue'")
           .collect()}
    assert got[" Lung "] == ("T:2", "name")
    assert got["PULMO"] == ("T:2", "synonym")
    assert got["lung  tisue"] == ("T:1", "similar")
    assert got["kidney"] == ("unknown", "unknown")
    assert got[None] == ("unknown", "unknown")


def test_register_terms_is_idempotent(spark, sf001):
    from cellforge.sources.tables import RawTables

    t = RawTables(spark, sf001)
    mapped = CU.apply_column_map(t.annotations, CU.match_columns(t.annotations))
    once = CU.register_terms(t.ontology_terms, CU.map_ontology(mapped, t.ontology_terms))
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = CU.register_terms(once, CU.map_ontology(mapped, once))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_artifact_features_match_reference_sql(spark, sf001):
    assert_same(curate.artifact_features(spark, sf001), sf001, curate.ARTIFACT_FEATURES_SQL)


def test_python_text_spelling(spark):
    df = spark.createDataFrame([("D", "c", 5.0, 0.125, 1e-05, float("nan"), None, True, 3)],
                               "dataset_id string, cell_id string, a double, b double, c double, d double, "
                               "e double, f boolean, g long")
    r = CU.stringify_obs(df, ["a", "b", "c", "d", "e", "f", "g"]).collect()[0]
    assert (r.a, r.b, r.c, r.d, r.e, r.f, r.g) == ("5.0", "0.125", "1e-05", "nan", "None", "True", "3")
