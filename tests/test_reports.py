"""Tables that jobs store beside their result: snapshots, verdicts, retry lists and what was set aside."""

import glob

import pytest
from pyspark.sql import functions as F

from cellforge.jobs import catalog, curate, samples
from cellforge.operators import catalog as C
from cellforge.plans.storage import last_version, write_version


def report(spark, folder, name):
    (path,) = glob.glob(f"{folder}/{name}/*")
    return spark.read.parquet(path)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_a_broken_version_leaves_the_one_before(spark, tmp_path):
    folder, numbers = str(tmp_path), spark.range(3)
    assert last_version(spark, folder) is None
    assert write_version(numbers, folder).count() == 3
    with pytest.raises(Exception, match="made-up failure"):
        write_version(numbers.select(F.raise_error(F.lit("made-up failure")).cast("long").alias("id")), folder)
    assert last_version(spark, folder).count() == 3
    write_version(numbers.where("id > 0"), folder)
    assert last_version(spark, folder).count() == 2


def test_snapshots_are_stored_and_returned(spark, sf0001, tmp_path):
    out = str(tmp_path)
    index = catalog.build_catalog_index(spark, sf0001, out_dir=out)
    assert rows(index) == rows(last_version(spark, f"{out}/catalog_index")) and index.count()
    terms = curate.register_terms(spark, sf0001, out_dir=out)
    assert rows(terms) == rows(last_version(spark, f"{out}/ontology_terms")) and terms.count()


def test_verdicts_cover_all_studies(spark, sf0001, tmp_path):
    invalid = curate.validate_terms(spark, sf0001, out_dir=str(tmp_path))
    verdicts = {r["dataset_id"]: r["validated"] for r in last_version(spark, f"{tmp_path}/validated").collect()}
    failed = {r["dataset_id"] for r in invalid.select("dataset_id").distinct().collect()}
    assert {s for s, validated in verdicts.items() if not validated} == failed
    named = {r[0] for t in ("cell_annotations", "gene_features") for r in spark.read.parquet(f"{sf0001}/{t}.parquet").select("dataset_id").distinct().collect()}
    assert set(verdicts) == named


def test_series_without_runs_are_set_aside(spark, sf001, tmp_path):
    runs = samples.resolve_runs(spark, sf001, out_dir=str(tmp_path))
    records = spark.read.parquet(f"{sf001}/sample_records.parquet").select("gsm_id", "series_id").distinct()
    with_runs = {r["series_id"] for r in records.join(runs, "gsm_id").select("series_id").distinct().collect()}
    aside = {r["dataset_id"] for r in report(spark, tmp_path, "resolve_runs").collect()}
    assert aside == {r["series_id"] for r in records.collect()} - with_runs


def test_columns_that_curation_does_not_fill_are_reported(spark, sf0001, tmp_path):
    counts = curate.cell_facet_counts(spark, sf0001, columns=["sex", "shoe_size"], out_dir=str(tmp_path))
    assert counts.columns == ["sex", "num"]
    assert rows(report(spark, tmp_path, "cell_facet_counts")) == [("shoe_size",)]


def test_texts_that_no_dataset_contains_are_reported(spark, sf001, tmp_path):
    leaves = C.inherit_parent(spark.read.parquet(f"{sf001}/portal_entries.parquet")).select("name", "organisms").collect()
    part = next(o for r in leaves for o in r["organisms"] or [] if o)[1:5].upper()  # some letters of an organism that a leaf names
    wanted = {"body_parts": ["gill arch"], "organisms": [part, "unicorn"]}
    found = catalog.facet_filter_substring(spark, sf001, wanted, out_dir=str(tmp_path))
    assert rows(report(spark, tmp_path, "facet_filter_substring")) == [("body_parts", "gill arch"), ("organisms", "unicorn")]
    assert {r["name"] for r in found.collect()} == {r["name"] for r in leaves if any(part.lower() in (o or "").lower() for o in r["organisms"] or [])}
