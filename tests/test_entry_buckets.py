from pyspark.sql import functions as F

from cellforge.operators import qc as Q
from cellforge.sources.tables import RawTables


def test_buckets_follow_the_entries(spark, monkeypatch):
    """Made-up entries, one of them twice: more entries give more buckets, not larger ones."""
    rows = [("s", "a", "X", c, g, float(g)) for c in range(1, 101) for g in range(1, 6)]
    entries = spark.createDataFrame([*rows, rows[0]], "dataset_id string, sample_id string, layer string, cell_index long, gene_index long, value double")

    class Tables(RawTables):
        @property
        def entries(self):
            return entries

    monkeypatch.setattr(Q, "BUCKET_ENTRIES", 20)
    staged = Q.QcChain(Tables(spark, "")).entries
    sizes = [r["n"] for r in staged.groupBy(F.input_file_name().alias("file")).agg(F.count("*").alias("n")).collect()]
    assert sum(sizes) == 500 and len(sizes) > 16 and max(sizes) < 60
