from cellforge.jobs import reads, samples
from cellforge.operators import reads as R
from compare import assert_same


def test_read_queries_match_reference_sql(spark, sf001):
    assert_same(reads.fastq_read_length(spark, sf001), sf001, reads.FASTQ_READ_LENGTH_SQL)
    assert_same(reads.alignments_to_reads(spark, sf001), sf001, reads.ALIGNMENTS_TO_READS_SQL)


def test_sample_record_queries_match_reference_sql(spark, sf001):
    assert_same(samples.split_characteristics(spark, sf001), sf001, samples.SPLIT_CHARACTERISTICS_SQL)
    assert_same(samples.study_summary(spark, sf001), sf001, samples.STUDY_SUMMARY_SQL)


def test_read_roles_by_length(spark):
    lengths = spark.createDataFrame([("R", "a.fastq.gz", 91), ("R", "b.fastq.gz", 8), ("R", "c.fastq.gz", 28)],
                                    "run_id string, file_name string, read_length int")
    got = {r.file_name: (r.role, r.guessed) for r in R.assign_read_roles(lengths).collect()}
    assert got == {"b.fastq.gz": ("I1", False), "c.fastq.gz": ("R1", False), "a.fastq.gz": ("R2", False)}
    one = spark.createDataFrame([("R", "a.fastq.gz", 91), ("R", "b.fastq.gz", 8)],
                                "run_id string, file_name string, read_length int")
    assert all(r.role is None for r in R.assign_read_roles(one).collect())


def test_reverse_strand_restored(spark):
    rows = spark.createDataFrame([("f", "q1", 64 | 16 | 1, "AACG", "!#%&"), ("f", "q1", 128 | 1, "TTTT", "IIII"),
                                  ("f", "q2", 64 | 1, "GGGG", "IIII"), ("f", "q1", 64 | 256, "CCCC", "IIII")],
                                 "file_name string, name string, flag int, seq string, qual string")
    got = {(r.name, r.mate): (r.seq, r.qual) for r in R.alignments_to_reads(rows).collect()}
    assert got == {("q1", 1): ("CGTT", "&%#!"), ("q1", 2): ("TTTT", "IIII")}


def test_study_sample_join_keeps_every_sample(spark, sf001):
    got = samples.study_sample_join(spark, sf001).toPandas()
    meta = samples.extract_study_metadata(spark, sf001).toPandas()
    summ = samples.study_summary(spark, sf001).toPandas()
    assert len(got) == len(meta)
    assert sorted(got["gsm_id"]) == sorted(meta["gsm_id"])
    per = got.groupby(["series_id", "platform_id"])["gsm_id"].nunique().rename("n").reset_index()
    check = per.merge(summ, on=["series_id", "platform_id"], how="left")
    assert (check["n"] == check["n_samples"]).all()
