"""Series sample-record jobs: characteristics, per-sample metadata, study summaries and runs.

Samples and series that a job can't use go into a new folder under ``out_dir``, or under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellforge.operators import samples as S
from cellforge.plans.storage import write_report
from cellforge.sources.tables import RawTables


def split_characteristics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key-value pairs of every sample's characteristics lines."""
    return S.split_characteristics(RawTables(spark, base_dir).sample_records)


def extract_study_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """One clean row per sample record."""
    return S.extract_study_metadata(RawTables(spark, base_dir).sample_records)


def study_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary row per series and platform."""
    return S.study_summary(RawTables(spark, base_dir).sample_records)


def study_sample_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sample rows with their series summary (sample count, summary text, publications, files)."""
    return S.study_sample_join(RawTables(spark, base_dir).sample_records)


def resolve_runs(spark: SparkSession, base_dir: str, series: list[str] | None = None,
                 gsm: list[str] | None = None, out_dir: str | None = None) -> DataFrame:
    """Experiments and runs of selected series or samples; those without runs are set aside."""
    runs, rejects = S.resolve_runs(RawTables(spark, base_dir).sample_records, series, gsm)
    write_report(rejects, "resolve_runs", out_dir)
    return runs


SPLIT_CHARACTERISTICS_SQL = """
WITH r AS (SELECT DISTINCT * FROM sample_records),
e AS (SELECT gsm_id, series_id, platform_id, unnest(characteristics) AS line,
             generate_subscripts(characteristics, 1) AS pos FROM r)
SELECT DISTINCT gsm_id, series_id, platform_id, pos::INTEGER AS pos,
       trim(substr(line, 1, strpos(line, ': ') - 1)) AS key, trim(substr(line, strpos(line, ': ') + 2)) AS value
FROM e WHERE strpos(line, ': ') > 0
"""

STUDY_SUMMARY_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM sample_records),
agg AS (SELECT series_id, platform_id, count(DISTINCT gsm_id) AS n_samples,
  coalesce(string_agg(DISTINCT organism, ', ' ORDER BY organism), '') AS o,
  coalesce(string_agg(DISTINCT molecule, ', ' ORDER BY molecule), '') AS m,
  coalesce(string_agg(DISTINCT library_strategy, ', ' ORDER BY library_strategy), '') AS l,
  coalesce(string_agg(DISTINCT extract_protocol, ', ' ORDER BY extract_protocol), '') AS e,
  coalesce(string_agg(DISTINCT data_processing, ', ' ORDER BY data_processing), '') AS d
  FROM r GROUP BY ALL),
pm AS (SELECT series_id, platform_id, string_agg(DISTINCT t, ', ' ORDER BY t) AS pubmed_ids FROM
       (SELECT series_id, platform_id, trim(unnest(string_split(pubmed_ids, chr(10)))) AS t FROM r) WHERE t <> ''
       GROUP BY ALL),
sf AS (SELECT series_id, platform_id, string_agg(DISTINCT t, ', ' ORDER BY t) AS files FROM
       (SELECT series_id, platform_id, trim(unnest(string_split(supplementary_files, chr(10)))) AS t FROM r)
       WHERE t <> '' GROUP BY ALL)
SELECT a.series_id, a.platform_id, a.n_samples,
       array_to_string(list_filter([o, m, l, e, d], lambda x: x <> ''), '. ') AS summary, pm.pubmed_ids, sf.files
FROM agg a LEFT JOIN pm USING (series_id, platform_id) LEFT JOIN sf USING (series_id, platform_id)
"""


def bulk_design(spark: SparkSession, base_dir: str, factor: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Design rows (sample, factor, level) binding each manifest series' samples to a design factor; samples without a level are set aside."""
    t = RawTables(spark, base_dir)
    design, rejects = S.bulk_design(t.sample_records, t.studies, factor)
    write_report(rejects, "bulk_design", out_dir)
    return design
