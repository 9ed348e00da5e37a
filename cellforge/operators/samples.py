"""Operators over series sample records: characteristics, study summaries and run resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY_FIELDS = ["organism", "molecule", "library_strategy", "extract_protocol", "data_processing"]


def distinct_records(records: DataFrame) -> DataFrame:
    """Sample records with exact repeats removed."""
    return records.dropDuplicates()


def split_characteristics(records: DataFrame) -> DataFrame:
    """One (key, value) row per characteristics line holding ': ', keyed by its own prefix."""
    rows = distinct_records(records).select("gsm_id", "series_id", "platform_id",
                                            F.posexplode("characteristics").alias("p", "line"))
    rows = rows.where(F.col("line").contains(": "))
    return rows.select(
        "gsm_id", "series_id", "platform_id", (F.col("p") + 1).cast("int").alias("pos"),
        F.trim(F.substring_index("line", ": ", 1)).alias("key"),
        F.trim(F.expr("substring(line, instr(line, ': ') + 2)")).alias("value"),
    ).distinct()


def characteristics_map(col: str = "characteristics"):
    """Map of a characteristics array: split at the first ': ', trimmed; first value of a repeated key wins."""
    kept = F.filter(F.coalesce(F.col(col), F.array().cast("array<string>")), lambda x: x.contains(": "))
    pairs = F.transform(kept, lambda x: F.struct(
        F.trim(F.substring_index(x, ": ", 1)).alias("key"),
        F.trim(F.substring(x, F.instr(x, ": ") + 2, F.length(x))).alias("value")))
    keys = F.array_distinct(F.transform(pairs, lambda p: p["key"]))
    firsts = F.transform(keys, lambda k: F.filter(pairs, lambda p: p["key"] == k)[0])
    return F.map_from_entries(firsts)


def extract_study_metadata(records: DataFrame) -> DataFrame:
    """One clean row per sample record with its characteristics map and its platform's sample count."""
    rows = distinct_records(records)
    per_platform = rows.groupBy("series_id", "platform_id").agg(
        F.count_distinct("gsm_id").alias("platform_samples"),
        F.array_join(F.array_sort(F.collect_set("organism")), ", ").alias("organisms"))
    out = rows.join(per_platform, ["series_id", "platform_id"])
    return out.select("gsm_id", "series_id", "platform_id", "title", "source_name", "description",
                      characteristics_map().alias("characteristics"),
                      F.col("platform_samples").cast("bigint"), "organisms")


def _joined_distinct(values):
    return F.array_join(F.array_sort(F.array_distinct(values)), ", ")


def study_summary(records: DataFrame) -> DataFrame:
    """Per series and platform: sample count, summary text, publication ids and supplementary files."""
    rows = distinct_records(records)

    def lines(c):
        return F.filter(F.transform(F.split(F.coalesce(F.col(c), F.lit("")), "\n"), lambda x: F.trim(x)),
                        lambda x: x != "")

    per = rows.groupBy("series_id", "platform_id").agg(
        F.count_distinct("gsm_id").alias("n_samples"),
        *[F.array_join(F.array_sort(F.collect_set(f)), ", ").alias(f"_{f}") for f in SUMMARY_FIELDS],
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(lines("pubmed_ids"))))).alias("_pm"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(lines("supplementary_files"))))).alias("_sf"),
    )
    parts = F.filter(F.array(*[F.col(f"_{f}") for f in SUMMARY_FIELDS]), lambda x: x != "")
    return per.select(
        "series_id", "platform_id", F.col("n_samples").cast("bigint"),
        F.array_join(parts, ". ").alias("summary"),
        F.when(F.size("_pm") > 0, F.array_join("_pm", ", ")).alias("pubmed_ids"),
        F.when(F.size("_sf") > 0, F.array_join("_sf", ", ")).alias("files"),
    )


def study_sample_join(records: DataFrame) -> DataFrame:
    """Each clean sample row beside its series and platform summary; all platforms stacked.

    The summary has one row per (series, platform) but grows with the number of
    series, so it is joined by shuffle on that key and left to AQE, which
    splits a series holding a large share of all samples.
    """
    samples = extract_study_metadata(records).drop("platform_samples")
    return samples.join(study_summary(records), ["series_id", "platform_id"], "left").select(
        "gsm_id", "series_id", "platform_id", "title", "source_name", "description", "characteristics",
        "organisms", "n_samples", "summary", "pubmed_ids", "files")


def resolve_runs(records: DataFrame, series: list[str] | None = None, gsm: list[str] | None = None
                 ) -> tuple[DataFrame, DataFrame]:
    """Experiments and runs of the selected series (or explicit samples), with rejects for those without runs."""
    rows = distinct_records(records)
    if gsm:
        rows = rows.where(F.col("gsm_id").isin(list(gsm)))
    elif series:
        rows = rows.where(F.col("series_id").isin(list(series)))
    exploded = rows.select("gsm_id", "series_id", "title", F.explode("runs").alias("r"))
    titles = rows.groupBy("gsm_id").agg(F.min("title").alias("title"))
    out = exploded.select("gsm_id", F.col("r.experiment").alias("experiment"), F.col("r.run").alias("run")).distinct()
    out = out.join(titles, "gsm_id").select("title", "gsm_id", "experiment", "run")
    key = "gsm_id" if gsm else "series_id"
    have = exploded.select(key).distinct()
    missing = rows.select(key).distinct().join(have, key, "left_anti")
    rejects = missing.select(F.col(key).alias("dataset_id"), F.lit("resolve_runs").alias("stage"),
                             F.lit("no_runs").alias("reason"))
    return out, rejects


def bulk_design(records: DataFrame, studies: DataFrame, factor: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Design table of each manifest series: one (sample, factor, level) row per sample record.

    The factor is the given characteristic key, else the study's first key
    (by position, then name); samples lacking it are rejected. Without any
    characteristics the factor is 'condition' and the level the sample name.
    """
    ids = studies.select(F.trim("source_id").alias("series_id")).distinct()
    rows = distinct_records(records).join(ids, "series_id", "left_semi")
    pairs = split_characteristics(rows)
    if factor is None:
        first = pairs.groupBy("series_id").agg(F.min(F.struct("pos", "key")).getField("key").alias("factor"))
    else:
        first = pairs.select("series_id").distinct().withColumn("factor", F.lit(factor))
    samples = rows.select("series_id", "gsm_id").distinct().join(first, "series_id", "left")
    levels = pairs.groupBy("series_id", "gsm_id", "key").agg(F.min(F.struct("pos", "value")).getField("value")
                                                            .alias("level"))
    out = samples.join(levels, (samples["series_id"] == levels["series_id"]) & (samples["gsm_id"] == levels["gsm_id"])
                       & (samples["factor"] == levels["key"]), "left").select(
        samples["series_id"].alias("dataset_id"), samples["gsm_id"].alias("sample_id"),
        F.coalesce(samples["factor"], F.lit("condition")).alias("factor"),
        F.when(samples["factor"].isNull(), samples["gsm_id"]).otherwise(levels["level"]).alias("level"))
    rejects = out.where(F.col("level").isNull()).select(
        "dataset_id", F.lit("bulk_design").alias("stage"),
        F.concat(F.lit("sample without design level: "), F.col("sample_id")).alias("reason"))
    return out.where(F.col("level").isNotNull()), rejects
