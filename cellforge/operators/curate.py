"""Curation operators: harmonise study metadata columns and labels, validate them, build registry rows.

Metadata keys differ between studies, so matching works on the distinct
(study, column) pairs and the distinct labels, both tiny next to the cell
tables, and the decisions are joined back. Similarity scores use Spark's
built-in ``levenshtein``; no per-row Python is involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellforge.functions.columns import truthy
from cellforge.operators.matrix import distinct_annotations
from cellforge.operators.samples import characteristics_map
from cellforge.session import stage_table

# The nine curation targets, in the registry's order.
TARGETS = ["dataset_id", "assay", "cell_type_original", "development_stage_original", "disease_original",
           "tissue_original", "donor_id", "sex", "is_primary"]
# Targets that are copied from metadata (dataset_id always comes from the study itself).
COPIED_TARGETS = [t for t in TARGETS if t not in ("dataset_id", "is_primary")]
MATCH_THRESHOLD = 80  # a column is accepted for a target when its score is above this
# Metadata fields mapped to ontologies: (target column, ontology).
ONTOLOGY_FIELDS = [("assay", "assay"), ("cell_type_original", "cell_type"),
                   ("development_stage_original", "development_stage"), ("disease_original", "disease"),
                   ("tissue_original", "tissue")]
# Manifest fields that label an artifact.
CATEGORICAL_FEATURES = ["data_type", "species", "diseases", "tissue_type", "has_raw_data", "library_protocol",
                        "pubmed_id", "publication_title"]
BOOLEAN_FEATURES = ["has_disease_status", "has_cell_type", "has_gender", "has_age"]


def normalized_name(c: Column) -> Column:
    """Lower-case and keep only letters and digits."""
    return F.regexp_replace(F.lower(c), "[^a-z0-9]", "")


def partial_score(a: Column, b: Column) -> Column:
    """Best-window similarity, 0-100: the shorter name slid along the longer one.

    score = round_half_up(100 * (1 - d / m)) with m the shorter length and d the
    smallest edit distance between the shorter name and any same-length window
    of the longer one; 0 when the shorter name is empty.
    """
    short = F.when(F.length(a) <= F.length(b), a).otherwise(b)
    long_ = F.when(F.length(a) <= F.length(b), b).otherwise(a)
    m = F.length(short)
    windows = F.transform(F.sequence(F.lit(1), F.greatest(F.length(long_) - m + 1, F.lit(1))),
                          lambda i: F.levenshtein(short, F.substring(long_, i, m)))
    d = F.array_min(windows)
    # Integer half-up rounding of 100 * (m - d) / m.
    score = F.floor((F.lit(200) * (m - d) + m) / (F.lit(2) * m)).cast("int")
    return F.when(m == 0, F.lit(0)).otherwise(score)


def match_columns(annotations: DataFrame) -> DataFrame:
    """Best metadata column of each study for each target, accepted when its score is above 80."""
    studies = annotations.select("dataset_id").distinct()
    cols = annotations.select("dataset_id", F.explode(F.map_keys("attrs")).alias("column")).distinct()
    pairs = cols.select("dataset_id", "column", F.explode(F.array(*[F.lit(t) for t in TARGETS])).alias("target"))
    nc, nt = normalized_name(F.col("column")), normalized_name(F.col("target"))
    scored = pairs.select("dataset_id", "target", "column", partial_score(nc, nt).alias("score"),
                          (nc == nt).alias("exact"))
    w = Window.partitionBy("dataset_id", "target").orderBy(F.col("score").desc(), F.col("exact").desc(),
                                                          F.col("column"))
    best = scored.withColumn("_r", F.row_number().over(w)).where("_r = 1")
    grid = studies.select("dataset_id", F.explode(F.array(*[F.lit(t) for t in TARGETS])).alias("target"))
    out = grid.join(best, ["dataset_id", "target"], "left")
    return out.select(
        "dataset_id", "target",
        F.when(F.col("score") > MATCH_THRESHOLD, F.col("column")).alias("matched_column"),
        F.coalesce("score", F.lit(0)).cast("int").alias("score"),
    )


def mapping_per_study(mapping: DataFrame) -> DataFrame:
    """One row per study with the matched column of each target (null when unmatched)."""
    return mapping.groupBy("dataset_id").agg(
        *[F.max(F.when(F.col("target") == t, F.col("matched_column"))).alias(f"_col_{t}") for t in TARGETS])


def apply_column_map(annotations: DataFrame, mapping: DataFrame) -> DataFrame:
    """Copy each cell's matched metadata values into the target columns; attrs stay as they are.

    The per-study mapping has one row per study, so it is broadcast.
    """
    rows = distinct_annotations(annotations)
    out = rows.join(F.broadcast(mapping_per_study(mapping)), "dataset_id", "left")
    return out.select(
        "dataset_id", "cell_name",
        *[F.try_element_at(F.col("attrs"), F.col(f"_col_{t}")).alias(t) for t in COPIED_TARGETS],
        "attrs",
    )


def norm_label(c: Column) -> Column:
    """Trim, collapse inner blanks to one space, lower-case."""
    return F.lower(F.regexp_replace(F.trim(c), r"\s+", " "))


def label_tokens(c: Column) -> Column:
    return F.array_distinct(F.filter(F.split(c, "[^a-z0-9]+"), lambda x: x != ""))


def similar_terms(labels: DataFrame, terms: DataFrame) -> DataFrame:
    """For each label (field, label, norm) the most similar name among the terms that share a word with it.

    ``terms``: (field, ontology_id, name, tnorm). Similarity is 1 - edit distance / longer length; ties go to the smallest id.
    Terms that share the label's rarest word are compared first. A label's other words, which thousands of terms may have, are then
    followed only to names whose length still allows a similarity as high as the one found.
    """
    words = terms.select("field", "ontology_id", "name", "tnorm", F.length("tnorm").alias("size"), F.explode(label_tokens(F.col("tnorm"))).alias("word"))
    spread = words.groupBy("field", "word").agg(F.count("*").alias("n_terms"), F.min("size").alias("shortest"), F.max("size").alias("longest"))
    told = labels.select("field", "label", "norm", F.explode(label_tokens(F.col("norm"))).alias("word")).join(spread, ["field", "word"])
    order = Window.partitionBy("field", "label").orderBy("n_terms", "word")
    told = told.withColumn("place", F.row_number().over(order))  # a label has few words
    longer = F.greatest(F.length("norm"), F.length("tnorm"))
    score = F.lit(1.0) - F.levenshtein("norm", "tnorm") / longer

    def best(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("field", "label").agg(F.min(F.struct((-score).alias("low"), "ontology_id", "name")).alias("best"))

    first = best(told.where("place = 1").join(words.drop("size"), ["field", "word"]))
    size, found = F.length("norm"), -F.col("best.low")
    rest = told.where("place > 1").join(first, ["field", "label"])
    least = F.greatest(F.col("shortest"), F.floor(size * found).cast("int"))
    most = F.least(F.col("longest"), F.when(found > 0, F.ceil(size / found) + 1).otherwise(F.col("longest")).cast("int"))
    sizes = rest.where(least <= most).select("field", "label", "norm", "word", found.alias("found"), F.explode(F.sequence(least, most)).alias("size"))
    allowed = F.lit(1.0) - F.abs(F.length("norm") - F.length("tnorm")) / longer >= F.col("found")
    later = best(sizes.join(words, ["field", "word", "size"]).where(allowed))
    return first.union(later).groupBy("field", "label").agg(F.min("best").alias("best")).select(
        "field", "label", "best.ontology_id", "best.name", (-F.col("best.low")).alias("score"))


def map_ontology(mapped_cells: DataFrame, terms: DataFrame) -> DataFrame:
    """Best ontology term of each distinct raw label of the five fields, or 'unknown'.

    Exact name, then exact synonym, then the most similar name among terms sharing a word (see :func:`similar_terms`); ties to
    the smallest id. Only labels without an exact match are compared by similarity.
    """
    raw = F.explode(F.array(*[F.struct(F.lit(onto).alias("field"), F.col(col).alias("label")) for col, onto in ONTOLOGY_FIELDS]))
    labels = stage_table(mapped_cells.select(raw.alias("one")).select("one.*").distinct().withColumn("norm", norm_label(F.col("label"))))
    t = terms.dropDuplicates(["ontology_id"]).select(
        F.col("ontology").alias("field"), "ontology_id", "name", "synonyms", norm_label(F.col("name")).alias("tnorm"))
    spelled = t.select("field", "ontology_id", "name", F.explode(F.concat(
        F.array(F.struct(F.lit(1).alias("rank"), F.col("tnorm").alias("norm"))),
        F.transform(F.coalesce("synonyms", F.array().cast("array<string>")), lambda s: F.struct(F.lit(2).alias("rank"), norm_label(s).alias("norm"))),
    )).alias("one")).select("field", "one.norm", "one.rank", "ontology_id", "name")
    exact = spelled.groupBy("field", "norm").agg(F.min(F.struct("rank", "ontology_id", "name")).alias("hit"))
    usable = labels.where("norm != ''")
    equal = usable.join(exact, ["field", "norm"]).select(
        "field", "label", F.when(F.col("hit.rank") == 1, "name").otherwise("synonym").alias("method"), "hit.ontology_id", "hit.name", F.lit(1.0).alias("score"))
    similar = similar_terms(usable.join(exact, ["field", "norm"], "left_anti"), t).select(
        "field", "label", F.lit("similar").alias("method"), "ontology_id", "name", "score")
    unknown = F.lit("unknown")
    return labels.join(equal.union(similar), ["field", "label"], "left").select(
        "field", "label", F.coalesce("name", unknown).alias("ontology_name"), F.coalesce("ontology_id", unknown).alias("ontology_id"),
        F.coalesce("method", unknown).alias("method"), "score")


def curated_cells(mapped_cells: DataFrame, ontology_map: DataFrame) -> DataFrame:
    """Mapped cells with ``<field>_ontology`` and ``<field>_ontology_id`` for the five fields.

    The label map is small (distinct labels); AQE broadcasts it when it is.
    """
    out = mapped_cells
    for col, onto in ONTOLOGY_FIELDS:
        m = ontology_map.where(F.col("field") == onto).select(
            F.col("label").alias(col), F.col("ontology_name").alias(f"{onto}_ontology"),
            F.col("ontology_id").alias(f"{onto}_ontology_id"))
        out = out.join(m, out[col].eqNullSafe(m[col]), "left").drop(m[col])
    unknown = F.lit("unknown")
    for _, onto in ONTOLOGY_FIELDS:
        out = out.withColumn(f"{onto}_ontology", F.coalesce(f"{onto}_ontology", unknown)).withColumn(
            f"{onto}_ontology_id", F.coalesce(f"{onto}_ontology_id", unknown))
    return out


def completed_targets(cells: DataFrame, own: DataFrame, records: DataFrame) -> DataFrame:
    """Curation targets of ``cells`` from their own metadata, else from their sample's public records, and how many came from those.

    ``own`` has the targets of cells with metadata. A sample's records are those of its series (the study) under the accession that
    its name starts with. Their characteristics are matched to the targets like metadata columns, over the whole series. Empty texts
    and ``NA`` count as missing. Records that disagree on a target don't fill it.
    """
    told = records.select(F.col("series_id").alias("dataset_id"), F.col("gsm_id").alias("cell_name"), characteristics_map().alias("attrs"))
    values = apply_column_map(told, match_columns(told))

    def present(c: str) -> Column:
        return F.when(~F.trim(c).isin("", "NA"), F.col(c))

    found = values.groupBy("dataset_id", F.col("cell_name").alias("gsm_id")).agg(
        *(F.when(F.min(present(c)) == F.max(present(c)), F.min(present(c))).alias(f"record_{c}") for c in COPIED_TARGETS))
    rows = cells.select("dataset_id", "cell_id", F.regexp_extract("sample_id", "^GSM[0-9]+", 0).alias("gsm_id")).join(
        own, ["dataset_id", "cell_id"], "left").join(found, ["dataset_id", "gsm_id"], "left")
    filled = [F.when(present(c).isNull() & F.col(f"record_{c}").isNotNull(), 1).otherwise(0) for c in COPIED_TARGETS]
    return rows.select("dataset_id", "cell_id", *(F.coalesce(present(c), f"record_{c}").alias(c) for c in COPIED_TARGETS), sum(filled[1:], filled[0]).cast("int").alias("n_filled"))


def validate_terms(cells: DataFrame, terms: DataFrame, genes: DataFrame, species: DataFrame,
                   symbol_hits: DataFrame) -> DataFrame:
    """Metadata values and gene ids missing from the registries, with the cells carrying them."""
    checks = [("assay", F.col("assay"), "assay", "name")]
    for _, onto in ONTOLOGY_FIELDS[1:]:
        checks.append((onto, F.col(f"{onto}_ontology"), onto, "name"))
        checks.append((f"{onto}_ontology_id", F.col(f"{onto}_ontology_id"), onto, "id"))
    long = cells.select("dataset_id", F.explode(F.array(*[
        F.struct(F.lit(name).alias("column"), val.cast("string").alias("value"), F.lit(onto).alias("ontology"),
                 F.lit(kind).alias("kind")) for name, val, onto, kind in checks])).alias("x")).select("dataset_id", "x.*")
    counts = long.where(F.col("value").isNotNull()).groupBy("dataset_id", "column", "value", "ontology", "kind").agg(
        F.count("*").alias("n"))
    known = terms.select(F.col("ontology"), F.explode(F.array(
        F.struct(F.lit("name").alias("kind"), F.col("name").alias("value")),
        F.struct(F.lit("id").alias("kind"), F.col("ontology_id").alias("value")))).alias("k")).select(
        "ontology", "k.kind", "k.value").distinct()
    bad_terms = counts.where(F.col("value") != "unknown").join(F.broadcast(known), ["ontology", "kind", "value"],
                                                               "left_anti")
    registry = symbol_hits.where(F.col("ensembl_id").isNotNull()).select("species", "ensembl_id").distinct()
    g = genes.join(F.broadcast(species.select("dataset_id", "species")), "dataset_id")
    bad_genes = g.join(F.broadcast(registry), ["species", "ensembl_id"], "left_anti").select(
        "dataset_id", F.lit("gene_id").alias("column"), F.col("ensembl_id").alias("value"),
        F.lit(1).cast("bigint").alias("n")).distinct()
    return bad_terms.select("dataset_id", "column", "value", F.col("n").cast("bigint")).unionByName(bad_genes)


def register_terms(terms: DataFrame, ontology_map: DataFrame) -> DataFrame:
    """New snapshot of the terms with matched raw labels added to their synonyms."""
    added = ontology_map.where(F.col("method") != "unknown").select(
        "ontology_id", F.trim("label").alias("syn"))
    base = terms.dropDuplicates(["ontology_id"])
    added = added.join(base.select("ontology_id", "name"), "ontology_id").where(
        F.lower("syn") != F.lower("name")).groupBy("ontology_id").agg(F.collect_set("syn").alias("added"))
    out = base.join(added, "ontology_id", "left")
    merged = F.array_sort(F.array_distinct(F.concat(F.coalesce("synonyms", F.array().cast("array<string>")),
                                                    F.coalesce("added", F.array().cast("array<string>")))))
    return out.select("ontology", "ontology_id", "name", merged.alias("synonyms"))


def register_genes(genes: DataFrame, species: DataFrame, symbol_hits: DataFrame) -> DataFrame:
    """Used (species, id) pairs that the gene registry lacks."""
    registry = symbol_hits.where(F.col("ensembl_id").isNotNull()).select("species", "ensembl_id").distinct()
    used = genes.select("dataset_id", "ensembl_id").join(species.select("dataset_id", "species"), "dataset_id").select(
        "species", "ensembl_id").distinct()
    return used.join(registry, ["species", "ensembl_id"], "left_anti")


def artifact_features(studies: DataFrame) -> DataFrame:
    """Eight categorical and four boolean manifest features of each study's artifact."""
    rows = studies.withColumn("source_id", F.trim("source_id")).distinct()
    cats = [F.struct(F.lit(f).alias("feature"), F.lit("cat").alias("dtype"), F.trim(F.col(f)).alias("value"))
            for f in CATEGORICAL_FEATURES]
    bools = [F.struct(F.lit(f).alias("feature"), F.lit("bool").alias("dtype"),
                      F.when(truthy(F.col(f)), "true").when(~truthy(F.col(f)), "false").alias("value"))
             for f in BOOLEAN_FEATURES]
    long = rows.select("source_id", F.explode(F.array(*cats, *bools)).alias("x")).select("source_id", "x.*")
    return long.where(F.col("value").isNotNull() & (F.col("value") != "")).select(
        "source_id", "feature", "dtype", "value").distinct()


def python_text(dtype: T.DataType):
    """Column text as Python's str() spells it: True/False, None, nan, shortest float repr."""
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("string")
    def float_text(s):
        return s.map(lambda v: "None" if v is None else repr(float(v)))

    def convert(c: Column) -> Column:
        if isinstance(dtype, T.BooleanType):
            return F.when(c.isNull(), "None").when(c, "True").otherwise("False")
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            return F.when(c.isNull(), "None").otherwise(float_text(c))
        return F.when(c.isNull(), "None").otherwise(c.cast("string"))

    return convert


def stringify_obs(cells: DataFrame, columns: list[str]) -> DataFrame:
    """Cell table with the given attributes as text in the registry's export spelling."""
    fields = {f.name: f.dataType for f in cells.schema.fields}
    return cells.select("dataset_id", "cell_id", *[python_text(fields[c])(F.col(c)).alias(c) for c in columns])


def fingerprint(df: DataFrame, key: str = "dataset_id") -> DataFrame:
    """Order- and partition-independent content fingerprint per key.

    Sum and xor-free combination of 64-bit row hashes (as exact decimals) and
    the row count, hashed once more; any changed value changes the result.
    """
    cols = [F.col(c) for c in df.columns]
    h1 = F.xxhash64(*cols).cast("decimal(38,0)")
    h2 = F.hash(*cols).cast("decimal(38,0)")
    agg = df.groupBy(key).agg(F.sum(h1).alias("s1"), F.sum(h2).alias("s2"), F.count("*").alias("n"))
    return agg.select(key, F.sha2(F.concat_ws(":", F.col("s1").cast("string"), F.col("s2").cast("string"),
                                              F.col("n").cast("string")), 256).alias("artifact_id"))


def check_column_proposals(proposals: DataFrame, annotations: DataFrame, fallback: DataFrame) -> DataFrame:
    """Accept a study's proposed target-to-column mapping only if every line is sound; else use the fallback.

    ``proposals`` holds (dataset_id, text) with lines ``target -> column``
    ('None' for no column). A line without exactly one arrow, an unknown
    target, a column the study lacks, or a target left out discards the whole
    proposal of that study in favour of ``fallback`` (the match_columns rows).
    """
    lines = proposals.select("dataset_id", F.explode(F.split("text", "\n")).alias("line")).where(
        F.trim("line") != "")
    parts = F.split("line", "->")
    parsed = lines.select(
        "dataset_id", (F.size(parts) == 2).alias("well_formed"),
        F.trim(F.try_element_at(parts, F.lit(1))).alias("target"),
        F.trim(F.try_element_at(parts, F.lit(2))).alias("column"))
    parsed = parsed.withColumn("column", F.when(F.col("column") == "None", F.lit(None)).otherwise(F.col("column")))
    known = annotations.select("dataset_id", F.explode(F.map_keys("attrs")).alias("column")).distinct().withColumn(
        "known", F.lit(True))
    checked = parsed.join(known, ["dataset_id", "column"], "left")
    ok_line = (F.col("well_formed") & F.col("target").isin(TARGETS)
               & (F.col("column").isNull() | F.col("known").isNotNull()))
    verdict = checked.groupBy("dataset_id").agg(
        F.bool_and(ok_line).alias("all_ok"), F.count_distinct(F.when(ok_line, F.col("target"))).alias("n_targets"))
    good = verdict.where(F.col("all_ok") & (F.col("n_targets") == len(TARGETS))).select("dataset_id")
    accepted = checked.join(good, "dataset_id", "left_semi").groupBy("dataset_id", "target").agg(
        F.first("column").alias("matched_column")).withColumn("source", F.lit("proposal"))
    fb = fallback.join(good, "dataset_id", "left_anti").select("dataset_id", "target", "matched_column").withColumn(
        "source", F.lit("fallback"))
    return accepted.unionByName(fb)
