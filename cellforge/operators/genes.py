"""Gene-axis operators: species guess, symbol-to-id mapping, de-duplication, mitochondrial flags.

These work on feature tables (one row per feature line of a study), which are
small next to the count table; the vocabularies they join to (symbol lookup
hits, mitochondrial ids) are fixed-size reference tables and are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellforge.functions.columns import feature_name

# Marker symbols whose presence (as a name prefix) tells the species of a study
# whose genes are named by symbol.
HUMAN_MARKER_SYMBOLS = ["A1BG", "A2M", "NAT1"]
MOUSE_MARKER_SYMBOLS = ["Atp5g1", "Actb", "Gapdh"]
# Ensembl id prefixes of the two supported species.
HUMAN_ID_PREFIX = "ENSG"
MOUSE_ID_PREFIX = "ENSMUS"
MOUSE_GENE_ID_PREFIX = "ENSMUSG"


def _any_prefix(name, prefixes):
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | name.startswith(p)
    return cond


def named_features(features: DataFrame) -> DataFrame:
    """One row per feature line, with its display name (symbol, else id)."""
    return (
        features.dropDuplicates(["dataset_id", "line_no"])
        .select("dataset_id", "line_no", "feature_id", feature_name().alias("name"))
    )


def species_by_markers(features: DataFrame) -> DataFrame:
    """Guess each study's species and name kind from its gene names.

    Names are Ensembl ids when the first name (smallest line) starts with a
    human or mouse id prefix; then the id prefixes are the evidence. Otherwise
    a few marker symbols are. Exactly one species with evidence wins; both or
    neither give ``unknown``.
    """
    named = named_features(features)
    n = F.col("name")
    per_study = named.groupBy("dataset_id").agg(
        F.min(F.struct("line_no", "name")).getField("name").alias("first_name"),
        F.bool_or(n.startswith(HUMAN_ID_PREFIX)).alias("id_human"),
        F.bool_or(n.startswith(MOUSE_ID_PREFIX)).alias("id_mouse"),
        F.bool_or(_any_prefix(n, HUMAN_MARKER_SYMBOLS)).alias("sym_human"),
        F.bool_or(_any_prefix(n, MOUSE_MARKER_SYMBOLS)).alias("sym_mouse"),
    )
    first = F.col("first_name")
    is_ens = first.startswith(HUMAN_ID_PREFIX) | first.startswith(MOUSE_ID_PREFIX)
    human = F.when(is_ens, F.col("id_human")).otherwise(F.col("sym_human"))
    mouse = F.when(is_ens, F.col("id_mouse")).otherwise(F.col("sym_mouse"))
    return per_study.select(
        "dataset_id",
        F.when(is_ens, "ensembl").otherwise("symbol").alias("name_kind"),
        F.when(human & ~mouse, "human").when(mouse & ~human, "mouse").otherwise("unknown").alias("species"),
    )


def first_hits(symbol_hits: DataFrame) -> DataFrame:
    """The top lookup hit of each (species, symbol); its id may be null."""
    return symbol_hits.groupBy("species", "symbol").agg(
        F.min(F.struct("hit_rank", "ensembl_id")).getField("ensembl_id").alias("ensembl_id")
    )


def map_gene_ids(features: DataFrame, species: DataFrame, symbol_hits: DataFrame) -> DataFrame:
    """Map symbols to Ensembl ids by the first lookup hit; ids pass through.

    ``species`` holds (dataset_id, name_kind, species); studies of unknown
    species are left out. A gene whose first hit has no id, or that has no hit,
    is dropped. Returns (dataset_id, line_no, name, ensembl_id).
    """
    known = species.where(F.col("species") != "unknown").select("dataset_id", "name_kind", "species")
    genes = named_features(features).join(F.broadcast(known), "dataset_id")
    hits = F.broadcast(first_hits(symbol_hits).withColumnRenamed("ensembl_id", "hit_id"))
    joined = genes.join(
        hits,
        (genes["species"] == hits["species"]) & (genes["name"] == hits["symbol"]) & (genes["name_kind"] == "symbol"),
        "left",
    )
    ensembl = F.when(genes["name_kind"] == "ensembl", genes["name"]).otherwise(hits["hit_id"])
    return joined.select(
        genes["dataset_id"], genes["line_no"], genes["name"], ensembl.alias("ensembl_id")
    ).where(F.col("ensembl_id").isNotNull())


def dedupe_genes(mapped: DataFrame) -> DataFrame:
    """Of genes sharing an Ensembl id within a study keep the first line; counts are not summed."""
    return (
        mapped.groupBy("dataset_id", "ensembl_id")
        .agg(F.min(F.struct("line_no", "name")).alias("first"))
        .select("dataset_id", "first.line_no", "first.name", "ensembl_id")
    )


def flag_mito(genes: DataFrame, species: DataFrame, mito_ids: DataFrame) -> DataFrame:
    """Add ``mt``: whether (species, ensembl_id) is on the mitochondrial list."""
    mito = F.broadcast(mito_ids.select("species", "ensembl_id").distinct().withColumn("mt", F.lit(True)))
    with_species = genes.join(F.broadcast(species.select("dataset_id", "species")), "dataset_id")
    return (
        with_species.join(mito, ["species", "ensembl_id"], "left")
        .withColumn("mt", F.coalesce(F.col("mt"), F.lit(False)))
    )


def species_by_majority(deduped: DataFrame) -> DataFrame:
    """Species by the majority of human against mouse ids among a study's distinct ids."""
    ids = deduped.select("dataset_id", "ensembl_id").distinct()
    counts = ids.groupBy("dataset_id").agg(
        F.count_if(F.col("ensembl_id").startswith(HUMAN_ID_PREFIX)).alias("n_human"),
        F.count_if(F.col("ensembl_id").startswith(MOUSE_GENE_ID_PREFIX)).alias("n_mouse"),
    )
    h, m = F.col("n_human"), F.col("n_mouse")
    return counts.select(
        "dataset_id", "n_human", "n_mouse",
        F.when(h > m, "human").when(m > h, "mouse").otherwise("unknown").alias("species"),
    )
