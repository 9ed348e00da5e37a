"""Operators over crawled portal catalogs (cell browser, census, projects, atlas, records).

The catalog is one row per listed entry with array facets. Re-crawled copies
of an entry are resolved to the latest crawl. Filters that "ignore a facet
whose wanted values match nowhere" need one global verdict per facet: it is
computed as a single aggregate row and joined back as a one-row broadcast,
so the decision never funnels the catalog through one task.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellforge.functions.columns import parse_count, split_tokens
from cellforge.operators.matrix import make_unique
from cellforge.session import stage_table

INDEX_FACETS = ["organisms", "body_parts", "diseases", "assays", "sexes", "cell_types"]
CENSUS_FACETS = ["organisms", "sexes", "body_parts", "diseases", "assays", "suspension_types", "cell_types",
                 "dev_stages"]
DISPLAY_FACETS = ["organisms", "body_parts", "diseases", "assays", "sexes", "cell_types", "dev_stages",
                  "suspension_types"]
INHERITED_FACETS = ["tags", "organisms", "body_parts", "diseases", "projects"]
PARENT_MARK = "|parent"
# Object file types of project downloads, optionally compressed.
PROJECT_FILE_TYPES = r"^(rds|rdata|h5|h5ad|loom)(\.gz|\.tar\.gz)?$"


def latest_copies(entries: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Resolve re-crawled copies: keep the latest crawl of each entry (per portal, entry and catalog)."""
    keys = keys or ["portal", "entry_id", "catalog"]
    w = Window.partitionBy(*keys).orderBy(F.col("crawled_at").desc(), F.col("page"), F.col("page_pos"))
    return entries.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def portal(entries: DataFrame, name: str) -> DataFrame:
    return latest_copies(entries.where(F.col("portal") == name))


def first_of(arr: str | Column) -> Column:
    a = F.col(arr) if isinstance(arr, str) else arr
    return F.try_element_at(a, F.lit(1))


def joined(arr: str) -> Column:
    """Elements joined by comma-space in array order; empty text for a null or empty array."""
    return F.coalesce(F.array_join(F.col(arr), ", "), F.lit(""))


def first_asset(filetype: str, field: str) -> Column:
    hits = F.filter("assets", lambda a: a["filetype"] == F.lit(filetype))
    return F.try_element_at(hits, F.lit(1))[field]


def sra_part() -> Column:
    return F.substring_index("entry_id", "_", 1)


def srs_part() -> Column:
    return F.when(F.col("entry_id").contains("_"),
                  F.expr("substring(entry_id, instr(entry_id, '_') + 1)"))


# -- catalog snapshot ----------------------------------------------------------------


def build_catalog_index(entries: DataFrame) -> DataFrame:
    """One deduplicated row per (portal, entry) with parsed cell count and tokenised facets."""
    e = entries.where(~F.coalesce(F.col("internal"), F.lit(False)))
    w = Window.partitionBy("portal", "entry_id").orderBy(
        F.col("crawled_at").desc(), F.col("catalog").asc_nulls_first(), F.col("page"), F.col("page_pos"))
    kept = e.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return kept.select(
        "portal", "entry_id", "catalog", "name", "title",
        parse_count("cell_count").alias("cell_count"),
        *[split_tokens(f, r", |\|").alias(f) for f in INDEX_FACETS],
        "crawled_at",
    )


def cell_count_range(index: DataFrame, lo: int | None = 1000, hi: int | None = 100_000) -> DataFrame:
    """Entries whose cell count lies strictly inside (lo, hi); a missing bound does not filter."""
    c = F.col("cell_count")
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c > lo)
    if hi is not None:
        cond = cond & (c < hi)
    out = index.where(cond) if (lo is not None or hi is not None) else index
    return out.select("portal", "entry_id", "cell_count")


def facet_counts(index: DataFrame, facets: list[str] | None = None) -> DataFrame:
    """Occurrences of each facet value per portal, most frequent first (case kept for the atlas)."""
    facets = facets or INDEX_FACETS
    long = index.select(
        "portal",
        F.explode(F.array(*[F.struct(F.lit(f).alias("facet"), F.col(f).alias("vals")) for f in facets])).alias("x"),
    ).select("portal", "x.facet", F.explode("x.vals").alias("value"))
    v = F.replace(F.col("value"), F.lit(PARENT_MARK), F.lit(""))
    long = long.withColumn("value", F.when(F.col("portal") == "atlas", v).otherwise(F.lower(v)))
    counts = long.where(F.col("value") != "").groupBy("portal", "facet", "value").agg(F.count("*").alias("num"))
    return counts.orderBy(F.col("num").desc(), "portal", "facet", "value")


def facet_cross_counts(index: DataFrame, facets: list[str] | None = None) -> DataFrame:
    """Census datasets per combination of facet values; each dataset counts once per combination it holds."""
    facets = facets or ["organisms", "body_parts", "sexes"]
    rows = index.where(F.col("portal") == "census").select(
        "entry_id", *[F.array_distinct(F.transform(F.coalesce(F.col(f), F.array().cast("array<string>")),
                                                   lambda x: F.lower(x))).alias(f) for f in facets])
    any_token = F.lit(False)
    for f in facets:
        any_token = any_token | (F.size(f) > 0)
    rows = rows.where(any_token)
    for f in facets:
        rows = rows.withColumn(f, F.explode(F.when(F.size(f) > 0, F.col(f)).otherwise(F.array(F.lit("")))))
    return rows.groupBy(*facets).agg(F.count("*").alias("num"))


def sample_cell_types(entries: DataFrame) -> DataFrame:
    """Each atlas sample's distinct cell types in first-seen order, joined by comma-space."""
    rows = portal(entries, "atlas")
    types = F.array_distinct(F.filter(F.transform(F.coalesce("composition", F.array()), lambda c: c["cell_type"]),
                                      lambda x: x.isNotNull()))
    return rows.select(
        "entry_id", sra_part().alias("sra"), srs_part().alias("srs"),
        F.when(F.size(types) > 0, F.array_join(types, ", ")).otherwise(F.lit("None")).alias("cell_types"),
    )


def normalize_catalog_values(entries: DataFrame) -> DataFrame:
    """Normalised spellings: protocol, cell count, sample id, organism key and path-safe name."""
    rows = latest_copies(entries)
    srs = F.expr("substring(entry_id, instr(entry_id, '_') + 1)")
    srs = F.when(F.col("entry_id").contains("_"), srs)
    return rows.select(
        "portal", "entry_id",
        F.replace(first_of("assays"), F.lit("SMART-seq2"), F.lit("Smart-seq2")).alias("protocol"),
        parse_count("cell_count").alias("cells"),
        F.when(F.col("portal") == "atlas",
               F.when(srs.rlike(r"^nSRS=[0-9]+$"), F.lit("notused")).otherwise(srs)).alias("srs"),
        F.regexp_replace(F.lower(first_of("organisms")), r"\s", "_").alias("organism_key"),
        F.replace(F.col("name"), F.lit("/"), F.lit("_")).alias("safe_name"),
    )


def flatten_census_datasets(entries: DataFrame) -> DataFrame:
    """One display row per census dataset with joined facet labels and download links."""
    rows = portal(entries, "census")
    rows = rows.withColumn("_r", F.row_number().over(Window.partitionBy("entry_id").orderBy("page", "page_pos")))
    rows = rows.where("_r = 1")
    return rows.select(
        "entry_id", F.col("title").alias("dataset_description"),
        *[joined(f).alias(f) for f in DISPLAY_FACETS],
        first_asset("rds", "url").alias("rds_url"), first_asset("h5ad", "url").alias("h5ad_url"),
        parse_count("cell_count").alias("cell_count"),
    )


def flatten_projects(entries: DataFrame) -> DataFrame:
    """One text row per project and catalog; absent fields are empty text."""
    rows = portal(entries, "projects")
    return rows.select(
        "entry_id", "catalog",
        F.coalesce("title", F.lit("")).alias("title"), F.coalesce("cell_count", F.lit("")).alias("cell_count"),
        *[joined(f).alias(f) for f in DISPLAY_FACETS + ["projects"]],
    )


def dedupe_first(entries: DataFrame) -> DataFrame:
    """First listing of each project across non-internal catalogs in crawl order."""
    rows = entries.where((F.col("portal") == "projects") & ~F.coalesce(F.col("internal"), F.lit(False)))
    w = Window.partitionBy("entry_id").orderBy(F.col("catalog").asc_nulls_first(), "page", "page_pos", "crawled_at")
    return rows.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(
        "entry_id", "catalog", "page", "page_pos")


def union_catalogs(entries: DataFrame) -> DataFrame:
    """Census and project display rows stacked by column name, missing columns null."""
    census = flatten_census_datasets(entries).select(
        F.lit("census").alias("portal"), "entry_id", F.col("dataset_description").alias("title"),
        "organisms", "body_parts", "diseases")
    projects = flatten_projects(entries).select(
        F.lit("projects").alias("portal"), "entry_id", "catalog", "title", "organisms", "body_parts", "diseases")
    out = census.unionByName(projects, allowMissingColumns=True)
    return out.select("portal", "entry_id", "catalog", "title", "organisms", "body_parts", "diseases")


# -- cell-browser collection tree ----------------------------------------------------------


def browser_nodes(entries: DataFrame) -> DataFrame:
    """Browser entries, re-crawls resolved by (entry, page, position), then one row per name."""
    rows = latest_copies(entries.where(F.col("portal") == "browser"), ["entry_id", "page", "page_pos"])
    w = Window.partitionBy("name").orderBy(F.col("crawled_at").desc(), "page", "page_pos", "entry_id")
    return rows.where(F.col("name").isNotNull()).withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def expand_collections(entries: DataFrame) -> DataFrame:
    """Leaf datasets reached by replacing collections by their children, from the top-level entries.

    Children are named ``parent/segment``, so a node is reached exactly when
    every proper prefix of its name (at '/' boundaries) is a collection entry.
    That is one explode of the prefixes and one join; no recursion is needed.
    """
    nodes = browser_nodes(entries).select("name", F.col("is_collection").isNotNull().alias("is_coll"))
    parts = F.split("name", "/")
    depth = F.size(parts) - 1
    prefixes = nodes.where(~F.col("is_coll")).select(
        "name", depth.alias("depth"),
        F.explode_outer(F.transform(F.sequence(F.lit(1), F.greatest(depth, F.lit(1))),
                                    lambda i: F.array_join(F.slice(parts, 1, i), "/"))).alias("prefix"))
    prefixes = prefixes.withColumn("prefix", F.when(F.col("depth") > 0, F.col("prefix")))
    collections = nodes.where("is_coll").select(F.col("name").alias("prefix"), F.lit(1).alias("hit"))
    matched = prefixes.join(collections, "prefix", "left").groupBy("name", "depth").agg(
        F.sum(F.coalesce("hit", F.lit(0))).alias("n_hit"))
    leaves = matched.where(F.col("n_hit") == F.col("depth"))
    return leaves.select("name", F.substring_index("name", "/", 1).alias("root"), F.col("depth").cast("int"))


def inherit_parent(entries: DataFrame) -> DataFrame:
    """Nested leaves with empty facets filled from their top-level collection, marked '|parent'."""
    nodes = browser_nodes(entries)
    leaves = expand_collections(entries).where(F.col("depth") >= 1)
    leaf = leaves.join(nodes, "name")
    root = nodes.select(F.col("name").alias("root"), F.col("short_label").alias("root_label"),
                        *[F.col(f).alias(f"root_{f}") for f in INHERITED_FACETS])
    out = leaf.join(root, "root")
    cols = []
    for f in INHERITED_FACETS:
        own = F.col(f)
        inherited = F.transform(F.col(f"root_{f}"), lambda x: F.concat(x, F.lit(PARENT_MARK)))
        cols.append(F.when(own.isNull() | (F.size(own) == 0), inherited).otherwise(own).alias(f))
    return out.select("name", "root", F.col("root_label").alias("short_label"), F.col("short_label").alias("sub_label"),
                      *cols)


def enrich_catalog(entries: DataFrame) -> DataFrame:
    """Each browser leaf's matrix, barcode and feature file names, matrix kind and descriptive text."""
    leaves = expand_collections(entries).join(browser_nodes(entries), "name")
    bar = first_asset("barcodes", "name")
    return leaves.select(
        "name", first_asset("matrix", "name").alias("matrix_file"), bar.alias("barcodes_file"),
        first_asset("features", "name").alias("features_file"),
        F.when(bar.isNotNull(), "10x").otherwise("matrix").alias("matrix_type"),
        F.coalesce("title", F.lit("")).alias("title"), F.coalesce("description", F.lit("")).alias("description"),
    )


def celltype_composition(entries: DataFrame) -> DataFrame:
    """Cell-type composition of each browser leaf; leaves without one give a single empty row."""
    leaves = expand_collections(entries).join(browser_nodes(entries), "name")
    rows = leaves.select("name", "short_label", "organisms", F.explode_outer("composition").alias("c"))
    return rows.select(
        "name", "short_label", "organisms",
        F.coalesce(F.col("c.cell_type"), F.col("c.cluster")).alias("cell_type"),
        parse_count(F.col("c.cells")).alias("num"),
    )


# -- facet filters -------------------------------------------------------------------------


def _global_flags(rows: DataFrame, flags: dict[str, Column]) -> DataFrame:
    """One-row table: for each facet, whether any row matched it."""
    return rows.agg(*[F.coalesce(F.bool_or(c), F.lit(False)).alias(f"_any_{k}") for k, c in flags.items()])


def _select_with_fallback(rows: DataFrame, passes: dict[str, Column], keys: list[str]) -> DataFrame:
    """Keep rows passing every facet that matched somewhere; facets matching nowhere are ignored."""
    if not passes:
        return rows.select(*keys).distinct()
    marked = rows.select(*keys, *[c.alias(f"_p_{k}") for k, c in passes.items()])
    flags = _global_flags(marked, {k: F.col(f"_p_{k}") for k in passes})
    joined_rows = marked.withColumn("_one", F.lit(1)).join(F.broadcast(flags.withColumn("_one", F.lit(1))), "_one")
    keep = F.lit(True)
    for k in passes:
        keep = keep & (~F.col(f"_any_{k}") | F.coalesce(F.col(f"_p_{k}"), F.lit(False)))
    return joined_rows.where(keep).select(*keys).distinct()


def _lower_values(values) -> list[str]:
    return sorted({v.lower() for v in values})


def _clean_elements(arr: str) -> Column:
    return F.transform(F.coalesce(F.col(arr), F.array().cast("array<string>")),
                       lambda x: F.lower(F.replace(x, F.lit(PARENT_MARK), F.lit(""))))


def _facet_contains(facet: str, text: str) -> Column:
    if facet in ("short_label", "sub_label"):
        return F.lower(F.coalesce(F.col(facet), F.lit(""))).contains(text)
    return F.coalesce(F.exists(_clean_elements(facet), lambda x: x.contains(text)), F.lit(False))


def facet_filter_substring(rows: DataFrame, wanted: dict[str, list[str]]) -> DataFrame:
    """Names of browser leaves whose facet elements contain any wanted text (case-insensitive)."""
    passes = {facet: reduce(or_, (_facet_contains(facet, v) for v in _lower_values(values)), F.lit(False))
              for facet, values in wanted.items()}
    return _select_with_fallback(rows, passes, ["name"])


def unmatched_substrings(rows: DataFrame, wanted: dict[str, list[str]]) -> DataFrame:
    """Wanted (facet, value) pairs whose value is part of no element of that facet in any row."""
    found = [F.struct(F.lit(facet).alias("facet"), F.lit(v).alias("value"), F.bool_or(_facet_contains(facet, v.lower())).alias("found"))
             for facet, values in wanted.items() for v in sorted(set(values))]
    pairs = F.array(*found) if found else F.array().cast("array<struct<facet:string,value:string,found:boolean>>")
    return rows.agg(F.count("*"), pairs.alias("pairs")).select(F.inline("pairs")).where("found is not true").select("facet", "value")


def facet_filter_exact(rows: DataFrame, wanted: dict[str, list[str]]) -> DataFrame:
    """Names of browser leaves whose facet elements equal a wanted value (case-insensitive)."""
    passes = {}
    for facet, values in wanted.items():
        vals = _lower_values(values)
        if facet in ("short_label", "sub_label"):
            cond = F.lower(F.col(facet)).isin(vals)
        else:
            cond = F.exists(_clean_elements(facet), lambda x: x.isin(vals))
        passes[facet] = cond
    return _select_with_fallback(rows, passes, ["name"])


def facet_tokens(arr: str, nested: bool = False) -> Column:
    """Lower-cased facet tokens: elements split at comma-space (and then at '|' when nested)."""
    pattern = r", |\|" if nested else ", "
    return F.transform(split_tokens(F.coalesce(F.col(arr), F.array().cast("array<string>")), pattern),
                       lambda x: F.lower(x))


def _token_passes(wanted: dict[str, list[str]], nested: bool) -> dict[str, Column]:
    passes = {}
    for facet, values in wanted.items():
        vals = _lower_values(values)
        passes[facet] = F.exists(facet_tokens(facet, nested), lambda x: x.isin(vals))
    return passes


def facet_filter_tokens(entries: DataFrame, wanted: dict[str, list[str]]) -> DataFrame:
    """Census entry ids selected by token membership over the given facets, with the fallback."""
    rows = portal(entries, "census")
    return _select_with_fallback(rows, _token_passes(wanted, False), ["entry_id"])


def facet_filter_nested(entries: DataFrame, wanted: dict[str, list[str]]) -> DataFrame:
    """Project (entry, catalog) pairs selected by nested-token membership, with the fallback."""
    rows = portal(entries, "projects")
    return _select_with_fallback(rows, _token_passes(wanted, True), ["entry_id", "catalog"])


def unmatched_filter_values(entries: DataFrame, wanted: dict[str, list[str]]) -> DataFrame:
    """Wanted (facet, value) pairs that equal no token of that facet in any census row."""
    rows = portal(entries, "census")
    found = []
    for facet in wanted:
        found.append(rows.select(F.lit(facet).alias("facet"), F.explode(facet_tokens(facet)).alias("token")))
    tokens = found[0]
    for f in found[1:]:
        tokens = tokens.unionByName(f)
    spark = entries.sparkSession
    pairs = sorted({(facet, v) for facet, values in wanted.items() for v in values})
    want = spark.createDataFrame(pairs, "facet string, value string").withColumn("token", F.lower("value"))
    return want.join(tokens.distinct(), ["facet", "token"], "left_anti").select("facet", "value")


def facet_filter_cascade(entries: DataFrame, species: list[str] | None, protocol: list[str] | None,
                         tissue: list[str] | None) -> DataFrame:
    """Atlas samples filtered by species, then protocol, then tissue; an unmatched step is skipped."""
    rows = portal(entries, "atlas").select(
        "entry_id", first_of("organisms").alias("species"), first_of("assays").alias("protocol"),
        first_of("body_parts").alias("tissue"), parse_count("cell_count").alias("cells"))

    def ok(col, vals):
        return F.coalesce(F.col(col).isin(list(vals)), F.lit(False)) if vals is not None else F.lit(True)

    s, p, t = ok("species", species), ok("protocol", protocol), ok("tissue", tissue)
    flags = rows.agg(
        F.coalesce(F.bool_or(s), F.lit(False)).alias("a1"),
        F.coalesce(F.bool_or(s & p), F.lit(False)).alias("a2s"), F.coalesce(F.bool_or(p), F.lit(False)).alias("a2"),
        F.coalesce(F.bool_or(s & p & t), F.lit(False)).alias("a3sp"),
        F.coalesce(F.bool_or(s & t), F.lit(False)).alias("a3s"),
        F.coalesce(F.bool_or(p & t), F.lit(False)).alias("a3p"), F.coalesce(F.bool_or(t), F.lit(False)).alias("a3"),
    )
    use1 = F.col("a1")
    use2 = F.when(use1, F.col("a2s")).otherwise(F.col("a2"))
    use3 = (F.when(use1 & use2, F.col("a3sp")).when(use1, F.col("a3s")).when(use2, F.col("a3p"))
            .otherwise(F.col("a3")))
    decided = flags.select(use1.alias("u1"), use2.alias("u2"), use3.alias("u3"), F.lit(1).alias("_one"))
    out = rows.withColumn("_one", F.lit(1)).join(F.broadcast(decided), "_one")
    keep = (~F.col("u1") | s) & (~F.col("u2") | p) & (~F.col("u3") | t)
    return out.where(keep).select("entry_id", "species", "protocol", "tissue", "cells")


def composition_filter(entries: DataFrame, sra=None, srs=None, species=None, protocol=None, tissue=None
                       ) -> DataFrame:
    """Cluster composition of atlas samples matching all given lists (no fallback)."""
    rows = portal(entries, "atlas").select(
        "composition", sra_part().alias("sra"), srs_part().alias("srs"),
        first_of("organisms").alias("species"), first_of("assays").alias("protocol"),
        first_of("body_parts").alias("tissue"))
    if protocol is not None and "Smart-seq2" in protocol:
        protocol = list(protocol) + ["SMART-seq2"]
    for col, vals in [("sra", sra), ("srs", srs), ("species", species), ("protocol", protocol), ("tissue", tissue)]:
        if vals is not None:
            rows = rows.where(F.col(col).isin(list(vals)))
    out = rows.select("sra", "srs", "species", "protocol", "tissue", F.explode("composition").alias("c"))
    return out.select("sra", "srs", "species", "protocol", "tissue", F.col("c.cluster").alias("cluster"),
                      F.col("c.cell_type").alias("cell_type"), parse_count(F.col("c.cells")).alias("cells"))


# -- download plans ------------------------------------------------------------------------


def safe_file_base(text: Column) -> Column:
    """R-style syntactic name: other characters than letters, digits, '.' and '_' become '.', 'X' prefixed
    when the name starts with a digit, '_' or a '.' followed by a digit."""
    base = F.regexp_replace(F.coalesce(text, F.lit("NA")), r"[^A-Za-z0-9._]", ".")
    return F.when(base.rlike(r"^([0-9_]|\.[0-9])"), F.concat(F.lit("X"), base)).otherwise(base)


def asset_plan(entries: DataFrame) -> DataFrame:
    """Census download plan: one unique, safe file name per rds or h5ad asset with a url."""
    rows = portal(entries, "census").where(F.col("entry_id").isNotNull())
    rows = rows.withColumn("_r", F.row_number().over(Window.partitionBy("entry_id").orderBy("page", "page_pos")))
    rows = rows.where("_r = 1")
    assets = rows.select("entry_id", "title", "page", "page_pos", F.posexplode("assets").alias("apos", "a"))
    cand = assets.where(F.col("a.filetype").isin("rds", "h5ad") & F.col("a.url").isNotNull() & (F.col("a.url") != ""))
    cand = cand.select("entry_id", "page", "page_pos", "apos", F.col("a.filetype").alias("filetype"),
                       F.col("a.url").alias("url"), safe_file_base(F.col("title")).alias("name"))
    named = make_unique(cand, ["filetype"], ["page", "page_pos", "apos"])
    return named.select("entry_id", "filetype", "url",
                        F.concat(F.col("unique_name"), F.lit("."), F.col("filetype")).alias("file_name"))


def project_file_plan(entries: DataFrame) -> DataFrame:
    """Object files of the first listing of each project, one row per url with a usable file name."""
    first = dedupe_first(entries)
    rows = entries.where(F.col("portal") == "projects").join(first, ["entry_id", "catalog", "page", "page_pos"],
                                                               "left_semi")
    rows = rows.withColumn("_r", F.row_number().over(
        Window.partitionBy("entry_id", "catalog", "page", "page_pos").orderBy(F.col("crawled_at").desc())))
    rows = rows.where("_r = 1")
    assets = rows.select("entry_id", "catalog", "page", "page_pos", F.posexplode("assets").alias("apos", "a"))
    ok = (F.lower(F.col("a.filetype")).rlike(PROJECT_FILE_TYPES) & F.col("a.url").isNotNull()
          & (F.col("a.url") != ""))
    name = F.when(F.col("a.name").isNull() | (F.col("a.name") == ""),
                  F.concat(F.col("entry_id"), F.lit("."), F.col("a.filetype"))).otherwise(F.col("a.name"))
    files = assets.where(ok).select("entry_id", "catalog", "page", "page_pos", "apos",
                                    F.col("a.filetype").alias("filetype"), F.col("a.url").alias("url"),
                                    name.alias("file_name"))
    w = Window.partitionBy("url").orderBy(F.col("catalog").asc_nulls_first(), "page", "page_pos", "apos")
    return files.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(
        "entry_id", "catalog", "filetype", "url", "file_name")


def record_files(entries: DataFrame, extensions: list[str] | None = ("rds", "rdata", "h5ad")) -> DataFrame:
    """Files of open repository records with wanted extensions (None keeps all)."""
    rows = portal(entries, "records").where(
        (F.col("access_right") == "open") & F.col("doi").startswith("10.5281/zenodo."))
    files = rows.select("entry_id", "title", "description", "license", F.explode("assets").alias("a"))
    if extensions is not None:
        ext = F.lower(F.substring_index(F.col("a.name"), ".", -1))
        files = files.where(F.col("a.name").contains(".") & ext.isin([e.lower() for e in extensions]))
    md5 = F.regexp_replace(F.col("a.checksum"), "^md5:", "")
    return files.select("entry_id", "title", "description", F.col("a.url").alias("url"),
                        F.col("a.name").alias("file_name"), md5.alias("md5"), "license")


# -- atlas samples and project file trees -------------------------------------------------


def attach_clusters(entries: DataFrame) -> DataFrame:
    """Atlas cells labelled through their cluster's cell type, with sample, tissue and species.

    Samples with an SRS give one row per cluster (its cell type and cell count);
    samples without one keep all their cells as one row of type 'None', named
    '<SRA>_notused'.
    """
    rows = portal(entries, "atlas").select(
        "entry_id", "composition", "cell_count", sra_part().alias("sra"), srs_part().alias("srs_raw"),
        first_of("body_parts").alias("tissue"), first_of("organisms").alias("species"))
    no_srs = F.col("srs_raw").isNull() | F.col("srs_raw").rlike(r"^(notused|nSRS=[0-9]+)$")
    rows = rows.withColumn("srs", F.when(no_srs, F.lit("notused")).otherwise(F.col("srs_raw")))
    with_srs = rows.where(~no_srs).select(
        F.col("entry_id").alias("sample_name"), "sra", "srs", "tissue", "species",
        F.explode("composition").alias("c")).select(
        "sample_name", "sra", "srs", F.col("c.cluster").alias("cluster"), F.col("c.cell_type").alias("cell_type"),
        parse_count(F.col("c.cells")).alias("cells"), "tissue", "species")
    whole = rows.where(no_srs).select(
        F.concat(F.col("sra"), F.lit("_notused")).alias("sample_name"), "sra", "srs",
        F.lit(None).cast("string").alias("cluster"), F.lit("None").alias("cell_type"),
        parse_count("cell_count").alias("cells"), "tissue", "species")
    return with_srs.unionByName(whole)


def filter_cell_types(clusters: DataFrame, cell_types: list[str] | None = ("All",)) -> DataFrame:
    """Keep samples and clusters of wanted cell types, then turn 'Unknown' and 'None' into null.

    'All' keeps every row. Samples without SRS pass only when 'All' or 'None' is wanted.
    """
    wanted = list(cell_types or ["All"])
    keep_all = "All" in wanted
    no_srs = F.col("srs") == "notused"
    if keep_all:
        cond = F.lit(True)
    else:
        cond = F.when(no_srs, F.lit("None" in wanted)).otherwise(F.col("cell_type").isin(wanted))
    out = clusters.where(cond)
    return out.withColumn("cell_type", F.when(F.col("cell_type").isin("Unknown", "None"), F.lit(None))
                          .otherwise(F.col("cell_type")))


def flatten_file_tree(trees: DataFrame) -> DataFrame:
    """One row for each file in trees of JSON objects whose keys are data, such as species or organs.

    ``trees``: (entry_id, catalog, tree, text), the tree's name and its JSON text. Files are objects in lists, or objects with a
    ``url``. ``path`` joins the keys above a file and its place in its list by dots; ``attributes`` has all that the tree says of it.
    Each round opens one level of all trees at once. Texts that can't be read and empty objects give no files.
    """
    kind = "map<string,string>"
    key = ["entry_id", "catalog", "tree"]
    level = trees.select(*key, F.lit("").alias("path"), F.trim("text").alias("text"))
    found = []
    while True:
        level = stage_table(level.where("text like '{%' or text like '[%'").withColumn("told", F.from_json("text", kind)))
        listed = level.where("text like '[%'").select(*key, "path", F.posexplode(F.from_json("text", f"array<{kind}>")).alias("place", "attributes"))
        found.append(listed.select(*key, F.concat_ws(".", F.nullif("path", F.lit("")), F.col("place").cast("string")).alias("path"), "attributes"))
        objects = level.where("text like '{%' and told is not null")
        found.append(objects.where("map_contains_key(told, 'url')").select(*key, "path", F.col("told").alias("attributes")))
        inner = objects.where("not map_contains_key(told, 'url')")
        if inner.isEmpty():
            break
        level = inner.select(*key, F.col("path").alias("above"), F.explode("told").alias("name", "text")).select(
            *key, F.concat_ws(".", F.nullif("above", F.lit("")), "name").alias("path"), F.trim("text").alias("text"))
    files = reduce(DataFrame.union, found).where("attributes is not null")
    return files.select(*key, "path", *(F.col("attributes")[name].alias(name) for name in ("name", "format", "url")), "attributes")
