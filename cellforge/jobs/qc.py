"""Quality-control jobs over the raw landing tables.

Every function takes ``(spark, base_dir, ...)`` and returns a DataFrame; the
thresholds are keyword parameters whose defaults are the classic script's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.functions.columns import cell_id
from cellforge.operators import genes as G
from cellforge.operators import qc as Q
from cellforge.operators.parts import PART_CELL
from cellforge.sources.tables import RawTables


def _chain(spark, base_dir, **thresholds) -> Q.QcChain:
    return Q.QcChain(RawTables(spark, base_dir), Q.QcThresholds(**thresholds))


QC_COLUMNS = [
    "dataset_id", "cell_id", "sample_id", "species", "n_genes", "n_features", "total_counts",
    "total_counts_mt", "pct_counts_mt", "sample_cell_count", "is_primary1", "is_primary2", "is_primary",
]


def qc_cells(spark: SparkSession, base_dir: str, **thresholds) -> DataFrame:
    """Every cell that survives the QC chain (no doublet step), with metrics and primary flags."""
    return _chain(spark, base_dir, **thresholds).cells.select(*QC_COLUMNS)


def qc_sample_summary(spark: SparkSession, base_dir: str, **thresholds) -> DataFrame:
    """Per sample: cells passing QC, the counts they hold and how many are primary."""
    return Q.sample_summary(_chain(spark, base_dir, **thresholds).cells)


def pick_count_layer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each study's layers and its integral raw count layer (null when none is)."""
    return Q.pick_count_layer(RawTables(spark, base_dir).entries)


def drop_nonfinite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count-layer entries of cells that hold no NaN or infinite value."""
    return _chain(spark, base_dir).finite_entries.select(
        "dataset_id", "sample_id", "cell_index", "gene_index", "value")


def drop_empty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Genes and cells before and after removing all-zero genes, then all-zero cells."""
    return Q.drop_empty_report(_chain(spark, base_dir))


def matrix_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cleaned study's size, mean (zeros counted) and median stored value."""
    return Q.matrix_summary(_chain(spark, base_dir))


def species_by_markers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Species and name kind of each study from its feature names."""
    return G.species_by_markers(RawTables(spark, base_dir).features)


def _standalone_genes(spark, base_dir):
    t = RawTables(spark, base_dir)
    species = G.species_by_markers(t.features)
    mapped = G.map_gene_ids(t.features, species, t.symbol_hits)
    return t, species, mapped


def map_gene_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ensembl id of every feature line that maps (first lookup hit), over all feature lines."""
    return _standalone_genes(spark, base_dir)[2]


def dedupe_genes(spark: SparkSession, base_dir: str) -> DataFrame:
    """First feature line per Ensembl id within each study."""
    return G.dedupe_genes(_standalone_genes(spark, base_dir)[2])


def flag_mito(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mitochondrial flag of every de-duplicated gene."""
    t, species, mapped = _standalone_genes(spark, base_dir)
    known = species.where(F.col("species") != "unknown")
    return G.flag_mito(G.dedupe_genes(mapped), known, t.mito_ids).select(
        "dataset_id", "line_no", "ensembl_id", "mt")


def species_by_majority(spark: SparkSession, base_dir: str) -> DataFrame:
    """Species by majority of human against mouse ids among de-duplicated genes."""
    return G.species_by_majority(G.dedupe_genes(_standalone_genes(spark, base_dir)[2]))


def filter_cells(spark: SparkSession, base_dir: str, min_genes: int = 200) -> DataFrame:
    """Cells with at least ``min_genes`` detected genes after id mapping."""
    kept = _chain(spark, base_dir, min_genes=min_genes).kept_by_cell_filter
    return kept.select("dataset_id", cell_id().alias("cell_id"), F.col("n_genes").cast("bigint"))


def filter_genes(spark: SparkSession, base_dir: str, min_cells: int = 3, min_genes: int = 200) -> DataFrame:
    """Genes detected in at least ``min_cells`` of the cells kept by the cell filter."""
    kept = _chain(spark, base_dir, min_cells=min_cells, min_genes=min_genes).kept_by_gene_filter
    return kept.select("dataset_id", "line_no", "ensembl_id", F.col("n_cells").cast("bigint"))


def cell_qc_metrics(spark: SparkSession, base_dir: str, **thresholds) -> DataFrame:
    """Per-cell detected genes, total and mitochondrial counts after both filters."""
    m = _chain(spark, base_dir, **thresholds).cell_metrics
    return m.select("dataset_id", cell_id().alias("cell_id"), F.col("n_genes_by_counts").cast("bigint"),
                    "total_counts", "total_counts_mt", "pct_counts_mt")


def gene_qc_metrics(spark: SparkSession, base_dir: str, **thresholds) -> DataFrame:
    """Per-gene detecting cells, total and mean counts and dropout over the filtered cells."""
    return _chain(spark, base_dir, **thresholds).gene_metrics


def filter_mito(spark: SparkSession, base_dir: str, max_pct: float = 5.0) -> DataFrame:
    """Cells whose mitochondrial share is strictly below ``max_pct`` percent."""
    kept = _chain(spark, base_dir, max_pct_mt=max_pct).kept_by_mito_filter
    return kept.select("dataset_id", cell_id().alias("cell_id"), "pct_counts_mt")


def sample_cell_count(spark: SparkSession, base_dir: str, **thresholds) -> DataFrame:
    """Each surviving cell with the number of surviving cells in its sample."""
    return _chain(spark, base_dir, **thresholds).cells.select(
        "dataset_id", "cell_id", "sample_id", "sample_cell_count")


def primary_flags(spark: SparkSession, base_dir: str, **thresholds) -> DataFrame:
    """Each study's primary-data verdict and the cells meeting each rule."""
    return Q.primary_flags(_chain(spark, base_dir, **thresholds))


def qc_percentiles(spark: SparkSession, base_dir: str, **thresholds) -> DataFrame:
    """Exact 2.5th and 97.5th percentiles of kept cells' totals and features."""
    return Q.qc_percentiles(_chain(spark, base_dir, **thresholds).cells)


def approx_qc_percentiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000, **thresholds) -> DataFrame:
    """The same percentiles in one approximate pass, for very large studies."""
    return Q.approx_qc_percentiles(_chain(spark, base_dir, **thresholds).cells, accuracy)


def study_qc_report(spark: SparkSession, base_dir: str, **thresholds) -> DataFrame:
    """One report row per study with the figures the QC script prints."""
    return Q.study_qc_report(_chain(spark, base_dir, **thresholds))


# Reference SQL (DuckDB, views named after the raw tables) for the QC chain with
# default thresholds; tests compare the Spark jobs with it.
QC_CELLS_SQL = r"""
WITH layer_ok AS (
  SELECT dataset_id, layer,
         coalesce(bool_and(abs(value - trunc(value)) <= 1e-8 + 1e-5 * abs(value))
                  FILTER (WHERE NOT isnan(value) AND NOT isinf(value)), true) AS integral
  FROM matrix_entries GROUP BY ALL),
choice AS (
  SELECT dataset_id, coalesce(max(layer) FILTER (WHERE layer = 'X' AND integral),
                              min(layer) FILTER (WHERE layer <> 'X' AND integral)) AS count_layer
  FROM layer_ok GROUP BY ALL),
e AS (
  SELECT DISTINCT ON (m.dataset_id, sample_id, gene_index, cell_index)
         m.dataset_id, sample_id, gene_index, cell_index, value
  FROM matrix_entries m JOIN choice c ON m.dataset_id = c.dataset_id AND m.layer = c.count_layer),
bad AS (SELECT DISTINCT dataset_id, sample_id, cell_index FROM e WHERE isnan(value) OR isinf(value)),
cells0 AS (
  SELECT DISTINCT b.dataset_id, b.sample_id, b.line_no AS cell_index, b.barcode FROM cell_barcodes b
  WHERE (b.dataset_id, b.sample_id) IN (SELECT dataset_id, sample_id FROM e)
    AND (b.dataset_id, b.sample_id, b.line_no) NOT IN (SELECT * FROM bad)),
genes0 AS (
  SELECT DISTINCT dataset_id, line_no AS gene_index, feature_id, symbol FROM gene_features
  WHERE dataset_id IN (SELECT dataset_id FROM choice WHERE count_layer IS NOT NULL)),
ce AS (SELECT e.* FROM e SEMI JOIN cells0 USING (dataset_id, sample_id, cell_index)),
genes1 AS (
  SELECT g.* FROM genes0 g JOIN (SELECT dataset_id, gene_index, sum(value) s FROM ce GROUP BY ALL) t
  USING (dataset_id, gene_index) WHERE s <> 0),
named AS (
  SELECT dataset_id, gene_index AS line_no,
         CASE WHEN symbol IS NULL OR symbol = '' THEN feature_id ELSE symbol END AS name FROM genes1),
sp0 AS (
  SELECT dataset_id, arg_min(name, line_no) AS first_name,
         bool_or(starts_with(name, 'ENSG')) ih, bool_or(starts_with(name, 'ENSMUS')) im,
         bool_or(starts_with(name, 'A1BG') OR starts_with(name, 'A2M') OR starts_with(name, 'NAT1')) sh,
         bool_or(starts_with(name, 'Atp5g1') OR starts_with(name, 'Actb') OR starts_with(name, 'Gapdh')) sm
  FROM named GROUP BY ALL),
sp1 AS (
  SELECT dataset_id, (starts_with(first_name, 'ENSG') OR starts_with(first_name, 'ENSMUS')) AS ens,
         CASE WHEN (starts_with(first_name, 'ENSG') OR starts_with(first_name, 'ENSMUS')) THEN ih ELSE sh END h,
         CASE WHEN (starts_with(first_name, 'ENSG') OR starts_with(first_name, 'ENSMUS')) THEN im ELSE sm END m
  FROM sp0),
sp AS (
  SELECT dataset_id, ens,
         CASE WHEN h AND NOT m THEN 'human' WHEN m AND NOT h THEN 'mouse' ELSE 'unknown' END species FROM sp1),
hits AS (SELECT species, symbol, first(ensembl_id ORDER BY hit_rank) AS ensembl_id FROM symbol_hits GROUP BY ALL),
mapped AS (
  SELECT n.dataset_id, n.line_no, n.name,
         CASE WHEN sp.ens THEN n.name ELSE h.ensembl_id END AS ensembl_id
  FROM named n JOIN sp ON n.dataset_id = sp.dataset_id AND sp.species <> 'unknown'
  LEFT JOIN hits h ON NOT sp.ens AND h.species = sp.species AND h.symbol = n.name),
dedup AS (
  SELECT dataset_id, ensembl_id, min(line_no) AS gene_index FROM mapped
  WHERE ensembl_id IS NOT NULL GROUP BY ALL),
pass1 AS (
  SELECT ce.dataset_id, ce.sample_id, ce.cell_index, sum(ce.value) AS total,
         count(*) FILTER (WHERE d.gene_index IS NOT NULL AND round(ce.value) > 0) AS n_genes
  FROM ce JOIN genes1 g USING (dataset_id, gene_index)
  LEFT JOIN dedup d USING (dataset_id, gene_index) GROUP BY ALL),
cells2 AS (
  SELECT c.*, p.n_genes FROM cells0 c JOIN pass1 p USING (dataset_id, sample_id, cell_index)
  JOIN sp ON sp.dataset_id = c.dataset_id AND sp.species <> 'unknown'
  WHERE p.total <> 0 AND p.n_genes >= 200),
me AS (
  SELECT ce.dataset_id, ce.sample_id, ce.cell_index, ce.gene_index, round(ce.value)::BIGINT AS cnt
  FROM ce SEMI JOIN cells2 USING (dataset_id, sample_id, cell_index)
  JOIN dedup USING (dataset_id, gene_index)),
genes2 AS (
  SELECT d.dataset_id, d.gene_index, d.ensembl_id FROM dedup d
  LEFT JOIN (SELECT dataset_id, gene_index, count(*) FILTER (WHERE cnt > 0) nc FROM me GROUP BY ALL) t
  USING (dataset_id, gene_index) WHERE coalesce(t.nc, 0) >= 3),
gmt AS (
  SELECT g.*, EXISTS (SELECT 1 FROM mito_ids mi JOIN sp ON mi.species = sp.species
                      WHERE sp.dataset_id = g.dataset_id AND mi.ensembl_id = g.ensembl_id) AS mt
  FROM genes2 g),
metrics AS (
  SELECT me.dataset_id, me.sample_id, me.cell_index, count(*) FILTER (WHERE cnt > 0) AS nf,
         sum(cnt) AS tot, sum(CASE WHEN mt THEN cnt ELSE 0 END) AS tmt
  FROM me JOIN gmt USING (dataset_id, gene_index) GROUP BY ALL),
cells3 AS (
  SELECT c.*, coalesce(m.nf, 0) AS n_features, coalesce(m.tot, 0)::BIGINT AS total_counts,
         coalesce(m.tmt, 0)::BIGINT AS total_counts_mt,
         CASE WHEN coalesce(m.tot, 0) = 0 THEN NULL ELSE 100.0 * coalesce(m.tmt, 0) / m.tot END AS pct_counts_mt
  FROM cells2 c LEFT JOIN metrics m USING (dataset_id, sample_id, cell_index)),
kept AS (SELECT * FROM cells3 WHERE pct_counts_mt < 5),
nmapped AS (SELECT dataset_id, count(*) AS n_genes_mapped FROM dedup GROUP BY ALL)
SELECT k.dataset_id, k.sample_id || '__' || k.barcode AS cell_id, k.sample_id, sp.species,
       k.n_genes::BIGINT AS n_genes, k.n_features::BIGINT AS n_features, k.total_counts, k.total_counts_mt,
       k.pct_counts_mt,
       count(*) OVER (PARTITION BY k.dataset_id, k.sample_id) AS sample_cell_count,
       nm.n_genes_mapped > 10000 AS is_primary1,
       (k.n_features >= 400 AND count(*) OVER (PARTITION BY k.dataset_id, k.sample_id) >= 1000) AS is_primary2,
       (nm.n_genes_mapped > 10000 AND k.n_features >= 400
        AND count(*) OVER (PARTITION BY k.dataset_id, k.sample_id) >= 1000) AS is_primary
FROM kept k JOIN sp USING (dataset_id) JOIN nmapped nm USING (dataset_id)
"""

QC_SAMPLE_SUMMARY_SQL = f"""
SELECT dataset_id, sample_id, count(*) AS n_cells, sum(total_counts)::BIGINT AS total_counts,
       count(*) FILTER (WHERE is_primary) AS n_primary
FROM ({QC_CELLS_SQL}) q GROUP BY ALL
"""


def variable_genes(spark: SparkSession, base_dir: str, **thresholds) -> DataFrame:
    """Highly variable genes of each QC'd study by Fano factor of size-scaled counts."""
    from cellforge.operators import doublets as D

    chain = _chain(spark, base_dir, **thresholds)
    scaled = D.scaled_entries(chain.kept_entries, chain.cells, chain.parts)
    genes = chain.kept_by_gene_filter.select("dataset_id", F.col("line_no").alias("gene_index"), "ensembl_id")
    return D.variable_genes(scaled, genes).drop("gene_index")


def doublet_inputs(chain: Q.QcChain) -> tuple[DataFrame, DataFrame]:
    """(cells, counts) the doublet step works on: cells left after the mitochondrial filter and their entries."""
    cells = chain.kept_by_mito_filter.select("dataset_id", "sample_id", "cell_index", "barcode", "total_counts")
    return cells, chain.kept_entries.drop("ensembl_id")


class DoubletRun:
    """Simulated-doublet scoring of each QC'd study (before the primary flags), step by step."""

    def __init__(self, chain: Q.QcChain, seed: int = 0):
        from cellforge.operators import doublets as D
        from cellforge.session import keep

        self.D, self.chain, self.seed = D, chain, seed
        self.keep = lambda df: keep(df, chain.materialize)
        cells, counts = doublet_inputs(chain)
        self.cells = cells
        genes = chain.kept_by_gene_filter.select("dataset_id", F.col("line_no").alias("gene_index"), "ensembl_id")
        self.scaled = chain.stage_dealt(D.scaled_entries(counts, cells, chain.parts))
        self.stats = self.keep(D.variable_genes(self.scaled, genes))
        self.positions = self.keep(D.variable_gene_positions(self.stats))
        key = ["sample_id", "cell_index"]
        # Only variable genes tell doublets apart; the other genes count in the cells' totals.
        self.variable = chain.stage_dealt(D.variable_entries(self.scaled, self.positions, chain.parts).select(
            *PART_CELL, "gene_index", "pos", "count", "scaled"))
        packed = D.pack_scaled(self.variable, self.positions, [*key, "part"]).drop("part")
        self.obs_packed = self.keep(D.all_packed(cells, packed, key))
        n = cells.groupBy("dataset_id").agg(F.count("*").alias("n"))
        self.components = self.keep(D.pca_components(self.obs_packed, self.positions, n))

    def coords(self) -> DataFrame:
        """(dataset_id, sample_id, cell_index, coords) of the observed cells."""
        return self.D.project(self.obs_packed, self.positions, self.components, ["sample_id", "cell_index"])

    def scores(self) -> DataFrame:
        D = self.D
        counts = D.simulate_doublets(self.cells, self.variable.drop("scaled"), self.seed, parts=self.chain.parts)
        sim = D.scaled_doublets(counts, self.cells, D.doublet_totals(self.cells, self.seed))
        sim_packed = self.keep(D.pack_scaled(sim, self.positions, ["doublet"]))
        sim_coords = D.project(sim_packed, self.positions, self.components, ["doublet"])
        obs = self.coords().select("dataset_id", F.concat_ws(":", "sample_id", F.col("cell_index").cast("string"))
                                   .alias("point"), F.lit(False).alias("is_sim"), "coords")
        simp = sim_coords.select("dataset_id", F.concat(F.lit("sim:"), F.col("doublet").cast("string")).alias("point"),
                                 F.lit(True).alias("is_sim"), "coords")
        points = self.keep(obs.unionByName(simp))
        return self.keep(D.neighbour_scores(points))

    def calls(self, threshold: float | None = None) -> tuple[DataFrame, DataFrame]:
        """(cell scores with calls, per-study threshold) ; a given threshold replaces the valley."""
        scores = self.scores()
        thr = self.D.valley_threshold(scores)
        if threshold is not None:
            thr = thr.withColumn("threshold", F.lit(float(threshold)))
        obs = scores.where(~F.col("is_sim")).join(F.broadcast(thr), "dataset_id", "left")
        parts = F.split("point", ":")
        obs = obs.select("dataset_id", parts[0].alias("sample_id"), parts[1].cast("bigint").alias("cell_index"),
                         "doublet_score", "threshold",
                         F.coalesce(F.col("doublet_score") > F.col("threshold"), F.lit(False)).alias(
                             "predicted_doublet"))
        return obs, thr


def pair_profiles(spark: SparkSession, base_dir: str, seed: int = 0, **thresholds) -> DataFrame:
    """Raw counts of the simulated doublets of each QC'd study: two per cell, each the sum of two sampled cells."""
    from cellforge.operators import doublets as D

    chain = _chain(spark, base_dir, **thresholds)
    cells, counts = doublet_inputs(chain)
    return D.simulate_doublets(cells, counts, seed, parts=chain.parts)


def knn_doublet_score(spark: SparkSession, base_dir: str, seed: int = 0, **thresholds) -> DataFrame:
    """Neighbour score of every observed cell and simulated doublet of each QC'd study, before any threshold."""
    run = DoubletRun(_chain(spark, base_dir, **thresholds), seed)
    return run.scores().select("dataset_id", "point", "is_sim", "doublet_score")


def pca_embed(spark: SparkSession, base_dir: str, **thresholds) -> DataFrame:
    """Each QC'd cell projected on the top 30 principal components of its study's variable genes."""
    run = DoubletRun(_chain(spark, base_dir, **thresholds))
    out = run.coords().join(run.cells, ["dataset_id", "sample_id", "cell_index"])
    return out.select("dataset_id", cell_id().alias("cell_id"), "coords")


def doublet_scores(spark: SparkSession, base_dir: str, seed: int = 0, **thresholds) -> DataFrame:
    """Doublet score and call of each QC'd cell from its neighbours among simulated doublets."""
    run = DoubletRun(_chain(spark, base_dir, **thresholds), seed)
    obs, _ = run.calls()
    out = obs.join(run.cells, ["dataset_id", "sample_id", "cell_index"])
    return out.select("dataset_id", cell_id().alias("cell_id"), "doublet_score", "predicted_doublet")


def call_doublets(spark: SparkSession, base_dir: str, seed: int = 0, threshold: float | None = None,
                  **thresholds) -> DataFrame:
    """Per study: the score threshold (valley of the simulated scores), called doublets and their rate."""
    run = DoubletRun(_chain(spark, base_dir, **thresholds), seed)
    obs, thr = run.calls(threshold)
    per = obs.groupBy("dataset_id").agg(F.count("*").alias("n_cells"),
                                        F.count_if("predicted_doublet").alias("n_doublets"))
    out = per.join(thr, "dataset_id", "left")
    return out.select("dataset_id", "threshold", F.col("threshold").isNull().alias("no_valley"),
                      "n_cells", "n_doublets", (F.col("n_doublets") / F.col("n_cells")).alias("doublet_rate"))


def qc_datasets(spark: SparkSession, base_dir: str, seed: int = 0, **thresholds) -> DataFrame:
    """Full QC with doublet removal before the sample counts and primary flags, as the QC script runs it."""
    chain = _chain(spark, base_dir, **thresholds)
    run = DoubletRun(chain, seed)
    obs, _ = run.calls()
    th = chain.th
    kept = chain.kept_by_mito_filter.join(obs.where(~F.col("predicted_doublet")).select(
        "dataset_id", "sample_id", "cell_index", "doublet_score"), ["dataset_id", "sample_id", "cell_index"])
    per_sample = kept.groupBy("dataset_id", "sample_id").agg(F.count("*").alias("sample_cell_count"))
    out = (kept.join(per_sample, ["dataset_id", "sample_id"])
           .join(F.broadcast(chain.study_species.select("dataset_id", "species")), "dataset_id")
           .join(F.broadcast(chain.mapped_gene_counts), "dataset_id"))
    p2 = (F.col("n_genes_by_counts") >= th.min_features) & (F.col("sample_cell_count") >= th.min_sample_cells)
    return out.select(
        "dataset_id", cell_id().alias("cell_id"), "sample_id", "species", F.col("n_genes").cast("bigint"),
        F.col("n_genes_by_counts").cast("bigint").alias("n_features"), "total_counts", "total_counts_mt",
        "pct_counts_mt", "doublet_score", F.lit(False).alias("predicted_doublets"),
        F.col("sample_cell_count").cast("bigint"), "is_primary1", p2.alias("is_primary2"),
        (F.col("is_primary1") & p2).alias("is_primary"))
