"""Per-study quality control of long count tables.

The chain follows the order of the classic single-cell QC script, which is
part of its meaning: choose the integral count layer, drop cells holding
non-finite values, drop empty genes then empty cells, guess the species, map
symbols to Ensembl ids, keep the first line per id, filter cells by detected
genes, filter genes by detecting cells (one pass), flag mitochondrial genes,
compute per-cell metrics, drop cells with a high mitochondrial share, count
surviving cells per sample and set the primary-data flags.

Plan shape. The distinct count-layer entries are dealt out once, by study and
part of its cells; cells and genes go to the tasks that hold their entries, so
aggregates per cell and all joins run without moving the big table again.
Per-gene aggregates use partial (map-side) aggregation, so a gene seen in
every cell of a huge study only ships one partial sum per task. Decisions
(count layer, species, thresholds) stay as columns; nothing is collected.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellforge.functions.columns import CELL_KEY, ENTRY_KEY, cell_id, count_of, is_finite, is_integral
from cellforge.operators import genes as G
from cellforge.operators.parts import PART_CELL, PART_GENE, Parts
from cellforge.session import keep, stage_bucketed
from cellforge.sources.tables import RawTables


@dataclass(frozen=True)
class QcThresholds:
    """Thresholds of the QC chain; defaults are those of the classic script."""

    min_genes: int = 200  # cells need at least this many detected genes
    min_cells: int = 3  # genes need at least this many detecting cells
    max_pct_mt: float = 5.0  # cells need a mitochondrial share strictly below this
    mapped_genes_over: int = 10_000  # is_primary1: more mapped genes than this
    min_features: int = 400  # is_primary2: at least this many detected genes after the gene filter
    min_sample_cells: int = 1_000  # is_primary2: at least this many kept cells in the sample


BUCKET_ENTRIES = 1_000_000  # entries that a bucket of the staged count layer holds, so that tasks don't grow with the tables


def pick_count_layer(entries: DataFrame) -> DataFrame:
    """Per study: its layers and the chosen raw count layer (null when none is integral).

    A layer is integral when every finite value passes the tolerant integer
    test; NaN and infinities are ignored. ``X`` wins when integral, otherwise
    the smallest integral layer name.
    """
    v = F.col("value")
    per_layer = entries.groupBy("dataset_id", "layer").agg(
        F.coalesce(F.bool_and(F.when(is_finite(v), is_integral(v))), F.lit(True)).alias("integral")
    )
    layer, ok = F.col("layer"), F.col("integral")
    return per_layer.groupBy("dataset_id").agg(
        F.array_sort(F.collect_list("layer")).alias("layers"),
        F.coalesce(
            F.max(F.when((layer == "X") & ok, layer)),
            F.min(F.when((layer != "X") & ok, layer)),
        ).alias("count_layer"),
    )


def distinct_entries(entries: DataFrame) -> DataFrame:
    """Entries with exact repeats removed, hash-partitioned by cell for the per-cell work that follows."""
    return entries.repartition(*CELL_KEY).dropDuplicates(ENTRY_KEY)


def count_layer_entries(entries: DataFrame, layer_choice: DataFrame, parts: Parts | None = None) -> DataFrame:
    """Distinct entries of each study's chosen count layer; with ``parts``, dealt out by their cell's part.

    The choice table has one row per study, so broadcasting it is bounded by
    the number of studies.
    """
    chosen = layer_choice.where(F.col("count_layer").isNotNull()).select(
        "dataset_id", F.col("count_layer").alias("layer")
    )
    own = entries.join(F.broadcast(chosen), ["dataset_id", "layer"], "left_semi")
    distinct = parts.distinct(own) if parts else distinct_entries(own)
    return distinct.select(*(PART_CELL if parts else CELL_KEY), "gene_index", "value")


def percentile_report(cells: DataFrame, value_cols: dict[str, str], probs=(0.025, 0.975)) -> DataFrame:
    """Exact linear-interpolation percentiles per study.

    Spark's exact percentile keeps one counter per distinct value and merges
    them map-side, so its memory follows the number of distinct totals, not
    the number of cells.
    """
    aggs = []
    for name, source in value_cols.items():
        pct = F.percentile(F.col(source).cast("double"), F.array(*[F.lit(p) for p in probs]))
        aggs.append(pct.alias(name))
    out = cells.groupBy("dataset_id").agg(*aggs)
    cols = ["dataset_id"]
    for name in value_cols:
        for i, p in enumerate(probs):
            label = f"{p * 100:g}".replace(".", "_")
            cols.append(F.col(name)[i].alias(f"{name}_p{label}"))
    return out.select(*cols)


class QcChain:
    """The QC chain over every study of a set of raw tables, as lazily built DataFrames.

    Each attribute is one step's result; reading an attribute builds a plan,
    nothing runs until an action.
    """

    def __init__(self, tables: RawTables, thresholds: QcThresholds | None = None, materialize: str = "table"):
        """``materialize`` sets how each step's result is kept for the steps after it.

        ``"cache"`` persists it (memory, then local disk; a lost executor's
        blocks are recomputed from lineage); ``"table"`` writes it as Parquet
        under the session's checkpoint folder, which cuts lineage entirely and
        suits very large runs; ``"none"`` keeps one plan (small inputs only).
        """
        self.t = tables
        self.th = thresholds or QcThresholds()
        self.materialize = materialize

    def _stage(self, df: DataFrame) -> DataFrame:
        """Keep a step's result so later steps read it instead of re-deriving it.

        Each step reads earlier results several times; without this the plan
        would embed every earlier step again and grow with each step.
        """
        return keep(df, self.materialize)

    def stage_dealt(self, entries: DataFrame) -> DataFrame:
        """Keep entries that have their ``part``: later passes read them beside their cells and genes without a shuffle."""
        if self.materialize == "table":
            return stage_bucketed(entries, ["dataset_id", "part"], self.parts.tasks)
        return self._stage(entries)

    # -- layer choice and clean-up -------------------------------------------------

    @cached_property
    def layer_choice(self) -> DataFrame:
        return self._stage(pick_count_layer(self.t.entries))

    @cached_property
    def entries(self) -> DataFrame:
        """Distinct count-layer entries (raw values) with their cell's part."""
        return self.stage_dealt(count_layer_entries(self.t.entries, self.layer_choice, self.parts))

    @cached_property
    def parts(self) -> Parts:
        return Parts(self.t.entries, BUCKET_ENTRIES)

    def of_cells(self, entries: DataFrame, cells: DataFrame, how: str = "inner") -> DataFrame:
        """Join entries that still have their ``part`` with rows of cells."""
        return entries.join(self.parts.cells(cells), PART_CELL, how)

    def of_genes(self, entries: DataFrame, genes: DataFrame, how: str = "inner") -> DataFrame:
        """Join entries that still have their ``part`` with rows of genes."""
        return entries.join(self.parts.genes(genes), PART_GENE, how)

    @cached_property
    def entry_cells(self) -> DataFrame:
        """Cells with count-layer entries, and whether all their values are finite."""
        return self._stage(self.entries.groupBy(*PART_CELL).agg(F.bool_and(is_finite("value")).alias("finite")).drop("part"))

    @cached_property
    def nonfinite_cells(self) -> DataFrame:
        return self.entry_cells.where(~F.col("finite")).select(*CELL_KEY)

    @cached_property
    def finite_entries(self) -> DataFrame:
        """Entries of cells without any NaN or infinite value."""
        return self.of_cells(self.entries, self.nonfinite_cells, "left_anti")

    @cached_property
    def cells_before(self) -> DataFrame:
        """Barcode lines of samples with count-layer entries, less cells with non-finite values."""
        samples = self.entry_cells.select("dataset_id", "sample_id").distinct()
        lines = (
            self.t.barcodes.dropDuplicates(["dataset_id", "sample_id", "line_no"])
            .select("dataset_id", "sample_id", F.col("line_no").alias("cell_index"), "barcode")
        )
        return self._stage(lines.join(samples, ["dataset_id", "sample_id"], "left_semi").join(
            self.nonfinite_cells, CELL_KEY, "left_anti"
        ))

    @cached_property
    def genes_before(self) -> DataFrame:
        """Feature lines of studies that have a count layer."""
        studies = self.layer_choice.where(F.col("count_layer").isNotNull()).select("dataset_id")
        return (
            self.t.features.dropDuplicates(["dataset_id", "line_no"])
            .join(F.broadcast(studies), "dataset_id", "left_semi")
            .select("dataset_id", F.col("line_no").alias("gene_index"), "feature_id", "symbol", "feature_type")
        )

    @cached_property
    def cell_entries(self) -> DataFrame:
        """Finite entries of known cells (barcode lines)."""
        return self.of_cells(self.entries, self.cells_before.select(*CELL_KEY), "left_semi")

    @cached_property
    def genes_nonempty(self) -> DataFrame:
        """Feature lines whose total over the cells is not zero."""
        sums = self.cell_entries.groupBy("dataset_id", "gene_index").agg(F.sum("value").alias("gene_total"))
        return self._stage(
            self.genes_before.join(sums, ["dataset_id", "gene_index"]).where(F.col("gene_total") != 0))

    @cached_property
    def species(self) -> DataFrame:
        """Species guess from the genes that survive the clean-up."""
        return self._stage(G.species_by_markers(self.genes_nonempty.withColumnRenamed("gene_index", "line_no")))

    @cached_property
    def mapped_genes(self) -> DataFrame:
        return G.map_gene_ids(self.genes_nonempty.withColumnRenamed("gene_index", "line_no"), self.species,
                              self.t.symbol_hits)

    @cached_property
    def deduped_genes(self) -> DataFrame:
        """(dataset_id, line_no, name, ensembl_id): one line per id."""
        return self._stage(G.dedupe_genes(self.mapped_genes))

    @cached_property
    def first_cell_pass(self) -> DataFrame:
        """One pass over the entries per cell: total over non-empty genes and detected mapped genes.

        Cells without a barcode line or with non-finite values are still in it.
        """
        flags = self.genes_nonempty.select("dataset_id", "gene_index").join(
            self.deduped_genes.select("dataset_id", F.col("line_no").alias("gene_index"), F.lit(True).alias("mapped")),
            ["dataset_id", "gene_index"], "left",
        )
        e = self.of_genes(self.entries, flags)
        detected = F.col("mapped").isNotNull() & (count_of("value") > 0)
        return e.groupBy(*PART_CELL).agg(
            F.sum("value").alias("cell_total"),
            F.count_if(detected).alias("n_genes"),
        ).drop("part")

    @cached_property
    def cells_nonempty(self) -> DataFrame:
        """Cells whose total over the non-empty genes is not zero, with their detected mapped genes."""
        return self._stage(
            self.cells_before.join(self.first_cell_pass, CELL_KEY).where(F.col("cell_total") != 0))

    @cached_property
    def clean_entries(self) -> DataFrame:
        """Entries left after the non-finite and empty clean-ups (raw values)."""
        e = self.of_genes(self.entries, self.genes_nonempty.select("dataset_id", "gene_index"), "left_semi")
        return self.of_cells(e, self.cells_nonempty.select(*CELL_KEY), "left_semi")

    # -- filters and metrics -------------------------------------------------------

    @cached_property
    def study_species(self) -> DataFrame:
        return self.species.where(F.col("species") != "unknown")

    @cached_property
    def kept_by_cell_filter(self) -> DataFrame:
        """Cells of known-species studies with at least ``min_genes`` detected mapped genes."""
        return (
            self.cells_nonempty.join(F.broadcast(self.study_species.select("dataset_id")), "dataset_id", "left_semi")
            .where(F.col("n_genes") >= self.th.min_genes)
            .select(*CELL_KEY, "barcode", "n_genes")
        )

    @cached_property
    def mapped_entries(self) -> DataFrame:
        """Rounded counts of the cell filter's cells on mapped, de-duplicated genes."""
        genes = self.deduped_genes.select("dataset_id", F.col("line_no").alias("gene_index"), "ensembl_id")
        e = self.of_cells(self.entries, self.kept_by_cell_filter.select(*CELL_KEY), "left_semi")
        return self.of_genes(e, genes).withColumn("count", count_of("value"))

    @cached_property
    def kept_by_gene_filter(self) -> DataFrame:
        """(dataset_id, line_no, ensembl_id, n_cells): genes detected in at least ``min_cells`` kept cells."""
        n_cells = self.mapped_entries.groupBy("dataset_id", "gene_index").agg(
            F.count_if(F.col("count") > 0).alias("n_cells")
        )
        genes = self.deduped_genes.select("dataset_id", F.col("line_no").alias("gene_index"), "ensembl_id")
        return self._stage(
            genes.join(n_cells, ["dataset_id", "gene_index"], "left")
            .withColumn("n_cells", F.coalesce("n_cells", F.lit(0)))
            .where(F.col("n_cells") >= self.th.min_cells)
            .select("dataset_id", F.col("gene_index").alias("line_no"), "ensembl_id", "n_cells")
        )

    @cached_property
    def kept_genes_mt(self) -> DataFrame:
        return self._stage(G.flag_mito(self.kept_by_gene_filter, self.study_species, self.t.mito_ids))

    @cached_property
    def metric_entries(self) -> DataFrame:
        genes = self.kept_genes_mt.select("dataset_id", F.col("line_no").alias("gene_index"), "mt")
        return self.of_genes(self.mapped_entries, genes)

    @cached_property
    def cell_metrics(self) -> DataFrame:
        """Per kept cell: detected genes, total and mitochondrial counts and share (after both filters)."""
        c = F.col("count")
        per_cell = self.metric_entries.groupBy(*PART_CELL).agg(
            F.count_if(c > 0).alias("n_genes_by_counts"),
            F.sum(c).alias("total_counts"),
            F.sum(F.when(F.col("mt"), c).otherwise(F.lit(0))).alias("total_counts_mt"),
        ).drop("part")
        out = self.kept_by_cell_filter.join(per_cell, CELL_KEY, "left").select(
            *CELL_KEY, "barcode", "n_genes",
            F.coalesce("n_genes_by_counts", F.lit(0)).alias("n_genes_by_counts"),
            F.coalesce("total_counts", F.lit(0)).cast("bigint").alias("total_counts"),
            F.coalesce("total_counts_mt", F.lit(0)).cast("bigint").alias("total_counts_mt"),
        )
        return self._stage(out.withColumn(
            "pct_counts_mt",
            F.try_divide(F.col("total_counts_mt") * F.lit(100.0), F.col("total_counts").cast("double")),
        ))

    @cached_property
    def gene_metrics(self) -> DataFrame:
        """Per kept gene over the filtered cells, zeros counted."""
        c = F.col("count")
        per_gene = self.metric_entries.groupBy("dataset_id", "gene_index").agg(
            F.count_if(c > 0).alias("n_cells_by_counts"), F.sum(c).alias("total_counts")
        )
        n = self.kept_by_cell_filter.groupBy("dataset_id").agg(F.count("*").alias("n"))
        genes = self.kept_genes_mt.select("dataset_id", F.col("line_no").alias("gene_index"), "ensembl_id", "mt")
        g = genes.join(per_gene, ["dataset_id", "gene_index"], "left").join(n, "dataset_id")
        nc = F.coalesce("n_cells_by_counts", F.lit(0))
        tot = F.coalesce("total_counts", F.lit(0))
        return g.select(
            "dataset_id", "ensembl_id", "mt",
            nc.alias("n_cells_by_counts"),
            tot.cast("bigint").alias("total_counts"),
            (tot / F.col("n")).alias("mean_counts"),
            (F.lit(100.0) * (F.lit(1.0) - nc / F.col("n"))).alias("pct_dropout_by_counts"),
        )

    @cached_property
    def kept_by_mito_filter(self) -> DataFrame:
        return self.cell_metrics.where(F.col("pct_counts_mt") < F.lit(float(self.th.max_pct_mt)))

    @cached_property
    def mapped_gene_counts(self) -> DataFrame:
        """Per study that reaches id mapping: mapped genes and the gene-count primary flag."""
        n = self.deduped_genes.groupBy("dataset_id").agg(F.count("*").alias("n_genes_mapped"))
        return n.withColumn("is_primary1", F.col("n_genes_mapped") > self.th.mapped_genes_over)

    @cached_property
    def cells(self) -> DataFrame:
        """Every surviving cell with its QC metrics and primary flags."""
        kept = self.kept_by_mito_filter
        per_sample = kept.groupBy("dataset_id", "sample_id").agg(F.count("*").alias("sample_cell_count"))
        out = (
            kept.join(per_sample, ["dataset_id", "sample_id"])
            .join(F.broadcast(self.study_species.select("dataset_id", "species")), "dataset_id")
            .join(F.broadcast(self.mapped_gene_counts), "dataset_id")
        )
        p2 = (F.col("n_genes_by_counts") >= self.th.min_features) & (
            F.col("sample_cell_count") >= self.th.min_sample_cells
        )
        return out.select(
            "dataset_id",
            cell_id().alias("cell_id"),
            "sample_id",
            "species",
            F.col("n_genes").cast("bigint").alias("n_genes"),
            F.col("n_genes_by_counts").cast("bigint").alias("n_features"),
            "total_counts",
            "total_counts_mt",
            "pct_counts_mt",
            F.col("sample_cell_count").cast("bigint").alias("sample_cell_count"),
            "is_primary1",
            p2.alias("is_primary2"),
            (F.col("is_primary1") & p2).alias("is_primary"),
            "cell_index",
        )


    @cached_property
    def kept_entries(self) -> DataFrame:
        """Rounded counts of the surviving cells on the kept genes (the QC'd matrix), with their cell's part."""
        genes = self.kept_by_gene_filter.select("dataset_id", F.col("line_no").alias("gene_index"), "ensembl_id")
        e = self.of_cells(self.entries, self.kept_by_mito_filter.select(*CELL_KEY), "left_semi")
        return self.of_genes(e, genes).select(*PART_CELL, "gene_index", "ensembl_id", count_of("value").alias("count"))


# ----------------------------------------------------------------------------------
# Study-level reports


def drop_empty_report(chain: QcChain) -> DataFrame:
    """Genes and cells before and after the empty clean-up, per study with a count layer."""
    studies = chain.layer_choice.where(F.col("count_layer").isNotNull()).select("dataset_id")

    def count_by_study(df, name):
        return df.groupBy("dataset_id").agg(F.count("*").alias(name))

    out = studies
    for df, name in [
        (chain.genes_before, "genes_before"),
        (chain.genes_nonempty, "genes_after"),
        (chain.cells_before, "cells_before"),
        (chain.cells_nonempty, "cells_after"),
    ]:
        out = out.join(count_by_study(df, name), "dataset_id", "left")
    return out.select("dataset_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in
                                      ["genes_before", "genes_after", "cells_before", "cells_after"]])


def matrix_summary(chain: QcChain) -> DataFrame:
    """Size, mean (implicit zeros counted) and median of stored values of each cleaned study."""
    report = drop_empty_report(chain)
    values = chain.clean_entries.groupBy("dataset_id", "value").agg(F.count("*").alias("freq"))
    stats = values.groupBy("dataset_id").agg(
        F.sum(F.col("value") * F.col("freq")).alias("total"),
        F.percentile("value", F.lit(0.5), F.col("freq")).alias("median"),
    )
    out = report.join(stats, "dataset_id", "left")
    n_cells, n_genes = F.col("cells_after"), F.col("genes_after")
    return out.select(
        "dataset_id",
        n_cells.alias("n_cells"),
        n_genes.alias("n_genes"),
        F.try_divide(F.col("total"), (n_cells * n_genes).cast("double")).alias("mean"),
        "median",
    )


def qc_percentiles(cells: DataFrame) -> DataFrame:
    """2.5th and 97.5th percentiles of kept cells' total counts and detected features."""
    return percentile_report(cells, {"counts": "total_counts", "features": "n_features"})


def approx_qc_percentiles(cells: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """One-pass approximate percentiles; rank error at most 1/accuracy of the cell count."""
    probs = F.array(F.lit(0.025), F.lit(0.975))
    out = cells.groupBy("dataset_id").agg(
        F.count("*").alias("n_cells"),
        F.percentile_approx(F.col("total_counts").cast("double"), probs, accuracy).alias("c"),
        F.percentile_approx(F.col("n_features").cast("double"), probs, accuracy).alias("f"),
    )
    return out.select(
        "dataset_id", "n_cells",
        F.col("c")[0].alias("counts_p2_5"), F.col("c")[1].alias("counts_p97_5"),
        F.col("f")[0].alias("features_p2_5"), F.col("f")[1].alias("features_p97_5"),
    )


def sample_summary(cells: DataFrame) -> DataFrame:
    """Per sample: kept cells, their counts and how many are primary."""
    return cells.groupBy("dataset_id", "sample_id").agg(
        F.count("*").alias("n_cells"),
        F.sum("total_counts").cast("bigint").alias("total_counts"),
        F.count_if(F.col("is_primary")).alias("n_primary"),
    )


def primary_flags(chain: QcChain) -> DataFrame:
    """Per study reaching id mapping: mapped genes, the gene flag and cell counts per flag."""
    per = chain.cells.groupBy("dataset_id").agg(
        F.count("*").alias("n_cells"),
        F.count_if("is_primary2").alias("n_primary2"),
        F.count_if("is_primary").alias("n_primary"),
    )
    out = chain.mapped_gene_counts.join(per, "dataset_id", "left")
    return out.select(
        "dataset_id", "n_genes_mapped", "is_primary1",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["n_cells", "n_primary2", "n_primary"]],
    )


def study_qc_report(chain: QcChain) -> DataFrame:
    """One row per study with a count layer: clean-up losses, size, mean, median, species, kept cells, percentiles."""
    studies = chain.layer_choice.where(F.col("count_layer").isNotNull()).select("dataset_id", "count_layer")
    removed = chain.nonfinite_cells.groupBy("dataset_id").agg(F.count("*").alias("cells_removed_nonfinite"))
    summary = matrix_summary(chain).select("dataset_id", F.col("n_genes").alias("genes_after"),
                                           F.col("n_cells").alias("cells_after"), "mean", "median")
    kept = chain.cells.groupBy("dataset_id").agg(F.count("*").alias("kept_cells"))
    pct = qc_percentiles(chain.cells).select("dataset_id", "counts_p2_5", "counts_p97_5")
    out = (
        studies.join(removed, "dataset_id", "left")
        .join(summary, "dataset_id", "left")
        .join(chain.species.select("dataset_id", "species"), "dataset_id", "left")
        .join(kept, "dataset_id", "left")
        .join(pct, "dataset_id", "left")
    )
    return out.select(
        "dataset_id", "count_layer",
        F.coalesce("cells_removed_nonfinite", F.lit(0)).alias("cells_removed_nonfinite"),
        "genes_after", "cells_after", "mean", "median", "species",
        F.coalesce("kept_cells", F.lit(0)).alias("kept_cells"),
        "counts_p2_5", "counts_p97_5",
    )
