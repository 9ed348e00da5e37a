"""Operators on the long count table and its barcode and feature lines.

Cells are addressed by (dataset_id, sample_id, cell_index) where cell_index
is the 1-based barcode line, and genes by (dataset_id, gene_index), the
1-based feature line. Everything stays in long (sparse) form; per-cell groups
are bounded by the number of genes, so no group can grow with a study's size.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellforge.functions.columns import CELL_KEY, ENTRY_KEY, cell_id, feature_name, is_finite
from cellforge.operators.parts import PART_CELL, PART_GENE, Parts
from cellforge.session import stage_table


def distinct_layer(entries: DataFrame, layer: str | None = "X") -> DataFrame:
    """Entries of one layer (all layers when None) with exact repeats removed."""
    e = entries if layer is None else entries.where(F.col("layer") == layer)
    return e.dropDuplicates(ENTRY_KEY)


def barcode_lines(barcodes: DataFrame) -> DataFrame:
    """(dataset_id, sample_id, cell_index, barcode): one row per barcode line."""
    return barcodes.dropDuplicates(["dataset_id", "sample_id", "line_no"]).select(
        "dataset_id", "sample_id", F.col("line_no").alias("cell_index"), "barcode"
    )


def feature_lines(features: DataFrame) -> DataFrame:
    """(dataset_id, gene_index, feature_id, symbol, feature_type, gene_name): one row per feature line."""
    return features.dropDuplicates(["dataset_id", "line_no"]).select(
        "dataset_id", F.col("line_no").alias("gene_index"), "feature_id", "symbol", "feature_type",
        feature_name().alias("gene_name"),
    )


def label_entries(entries: DataFrame, barcodes: DataFrame, features: DataFrame) -> DataFrame:
    """Distinct entries of every layer labelled with barcode, cell id and gene name.

    Entries whose cell or gene index has no line are dropped; values are kept
    as stored, NaN, infinities and zeros included.
    """
    parts = Parts(entries)
    genes = feature_lines(features).select("dataset_id", "gene_index", "gene_name")
    out = parts.distinct(entries).join(parts.cells(barcode_lines(barcodes)), PART_CELL).join(parts.genes(genes), PART_GENE)
    return out.select(
        "dataset_id", "sample_id", "layer", cell_id().alias("cell_id"), "barcode", "gene_index", "gene_name", "value"
    )


def cell_totals(entries: DataFrame, barcodes: DataFrame) -> DataFrame:
    """Initial cell table: every barcode line with its total and detected genes in layer X."""
    e = distinct_layer(entries, "X")
    v = F.col("value")
    per_cell = e.groupBy(*CELL_KEY).agg(
        F.sum(v).alias("n_count_rna"), F.count_if(is_finite(v) & (v > 0)).alias("n_feature_rna")
    )
    out = barcode_lines(barcodes).join(per_cell, CELL_KEY, "left")
    return out.select(
        "dataset_id",
        cell_id().alias("cell_id"),
        F.col("sample_id").alias("orig_ident"),
        F.coalesce("n_count_rna", F.lit(0.0)).alias("n_count_rna"),
        F.coalesce("n_feature_rna", F.lit(0)).cast("bigint").alias("n_feature_rna"),
    )


def pack_rows(entries: DataFrame, layer: str = "X") -> DataFrame:
    """One sparse row per cell: gene indices ascending and the matching values (zeros left out)."""
    e = distinct_layer(entries, layer).where(F.col("value") != 0)
    packed = e.groupBy(*CELL_KEY).agg(F.sort_array(F.collect_list(F.struct("gene_index", "value"))).alias("p"))
    return packed.select(
        *CELL_KEY,
        F.transform("p", lambda x: x["gene_index"]).alias("indices"),
        F.transform("p", lambda x: x["value"]).alias("values"),
    )


def preview_matrix(entries: DataFrame, barcodes: DataFrame, features: DataFrame, k: int = 6, m: int = 4,
                   layer: str = "X") -> DataFrame:
    """Top-left corner of each study: the first k genes by line and the first m barcodes of its first sample."""
    genes = feature_lines(features).withColumn(
        "r", F.row_number().over(Window.partitionBy("dataset_id").orderBy("gene_index"))
    ).where(F.col("r") <= k)
    e = distinct_layer(entries, layer)
    first_sample = e.groupBy("dataset_id").agg(F.min("sample_id").alias("sample_id"))
    cells = (
        barcode_lines(barcodes).join(first_sample, ["dataset_id", "sample_id"], "left_semi")
        .withColumn("r", F.row_number().over(Window.partitionBy("dataset_id").orderBy("cell_index")))
        .where(F.col("r") <= m)
    )
    corner = genes.select("dataset_id", "gene_index", "gene_name").join(
        cells.select("dataset_id", "sample_id", "cell_index", "barcode"), "dataset_id"
    )
    vals = e.select(*CELL_KEY, "gene_index", "value")
    out = corner.join(vals, ["dataset_id", "sample_id", "cell_index", "gene_index"], "left")
    return out.select(
        "dataset_id", "sample_id", "gene_index", "gene_name", "cell_index", "barcode",
        F.coalesce("value", F.lit(0.0)).alias("value"),
    )


def log_normalize(entries: DataFrame) -> DataFrame:
    """log2(v / size factor + 1) per entry; size factor = cell total / mean positive cell total of the study.

    Cells with a NaN or infinite value, or without a positive total, are left out. Each cell's total is a window over its own
    entries, at most one a gene, so entries that are partitioned by cell are not moved again.
    """
    finite = F.bool_and(is_finite("value"))
    totals = entries.groupBy(*CELL_KEY).agg(F.sum("value").alias("total"), finite.alias("finite"))
    mean_total = totals.where("finite and total > 0").groupBy("dataset_id").agg(F.avg("total").alias("mean_total"))
    cell = Window.partitionBy(*CELL_KEY)
    kept = entries.withColumns({"total": F.sum("value").over(cell), "finite": finite.over(cell)}).where("finite and total > 0")
    size_factor = F.col("total") / F.col("mean_total")
    return kept.join(F.broadcast(mean_total), "dataset_id").select(
        *CELL_KEY, "gene_index", F.lit("logcounts").alias("layer"),
        F.when(F.col("value") == 0, F.lit(0.0)).otherwise(F.log2(F.col("value") / size_factor + 1)).alias("value"),
    )


def make_unique(df: DataFrame, group_cols: list[str], order_cols: list[str], name_col: str = "name",
                out_col: str = "unique_name") -> DataFrame:
    """Make names unique within each group the way R's make.unique does.

    Rows are taken in ``order_cols`` order. The j-th repeat of a name takes the
    j-th smallest suffix k >= 1 for which ``name.k`` is not an original name of
    the group. Only original names that parse as ``<name>.<k>`` can block a
    suffix, so just ``repeats + blocked`` candidates per name are generated;
    every window is per (group, name) and stays small.
    """
    g = list(group_cols)
    w = Window.partitionBy(*g, name_col).orderBy(*order_cols)
    ranked = df.withColumn("_occ", F.row_number().over(w))
    pattern = r"^(.*)\.([1-9][0-9]*)$"
    blocked = (
        df.select(*g, F.regexp_extract(name_col, pattern, 1).alias("_base"),
                  F.regexp_extract(name_col, pattern, 2).alias("_k_text"))
        .where(F.col("_k_text") != "")
        .select(*g, F.col("_base").alias(name_col), F.col("_k_text").try_cast("bigint").alias("_k"))
        .where(F.col("_k").isNotNull())
        .distinct()
    )
    repeats = ranked.where(F.col("_occ") > 1).groupBy(*g, name_col).agg(F.count("*").alias("_n_rep"))
    n_blocked = blocked.groupBy(*g, name_col).agg(F.count("*").alias("_n_blocked"))
    upper = (F.col("_n_rep") + F.coalesce("_n_blocked", F.lit(0))).cast("bigint")
    candidates = (
        repeats.join(n_blocked, [*g, name_col], "left")
        .select(*g, name_col, F.explode(F.sequence(F.lit(1).cast("bigint"), upper)).alias("_k"))
        .join(blocked, [*g, name_col, "_k"], "left_anti")
        .withColumn("_occ", F.row_number().over(Window.partitionBy(*g, name_col).orderBy("_k")) + 1)
    )
    out = ranked.join(candidates, [*g, name_col, "_occ"], "left")
    unique = F.when(F.col("_occ") == 1, F.col(name_col)).otherwise(
        F.concat(F.col(name_col), F.lit("."), F.col("_k").cast("string")))
    return out.withColumn(out_col, unique).drop("_occ", "_k")


def unique_feature_names(features: DataFrame) -> DataFrame:
    """Per-study unique gene names in line order: repeats become name.1, name.2, ... (R's make.unique)."""
    lines = feature_lines(features).select("dataset_id", F.col("gene_index").alias("line_no"),
                                            F.col("gene_name").alias("name"))
    return make_unique(lines, ["dataset_id"], ["line_no"]).select("dataset_id", "line_no", "name", "unique_name")


def select_feature_type(features: DataFrame) -> DataFrame:
    """Keep gene-expression lines, or the first type in byte order when no line is gene expression."""
    lines = features.dropDuplicates(["dataset_id", "line_no"])
    t = F.col("feature_type")
    per_study = lines.groupBy("dataset_id").agg(
        F.count(t).alias("n_typed"),
        F.max(F.when(t == "Gene Expression", t)).alias("ge"),
        F.min(t).alias("first_type"),
    ).select("dataset_id", "n_typed", F.coalesce("ge", "first_type").alias("kept_type"))
    out = lines.join(F.broadcast(per_study), "dataset_id")
    return out.where((F.col("n_typed") == 0) | (t == F.col("kept_type"))).select(
        "dataset_id", "line_no", "feature_id", "feature_type")


def clean_gene_names(features: DataFrame) -> DataFrame:
    """Three gene-name clean-ups: after the last pipe, before an -ENS/_ENS tail, upper case."""
    lines = features.dropDuplicates(["dataset_id", "line_no"]).select(
        "dataset_id", "line_no", feature_name().alias("name"))
    n = F.col("name")
    head = F.regexp_extract(n, r"^(.*?)[-_]ENS", 1)
    return lines.select(
        "dataset_id", "line_no", "name",
        F.substring_index(n, "|", -1).alias("after_pipe"),
        F.when(n.rlike("[-_]ENS"), head).otherwise(n).alias("before_ens"),
        F.upper(n).alias("upper"),
    )


def merge_datasets(entries: DataFrame, barcodes: DataFrame, unique_names: DataFrame, layer: str = "X",
                   study_ids: list[str] | None = None) -> DataFrame:
    """One long matrix over many studies with a shared gene axis; cell keys stay distinct across studies."""
    e = entries.where(F.col("layer") == layer)
    if study_ids is not None:
        e = e.where(F.col("dataset_id").isin(list(study_ids)))
    parts = Parts(e)
    genes = unique_names.select("dataset_id", F.col("line_no").alias("gene_index"),
                                F.col("unique_name").alias("gene_name"))
    out = parts.distinct(e).where("value != 0").join(parts.cells(barcode_lines(barcodes)), PART_CELL).join(parts.genes(genes), PART_GENE)
    return out.select(
        "dataset_id",
        F.concat(F.col("dataset_id"), F.lit(":"), cell_id()).alias("cell_key"),
        "gene_name", "value",
    )


def study_cells(entries: DataFrame, barcodes: DataFrame) -> DataFrame:
    """Barcode lines of samples that have entries, with their cell ids."""
    samples = entries.select("dataset_id", "sample_id").distinct()
    return barcode_lines(barcodes).join(samples, ["dataset_id", "sample_id"], "left_semi").withColumn(
        "cell_id", cell_id())


def distinct_annotations(annotations: DataFrame) -> DataFrame:
    """Metadata rows with exact repeats removed (maps compared by their sorted entries)."""
    key = F.array_sort(F.map_entries(F.col("attrs"))).alias("attr_key")
    return (
        annotations.select("dataset_id", "cell_name", "attrs", key)
        .groupBy("dataset_id", "cell_name", "attr_key")
        .agg(F.first("attrs").alias("attrs"))
        .drop("attr_key")
    )


def metadata_verdict(cells: DataFrame, annotations: DataFrame) -> DataFrame:
    """Per study with metadata: whether it attaches (every name is a cell, no name twice) and its strays."""
    meta = distinct_annotations(annotations)
    names = meta.groupBy("dataset_id", "cell_name").agg(F.count("*").alias("n_rows"))
    matched = names.join(
        cells.select("dataset_id", F.col("cell_id").alias("cell_name"), F.lit(True).alias("is_cell")),
        ["dataset_id", "cell_name"], "left",
    )
    return matched.groupBy("dataset_id").agg(
        F.count_if(F.col("is_cell").isNull()).alias("n_strays"),
        F.max("n_rows").alias("max_rows"),
        F.slice(F.array_sort(F.collect_list(F.when(F.col("is_cell").isNull(), F.col("cell_name")))), 1, 6)
        .alias("first_strays"),
    ).withColumn("attached", (F.col("n_strays") == 0) & (F.col("max_rows") == 1))


def metadata_strays(entries: DataFrame, barcodes: DataFrame, annotations: DataFrame) -> DataFrame:
    """Metadata cell names that keep their study's metadata from being attached: they equal no cell, or have several different rows."""
    cells = study_cells(entries, barcodes).select("dataset_id", F.col("cell_id").alias("cell_name"), F.lit(True).alias("is_cell")).distinct()
    names = distinct_annotations(annotations).groupBy("dataset_id", "cell_name").agg(F.count("*").alias("n_variants"))
    found = names.join(cells, ["dataset_id", "cell_name"], "left").select(
        "dataset_id", "cell_name", F.col("is_cell").isNotNull().alias("in_matrix"), "n_variants")
    return found.where(~F.col("in_matrix") | (F.col("n_variants") > 1))


def attach_metadata(entries: DataFrame, barcodes: DataFrame, annotations: DataFrame) -> DataFrame:
    """Attach metadata to cells all or nothing: only when every metadata name of the study is one of its cells."""
    cells = study_cells(entries, barcodes)
    verdict = metadata_verdict(cells, annotations)
    meta = distinct_annotations(annotations).join(verdict.where("attached").select("dataset_id"), "dataset_id", "left_semi")
    out = (
        cells.select("dataset_id", "cell_id")
        .join(F.broadcast(verdict.select("dataset_id", "attached", "n_strays")), "dataset_id", "left")
        .join(meta.select("dataset_id", F.col("cell_name").alias("cell_id"), "attrs"),
              ["dataset_id", "cell_id"], "left")
    )
    return out.select(
        "dataset_id", "cell_id", "attrs",
        F.coalesce("attached", F.lit(False)).alias("attached"),
        F.coalesce("n_strays", F.lit(0)).cast("bigint").alias("n_strays"),
    )


def largest_modality(entries: DataFrame, barcodes: DataFrame, features: DataFrame) -> DataFrame:
    """Per sample, the feature modality whose matrix (lines x barcodes) is largest; first line breaks ties."""
    samples = entries.select("dataset_id", "sample_id").distinct()
    n_cells = barcode_lines(barcodes).groupBy("dataset_id", "sample_id").agg(F.count("*").alias("n_cells"))
    mods = (
        feature_lines(features)
        .withColumn("modality", F.coalesce("feature_type", F.lit("Gene Expression")))
        .groupBy("dataset_id", "modality")
        .agg(F.count("*").alias("n_genes"), F.min("gene_index").alias("first_line"))
    )
    s = samples.join(n_cells, ["dataset_id", "sample_id"], "left").withColumn(
        "n_cells", F.coalesce("n_cells", F.lit(0)))
    cand = s.join(mods, "dataset_id").withColumn("size", F.col("n_genes") * F.col("n_cells"))
    best = cand.groupBy("dataset_id", "sample_id").agg(
        F.max(F.struct(F.col("size"), (-F.col("first_line")).alias("neg_first"), "modality", "n_genes",
                       "n_cells")).alias("b"))
    return best.select("dataset_id", "sample_id", "b.modality",
                       F.col("b.n_genes").cast("bigint").alias("n_genes"),
                       F.col("b.n_cells").cast("bigint").alias("n_cells"))


def align_samples(entries: DataFrame, unique_names: DataFrame) -> DataFrame:
    """Gene-by-sample table of summed finite counts per study, zero where a sample lacks an axis gene.

    The sums, at most one a gene and sample, are kept, so that the entries are read and dealt out once.
    """
    x = entries.where(F.col("layer") == "X")
    e = Parts(x).distinct(x).where(is_finite("value"))
    sums = stage_table(e.groupBy("dataset_id", "sample_id", "gene_index").agg(F.sum("value").alias("count")))
    axis = sums.select("dataset_id", "gene_index").distinct()
    samples = sums.select("dataset_id", "sample_id").distinct()
    names = unique_names.select("dataset_id", F.col("line_no").alias("gene_index"),
                                F.col("unique_name").alias("gene_name"))
    grid = axis.join(names, ["dataset_id", "gene_index"]).join(samples, "dataset_id")
    out = grid.join(sums, ["dataset_id", "sample_id", "gene_index"], "left")
    return out.select("dataset_id", "gene_name", "sample_id", F.coalesce("count", F.lit(0.0)).alias("count"))


def pick_barcode_column(barcodes: DataFrame) -> DataFrame:
    """Per sample, use the column with the most characters in total; ties keep the first."""
    b = barcodes.dropDuplicates(["dataset_id", "sample_id", "line_no"])
    lens = b.groupBy("dataset_id", "sample_id").agg(
        F.sum(F.length("barcode")).alias("l1"), F.sum(F.coalesce(F.length("extra"), F.lit(0))).alias("l2"))
    chosen = lens.select("dataset_id", "sample_id",
                         F.when(F.col("l2") > F.col("l1"), 2).otherwise(1).alias("chosen"))
    out = b.join(chosen, ["dataset_id", "sample_id"])
    return out.select("dataset_id", "sample_id", "line_no", "chosen",
                      F.when(F.col("chosen") == 2, F.col("extra")).otherwise(F.col("barcode")).alias("cell_label"))


def strip_barcode_suffix(barcodes: DataFrame) -> DataFrame:
    """Drop the -1 suffix, only in samples where every barcode ends with -1."""
    b = barcodes.dropDuplicates(["dataset_id", "sample_id", "line_no"])
    verdict = b.groupBy("dataset_id", "sample_id").agg(F.bool_and(F.col("barcode").endswith("-1")).alias("stripped"))
    out = b.join(verdict, ["dataset_id", "sample_id"])
    return out.select("dataset_id", "sample_id", "line_no",
                      F.when(F.col("stripped"), F.substring_index("barcode", "-", 1))
                      .otherwise(F.col("barcode")).alias("barcode_out"),
                      "stripped")


def read_sample_counts(barcodes: DataFrame) -> DataFrame:
    """Cell names of per-sample tables: the sample's accession prefix, two underscores, the barcode."""
    b = barcodes.dropDuplicates(["dataset_id", "sample_id", "line_no"])
    prefix = F.regexp_extract("sample_id", r"^(.*?GSM[0-9]*)", 1)
    p = F.when(F.col("sample_id").contains("GSM"), prefix).otherwise(F.col("sample_id"))
    return b.select("dataset_id", "sample_id", "line_no",
                    F.concat(p, F.lit("__"), F.col("barcode")).alias("cell_name"))


def marker_gate(entries: DataFrame, barcodes: DataFrame, features: DataFrame, include: list[str],
                exclude: list[str]) -> DataFrame:
    """Cells expressing every include marker and no exclude marker; markers absent from a sample are ignored.

    Relational division: per cell count the include markers it expresses and
    compare with the number of include markers expressed anywhere in its sample.
    """
    e = distinct_layer(entries, "X")
    cells = e.select(*CELL_KEY).distinct()
    markers = F.broadcast(
        feature_lines(features).where(F.col("gene_name").isin(list(include) + list(exclude)))
        .select("dataset_id", "gene_index", F.col("gene_name").alias("marker"))
    )
    expressed = (
        e.where(is_finite("value") & (F.col("value") > 0))
        .join(markers, ["dataset_id", "gene_index"])
        .select(*CELL_KEY, "marker").distinct()
        .withColumn("is_incl", F.col("marker").isin(list(include)))
        .withColumn("is_excl", F.col("marker").isin(list(exclude)))
    )
    per_sample = expressed.where("is_incl").groupBy("dataset_id", "sample_id").agg(
        F.count_distinct("marker").alias("need"))
    per_cell = expressed.groupBy(*CELL_KEY).agg(
        F.count_if("is_incl").alias("have"), F.count_if("is_excl").alias("bad"))
    out = (
        cells.join(per_cell, CELL_KEY, "left")
        .join(per_sample, ["dataset_id", "sample_id"], "left")
        .where((F.coalesce("have", F.lit(0)) == F.coalesce("need", F.lit(0))) & (F.coalesce("bad", F.lit(0)) == 0))
        .join(barcode_lines(barcodes), CELL_KEY)
    )
    return out.select("dataset_id", "sample_id", cell_id().alias("cell_id"))


def _number_text(v):
    """Shortest decimal text of a double; integral values without a point."""
    integral = (F.abs(v) < F.lit(1e15)) & (v == F.floor(v))
    text = v.cast("string")
    plain = F.regexp_replace(text.try_cast("decimal(38,20)").cast("string"), "0+$", "")
    return F.when(integral, v.cast("bigint").cast("string")).when(text.contains("E"), F.coalesce(plain, text)).otherwise(text)


MTX_BANNER = "%%MatrixMarket matrix coordinate real general"
MTX_FILES = {"matrix": "matrix.mtx.gz", "barcodes": "barcodes.tsv.gz", "features": "features.tsv.gz"}


def mtx_triplet_lines(entries: DataFrame, barcodes: DataFrame, features: DataFrame) -> DataFrame:
    """Text of 10x-style files per sample: role 'features', 'barcodes' or 'matrix', with a line order key.

    A cell's entries come as one text of several lines.
    """
    x = entries.where(F.col("layer") == "X")
    e = Parts(x).distinct(x).where(is_finite("value") & (F.col("value") != 0))
    entry = F.concat_ws(" ", F.col("gene_index").cast("string"), F.col("cell_index").cast("string"), _number_text(F.col("value")))
    columns = e.groupBy(*PART_CELL).agg(F.count("*").alias("n"), F.array_join(F.collect_list(entry), "\n").alias("text"))
    columns = stage_table(columns.drop("part"))
    samples = columns.groupBy("dataset_id", "sample_id").agg(F.sum("n").alias("n_entries"))
    feats = feature_lines(features)
    n_feats = feats.groupBy("dataset_id").agg(F.count("*").alias("n_genes"))
    bars = barcode_lines(barcodes).join(samples.select("dataset_id", "sample_id"), ["dataset_id", "sample_id"],
                                        "left_semi")
    n_bars = bars.groupBy("dataset_id", "sample_id").agg(F.count("*").alias("n_cells"))
    feat_lines = feats.join(samples.select("dataset_id", "sample_id"), "dataset_id").select(
        "dataset_id", "sample_id", F.lit("features").alias("role"), F.col("gene_index").alias("line_key"),
        F.concat_ws("\t", "feature_id", F.coalesce("symbol", "feature_id"),
                    F.coalesce("feature_type", F.lit("Gene Expression"))).alias("text"))
    bar_lines = bars.select("dataset_id", "sample_id", F.lit("barcodes").alias("role"),
                            F.col("cell_index").alias("line_key"), F.col("barcode").alias("text"))
    head = samples.join(n_feats, "dataset_id", "left").join(n_bars, ["dataset_id", "sample_id"], "left")
    banner = head.select("dataset_id", "sample_id", F.lit("matrix").alias("role"), F.lit(-1).cast("bigint")
                         .alias("line_key"), F.lit(MTX_BANNER).alias("text"))
    size = head.select("dataset_id", "sample_id", F.lit("matrix").alias("role"), F.lit(0).cast("bigint")
                       .alias("line_key"),
                       F.concat_ws(" ", F.coalesce("n_genes", F.lit(0)).cast("string"),
                                   F.coalesce("n_cells", F.lit(0)).cast("string"),
                                   F.col("n_entries").cast("string")).alias("text"))
    body = columns.select("dataset_id", "sample_id", F.lit("matrix").alias("role"), F.lit(1).cast("bigint").alias("line_key"), "text")
    return feat_lines.unionByName(bar_lines).unionByName(banner).unionByName(size).unionByName(body)


def _write_sample_files(out_dir: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Write lines that come sorted by file. A file gets its name when it is whole, so a repeated task leaves no half file."""

    def run(batches):
        files, root = FileSystem.from_uri(out_dir)
        current = stream = None
        n_lines = 0

        def finish():
            stream.close()
            files.move(f"{current[2]}.{token}", current[2])
            return pa.RecordBatch.from_pylist([dict(zip(("dataset_id", "sample_id", "path"), current), n_lines=n_lines)])

        token = f"{uuid.uuid4().hex}.part"
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            same = rows.select(["dataset_id", "sample_id", "role"]).to_pandas()
            starts = [0, *(same != same.shift()).any(axis=1).to_numpy().nonzero()[0][1:].tolist(), len(same)] if len(same) else [0]
            for start, end in zip(starts, starts[1:]):
                dataset, sample, role = same.iloc[start]
                folder = f"{root}/dataset_id={quote(dataset, safe='')}/sample_id={quote(sample, safe='')}"
                key = (dataset, sample, f"{folder}/{MTX_FILES[role]}")
                if key != current:
                    if stream is not None:
                        yield finish()
                    files.create_dir(folder, recursive=True)
                    current, n_lines = key, 0
                    stream = files.open_output_stream(f"{key[2]}.{token}", compression="gzip")
                text = "".join(f"{line}\n" for line in rows["text"][start:end].to_pylist())
                stream.write(text.encode())
                n_lines += text.count("\n")
        if stream is not None:
            yield finish()

    return run


def write_mtx_triplets(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write each sample's 10x-style files, gzip-compressed, to its own folder, and return them with their numbers of lines.

    A file's lines go to one task, which holds a batch of them at a time. ``out_dir`` is a path or URI that all machines share.
    """
    ordered = lines.repartition("dataset_id", "sample_id", "role").sortWithinPartitions("dataset_id", "sample_id", "role", "line_key")
    written = ordered.select("dataset_id", "sample_id", "role", "text").mapInArrow(
        _write_sample_files(out_dir), "dataset_id string, sample_id string, path string, n_lines long")
    return stage_table(written)


TILE = 65_536  # minor-axis positions that one packed row covers

# Object conventions: which axis a row holds and the key names of the two axes.
LAYOUTS = {
    "anndata": {"major": "cell", "cell_key": "obs_names", "gene_key": "var_names"},
    "seurat": {"major": "gene", "cell_key": "cells", "gene_key": "features"},
    "sce": {"major": "gene", "cell_key": "colnames", "gene_key": "rownames"},
    "loom": {"major": "gene", "cell_key": "CellID", "gene_key": "Gene"},
}


def export_layout(entries: DataFrame, barcodes: DataFrame, features: DataFrame, convention: str = "anndata",
                  layer: str = "X", tile: int = TILE) -> DataFrame:
    """Tables of one object convention: packed major-axis rows plus the minor axis's names.

    Cell-major (AnnData) rows hold a cell's gene positions and values;
    gene-major rows (Seurat, SingleCellExperiment, loom) hold a gene's cell
    positions and values. Positions are 1-based on the minor axis; cells are
    numbered by their barcode lines, sample after sample. A row covers ``tile``
    positions, so a gene that millions of cells express has several rows. Rows
    with part 'axis' name the minor-axis positions. Zeros are not stored.
    """
    spec = LAYOUTS[convention]
    e = entries.where(F.col("layer") == layer)
    parts = Parts(e)
    cells = study_cells(entries, barcodes)
    lines = cells.groupBy("dataset_id", "sample_id").agg(F.max("cell_index").alias("lines"))
    earlier = Window.partitionBy("dataset_id").orderBy("sample_id").rowsBetween(Window.unboundedPreceding, -1)
    starts = lines.select("dataset_id", "sample_id", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("start"))
    cells = cells.join(starts, ["dataset_id", "sample_id"]).withColumn("cell_pos", F.col("start") + F.col("cell_index"))
    genes = unique_feature_names(features).select("dataset_id", F.col("line_no").alias("gene_index"),
                                                  F.col("unique_name").alias("gene_name"))
    e = parts.distinct(e).where("value != 0").join(parts.cells(cells.select(*CELL_KEY, "cell_id", "cell_pos")), PART_CELL).join(parts.genes(genes), PART_GENE)
    if spec["major"] == "cell":
        major, minor_pos, minor = "cell_id", "gene_index", genes.select(
            "dataset_id", F.col("gene_name").alias("key"), F.col("gene_index").alias("position"))
        major_key, minor_key = spec["cell_key"], spec["gene_key"]
    else:
        major, minor_pos, minor = "gene_name", "cell_pos", cells.select(
            "dataset_id", F.col("cell_id").alias("key"), F.col("cell_pos").alias("position"))
        major_key, minor_key = spec["gene_key"], spec["cell_key"]
    packed = e.groupBy("dataset_id", major, F.expr(f"({minor_pos} - 1) div {tile}").alias("tile")).agg(
        F.sort_array(F.collect_list(F.struct(F.col(minor_pos).cast("bigint").alias("i"), "value"))).alias("p"))
    rows = packed.select(
        "dataset_id", F.lit("rows").alias("part"), F.lit(major_key).alias("key_name"), F.col(major).alias("key"),
        F.lit(None).cast("bigint").alias("position"), "tile",
        F.transform("p", lambda x: x["i"]).alias("indices"), F.transform("p", lambda x: x["value"]).alias("values"))
    axis = minor.select(
        "dataset_id", F.lit("axis").alias("part"), F.lit(minor_key).alias("key_name"), "key",
        F.col("position").cast("bigint"), F.lit(None).cast("bigint").alias("tile"), F.lit(None).cast("array<bigint>").alias("indices"),
        F.lit(None).cast("array<double>").alias("values"))
    return rows.unionByName(axis).withColumn("convention", F.lit(convention))


def import_layout(tables: DataFrame, convention: str = "anndata") -> DataFrame:
    """Long (dataset_id, cell_id, gene_name, value) entries from the tables of one object convention."""
    spec = LAYOUTS[convention]
    rows = tables.where(F.col("part") == "rows").select(
        "dataset_id", F.col("key").alias("major"),
        F.explode(F.arrays_zip(F.col("indices").alias("i"), F.col("values").alias("v"))).alias("x"))
    axis = tables.where(F.col("part") == "axis").select("dataset_id", F.col("key").alias("minor"),
                                                        F.col("position").alias("i"))
    out = rows.select("dataset_id", "major", F.col("x.i").alias("i"), F.col("x.v").alias("value")).join(
        axis, ["dataset_id", "i"])
    if spec["major"] == "cell":
        return out.select("dataset_id", F.col("major").alias("cell_id"), F.col("minor").alias("gene_name"), "value")
    return out.select("dataset_id", F.col("minor").alias("cell_id"), F.col("major").alias("gene_name"), "value")
