"""Readers of landed text files that are kept as a table of numbered lines (dataset_id, path, line_no, text).

Lines of one file may lie in any number of partitions. What a reader needs of the whole file, such as its header or the place of a
table in it, is aggregated to one row for each file and joined back, so no task has to read a file from its start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

METADATA_NAME = r"\.(csv|tsv|txt)(\.gz)?$"
SERIES_NAME = "_series_matrix.txt.gz"
PAGE_NAME = r"/catalogs/([^/]+)/page_([0-9]+)\.json$"
FASTQ_NAME = r"\.(fastq|fq)(\.gz)?$"

PAGE_SCHEMA = """hits array<struct<entryId: string,
    projects: array<struct<projectTitle: string, estimatedCellCount: bigint, laboratory: array<string>>>,
    samples: array<struct<effectiveOrgan: array<string>, disease: array<string>>>,
    donorOrganisms: array<struct<genusSpecies: array<string>, biologicalSex: array<string>>>>>"""


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def quoted_fields(line: Column, separator: str) -> Column:
    """Fields of a line. Those in double quotes may hold separators; two double quotes in them mean one."""
    quoted = f'{separator}("[^"]*+(?:""[^"]*+)*+"(?={separator}|\\z)|[^{separator}]*+)'
    found = F.regexp_extract_all(F.concat(F.lit(separator), line), F.lit(quoted), F.lit(1))
    bare = F.transform(found, lambda f: F.when(f.rlike(r'(?s)^".*"\z'), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))
    return F.when(line.contains('"'), bare).otherwise(F.split(line, separator))


# -- cell metadata ---------------------------------------------------------------------------


def metadata_lines(lines: DataFrame, studies: DataFrame) -> DataFrame:
    """The lines of delimited files whose names match a metadata pattern of their study's manifest rows."""
    patterns = studies.select(F.trim("source_id").alias("dataset_id"), "meta_file_pattern").distinct()
    own = lines.where(file_name(F.col("path")).rlike(METADATA_NAME))
    files = own.select("dataset_id", "path").distinct().join(patterns, "dataset_id").where(F.regexp_like(file_name(F.col("path")), F.col("meta_file_pattern")))
    return own.join(files.select("dataset_id", "path"), ["dataset_id", "path"], "left_semi")


def read_cell_metadata(lines: DataFrame, studies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the cells of all metadata files (dataset_id, cell_name, attrs), and the manifest studies without such a file.

    The first line that isn't empty names the columns; the first column holds the cell. A short line has only the columns that it
    reaches, surplus fields are dropped, and of columns with the same name the first counts. Equal rows of a study become one.
    """
    read = metadata_lines(lines, studies)
    fields = F.when(file_name(F.col("path")).rlike(r"\.csv(\.gz)?$"), quoted_fields(F.col("text"), ",")).otherwise(quoted_fields(F.col("text"), "\t"))
    full = read.where("text != ''").select("dataset_id", "path", "line_no", fields.alias("fields"))
    header = full.groupBy("path").agg(F.min_by("fields", "line_no").alias("names"), F.min("line_no").alias("first"))
    width = F.least(F.size("names"), F.size("fields")) - 1
    pairs = F.arrays_zip(F.slice("names", F.lit(2), width).alias("name"), F.slice("fields", F.lit(2), width).alias("value"))
    named = F.filter(pairs, lambda pair, k: F.array_position(F.slice("names", F.lit(2), width), pair["name"]) == k + 1)
    rows = full.join(header, "path").where("line_no > first").select(
        "dataset_id", F.col("fields")[0].alias("cell_name"), F.sort_array(named).alias("attrs")).distinct()
    missing = studies.select(F.trim("source_id").alias("dataset_id")).distinct().join(read.select("dataset_id").distinct(), "dataset_id", "left_anti")
    return rows.withColumn("attrs", F.map_from_entries("attrs")), missing.withColumn("reason", F.lit("no_metadata_file"))


# -- series matrices -------------------------------------------------------------------------


def series_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("path").endswith(SERIES_NAME))


def series_fields(lines: DataFrame) -> DataFrame:
    """The field lines of series matrix files (path, line_no, key, values), keys as in ``Sample_title``."""
    fields = quoted_fields(F.col("text"), "\t")
    return series_lines(lines).where(F.col("text").startswith("!Sample_") | F.col("text").startswith("!Series_")).select("path", "line_no", fields.alias("fields")).select(
        "path", "line_no", F.expr("substring(fields[0], 2)").alias("key"), F.expr("slice(fields, 2, size(fields))").alias("values"))


def series_samples(lines: DataFrame) -> DataFrame:
    """One row for each file (path) and sample: its description, its characteristics, and its series' title and publications.

    Fields that a file repeats count once, by their first line; so do repeated keys of a sample's characteristics. Characteristics
    without ``: `` are dropped. Files of several platforms of a series are files of their own.
    """
    fields = series_fields(lines)
    values = fields.where(F.col("key").startswith("Sample_")).select("path", "line_no", "key", F.posexplode("values").alias("place", "value"))

    def first(key: str) -> Column:
        return F.expr(f"min_by(value, line_no) FILTER (WHERE key = 'Sample_{key}')")

    told = F.expr("array_sort(collect_list(struct(line_no, value)) FILTER (WHERE key = 'Sample_characteristics_ch1'))")
    pairs = F.transform(F.filter(told, lambda t: t["value"].contains(": ")), lambda t: F.struct(
        F.substring_index(t["value"], ": ", 1).alias("key"), t["value"].substr(F.instr(t["value"], ": ") + 2, F.length(t["value"])).alias("value")))
    samples = values.groupBy("path", "place").agg(
        first("geo_accession").alias("gsm_id"), first("title").alias("title"), first("source_name_ch1").alias("source_name"),
        first("organism_ch1").alias("organism"), first("platform_id").alias("platform_id"), pairs.alias("pairs"))
    firsts = F.filter("pairs", lambda pair, k: F.array_position(F.col("pairs.key"), pair["key"]) == k + 1)
    series = fields.groupBy("path").agg(
        F.expr("min_by(values[0], line_no) FILTER (WHERE key = 'Series_geo_accession')").alias("series_id"),
        F.expr("min_by(values[0], line_no) FILTER (WHERE key = 'Series_title')").alias("series_title"),
        F.expr("array_join(flatten(transform(array_sort(collect_list(struct(line_no, values)) FILTER (WHERE key = 'Series_pubmed_id')), x -> x.values)), ', ')").alias("pubmed_ids"),
        F.expr("max(size(values)) FILTER (WHERE key LIKE 'Sample\\_%')").cast("bigint").alias("sample_count"))
    return samples.join(series, "path").select(
        "path", "series_id", "platform_id", "gsm_id", "title", "source_name", "organism", F.map_from_entries(firsts).alias("characteristics"),
        "series_title", F.nullif("pubmed_ids", F.lit("")).alias("pubmed_ids"), "sample_count")


def read_series_matrix(lines: DataFrame) -> DataFrame:
    """The samples of all series matrix files, see :func:`series_samples`."""
    return series_samples(lines).drop("path")


def expression_lines(lines: DataFrame) -> DataFrame:
    """Gene lines of the tables in series matrix files: dataset_id, path, samples (the header's), gene_id and texts, side by side."""
    own = series_lines(lines)
    marks = own.groupBy("path").agg(
        F.min(F.when(F.col("text") == "!series_matrix_table_begin", F.col("line_no"))).alias("begin"),
        F.min(F.when(F.col("text") == "!series_matrix_table_end", F.col("line_no"))).alias("end"))
    inside = own.join(marks, "path").where("line_no > begin and (end is null or line_no < end) and text != ''").select(
        "dataset_id", "path", "line_no", "begin", quoted_fields(F.col("text"), "\t").alias("fields"))
    header = inside.where("line_no = begin + 1").select("path", F.expr("slice(fields, 2, size(fields))").alias("samples"))
    return inside.where("line_no > begin + 1").join(header, "path").select(
        "dataset_id", "path", "line_no", "samples", F.col("fields")[0].alias("gene_id"), F.expr("slice(fields, 2, size(samples))").alias("texts"))


def count_files(genes: DataFrame) -> DataFrame:
    """For each file with gene lines, whether all its values are whole numbers."""
    values = F.filter(F.transform("texts", lambda text: text.try_cast("double")), lambda value: value.isNotNull())
    return genes.groupBy("path").agg(F.bool_and(F.forall(values, lambda value: value % 1 == 0)).alias("is_counts"))


def read_series_expression(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the values of all series' tables, and the files that hold no counts (dataset_id, path, reason).

    Values that are empty or no numbers give no row. A table without its end mark, as of a file that was cut off, is read to the
    last line.
    """
    genes = expression_lines(lines)
    kinds = count_files(genes)
    cells = genes.select("dataset_id", "path", "gene_id", F.explode(F.arrays_zip(F.col("samples").alias("sample"), F.col("texts").alias("text"))).alias("cell"))
    values = cells.select("dataset_id", "path", "gene_id", F.col("cell.sample").alias("gsm_id"), F.col("cell.text").try_cast("double").alias("value")).where("value is not null")
    rows = values.join(kinds, "path").select(F.col("dataset_id").alias("series_id"), "gsm_id", "gene_id", "value", "is_counts")
    files = series_lines(lines).select("dataset_id", "path").distinct().join(kinds, "path", "left").where("is_counts is null or not is_counts")
    return rows, files.select("dataset_id", "path", F.when(F.col("is_counts").isNull(), "empty_table").otherwise("no_counts").alias("reason"))


def bulk_counts(lines: DataFrame, condition: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return counts, samples and rejects of the series matrix files of bulk studies.

    A file counts when its table has genes, all its values are whole numbers from 0 on, and its header names the file's samples, in
    any order. counts: (path, gsm_id, gene_id, count), an empty value being 0 and the first line of a repeated gene counting. samples:
    (dataset_id, path, series_id, platform_id, gsm_id, condition), the condition being the sample's characteristic under that key, or
    its gsm_id when no key is given. rejects: (dataset_id, path, reason); their samples are left out.
    """
    genes = expression_lines(lines)
    told = series_samples(lines)
    number = lambda text: text.try_cast("double")
    usable = F.forall("texts", lambda text: (text == "") | F.coalesce((number(text) >= 0) & (number(text) % 1 == 0), F.lit(False)))
    tables = genes.groupBy("path").agg(F.bool_and(usable).alias("whole"), F.array_sort(F.first("samples")).alias("header"))
    named = told.groupBy("path").agg(F.array_sort(F.collect_list("gsm_id")).alias("named"))
    reason = (F.when(F.col("whole").isNull(), "empty_table").when(~F.col("whole"), "no_counts")
              .when(~F.col("header").eqNullSafe(F.col("named")), "other_samples"))
    files = series_lines(lines).select("dataset_id", "path").distinct().join(tables, "path", "left").join(named, "path", "left").select("dataset_id", "path", reason.alias("reason"))
    loaded = files.where("reason is null").select("dataset_id", "path")
    firsts = genes.join(loaded, ["dataset_id", "path"], "left_semi").groupBy("path", "gene_id").agg(F.min_by(F.struct("samples", "texts"), "line_no").alias("one"))
    cells = firsts.select("path", "gene_id", F.explode(F.arrays_zip(F.col("one.samples").alias("gsm_id"), F.col("one.texts").alias("text"))).alias("cell"))
    count = F.coalesce(F.col("cell.text").try_cast("bigint"), number(F.col("cell.text")).try_cast("bigint"), F.lit(0))
    level = F.col("gsm_id") if condition is None else F.try_element_at("characteristics", F.lit(condition))
    return (cells.select("path", "cell.gsm_id", "gene_id", count.cast("bigint").alias("count")),
            told.join(loaded, "path").select("dataset_id", "path", "series_id", "platform_id", "gsm_id", level.alias("condition")),
            files.where("reason is not null"))


# -- catalog pages ---------------------------------------------------------------------------


def joined(objects: Column, key: str) -> Column:
    """The texts of ``key`` in a list of objects: one object's joined by ``|``, the objects' by a comma and a blank."""
    texts = F.transform(objects, lambda one: F.coalesce(F.array_join(one[key], "|"), F.lit("")))
    return F.when(F.exists(objects, lambda one: one[key].isNotNull()), F.array_join(texts, ", ")).otherwise("")


def public_catalogs(lines: DataFrame) -> DataFrame:
    """The catalogs that the saved index lists as not internal."""
    index = F.from_json("text", "catalogs map<string, struct<internal: boolean>>")["catalogs"]
    return lines.where(F.col("path").endswith("/catalogs/index.json")).select(F.explode(index).alias("catalog", "entry")).where("not entry.internal").select("catalog").distinct()


def read_catalog_pages(lines: DataFrame, catalogs: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Return one row for each project of the public catalogs, and the pages that can't be read (dataset_id, path, reason).

    A project that is listed several times has its first listing, by catalog, page number and place on the page. ``catalogs``
    narrows the choice; it is an error when none of them is public.
    """
    chosen = public_catalogs(lines)
    if catalogs is not None:
        chosen = chosen.where(F.col("catalog").isin(catalogs))
        if chosen.isEmpty():
            raise ValueError(f"no public catalog among {catalogs}")
    page = lines.withColumn("catalog", F.regexp_extract("path", PAGE_NAME, 1)).where("catalog != ''").join(chosen, "catalog")
    page = page.select("dataset_id", "path", "catalog", F.regexp_extract("path", PAGE_NAME, 2).cast("decimal(38,0)").alias("page"), "text", F.try_parse_json("text").isNotNull().alias("whole"))
    listings = page.where("whole").select("catalog", "page", F.posexplode(F.from_json("text", PAGE_SCHEMA)["hits"]).alias("place", "hit")).where("hit.entryId is not null")
    firsts = listings.groupBy(F.col("hit.entryId").alias("entry_id")).agg(F.min_by(F.struct("catalog", "hit"), F.struct("catalog", "page", "place")).alias("one"))
    project, hit = F.get("one.hit.projects", F.lit(0)), "one.hit"
    rows = firsts.select(
        "entry_id", "one.catalog", project["projectTitle"].alias("title"), project["estimatedCellCount"].alias("cell_count"),
        F.coalesce(F.array_join(project["laboratory"], "|"), F.lit("")).alias("laboratory"),
        *(F.coalesce(joined(F.col(f"{hit}.{part}"), key), F.lit("")).alias(name) for name, part, key in (
            ("organ", "samples", "effectiveOrgan"), ("disease", "samples", "disease"),
            ("organism", "donorOrganisms", "genusSpecies"), ("sex", "donorOrganisms", "biologicalSex"))))
    return rows, page.where("not whole").select("dataset_id", "path", F.lit("unreadable_page").alias("reason"))


# -- reads -----------------------------------------------------------------------------------


def read_fastq(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the sound records of FASTQ files, and the damaged ones (run_id, file_name, read_pos, reason).

    Every four lines make a record, whatever they hold, so a damaged record doesn't shift the ones after it. Records are put
    together by file and number and so are spread over tasks, however large a file is.
    """
    place = F.col("line_no") - 1
    line = lambda k: F.max(F.when(place % 4 == k, F.col("text")))
    records = lines.where(file_name(F.col("path")).rlike(FASTQ_NAME)).groupBy("path", F.expr("(line_no - 1) div 4 + 1").alias("read_pos")).agg(
        line(0).alias("head"), line(1).alias("seq"), line(2).alias("plus"), line(3).alias("qual"))
    reason = (F.when(F.col("head").isNull() | F.col("seq").isNull() | F.col("plus").isNull() | F.col("qual").isNull(), "cut_off")
              .when(~F.col("head").startswith("@"), "no_name").when(~F.col("plus").startswith("+"), "no_separator")
              .when(F.length("seq") != F.length("qual"), "lengths_differ"))
    records = records.select(F.element_at(F.split("path", "/"), -2).alias("run_id"), file_name(F.col("path")).alias("file_name"), "read_pos",
                             F.expr("substring(head, 2)").alias("name"), "seq", "qual", reason.alias("reason"))
    return records.where("reason is null").drop("reason"), records.where("reason is not null").select("run_id", "file_name", "read_pos", "reason")


LOW_QUALITY = "".join(map(chr, range(1, 33 + 30)))  # quality characters below 30


def mates(name: Column) -> Column:
    """Names that the file with the other reads of each pair may have."""
    swaps = [("_R1_", "_R2_"), ("_R2_", "_R1_"), ("_1.", "_2."), ("_2.", "_1.")]
    return F.filter(F.array(*(F.when(name.contains(a), F.replace(name, F.lit(a), F.lit(b))) for a, b in swaps)), lambda mate: mate.isNotNull())


def read_file_report(reads: DataFrame, damaged: DataFrame) -> DataFrame:
    """For each read file: sound and damaged records, reads without a mate, bases, and percent of G and C and of good quality.

    ``reads``: (run_id, file_name, name, seq, qual); ``damaged`` has run_id and file_name. A read's mate has the same name up to the
    first blank, less a final ``/1`` or ``/2``, anywhere in the file's mate file. Reads are counted by file and name before they are
    compared, so only names meet, and a name meets no more rows than its run has files.
    """
    file = ["run_id", "file_name"]
    without = lambda text, letters: F.length(text) - F.length(F.translate(text, letters, ""))
    sums = reads.groupBy(*file).agg(
        F.count("*").alias("n_reads"), F.sum(F.length("seq")).alias("n_bases"), F.sum(without("seq", "GCgc")).alias("gc"), F.sum(without("seq", "ACGTacgt")).alias("acgt"),
        F.sum(F.length(F.translate("qual", LOW_QUALITY, ""))).alias("good"), F.sum(F.length("qual")).alias("n_qual"))
    files = sums.join(damaged.groupBy(*file).agg(F.count("*").alias("n_damaged")), file, "full")
    runs = files.groupBy("run_id").agg(F.collect_list("file_name").alias("files"))
    short = F.regexp_replace(F.substring_index("name", " ", 1), "/[12]$", "")
    names = reads.groupBy(*file, short.alias("name")).agg(F.count("*").alias("n")).groupBy("run_id", "name").agg(F.collect_list(F.struct("file_name", "n")).alias("found"))
    alone = names.select("run_id", "found", F.explode("found").alias("one")).where(~F.arrays_overlap(F.col("found.file_name"), mates(F.col("one.file_name"))))
    alone = alone.groupBy("run_id", F.col("one.file_name").alias("file_name")).agg(F.sum("one.n").alias("n_alone"))
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    paired = F.arrays_overlap("files", mates(F.col("file_name")))
    return files.join(runs, "run_id").join(alone, file, "left").select(
        *file, zero("n_reads"), zero("n_damaged"), F.when(paired, F.coalesce("n_alone", F.lit(0))).cast("bigint").alias("n_unpaired"), zero("n_bases"),
        F.try_divide(100 * F.col("gc"), F.col("acgt")).alias("pct_gc"), F.try_divide(100 * F.col("good"), F.col("n_qual")).alias("pct_q30"))
