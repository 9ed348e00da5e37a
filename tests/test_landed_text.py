"""Readers of landed text lines against plain Python, on whole tables and on made-up dirty files."""

import csv
import json
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from cellforge.jobs import landed_text as jobs
from cellforge.operators import landed_text as L

LINES = "dataset_id string, path string, line_no bigint, text string"


def lines(spark, files):
    """A table of lines from (dataset_id, path): text."""
    rows = [(study, path, k, line) for (study, path), text in files.items() for k, line in enumerate(text.split("\n"), 1)]
    return spark.createDataFrame(rows, LINES).repartition(4)


def studies(spark, *rows):
    return spark.createDataFrame(rows, "source_id string, meta_file_pattern string")


@pytest.fixture(scope="module")
def landed(sf001):
    """Lines of each landed file, in order."""
    files = defaultdict(list)
    for row in sorted(pq.read_table(f"{sf001}/landed_text.parquet").to_pylist(), key=lambda r: r["line_no"]):
        files[row["dataset_id"], row["path"]].append(row["text"])
    return files


def fields(line, separator="\t"):
    return next(csv.reader([line], delimiter=separator)) if line else [""]


def test_cell_metadata_matches_plain_python(spark, sf001, landed):
    patterns = defaultdict(set)
    for row in pq.read_table(f"{sf001}/studies.parquet").to_pylist():
        patterns[row["source_id"].strip()].add(row["meta_file_pattern"])
    want = set()
    for (study, path), text in landed.items():
        name = path.rsplit("/", 1)[1]
        if re.search(r"\.(csv|tsv|txt)(\.gz)?$", name) and any(p and re.search(p, name) for p in patterns[study]):
            head, *rows = [fields(line, "," if ".csv" in name else "\t") for line in text if line]
            want |= {(study, row[0], tuple(sorted(zip(head[1:], row[1:])))) for row in rows}
    got = [(r["dataset_id"], r["cell_name"], tuple(sorted(r["attrs"].items()))) for r in jobs.read_cell_metadata(spark, sf001).collect()]
    assert len(got) == len(set(got)) and set(got) == want and want


def test_dirty_metadata_files(spark):
    text = '"",a,b,a\n\n"c ""1""","x, y",2,3,4\nc2,"only\nc3,,\nc3,,\nc4'
    table = lines(spark, {("S1", "/l/S1/x_meta.csv"): text, ("S1", "/l/S1/y_meta.txt.gz"): "cell\tz\nc3\t,", ("S2", "/l/S2/other.csv"): "h,i\n1,2", ("S3", "/l/S3/meta.csv"): "h"})
    rows, missing = L.read_cell_metadata(table, studies(spark, ("S1 ", "me.a"), ("S1", "none"), ("S2", "Other"), ("S3", "meta"), ("S4", None)))
    got = sorted((r["dataset_id"], r["cell_name"], r["attrs"]) for r in rows.collect() if r["cell_name"] != "c3")
    assert got == [("S1", 'c "1"', {"a": "x, y", "b": "2"}), ("S1", "c2", {"a": '"only'}), ("S1", "c4", {})]
    assert sorted(str(r["attrs"]) for r in rows.collect() if r["cell_name"] == "c3") == ["{'a': '', 'b': ''}", "{'z': ','}"]
    assert sorted(r["dataset_id"] for r in missing.collect()) == ["S2", "S4"]


def test_long_quoted_fields_are_read(spark):
    long = 'say ""x"", ' * 50_000
    table = lines(spark, {("S", "/l/S/meta.csv"): f'cell,note\nc,"{long}"'})
    assert L.read_cell_metadata(table, studies(spark, ("S", "meta")))[0].first()["attrs"] == {"note": long.replace('""', '"')}


def plain_series(text):
    """Fields of a series matrix: of each sample, and of the series."""
    samples, series = defaultdict(lambda: defaultdict(list)), defaultdict(list)
    for line in text:
        key, *values = fields(line)
        if key.startswith("!Sample_"):
            for k, value in enumerate(values):
                samples[k][key[8:]].append(value)
        elif key.startswith("!Series_"):
            series[key[8:]] += values
    return samples, series


def test_series_matrices_match_plain_python(spark, sf001, landed):
    want = []
    for (_, path), text in landed.items():
        if path.endswith("_series_matrix.txt.gz"):
            samples, series = plain_series(text)
            for told in samples.values():
                pairs = {}
                for line in told["characteristics_ch1"]:
                    if ": " in line:
                        pairs.setdefault(*line.split(": ", 1))
                want.append((series["geo_accession"][0], *((told[key] or [None])[0] for key in ("platform_id", "geo_accession", "title", "source_name_ch1", "organism_ch1")),
                             sorted(pairs.items()), series["title"][0], ", ".join(series["pubmed_id"]) or None, len(samples)))
    got = [(*row[:6], sorted(row["characteristics"].items()), *row[7:]) for row in jobs.read_series_matrix(spark, sf001).collect()]
    assert sorted(got, key=str) == sorted(want, key=str) and want


def test_a_platform_must_occur(spark, sf001):
    known = jobs.read_series_matrix(spark, sf001).first()["platform_id"]
    assert {r["platform_id"] for r in jobs.read_series_matrix(spark, sf001, known).collect()} == {known}
    with pytest.raises(ValueError):
        jobs.read_series_matrix(spark, sf001, "GPL0")


def test_dirty_series_matrix(spark):
    text = ('!Series_geo_accession\t"G"\n!Series_title\t"A ""b"""\n!Sample_geo_accession\t"S1"\t"S2"\n!Sample_title\t"t1"\n'
            '!Sample_characteristics_ch1\t"k: 1: x"\t"none"\n!Sample_characteristics_ch1\t"k: 2"\t""')
    one, two = L.read_series_matrix(lines(spark, {("G", "/l/G_series_matrix.txt.gz"): text})).orderBy("gsm_id").collect()
    assert (one["series_title"], one["title"], one["characteristics"], one["pubmed_ids"], one["sample_count"]) == ('A "b"', "t1", {"k": "1: x"}, None, 2)
    assert (two["title"], two["characteristics"], two["organism"]) == (None, {}, None)


def test_series_expression_matches_plain_python(spark, sf001, landed):
    want, without = [], set()
    for (study, path), text in landed.items():
        if path.endswith("_series_matrix.txt.gz"):
            head, *genes = [fields(line) for line in text[text.index("!series_matrix_table_begin") + 1 : text.index("!series_matrix_table_end")]]
            values = [(study, sample, gene[0], float(value)) for gene in genes for sample, value in zip(head[1:], gene[1:]) if value]
            whole = all(v[3].is_integer() for v in values)
            want += [(*v, whole) for v in values]
            if not genes or not whole:
                without.add(path)
    rows, rest = L.read_series_expression(spark.read.parquet(f"{sf001}/landed_text.parquet"))
    assert sorted(map(tuple, rows.collect())) == sorted(want) and {row[4] for row in want} == {True, False}
    assert {r["path"] for r in rest.collect()} == without


def test_catalog_pages_match_plain_python(spark, sf001, landed):
    files = {path: text for (_, path), text in landed.items() if "/catalogs/" in path}
    index = json.loads(files.pop(next(path for path in files if path.endswith("index.json")))[0])["catalogs"]
    pages = sorted((path.split("/")[-2], int(re.findall(r"\d+", path)[-1]), text[0]) for path, text in files.items())
    want = {}
    for catalog, _, text in pages:
        try:
            hits = json.loads(text)["hits"] if not index[catalog]["internal"] else []
        except ValueError:
            continue
        for hit in hits:
            def told(part, key):
                return ", ".join("|".join(x.get(key) or []) for x in hit[part]) if any(key in x for x in hit.get(part, [])) else ""

            first = hit["projects"][0]
            want.setdefault(hit["entryId"], (catalog, first.get("projectTitle"), first.get("estimatedCellCount"), "|".join(first.get("laboratory", [])), told("samples", "effectiveOrgan"),
                                             told("samples", "disease"), told("donorOrganisms", "genusSpecies"), told("donorOrganisms", "biologicalSex")))
    assert {row["entry_id"]: tuple(row)[1:] for row in jobs.read_catalog_pages(spark, sf001).collect()} == want and want


def test_first_listing_and_broken_pages(spark):
    page = lambda *ids: json.dumps({"hits": [{"entryId": i, "projects": [{"projectTitle": t}]} for i, t in ids]})
    table = lines(spark, {
        ("b", "/l/catalogs/b/page_10.json"): page(("1", "late"), ("2", "late")), ("b", "/l/catalogs/b/page_9.json"): page(("1", "first"), ("1", "again")), ("b", "/l/catalogs/b/page_11.json"): page(("3", "x"))[:-2],
        ("c", "/l/catalogs/c/page_0.json"): page(("4", "hidden")), ("i", "/l/catalogs/index.json"): '{"catalogs": {"b": {"internal": false}, "c": {"internal": true}}}'})
    rows, broken = L.read_catalog_pages(table)
    assert {r["entry_id"]: (r["title"], r["cell_count"], r["sex"]) for r in rows.collect()} == {"1": ("first", None, ""), "2": ("late", None, "")}
    assert [r["path"] for r in broken.collect()] == ["/l/catalogs/b/page_11.json"]
    with pytest.raises(ValueError):
        L.read_catalog_pages(table, ["c"])


def test_reads_match_plain_python(spark, sf001, landed):
    want, damaged = [], 0
    for (_, path), text in landed.items():
        if re.search(r"\.(fastq|fq)(\.gz)?$", path):
            for k in range(0, len(text), 4):
                record = text[k : k + 4]
                if len(record) == 4 and record[0][:1] == "@" and record[2][:1] == "+" and len(record[1]) == len(record[3]):
                    want.append((*path.split("/")[-2:], k // 4 + 1, record[0][1:], record[1], record[3]))
                else:
                    damaged += 1
    rows, rejects = L.read_fastq(spark.read.parquet(f"{sf001}/landed_text.parquet"))
    assert sorted(map(tuple, rows.collect())) == sorted(want) and want
    assert rejects.count() == damaged and damaged


def test_damaged_reads_do_not_shift_others(spark):
    text = "@a\nAC\n+\n@@\n@b\nACG\n+\nII\nc\nA\n+\nI\n@d\nA\n-\nI\n@e\nAC\n+\n+I\n@f"
    rows, rejects = L.read_fastq(lines(spark, {("S", "/l/RUN/x.fq"): text}))
    assert sorted(map(tuple, rows.collect())) == [("RUN", "x.fq", 1, "a", "AC", "@@"), ("RUN", "x.fq", 5, "e", "AC", "+I")]
    assert {r["read_pos"]: r["reason"] for r in rejects.collect()} == {2: "lengths_differ", 3: "no_name", 4: "no_separator", 6: "cut_off"}


def series(values, samples='"S1"\t"S2"', header=None, geo="G"):
    """A made-up series matrix of two samples."""
    return (f'!Series_geo_accession\t"{geo}"\n!Sample_geo_accession\t{samples}\n!Sample_platform_id\t"P"\t"P"\n!Sample_characteristics_ch1\t"dose: 1"\t"age: 2"\n'
            f'!series_matrix_table_begin\n"ID_REF"\t{header or samples}\n{values}!series_matrix_table_end')


def test_bulk_counts_of_made_up_files(spark):
    files = {"a": series("g1\t3\t4.0\ng1\t9\t9\ng2\t\t7\ng3\t5\n", header='"S2"\t"S1"'), "b": series(""), "c": series("g\t1\t0.5\n"), "d": series("g\t-1\t1\n"),
             "e": series("g\t1\t1\n", header='"S1"\t"S3"'), "f": series("g\tx\t1\n")}
    table = lines(spark, {(name, f"/l/{name}_series_matrix.txt.gz"): text for name, text in files.items()})
    counts, samples, rejects = L.bulk_counts(table, "dose")
    assert {(r["gsm_id"], r["gene_id"]): r["count"] for r in counts.collect()} == {("S2", "g1"): 3, ("S1", "g1"): 4, ("S2", "g2"): 0, ("S1", "g2"): 7, ("S2", "g3"): 5, ("S1", "g3"): 0}
    assert {r["gsm_id"]: r["condition"] for r in samples.collect()} == {"S1": "1", "S2": None}
    assert {r["dataset_id"]: r["reason"] for r in rejects.collect()} == {"b": "empty_table", "c": "no_counts", "d": "no_counts", "e": "other_samples", "f": "no_counts"}


def test_bulk_studies_are_stored_and_replaced(spark, sf001, landed, tmp_path):
    want = {}
    for (_, path), text in landed.items():
        if path.endswith("_series_matrix.txt.gz"):
            samples, told = plain_series(text)
            head, *genes = [fields(line) for line in text[text.index("!series_matrix_table_begin") + 1 : text.index("!series_matrix_table_end")]]
            ids = {s["geo_accession"][0]: s["platform_id"][0] for s in samples.values()}
            if genes and sorted(head[1:]) == sorted(ids) and all(not v or (float(v) >= 0 and float(v).is_integer()) for gene in genes for v in gene[1:]):
                for gene in genes:
                    for sample, value in zip(head[1:], gene[1:]):
                        want.setdefault((told["geo_accession"][0], ids[sample], sample, gene[0]), int(float(value or 0)))
    for _ in range(2):
        rows = jobs.ingest_bulk_studies(spark, sf001, out_dir=str(tmp_path)).collect()
        assert len(rows) == len(want) and {tuple(r)[:4]: r["count"] for r in rows} == want and want
        assert all(r["condition"] == r["gsm_id"] for r in rows)


def plain_report(reads, damaged):
    files, names = defaultdict(list), defaultdict(set)
    for run, file, name, seq, qual in reads:
        name = re.sub("/[12]$", "", name.split(" ")[0])
        files[run, file].append((name, seq, qual))
        names[run, file].add(name)
    out = {}
    for run, file in {*files, *damaged}:
        mine, seq, qual = files[run, file], "".join(r[1] for r in files[run, file]).upper(), "".join(r[2] for r in files[run, file])
        other = [(run, file.replace(a, b)) for a, b in (("_R1_", "_R2_"), ("_R2_", "_R1_"), ("_1.", "_2."), ("_2.", "_1.")) if a in file]
        other = [key for key in other if key in files or key in damaged]
        acgt = sum(map(seq.count, "ACGT"))
        out[run, file] = (len(mine), damaged.get((run, file), 0), sum(r[0] not in names[other[0]] for r in mine) if other else None, len(seq),
                          100 * (seq.count("G") + seq.count("C")) / acgt if acgt else None, 100 * sum(ord(q) - 33 >= 30 for q in qual) / len(qual) if qual else None)
    return out


def same_report(rows, want):
    got = {(r["run_id"], r["file_name"]): tuple(r)[2:] for r in rows.collect()}
    return got.keys() == want.keys() and all(g == pytest.approx(w) for key in want for g, w in zip(got[key], want[key]))


def test_read_files_match_plain_python(spark, sf001):
    rows, rejects = L.read_fastq(spark.read.parquet(f"{sf001}/landed_text.parquet"))
    reads = [(r["run_id"], r["file_name"], r["name"], r["seq"], r["qual"]) for r in rows.collect()]
    reads += [(r["run_id"], r["file_name"], r["name"], r["seq"], r["qual"]) for r in pq.read_table(f"{sf001}/read_records.parquet").to_pylist() if r["flag"] is None]
    damaged = defaultdict(int)
    for r in rejects.collect():
        damaged[r["run_id"], r["file_name"]] += 1
    want = plain_report(reads, damaged)
    assert same_report(jobs.read_file_report(spark, sf001), want) and any(row[2] for row in want.values())


def test_read_file_report_of_made_up_reads(spark):
    reads = [("r", "x_R1_1.fq", "a/1 one", "ACGN", "!?@>"), ("r", "x_R1_1.fq", "b/1", "", ""), ("r", "x_R1_1.fq", "b/1", "gc", "II"), ("r", "x_R2_1.fq", "a/2", "N", "I"), ("s", "x_2.fq", "a", "", ""), ("r", "solo.fq", "a", "T", "5")]
    damaged = {("s", "x_1.fq"): 2, ("r", "solo.fq"): 1}
    rows = L.read_file_report(spark.createDataFrame(reads, "run_id string, file_name string, name string, seq string, qual string"),
                              spark.createDataFrame([key for key, n in damaged.items() for _ in range(n)], "run_id string, file_name string"))
    assert same_report(rows, plain_report(reads, damaged))
