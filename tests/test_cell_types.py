"""Marker genes, suggested cell types and completed metadata against plain Python."""

from collections import defaultdict

import numpy as np
import pytest
from cellforge.operators import curate as CU
from cellforge.operators.qc import QcChain
from cellforge.sources.tables import RawTables

CELLS = "dataset_id string, sample_id string, cell_index long, cell_id string, species string, total_counts long, cell_type_id string, cell_type string"
COUNTS = "dataset_id string, sample_id string, cell_index long, ensembl_id string, count long"


@pytest.fixture(scope="module")
def made_up():
    """Invented cells of three studies and two species: two types, some cells without one, and counts with many equal shares."""
    draw = np.random.default_rng(3)
    cells, counts = [], []
    for study, species, labels in (("A", "human", "xyu"), ("B", "human", "xu"), ("C", "mouse", "xy"), ("D", "mouse", "x")):
        for k in range(40):
            label = labels[draw.integers(len(labels))]
            told = [0 if label == "x" and g < 3 else int(n) for g, n in enumerate(draw.poisson(1.5, 12))]
            told[11] = 0 if study == "B" else told[11]
            rest = int(draw.integers(1, 4)) * 20 - sum(told)
            cells.append((study, "S", k, f"c{k}", species, sum(told) + rest, *(("unknown", "unknown") if label == "u" else (f"CL:{label}", label))))
            counts += [(study, "S", k, f"G{g}", n) for g, n in enumerate(told) if n]
    cells.append(("B", "S", 99, "c99", "human", 20, "unknown", "unknown"))  # expresses nothing that counts
    return cells, counts


def table(cells, counts):
    told = defaultdict(dict)
    for study, _, k, gene, n in counts:
        told[study, k][gene] = n
    return told


def markers(cells, counts):
    told, out = table(cells, counts), {}
    for study in {c[0] for c in cells}:
        own = [c for c in cells if c[0] == study]
        for kind in {c[6] for c in own} - {"unknown"}:
            for gene in {g for c in own for g in told[study, c[2]]}:
                share = [told[study, c[2]].get(gene, 0) / c[5] for c in own]
                mine, rest = np.array([s for s, c in zip(share, own) if c[6] == kind]), np.array([s for s, c in zip(share, own) if c[6] != kind])
                if len(rest):
                    wins = (mine[:, None] > rest).sum() + (mine[:, None] == rest).sum() / 2
                    out[study, kind, gene] = (len(mine), wins / len(mine) / len(rest), 100 * (mine > 0).mean(), 100 * (rest > 0).mean())
    return out


def check_markers(got, cells, counts):
    want = markers(cells, counts)
    got = {(r["dataset_id"], r["cell_type_id"], r["ensembl_id"]): (r["n_cells"], r["auc"], r["pct_type"], r["pct_rest"]) for r in got.collect()}
    assert got.keys() == want.keys() and all(np.allclose(got[k], want[k]) for k in want) and want


def suggestions(cells, counts):
    told, out = table(cells, counts), {}
    for species in {c[4] for c in cells}:
        own = [c for c in cells if c[4] == species]
        mean = np.mean([c[5] for c in own])
        level = {(c[0], c[2]): {g: np.log2(n / (c[5] / mean) + 1) for g, n in told[c[0], c[2]].items()} for c in own}
        types = defaultdict(list)
        for c in own:
            types[c[6]].append(level[c[0], c[2]])
        typed = {g for kind, rows in types.items() if kind != "unknown" for row in rows for g in row}
        genes = {study: sorted(typed & {g for c in own if c[0] == study for g in level[study, c[2]]}) for study in {c[0] for c in own}}
        profiles = {kind: {g: sum(row.get(g, 0) for row in rows) / len(rows) for g in typed} for kind, rows in types.items() if kind != "unknown"}
        for c in own:
            if c[6] == "unknown":
                x, best = np.array([level[c[0], c[2]].get(g, 0) for g in genes[c[0]]]), []
                for kind, profile in profiles.items():
                    p = np.array([profile[g] for g in genes[c[0]]])
                    if len(x) and np.ptp(x) > 0 and np.ptp(p) > 0:
                        score = np.corrcoef(x, p)[0, 1]
                        best.append((-round(score, 9), kind, score))
                out[c[0], c[3]] = (*(min(best)[1:] if best else ("unknown", None)), len(genes[c[0]]))
    return out


def check_suggestions(got, cells, counts):
    want = suggestions(cells, counts)
    got = {(r["dataset_id"], r["cell_id"]): (r["suggested_id"], r["score"], r["n_genes"]) for r in got.collect()}
    assert got.keys() == want.keys() and want
    for key, (kind, score, n) in want.items():
        assert got[key][0] == kind and got[key][2] == n and (got[key][1] is None if score is None else abs(got[key][1] - score) < 1e-9)


def test_targets_come_from_records_only_where_missing(spark):
    # Made-up studies: A has metadata, B none; two records of GSM2 disagree on the tissue.
    cells = spark.createDataFrame([("A", "1", "GSM1_x"), ("A", "2", "GSM1_x"), ("A", "3", "GSM2"), ("B", "1", "GSM1"), ("A", "4", "x_GSM1")], "dataset_id string, cell_id string, sample_id string")
    empty = dict.fromkeys(CU.COPIED_TARGETS)
    own = spark.createDataFrame([("A", "1", *(empty | {"sex": "F ", "donor_id": " NA "}).values()), ("A", "3", *(empty | {"sex": ""}).values())],
                                "dataset_id string, cell_id string, " + ", ".join(f"{c} string" for c in CU.COPIED_TARGETS))
    records = spark.createDataFrame([
        ("A", "GSM1", ["Sex: male", "donor id: d1", "tissue original: NA"]), ("A", "GSM2", ["tissue original: lung", "Sex: f: x"]),
        ("A", "GSM2", ["tissue original: liver", "odd"]), ("B", "GSM1", ["assay: 10x", "assay: 20x"]), ("B", "GSM9", None)], "series_id string, gsm_id string, characteristics array<string>")
    got = {(r["dataset_id"], r["cell_id"]): ({c: r[c] for c in CU.COPIED_TARGETS if r[c] is not None}, r["n_filled"]) for r in CU.completed_targets(cells, own, records).collect()}
    assert got == {("A", "1"): ({"sex": "F ", "donor_id": "d1"}, 1), ("A", "2"): ({"sex": "male", "donor_id": "d1"}, 2), ("A", "3"): ({"sex": "f: x"}, 1),
                   ("B", "1"): ({"assay": "10x"}, 1), ("A", "4"): ({}, 0)}
