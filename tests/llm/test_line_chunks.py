"""Removal of repeated lines against a plain search for every two neighbouring lines."""

import random

import pytest
from pyspark.sql import functions as F

from cellforge.llm.line_chunks import drop_repeated_chunks


def plain(texts):
    """Texts without each two neighbouring lines that an earlier place holds."""
    first, out = {}, []
    for k, text in enumerate(texts):
        lines = text.split("\n")
        taken = set()
        for i, pair in enumerate(zip(lines, lines[1:])):
            if any(line.strip(" ") for line in pair):
                doc, place = first.setdefault(pair, (k, i))
                if doc != k or i >= place + 2:
                    taken |= {i, i + 1}
        out.append("\n".join(line for i, line in enumerate(lines) if i not in taken))
    return out


@pytest.mark.parametrize("line_hash", [F.xxhash64, lambda line: F.length(line).cast("bigint")], ids=["usual", "many equal hashes"])
def test_equals_plain_search(spark, line_hash):
    pick = random.Random(5)
    known = ["", " ", *(f"line {'x' * (k % 3)}{k}" for k in range(40))]
    passages = [pick.choices(known, k=pick.randint(2, 30)) for _ in range(12)]
    texts = ["\n".join(line for _ in range(pick.randint(0, 4)) for line in (*pick.choice(passages), f"own {pick.random()}")) for _ in range(60)]
    rows = {r["doc_id"]: r for r in drop_repeated_chunks(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), line_hash=line_hash).collect()}
    want = plain(texts)
    assert [rows[k]["text"] for k in range(60)] == want and want != texts


def test_rows_that_share_an_id_keep_their_own_lines(spark):
    rows = [(1, "a\nb\nc"), (2, "a\nb"), (2, "own\nlines"), (2, "a\nb"), (None, "a\nb")]
    got = drop_repeated_chunks(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(((r["doc_id"] or 0), r["text"]) for r in got.collect()) == [(0, "a\nb"), (1, "a\nb\nc"), (2, ""), (2, ""), (2, "own\nlines")]
