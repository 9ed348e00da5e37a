"""Byte-level tokens against the tiktoken library on made-up texts."""

import random

import numpy as np
import pytest
import tiktoken

from cellforge.llm import byte_tokens
from cellforge.llm.common import tokenizer_text

SIGNS = ["a", "Word", " ", "  ", "\n", "\t", "'s", "12", "é", "ß", " ", "　", "\x85", "\x1c", "中文", "!", "-->", "😀", "<|endoftext|>"]


@pytest.fixture(scope="module")
def ranks():
    return tokenizer_text("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("own", pat_str=byte_tokens.SPLIT, mergeable_ranks=byte_tokens.read_ranks(ranks), special_tokens={})


@pytest.fixture(scope="module")
def texts():
    dice = random.Random(5)
    made = ["".join(dice.choices(SIGNS, k=dice.randint(1, 60))) for _ in range(800)]
    return [None, "", " ", "\n\n", "a" * 30_000, "word " * 20_000, "same", "same", *made]


def table(spark, texts):
    return spark.createDataFrame([(k, t, "x", None) for k, t in enumerate(texts)], "doc_id bigint, text string, ids string, data string").repartition(3)


def ids_of(row):
    return np.frombuffer(row["ids"], np.uint32).tolist()


def test_ids_and_places_match_the_library(spark, ranks, reference, texts):
    rows = {row["doc_id"]: row for row in byte_tokens.encode(table(spark, texts), ranks, places=True).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        want = reference.encode_ordinary(text or "")
        assert ids_of(rows[k]) == want
        if want:
            assert rows[k]["places"] == reference.decode_with_offsets(want)[1]


def test_decoding_gives_the_text_back(spark, ranks, texts):
    for row in byte_tokens.readable(byte_tokens.encode_and_decode(table(spark, texts), ranks)).collect():
        assert row["data"] == (texts[row["doc_id"]] or "").encode() and row["text"] == (texts[row["doc_id"]] or "")


def test_ids_cut_inside_a_character_decode_to_its_bytes(spark, ranks, reference):
    ids = reference.encode_ordinary("x 😀 y")
    cut = next(k for k in range(1, len(ids)) if len(reference.decode_bytes(ids[:k]).decode("utf-8", "ignore").encode()) < len(reference.decode_bytes(ids[:k])))
    halves = [(0, np.array(ids[:cut], np.uint32).tobytes()), (1, np.array(ids[cut:], np.uint32).tobytes()), (2, None)]
    rows = sorted(byte_tokens.readable(byte_tokens.decode(spark.createDataFrame(halves, "doc_id bigint, ids binary"), ranks)).collect())
    assert rows[0]["data"] + rows[1]["data"] == "x 😀 y".encode()
    assert rows[0]["text"].endswith("�") and rows[1]["text"].endswith(" y") and rows[2]["text"] == ""


def test_an_empty_table_gives_no_rows(spark, ranks):
    assert byte_tokens.encode_and_decode(table(spark, ["x"]).where("false"), ranks).count() == 0
