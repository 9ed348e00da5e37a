"""Byte-level BPE encoding and decoding from a file of ranks.

Every byte stands for one printable character, so the tokenizers library can work on any text. A text is cut where a blank
follows another character; no token crosses such a cut, so each distinct part of a batch is encoded once.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from cellforge.llm.common import documents, tokenizer_text
from cellforge.llm.text_tokens import LETTERS, id_runs, ragged
from cellforge.llm.words import slices

# Contractions, letters, digits and other signs, each with one blank before it, and white space; it belongs to the rank file.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
MOST_KNOWN = 150_000


def read_ranks(text: str) -> dict[bytes, int]:
    """Tokens and their ids from lines of a base64 token, a blank and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, text.splitlines()) if token}


def halves(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two tokens whose merge makes ``token``, when only earlier merges may run before it."""
    parts = [token[k : k + 1] for k in range(len(token))]
    while len(parts) > 2:
        joined = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:])]
        k = joined.index(min(joined))
        parts[k : k + 2] = [parts[k] + parts[k + 1]]
    return parts[0], parts[1]


def text_parts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Parts of texts that can be encoded on their own, and the offsets of each text's parts. A null text has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return texts, np.zeros(1, np.int64)
    _, places, content = texts.buffers()
    ends = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    start, end = int(ends[0]), int(ends[-1])
    data = np.frombuffer(content or b"", np.uint8)[start:end]
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 2:
        blank = (data == 32) | ((data >= 9) & (data <= 13))
        # Characters that are surely no white space: visible ASCII, and two-byte ones from U+00C0 on.
        solid = (data > 32) & (data < 127)
        solid[1:] |= (data[1:] >= 128) & (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
        cut[1:-1] = blank[1:] & solid[:-1]
    cut[ends - start] = True
    borders = np.flatnonzero(cut)
    offsets = np.searchsorted(borders, ends - start)
    parts = pa.Array.from_buffers(pa.large_string(), len(borders) - 1, [None, pa.py_buffer(borders + start), content])
    return parts, offsets


class ByteTokens:
    """Encoder and decoder of one rank file. Parts that were met before are remembered; beyond ``MOST_KNOWN`` only those of the last batch."""

    def __init__(self, rank_text: str) -> None:
        ranks = read_ranks(rank_text)
        names = {token: token.decode("latin-1").translate(LETTERS) for token in ranks}
        merges = [tuple(names[half] for half in halves(token, ranks)) for token in sorted(ranks, key=ranks.get) if len(token) > 1]
        self.library = Tokenizer(models.BPE(vocab={names[token]: rank for token, rank in ranks.items()}, merges=merges))
        steps = [pre_tokenizers.Split(Regex(SPLIT), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        self.library.pre_tokenizer = pre_tokenizers.Sequence(steps)
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = [len(token) for token in ranks]
        self.content = np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), np.uint8)
        self.known: dict[str, bytes] = {}

    def _encoded(self, parts: list[str]) -> list[bytes]:
        known = self.known
        missing = [part for part in parts if part not in known]
        for at in range(0, len(missing), 20_000):  # the library's results are large
            some = missing[at : at + 20_000]
            known.update((part, array("I", found.ids).tobytes()) for part, found in zip(some, self.library.encode_batch_fast(some, add_special_tokens=False)))
        out = [known[part] for part in parts]
        if len(known) > MOST_KNOWN:  # the last batch holds the frequent parts
            self.known = dict(zip(parts, out))
        return out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the offsets of each text's ids."""
        parts, offsets = text_parts(texts)
        if not len(parts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        coded = parts.dictionary_encode()
        encoded = self._encoded(coded.dictionary.to_pylist())
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        ids, ends = ragged(np.frombuffer(b"".join(encoded), np.uint32), sizes, coded.indices.to_numpy())
        return ids, ends[offsets]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that ids stand for, and where each id's bytes begin and end."""
        return ragged(self.content, self.sizes, ids)

    def places(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For every id the place in its text of the character that holds its first byte, counted from 0."""
        data, starts = self.decode(ids)
        characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        first = characters[starts[:-1]] - ((data[np.minimum(starts[:-1], len(data) - 1)] & 0xC0) == 0x80 if len(data) else 0)
        return first - np.repeat(characters[starts[offsets[:-1]]], np.diff(offsets))


@lru_cache(maxsize=1)
def byte_tokens(rank_text: str) -> ByteTokens:
    """The encoder that a worker keeps from task to task."""
    return ByteTokens(rank_text)


def binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One run of bytes for each row."""
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(values)]).cast(pa.binary())


def _with_ids(rank_text: str, places: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    coder = byte_tokens(rank_text)
    for batch in slices(batches):
        ids, offsets = coder.encode(batch.column("text"))
        out = {"doc_id": batch.column("doc_id"), "ids": binary(ids, offsets * 4)}
        if places:
            out["places"] = pa.LargeListArray.from_arrays(offsets, coder.places(ids, offsets)).cast(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_pydict(out)


def _with_bytes(rank_text: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    coder = byte_tokens(rank_text)
    for batch in batches:
        ids, offsets = id_runs(batch.column("ids"))
        data, ends = coder.decode(ids)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), binary(data, ends[offsets])], ["doc_id", "ids", "data"])


def encode(docs: DataFrame, ranks: str, places: bool = False, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return doc_id and ids: the text's token ids as little-endian unsigned 32-bit integers.

    ``ranks`` is the text of a rank file. With ``places``, a list tells for every id which character of the text holds its
    first byte; a character whose bytes are split between tokens is named by each of them. A null or empty text has no ids;
    repeated rows give equal rows; other columns are not read.
    """
    file = docs.sparkSession.sparkContext.broadcast(ranks)
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(lambda batches: _with_ids(file.value, places, batches), "doc_id bigint, ids binary" + ", places array<bigint>" * places)


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """Add data to rows (doc_id, ids): the bytes that the ids stand for.

    Ids cut out of a longer text may begin or end inside a character, so the bytes need not be valid text; :func:`readable`
    makes text of them. Null ids give no bytes; an id that the file lacks is an error.
    """
    file = encoded.sparkSession.sparkContext.broadcast(ranks)
    return encoded.select("doc_id", "ids").mapInArrow(lambda batches: _with_bytes(file.value, slices(batches, "ids")), "doc_id bigint, ids binary, data binary")


def _readable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "data"):
        texts = [(data or b"").decode("utf-8", "replace") for data in batch.column("data").to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])


def readable(decoded: DataFrame) -> DataFrame:
    """Add text to rows (doc_id, ids, data); parts of characters that were cut off become U+FFFD."""
    return decoded.select("doc_id", "ids", "data").mapInArrow(_readable, "doc_id bigint, ids binary, data binary, text string")


def encode_and_decode(docs: DataFrame, ranks: str) -> DataFrame:
    """The rows of :func:`decode` after :func:`encode`, made in one pass, so that a task needs one Python worker and not two."""
    file = docs.sparkSession.sparkContext.broadcast(ranks)
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _with_bytes(file.value, _with_ids(file.value, False, batches)), "doc_id bigint, ids binary, data binary")


def byte_encoded_documents(spark: SparkSession, base_dir: str, ranks: str | None = None) -> DataFrame:
    """All documents encoded to byte-level tokens and decoded again: token counts and digests of ids and decoded bytes."""
    return encode_and_decode(documents(spark, base_dir), ranks or tokenizer_text("byte_bpe_50k.tiktoken")).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"),
    )
