"""Byte-pair encoding by guess and check, and decoding.

The guess for a word is its greedy longest match. A guess is the true encoding exactly when no merge could ever have joined
characters across the border of two neighbouring tokens, which is tested for all neighbours of a batch at once. Only words
that fail are merged step by step.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.llm.common import documents, tokenizer_text
from cellforge.llm.text_tokens import PLAIN, TextEncoder, TokenizerFile, byte_level, id_runs, ragged
from cellforge.llm.words import slices

_NEVER = np.int64(1) << 40


class CheckedWords:
    """Encoder of single words for :class:`TextEncoder`."""

    def __init__(self, file: TokenizerFile) -> None:
        self.file = file
        model = file.data["model"]
        self.end = model["end_of_word_suffix"]
        self.vocab: dict[str, int] = model["vocab"]
        self.added = {t["content"]: t["id"] for t in file.data["added_tokens"]}
        self.longest = max(map(len, self.vocab))
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        size = max(self.vocab.values()) + 1
        halves = np.full((size, 2), -1, np.int64)
        born = np.full(size, -1, np.int64)
        left, right = (np.array([self.vocab[m[side]] for m in merges], np.int64) for side in (0, 1))
        made = np.array([self.vocab[a + b] for a, b in merges], np.int64)
        halves[made, 0], halves[made, 1], born[made] = left, right, np.arange(len(merges))
        self.size = size
        self.first_edge, self.last_edge = self._edges(halves[:, 0], born), self._edges(halves[:, 1], born)
        keys = left * size + right
        order = np.argsort(keys)
        self.keys, self.key_ranks, self.made = keys[order], order, made
        letters = sorted(set("".join(self.vocab)))
        self.inner, self.final = (np.full(max(map(ord, letters)) + 1, -1, np.int64) for _ in range(2))
        for letter in letters:
            self.inner[ord(letter)], self.final[ord(letter)] = self.vocab.get(letter, -1), self.vocab.get(letter + self.end, -1)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """When each pair of tokens merges, or never."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.key_ranks[at], _NEVER)

    @staticmethod
    def _edges(half: np.ndarray, born: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For every token, the symbols that stood at one of its ends while it grew, each with the merge that took it in."""
        symbol, until = np.arange(len(half)), np.full(len(half), _NEVER)
        levels = []
        while (symbol >= 0).any():
            levels.append((symbol, until))
            until = np.where(symbol >= 0, born[symbol], -1)
            symbol = np.where(symbol >= 0, half[symbol], -1)
        return levels

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each pair of neighbouring tokens can stand side by side in a true encoding."""
        good = np.ones(len(left), bool)
        for last, last_until in self.last_edge:
            a, a_until = last[left], last_until[left]
            if not (a >= 0).any():
                break
            for first, first_until in self.first_edge:
                b, b_until = first[right], first_until[right]
                both = np.flatnonzero((a >= 0) & (b >= 0) & good)
                if not len(both):
                    break
                rank = self._ranks(a[both], b[both])
                # Equal merges run from the left, so a tie is lost against the left token and won against the right one.
                good[both[(rank < a_until[both]) & (rank <= b_until[both]) & (rank < _NEVER)]] = False
        return good

    def longest_matches(self, word: str) -> list[int]:
        """Greedy tokens; the last one carries the end-of-word mark."""
        vocab, out, at, size = self.vocab, [], 0, len(word)
        while True:
            last = vocab.get(word[at:] + self.end) if size - at <= self.longest else None
            if last is not None:
                out.append(last)
                return out
            upto = min(size - 1, at + self.longest)
            while (token := vocab.get(word[at:upto])) is None:
                upto -= 1
            out.append(token)
            at = upto

    def merged(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The exact encodings, one after another, and their sizes: in every word the earliest merge first, from the left."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        letters, ends = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), np.cumsum(sizes)
        tokens, owner = self.inner[letters], np.repeat(np.arange(len(words)), sizes)
        tokens[ends - 1] = self.final[letters[ends - 1]]
        ranks = np.append(self._ranks(tokens[:-1], tokens[1:]), _NEVER)
        ranks[ends - 1] = _NEVER
        done = []
        while len(tokens):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            best = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(owner)))
            over = best == _NEVER
            if over.any():
                done.append((owner[over], tokens[over]))
                tokens, owner, ranks, best = (values[~over] for values in (tokens, owner, ranks, best))
            # In a run like "aaa" every second pair merges.
            hit, at = ranks == best, np.arange(len(tokens))
            before = np.concatenate([[False], hit])[:-1]
            hit &= (at - np.maximum.accumulate(np.where(hit & ~before, at, 0))) % 2 == 0
            tokens[hit] = self.made[ranks[hit]]
            kept = ~np.concatenate([[False], hit])[:-1]
            tokens, owner, ranks, hit = (values[kept] for values in (tokens, owner, ranks, hit))
            again = np.flatnonzero(hit | np.append(hit, False)[1:])
            after = np.minimum(again + 1, len(tokens) - 1)
            ranks[again] = np.where((after > again) & (owner[after] == owner[again]), self._ranks(tokens[again], tokens[after]), _NEVER)
        owner, tokens = (np.concatenate(values) for values in zip(*done))
        return tokens[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))

    def _split(self, word: str) -> list[str | int]:
        """Byte-level words of a run without blanks, and ids of special tokens in it."""
        out: list[str | int] = []
        for part in self.file.special.split(word) if self.file.special else [word]:
            if part in self.added:
                out.append(self.added[part])
            elif part:
                out += [w for w, _ in self.file.whole.pre_tokenizer.pre_tokenize_str(self.file.whole.normalizer.normalize_str(part))]
        return out

    def __call__(self, words: list[str]) -> list[bytes]:
        split = [[byte_level(w)] if PLAIN(w) else self._split(w) for w in words]
        distinct = list({part for parts in split for part in parts if isinstance(part, str)})
        guesses = [self.longest_matches(w) for w in distinct]
        sizes = np.fromiter(map(len, guesses), np.int64, len(guesses))
        flat = np.fromiter((t for g in guesses for t in g), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(guesses)), sizes)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        bad = inner[~self.compatible(flat[inner], flat[inner + 1])]
        wrong = np.unique(owner[bad])
        if len(wrong):
            tokens, counts = self.merged([distinct[k] for k in wrong])
            for k, found in zip(wrong, np.split(tokens, np.cumsum(counts)[:-1])):
                guesses[k] = found.tolist()
        ids = dict(zip(distinct, guesses))
        return [array("I", (t for p in parts for t in (ids[p] if isinstance(p, str) else (p,)))).tobytes() for parts in split]


@lru_cache(maxsize=1)
def checked_encoder(tokenizer: str) -> TextEncoder:
    """An encoder that a worker keeps from task to task, with the words it knows."""
    return TextEncoder(CheckedWords(TokenizerFile(tokenizer)), 100_000)


@lru_cache(maxsize=1)
def token_names(tokenizer: str) -> tuple[np.ndarray, np.ndarray]:
    """The names of all token ids in UTF-8, each with a blank after it, and their sizes in bytes."""
    data = TokenizerFile(tokenizer).data
    named = {i: t for t, i in data["model"]["vocab"].items()} | {t["id"]: t["content"] for t in data["added_tokens"]}
    names = [f"{named.get(i, '')} ".encode() for i in range(max(named) + 1)]
    return np.frombuffer(b"".join(names), np.uint8), np.fromiter(map(len, names), np.int64, len(names))


def _with_ids(tokenizer: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoder = checked_encoder(tokenizer)
    for batch in slices(batches):
        ids, offsets = encoder(batch.column("text"))
        data = pa.Array.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(offsets * 4), pa.py_buffer(ids)])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), data.cast(pa.binary())], ["doc_id", "ids"])


def _with_text(tokenizer: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, sizes = token_names(tokenizer)
    for batch in batches:
        ids, offsets = id_runs(batch.column("ids"))
        data, ends = ragged(names, sizes, ids)
        ends, full = ends[offsets], np.diff(offsets) > 0
        data = np.delete(data, ends[1:][full] - 1)  # no blank after a text's last token
        texts = pa.Array.from_buffers(pa.large_string(), len(full), [None, pa.py_buffer(ends - np.concatenate([[0], np.cumsum(full)])), pa.py_buffer(data)])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), texts.cast(pa.string())], ["doc_id", "ids", "text"])


def encode(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return doc_id and ids: the text's token ids as little-endian unsigned 32-bit integers.

    ``tokenizer`` is the text of a tokenizer file with word ends and without an unknown token. A null or empty text has no
    ids; repeated rows give equal rows; other columns are not read.
    """
    file = docs.sparkSession.sparkContext.broadcast(tokenizer)
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(lambda batches: _with_ids(file.value, batches), "doc_id bigint, ids binary")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add text to rows (doc_id, ids): the tokens joined by blanks, special tokens included, as for a file without a decoder."""
    file = encoded.sparkSession.sparkContext.broadcast(tokenizer)
    return encoded.select("doc_id", "ids").mapInArrow(lambda batches: _with_text(file.value, slices(batches, "ids")), "doc_id bigint, ids binary, text string")


def encode_and_decode(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of :func:`decode` after :func:`encode`, made in one pass, so that a task needs one Python worker and not two."""
    file = docs.sparkSession.sparkContext.broadcast(tokenizer)
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(lambda batches: _with_text(file.value, _with_ids(file.value, batches)), "doc_id bigint, ids binary, text string")


def encoded_documents(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents encoded and decoded again: token counts and digests of ids and decoded texts."""
    return encode_and_decode(documents(spark, base_dir), tokenizer or tokenizer_text()).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
