"""Token ids of whole texts, with each distinct word encoded once.

The tokenizers served here drop white space and never join characters across it, so a text's ids are those of its words in
order. Arrow finds a batch's distinct words; numpy lays their ids out again in text order.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cellforge.llm.words import coded_words

# Punctuation that may be cut off a word that begins and ends with a letter or digit; the apostrophe can start "'s" or "'ll".
PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
CUT = r"^(?P<before>[!-&(-/:-@\[-`{-~]*)(?P<core>[a-z0-9ß-öø-ÿ](?:.*[a-z0-9ß-öø-ÿ])?)(?P<after>[!-&(-/:-@\[-`{-~]*)$"
PLAIN = re.compile("[a-zß-öø-ÿ]+").fullmatch
KNOWN_WORDS = 400_000
TEXT_BYTES = 6 << 20


def byte_letters() -> dict[int, int]:
    """The byte-level alphabet: printable bytes stand for themselves, the others follow from code point 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {**{b: b for b in printable}, **{b: 256 + k for k, b in enumerate(others)}}


LETTERS = byte_letters()


def byte_level(word: str) -> str:
    return word if word.isascii() else word.encode().decode("latin-1").translate(LETTERS)


class TokenizerFile:
    """A word-level BPE tokenizer's JSON file, with the parts that encoders need. Workers build them once."""

    def __init__(self, text: str) -> None:
        self.text = text

    def __getstate__(self) -> dict:
        return {"text": self.text}

    @cached_property
    def data(self) -> dict:
        return json.loads(self.text)

    @cached_property
    def whole(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.text)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def model_only(self) -> Tokenizer:
        return Tokenizer(self.whole.model)

    @cached_property
    def special(self) -> re.Pattern | None:
        names = [re.escape(t["content"]) for t in self.data["added_tokens"]]
        return re.compile("(" + "|".join(names) + ")") if names else None


def library_words(file: TokenizerFile) -> Callable[[list[str]], list[bytes]]:
    """Encode words with the tokenizers library; words of plain letters skip its normaliser and splitter."""

    def encode(words: list[str]) -> list[bytes]:
        out = [b""] * len(words)
        plain = [k for k, w in enumerate(words) if PLAIN(w)]
        other = [k for k, w in enumerate(words) if not PLAIN(w)]
        for tokenizer, form, places in ((file.model_only, byte_level, plain), (file.whole, str, other)):
            for at in range(0, len(places), 20_000):  # the library's results are large
                part = places[at : at + 20_000]
                for k, found in zip(part, tokenizer.encode_batch_fast([form(words[k]) for k in part], add_special_tokens=False)):
                    out[k] = array("I", found.ids).tobytes()
        return out

    return encode


def ragged(flat: np.ndarray, sizes: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``flat`` that ``codes`` name, one after another, and where each ends, with a leading 0."""
    starts, counts = np.cumsum(sizes) - sizes, sizes[codes]
    ends = np.concatenate([[0], np.cumsum(counts)])
    return flat[np.repeat(starts[codes] - ends[:-1], counts) + np.arange(ends[-1])], ends


def id_runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 32-bit ids that a column of bytes holds, one row after another, and the offsets of each row's ids."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint32), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    start, count = int(offsets[0]), int(offsets[-1] - offsets[0]) // 4
    return np.frombuffer(column.buffers()[2] or b"", np.uint32, count, start if count else 0), (offsets - start) // 4


class TextEncoder:
    """Ids of texts from an encoder of words. Known words are kept between batches; beyond ``most_known`` only the last batch's, frequent ones among them."""

    def __init__(self, encode_words: Callable[[list[str]], list[bytes]], most_known: int = KNOWN_WORDS) -> None:
        self.encode_words, self.most_known = encode_words, most_known
        self.known: dict[str, bytes] = {"": b""}

    def _distinct(self, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words, flat, and how many each has."""
        lowered = pc.ascii_lower(distinct)
        # A word that may hold a special token stays as it is: those are matched before lower-casing.
        parts = pc.extract_regex(pc.if_else(pc.match_substring(distinct, "<|"), "", lowered), CUT)
        whole = pc.if_else(pc.match_substring(distinct, "<|"), distinct, lowered)
        before, core, after = (pc.struct_field(parts, [k]) for k in range(3))
        cut = parts.is_valid()
        pieces = pa.concat_arrays([pc.if_else(cut, before, ""), pc.if_else(cut, core, whole), pc.if_else(cut, after, "")]).dictionary_encode()
        words, known = pieces.dictionary.to_pylist(), self.known
        missing = [w for w in words if w not in known]
        if missing:
            known.update(zip(missing, self.encode_words(missing)))
        encoded = [known[w] for w in words]
        if len(known) > self.most_known:
            self.known = dict(zip(words, encoded))
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        flat, ends = ragged(np.frombuffer(b"".join(encoded), np.uint32), sizes, pieces.indices.to_numpy().reshape(3, -1).T.ravel())
        return flat, np.diff(ends[::3])

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the offsets of each text's ids. A null text has none."""
        distinct, codes, offsets = coded_words(texts)
        if not len(codes):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        ids, ends = ragged(*self._distinct(distinct), codes)
        return ids, ends[offsets]


@lru_cache(maxsize=1)
def library_encoder(tokenizer: str) -> TextEncoder:
    """An encoder that a worker keeps from task to task, with the words it knows."""
    return TextEncoder(library_words(TokenizerFile(tokenizer)))
