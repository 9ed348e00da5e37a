"""Words and word shingles of whole texts, as hashed columns that numpy can work on.

A word is a run of characters other than the six ASCII blanks; only A-Z are lower-cased. Shingles are ``width``
consecutive words; a text with fewer words has one shingle, its whole word sequence.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)

try:
    _trim = ctypes.CDLL(None).malloc_trim
except (AttributeError, TypeError):  # only glibc has it
    _trim = None


def free_memory() -> None:
    """Give memory that is no longer used back to the system: idle workers live on beside busy ones."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about ``most`` bytes of text, or one row when a single text is longer."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = np.cumsum(sizes) // most
        cuts = np.flatnonzero(np.diff(part)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            if end > start:
                yield batch.slice(start, end - start)
        free_memory()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (an invertible finaliser)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def coded_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words, the code of each word in order, and the offsets of each text's words. A null text has none."""
    words = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    values, offsets = words.flatten(), words.offsets.to_numpy()
    coded = values.dictionary_encode()
    codes = coded.indices.to_numpy()
    offsets = offsets - offsets[0]
    filled = pc.not_equal(values, "").to_numpy(zero_copy_only=False)
    if not filled.all():  # blanks at the ends of a text leave empty words
        offsets = np.concatenate([[0], np.cumsum(filled)])[offsets]
        codes = codes[filled]
    return coded.dictionary, codes, offsets


def hash_strings(values: pa.Array) -> np.ndarray:
    """64-bit hashes that are the same on every machine."""
    found = values.to_numpy(zero_copy_only=False)
    return pd.util.hash_array(found, categorize=False) if len(found) else np.zeros(0, np.uint64)


def hashed_words(texts: pa.Array, form: Callable[[pa.Array], pa.Array] = pc.ascii_lower) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, each put through ``form`` first, and the offsets of each text's words."""
    distinct, codes, offsets = coded_words(texts)
    hashes = hash_strings(form(distinct))
    return (hashes[codes] if len(codes) else np.zeros(0, np.uint64)), offsets


def shingles(texts: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, flat, and the offsets of each text's set."""
    words, offsets = hashed_words(texts)
    counts = np.diff(offsets)
    rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        rolled = rolled * _STEP + words[k : k + len(rolled)]
    owner = np.repeat(np.arange(len(counts)), counts)
    whole = owner[: len(rolled)] == owner[width - 1 :] if len(rolled) else np.zeros(0, bool)
    rolled, owner = mix(rolled[whole]), owner[: len(rolled)][whole]
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        ends = np.zeros(len(short), np.uint64)
        for k in range(width - 1):
            has = counts[short] > k
            ends[has] = ends[has] * _STEP + words[offsets[short[has]] + k] + np.uint64(k + 1)
        rolled, owner = np.concatenate([rolled, mix(ends + np.uint64(1))]), np.concatenate([owner, short])
    order = np.lexsort((rolled, owner))
    rolled, owner = rolled[order], owner[order]
    first = np.ones(len(rolled), bool)
    first[1:] = (rolled[1:] != rolled[:-1]) | (owner[1:] != owner[:-1])
    rolled, owner = rolled[first], owner[first]
    return rolled, np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(counts)))]).astype(np.int64)
