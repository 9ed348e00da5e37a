"""Benchmark passages in documents, found by edit distance over words.

Item-sized windows of a document and the items themselves take a random walk that turns edit distance into Hamming distance
(the embedding of Chakraborty, Goldenberg and Koucky). Samples of the walks' positions serve as hash keys; windows that share a
key with an item are checked by exact edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.llm.common import documents
from cellforge.llm.text_tokens import PUNCTUATION
from cellforge.llm.words import coded_words, hash_strings, mix, slices

MOST_ITEM_WORDS = 20_000_000  # words of the benchmark that are searched for at once
BLOCK_WORDS = 1 << 20  # words of windows that a task compares at once
RUN = 3
_STEP = np.uint64(0x9E3779B97F4A7C15)


def bare_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of lower-cased words without outer punctuation, and each text's offsets; bare punctuation is left out."""
    distinct, codes, offsets = coded_words(texts)
    bare = pc.utf8_trim(pc.utf8_lower(distinct), characters=PUNCTUATION)
    hashes, filled = hash_strings(bare), pc.not_equal(bare, "").to_numpy(zero_copy_only=False)
    if not len(codes):
        return np.zeros(0, np.uint64), offsets
    kept = filled[codes]
    return hashes[codes][kept], np.concatenate([[0], np.cumsum(kept)])[offsets]


def size_blocks(sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Places of similar sizes, so many that size times number stays bounded however long one of them is."""
    order = np.argsort(sizes, kind="stable")
    doublings = np.log2(np.maximum(sizes[order], 1)).astype(np.int64)
    for k in np.unique(doublings):
        alike = order[doublings == k]
        step = max(1, BLOCK_WORDS >> int(k))
        yield from (alike[at : at + step] for at in range(0, len(alike), step))


def _runs(words: np.ndarray) -> np.ndarray:
    """A hash of each ``RUN`` neighbouring words."""
    rolled = np.zeros(max(0, len(words) - RUN + 1), np.uint64)
    for k in range(RUN):
        rolled = rolled * _STEP + words[k : k + len(rolled)]
    return mix(rolled)


class Items:
    """Benchmark items with the keys of their walks."""

    def __init__(self, ids: np.ndarray, words: np.ndarray, offsets: np.ndarray, max_edits: float, min_words: int = 8, walks: int = 3, samples: int = 24, width: int = 2) -> None:
        self.ids, self.words, self.offsets = ids, words, offsets
        self.sizes = np.diff(offsets)
        self.bounds = np.where(self.sizes < min_words, 0, self.sizes * max_edits).astype(np.int64)
        self.tiny: dict[bytes, list[int]] = {}
        for item in np.flatnonzero((self.sizes > 0) & (self.sizes < RUN)):
            self.tiny.setdefault(words[offsets[item] : offsets[item + 1]].tobytes(), []).append(int(item))
        self.walks = walks
        random = np.random.default_rng(11)
        longest = int(self.sizes.max(initial=0))
        self.turns = random.integers(0, 1 << 62, (walks, 3 * longest + 1), np.int64).astype(np.uint64) | np.uint64(1)
        self.samples = random.random((walks, samples, width))
        runs = _runs(words)
        place = np.arange(len(runs))
        owner = np.searchsorted(offsets, place, "right") - 1
        inside = place + RUN <= offsets[owner + 1]
        order = np.argsort(runs[inside], kind="stable")
        self.runs, self.run_item = runs[inside][order], owner[inside][order]
        self.run_at = (place - offsets[owner])[inside][order]
        self.seen = np.zeros(1 << 22, bool)  # a quick test before the search among the runs
        self.seen[self.runs >> np.uint64(42)] = True
        self.keys = np.zeros((walks, len(ids), samples), np.uint64)
        for some in size_blocks(self.sizes):
            for walk in range(walks):
                self.keys[walk, some] = self._keys(words, offsets[:-1][some], offsets[1:][some], some, walk)

    def _keys(self, words: np.ndarray, start: np.ndarray, end: np.ndarray, item: np.ndarray, walk: int) -> np.ndarray:
        """One key a sample for each window: the walk repeats or advances by a random bit of the word it stands on."""
        sizes, at = self.sizes[item], start.copy()
        steps = 3 * int(sizes.max(initial=0))
        wanted = (self.samples[walk][None] * (2 * sizes[:, None, None])).astype(np.int64)  # the walk is over after two steps a word on average
        keys = np.zeros(wanted.shape, np.uint64)
        trail = np.zeros((steps, len(item)), np.uint64)
        padded = np.append(words, np.uint64(0))
        for step in range(steps):
            word = np.where(at < end, padded[np.minimum(at, len(words))], np.uint64(0))
            trail[step] = word
            at = at + ((word * self.turns[walk, step]) >> np.uint64(63)).astype(np.int64)
        keys = trail[wanted, np.arange(len(item))[:, None, None]]
        return mix(keys[..., 0] * _STEP + keys[..., 1:].sum(-1))

    def candidates(self, words: np.ndarray, start: np.ndarray, end: np.ndarray, item: np.ndarray) -> np.ndarray:
        """Which windows share a key with their item."""
        found = np.zeros(len(item), bool)
        for walk in range(self.walks):
            rest = np.flatnonzero(~found)
            if len(rest):
                found[rest] = (self._keys(words, start[rest], end[rest], item[rest], walk) == self.keys[walk][item[rest]]).any(1)
        return found

    def distances(self, words: np.ndarray, start: np.ndarray, end: np.ndarray, item: np.ndarray) -> np.ndarray:
        """Least number of word edits between each item and any part of its window."""
        sizes = self.sizes[item]
        width = int((end - start).max(initial=0))
        column = np.arange(width + 1)
        text = np.append(words, np.uint64(0))[np.minimum(start[:, None] + column[:-1], len(words))]
        text = np.where(start[:, None] + column[:-1] < end[:, None], text, np.uint64(0))
        row = np.zeros((len(item), width + 1), np.int32)  # a match may begin anywhere
        best = np.zeros(len(item), np.int32)
        for k in range(int(sizes.max(initial=0))):
            word = self.words[np.minimum(self.offsets[item] + k, len(self.words) - 1)]
            after = row + 1
            after[:, 1:] = np.minimum(after[:, 1:], row[:, :-1] + (text != word[:, None]))
            row = np.minimum.accumulate(after - column, 1) + column
            done = sizes == k + 1
            best[done] = row[done].min(1)  # and end anywhere
        return best

    def _whole_texts(self, words: np.ndarray, offsets: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Texts that equal an item too short to have a run of words, and these items."""
        texts, items = [], []
        for text in np.flatnonzero((np.diff(offsets) > 0) & (np.diff(offsets) < RUN)) if self.tiny else ():
            same = self.tiny.get(words[offsets[text] : offsets[text + 1]].tobytes(), [])
            texts.append(np.full(len(same), text))
            items.append(np.array(same, np.int64))
        return texts, items

    def matches(self, words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, item, edits) of all texts that hold an item within its bound."""
        runs = _runs(words)
        place = np.flatnonzero(self.seen[runs >> np.uint64(42)])
        low, high = np.searchsorted(self.runs, runs[place]), np.searchsorted(self.runs, runs[place], "right")
        times = high - low
        place = np.repeat(place, times)
        hit = np.repeat(low - (np.cumsum(times) - times), times) + np.arange(times.sum())
        item, start = self.run_item[hit], place - self.run_at[hit]
        owner = np.searchsorted(offsets, place, "right") - 1
        start = np.maximum(start, offsets[owner])
        _, first = np.unique(np.stack([owner, item, start]), axis=1, return_index=True) if len(item) else (None, np.zeros(0, np.int64))
        item, start, owner = item[first], start[first], owner[first]
        texts, items = self._whole_texts(words, offsets)
        edits = [np.zeros(len(part), np.int64) for part in texts]
        for some in size_blocks(self.sizes[item]):
            i, s, o = item[some], start[some], owner[some]
            near = self.candidates(words, s, np.minimum(s + self.sizes[i], offsets[o + 1]), i)
            i, s, o = i[near], s[near], o[near]
            bound = self.bounds[i]
            found = self.distances(words, np.maximum(s - bound, offsets[o]), np.minimum(s + self.sizes[i] + bound, offsets[o + 1]), i)
            good = found <= bound
            texts.append(o[good])
            items.append(i[good])
            edits.append(found[good])
        join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
        return join(texts), join(items), join(edits)


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, max_edits: float = 0.2, min_words: int = 8, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return (doc_id, item_id, edits) for every document that holds an item, whole, with at most ``max_edits`` edits a word.

    Words are compared without case and outer punctuation. A match leaves ``RUN`` neighbouring words of the item unchanged
    (as long as ``max_edits`` is at most 0.2), so windows are laid where a document and an item share such a run. Items of fewer
    than ``min_words`` words must occur without edits, and those of one or two words, which occur by chance, must be a whole text.
    Items without id are left out. Tasks get ``MOST_ITEM_WORDS`` words of the benchmark at once; a larger one is searched for in
    several passes. Null and empty texts match nothing, repeated rows give one result, and documents without id none. Other columns
    are not read.
    """
    if max_edits > 0.2:
        raise ValueError("max_edits over 0.2 may leave no run of words unchanged")
    rows = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    parts = -(-(rows.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 1) // MOST_ITEM_WORDS)
    texts = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    found = [_passages(texts, rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part), max_edits, min_words) for part in range(parts)]
    return reduce(DataFrame.union, found).groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))


def _passages(docs: DataFrame, benchmark: DataFrame, max_edits: float, min_words: int) -> DataFrame:
    """Matches of one part of the benchmark, which goes to every task."""
    table = benchmark.orderBy("item_id", "text").toArrow().combine_chunks()
    texts = table.column("text").combine_chunks()
    words, offsets = bare_words(texts if isinstance(texts, pa.Array) else pa.array(texts.to_pylist(), pa.string()))
    sizes = np.diff(offsets)
    items = Items(table.column("item_id").to_numpy()[sizes > 0], words, np.concatenate([[0], np.cumsum(sizes[sizes > 0])]).astype(np.int64), max_edits, min_words)
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text, item, edits = shared.value.matches(*bare_words(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(text)), pa.array(shared.value.ids[item], pa.int64()), pa.array(edits, pa.int32())], ["doc_id", "item_id", "edits"])

    return docs.mapInArrow(found, "doc_id bigint, item_id bigint, edits int")


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents that hold benchmark items, with the items and their edits."""
    return find_benchmark_passages(documents(spark, base_dir), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
