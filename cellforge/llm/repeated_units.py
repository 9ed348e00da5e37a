"""Removal of repeated sentences, lines and passages across documents.

Texts fall into units at line and sentence ends. Normalised units are hashed and grouped over the whole collection; the
earliest place keeps a unit and every other place loses it. Longer passages are found wherever they begin and end: places that
share a few chosen runs of words are compared at every word. Removed ranges keep their offsets in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.llm.common import documents
from cellforge.llm.words import hashed_words, mix, slices
from cellforge.session import stage_table

UNIT = re.compile(r"\S(?:[^\n]*?[.!?](?=\s)|[^\n]*)")
WORD = re.compile(r"[^ \t\n\v\f\r]+")
PLACES = "doc_id bigint, start int, end int, digest bigint, again boolean"
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _rolled(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each ``width`` neighbouring words."""
    rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        rolled = rolled * _STEP + words[k : k + len(rolled)]
    return mix(rolled)


def _sliding(values: np.ndarray, width: int, pick: Callable) -> np.ndarray:
    """The minimum or maximum of each ``width`` neighbouring values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = pick(values[:-step], values[step:])
        reach += step
    return values


def _whole(offsets: np.ndarray, width: int) -> np.ndarray:
    """Whether the ``width`` words from each place on belong to one text."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    return owner[: max(0, len(owner) - width + 1)] == owner[width - 1 :]


def _anchors(words: np.ndarray, offsets: np.ndarray, passage_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of chosen runs of words.

    The run with the least hash of every ``passage_words`` words is chosen, so equal passages have equal runs.
    """
    if len(words) < passage_words:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    width = max(1, passage_words // 3)
    runs, reach = _rolled(words, width), passage_words - width + 1
    least = np.where(_whole(offsets, passage_words), _sliding(runs, reach, np.minimum), np.uint64(0))
    chosen = np.flatnonzero(_sliding(np.pad(least, reach - 1), reach, np.maximum) == runs)
    return chosen, runs[chosen]


def _earlier(owner: np.ndarray, digest: np.ndarray) -> np.ndarray:
    """For each place, the first place of the same text with the same digest."""
    order = np.lexsort((digest, owner))
    new = np.ones(len(order), bool)
    new[1:] = (digest[order][1:] != digest[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    first = np.empty(len(order), np.int64)
    first[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    return first


def _batch(ids: pa.Array, owner: np.ndarray, start: np.ndarray, end: np.ndarray, digest: np.ndarray, again: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(owner)), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)), pa.array(digest.view(np.int64)), pa.array(again)],
        ["doc_id", "start", "end", "digest", "again"])


def _units(texts: list[str | None], min_words: int) -> tuple[np.ndarray, ...]:
    """(text, start, end, digest) of each unit, together with as many units before it as it takes to reach ``min_words``."""
    owner, starts, ends, forms, sizes = [], [], [], [], []
    for k, text in enumerate(texts):
        for match in UNIT.finditer(text or ""):
            words = match.group().lower().split()
            owner.append(k)
            starts.append(match.start())
            ends.append(match.end())
            forms.append(" ".join(words))
            sizes.append(len(words))
    owners, start, end = np.array(owner, np.int64), np.array(starts, np.int64), np.array(ends, np.int64)
    if not owner:
        return owners, start, end, np.zeros(0, np.uint64)
    own = pd.util.hash_array(np.array(forms, object), categorize=False)
    before = np.concatenate([[0], np.cumsum(sizes)])
    first = np.searchsorted(before, before[1:] - min_words, "right") - 1
    place = np.arange(len(own))
    first = np.minimum(first, place)
    digest = np.zeros(len(own), np.uint64)
    for back in range(int((place - first).max()) + 1):
        digest = np.where(place - back >= first, digest * _STEP + own[place - back], digest)
    kept = (first >= 0) & (owners[first] == owners)
    return owners[kept], start[first[kept]], end[kept], mix(digest[kept])


def _places(min_words: int, passage_words: int):
    """Rows of all units, with offsets in code points, and of all anchors, with the number of their first word and end 0."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, texts = batch.column("doc_id"), batch.column("text")
            owner, start, end, digest = _units(texts.to_pylist(), min_words)
            if len(owner):
                yield _batch(ids, owner, start, end, digest, start >= end[_earlier(owner, digest)])
            words, offsets = hashed_words(texts, pc.utf8_lower)
            at, digest = _anchors(words, offsets, passage_words)
            if len(at):
                owner = np.searchsorted(offsets, at, "right") - 1
                first = _earlier(owner, digest)
                yield _batch(ids, owner, at - offsets[owner], np.zeros(len(at)), digest, np.bincount(first, minlength=len(at))[first] > 1)

    return rows


def _passages(passage_words: int):
    """Rows of all passages of ``passage_words`` words that hold one of their text's repeated anchors, by the number of their first word."""
    width = max(1, passage_words // 3)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, offsets = hashed_words(batch.column("text"), pc.utf8_lower)
            anchors = batch.column("anchors")
            at = anchors.flatten().to_numpy() + np.repeat(offsets[:-1], pc.list_value_length(anchors).to_numpy())
            near = np.zeros(len(words) + 1, np.int64)
            np.add.at(near, np.clip(at + width - passage_words, 0, len(words)), 1)
            np.add.at(near, np.clip(at + 1, 0, len(words)), -1)
            whole = _whole(offsets, passage_words)
            place = np.flatnonzero(whole & (np.cumsum(near)[: len(whole)] > 0))
            if len(place):
                owner, digest = np.searchsorted(offsets, place, "right") - 1, _rolled(words, passage_words)[place]
                start = place - offsets[owner]
                yield _batch(batch.column("doc_id"), owner, start, np.zeros(len(place)), digest, start >= start[_earlier(owner, digest)] + passage_words)

    return rows


def _in_several(places: DataFrame) -> DataFrame:
    """Places whose digest several documents hold, with the smallest of these documents as keeper."""
    digests = places.groupBy("digest").agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last")).where("keeper < last")
    return places.join(digests.select("digest", "keeper").hint("merge"), "digest")


def _ranges(text: str, units: list[dict], passages: list[int], passage_words: int) -> list[dict]:
    """Sorted ranges of the text that its repeated units and passages cover."""
    found = [match.span() for unit in units for match in UNIT.finditer(text, unit["start"], unit["end"])]
    if passages:
        words = [match.span() for match in WORD.finditer(text)]
        found += [(words[at][0], words[at + passage_words - 1][1]) for at in passages if at + passage_words <= len(words)]
    ranges: list[dict] = []
    for start, end in sorted(found):
        if ranges and start <= ranges[-1]["end"]:
            ranges[-1]["end"] = max(end, ranges[-1]["end"])
        else:
            ranges.append({"start": start, "end": end})
    return ranges


def _cut(passage_words: int):
    """Texts without their removed ranges."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            kept, cut = [], []
            for text, units, passages in zip(*(batch.column(c).to_pylist() for c in ("text", "units", "passages"))):
                removed = _ranges(text, units or [], passages or [], passage_words) if text and (units or passages) else None
                if removed:
                    edges = [0, *(at for r in removed for at in (r["start"], r["end"])), len(text)]
                    text = "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                kept.append(text)
                cut.append(removed)
            ranges = pa.array(cut, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept, pa.string()), ranges], ["doc_id", "text", "removed"])

    return rows


def drop_repeated_units(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = 8, passage_words: int = 50
) -> DataFrame:
    """Return doc_id, text without repeated units and passages, and removed: sorted (start, end) ranges of the original text.

    Units and passages are equal when their words are, ignoring case. The place with the smallest id, then the smallest offset,
    keeps them. A unit of fewer than ``min_words`` words counts together with as many units before it as it takes to reach
    them. Every sequence of ``passage_words`` words that occurs earlier goes, wherever it begins, so a longer passage goes as a
    whole; within one document, only places that do not overlap the first one count as repeats. A null text stays null and an
    empty one empty. Rows without an id stay as they are; rows that repeat an id count as one document. Other columns are not
    read; an empty table gives no rows.
    """
    rows = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    texts = rows.where("doc_id is not null and text is not null")
    places = stage_table(texts.mapInArrow(_places(min_words, passage_words), PLACES))
    again = lambda found: found.where("again").select("doc_id", "start", "end")
    repeated = _in_several(places).where("doc_id > keeper or end = 0").select("doc_id", "start", "end")
    repeated = stage_table(repeated.unionByName(again(places)))
    anchors = repeated.where("end = 0").groupBy("doc_id").agg(F.collect_set("start").alias("anchors"))
    passages = stage_table(texts.join(anchors, "doc_id").mapInArrow(_passages(passage_words), PLACES))
    later = _in_several(passages).where("doc_id > keeper").select("doc_id", "start", "end").unionByName(again(passages))
    removed = repeated.where("end > 0").unionByName(later).groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("end") > 0, F.struct("start", "end"))).alias("units"),
        F.collect_list(F.when(F.col("end") == 0, F.col("start"))).alias("passages"))
    return rows.join(stage_table(removed), "doc_id", "left").mapInArrow(_cut(passage_words), "doc_id bigint, text string, removed array<struct<start:int,end:int>>")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the sentences, lines and passages that an earlier document or place holds."""
    return drop_repeated_units(documents(spark, base_dir))
