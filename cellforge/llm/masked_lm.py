"""Document scores from a masked language model.

A small network predicts every word from the words on both sides of it. Words are hashed into classes; a class is predicted
in two steps, its group and then its place in the group. Within its class, a word has the share that it has in the collection.
The sum of the conditional log-probabilities scores a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.llm.common import documents
from cellforge.llm.words import hashed_words, mix, slices
from cellforge.session import stage_table

GROUPS, IN_GROUP, UNITS = 32, 32, 16
CLASSES = GROUPS * IN_GROUP
SIDES = (-2, -1, 1, 2)
BATCH = 1024
FREQUENT = 1 << 18  # words that make up one in so many at least are known to every task; the others are joined


@dataclass
class WindowNetwork:
    """Embeddings of the words at each place of the window, and the two output layers."""

    embed: np.ndarray
    group: np.ndarray
    member: np.ndarray

    @classmethod
    def new(cls) -> WindowNetwork:
        random = np.random.default_rng(5)
        normal = lambda *shape: random.normal(0, 0.1, shape).astype(np.float32)
        return cls(normal(len(SIDES), CLASSES + 1, UNITS), normal(UNITS + 1, GROUPS), normal(GROUPS, UNITS + 1, IN_GROUP))

    def parts(self) -> list[np.ndarray]:
        return [self.embed, self.group, self.member]

    def flat(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in self.parts()])

    @classmethod
    def of(cls, values: np.ndarray) -> WindowNetwork:
        new, at, parts = cls.new(), 0, []
        for part in new.parts():
            parts.append(values[at : at + part.size].reshape(part.shape).astype(np.float32))
            at += part.size
        return cls(*parts)

    def hidden(self, context: np.ndarray) -> np.ndarray:
        total = self.embed[0][context[0]]
        for k in range(1, len(SIDES)):
            total = total + self.embed[k][context[k]]
        return np.concatenate([np.tanh(total), np.ones((len(total), 1), np.float32)], 1)

    def log_probability(self, context: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Of each target class, given the classes around it."""
        hidden, group = self.hidden(context), target // IN_GROUP
        out = _log_softmax(hidden @ self.group)[np.arange(len(target)), group]
        order, found = _by_group(group)
        out[order] += _log_softmax(self._members(hidden[order], found))[np.arange(len(target)), target[order] % IN_GROUP]
        return out

    def _members(self, hidden: np.ndarray, found: list[tuple[int, slice]]) -> np.ndarray:
        """Scores of the places in each row's own group; rows come group by group."""
        scores = np.empty((len(hidden), IN_GROUP), np.float32)
        for g, rows in found:
            np.matmul(hidden[rows], self.member[g], out=scores[rows])
        return scores

    def learn(self, context: np.ndarray, target: np.ndarray, memory: list[np.ndarray], rate: float) -> None:
        """One Adagrad step; ``memory`` holds the summed squares of earlier slopes."""
        hidden, group = self.hidden(context), target // IN_GROUP
        error = np.exp(_log_softmax(hidden @ self.group))
        error[np.arange(len(target)), group] -= 1
        back = error @ self.group.T
        slopes = [np.zeros_like(self.embed), hidden.T @ error, np.zeros_like(self.member)]
        order, found = _by_group(group)
        grouped = hidden[order]
        miss = np.exp(_log_softmax(self._members(grouped, found)))
        miss[np.arange(len(target)), target[order] % IN_GROUP] -= 1
        more = np.empty_like(grouped)
        for g, rows in found:
            np.matmul(grouped[rows].T, miss[rows], out=slopes[2][g])
            np.matmul(miss[rows], self.member[g].T, out=more[rows])
        back[order] += more
        back = back[:, :-1] * (1 - hidden[:, :-1] ** 2)
        for k, classes in enumerate(context):
            order = np.argsort(classes, kind="stable")
            first = np.flatnonzero(np.diff(classes[order], prepend=-1))
            slopes[0][k][classes[order][first]] = np.add.reduceat(back[order], first)
        for part, slope, seen in zip(self.parts(), slopes, memory):
            slope /= len(target)
            seen += slope**2
            part -= rate * slope / (np.sqrt(seen) + 1e-6)


def _by_group(group: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """The order that puts rows of a group side by side, and where each group's rows then are."""
    order = np.argsort(group.astype(np.uint8), kind="stable")
    ends = np.cumsum(np.bincount(group, minlength=GROUPS)).tolist()
    return order, [(g, slice(start, end)) for g, (start, end) in enumerate(zip([0, *ends], ends)) if end > start]


def _log_softmax(scores: np.ndarray) -> np.ndarray:
    scores = scores - scores.max(1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(1, keepdims=True))


def _classes(words: np.ndarray) -> np.ndarray:
    return (words % np.uint64(CLASSES)).astype(np.int64)


def _around(classes: np.ndarray, offsets: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Classes at each side of the given words; one more class stands for the text's ends."""
    owner = np.searchsorted(offsets, at, "right") - 1
    sides = []
    for side in SIDES:
        place = at + side
        inside = (place >= offsets[owner]) & (place < offsets[owner + 1])
        sides.append(np.where(inside, classes[np.clip(place, 0, len(classes) - 1)], CLASSES))
    return np.stack(sides)


def train(docs: DataFrame, text_column: str = "text", rounds: int = 1, rate: float = 0.1) -> WindowNetwork:
    """Train on every text: each task learns from every word of its own rows, masked in turn, and the copies are averaged.

    Weights are averaged in Spark by blocks, so that only one network reaches the driver. Without any word, the network
    stays as it begins.
    """
    network = WindowNetwork.new()
    size = CLASSES
    for _ in range(rounds):
        start = docs.sparkSession.sparkContext.broadcast(network.flat())

        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, seen = WindowNetwork.of(start.value), 0
            memory = [np.full_like(p, 1e-6) for p in own.parts()]
            for number, batch in enumerate(slices(batches)):
                words, offsets = hashed_words(batch.column("text"))
                classes = _classes(words)
                masked = np.random.default_rng(number).permutation(len(classes))
                for at in np.array_split(masked, max(1, len(masked) // BATCH)):
                    if len(at):
                        own.learn(_around(classes, offsets, at), classes[at], memory, rate)
                seen += len(masked)
            if seen:
                values = own.flat()
                blocks = [values[at : at + size].tolist() for at in range(0, len(values), size)]
                yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks)), pa.int32()), pa.array([float(seen)] * len(blocks)), pa.array(blocks, pa.list_(pa.float64()))], ["block", "weight", "value"])

        copies = docs.select(F.col(text_column).alias("text")).mapInArrow(rows, "block int, weight double, value array<double>")
        averaged = copies.groupBy("block").agg(vector_to_array(Summarizer.mean(array_to_vector("value"), F.col("weight"))).alias("value"))
        blocks = {row["block"]: row["value"] for row in averaged.collect()}
        if blocks:
            network = WindowNetwork.of(np.concatenate([blocks[k] for k in sorted(blocks)]))
    return network


def word_counts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Return word (its hash) and n, how often it occurs in all texts."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, times = np.unique(hashed_words(batch.column("text"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(times.astype(np.int64))], ["word", "n"])

    found = docs.select(F.col(text_column).alias("text")).mapInArrow(rows, "word bigint, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def score_texts(
    docs: DataFrame, network: WindowNetwork, words: DataFrame | None = None, id_column: str = "doc_id", text_column: str = "text", frequent: int = FREQUENT
) -> DataFrame:
    """Return doc_id, n_words, log_likelihood (summed over all words) and per_word.

    ``words`` holds the collection's word counts, by default those of ``docs``. In each class, all words that it lacks count
    together as one word seen once. Null and empty texts have no words, a sum of 0 and a null mean. Repeated rows get equal
    scores; other columns are not read.
    """
    words = stage_table(word_counts(docs, text_column) if words is None else words)
    totals = np.zeros(CLASSES)
    for row in words.groupBy(F.pmod("word", F.lit(CLASSES)).alias("class")).agg(F.sum("n").alias("n")).collect():
        totals[row["class"]] = row["n"]
    often = F.col("n") * frequent >= int(totals.sum())
    known = words.where(often).toArrow()
    hashes, times = known.column("word").to_numpy().view(np.uint64), known.column("n").to_numpy()
    order = np.argsort(hashes)
    shared = docs.sparkSession.sparkContext.broadcast((network, np.append(hashes[order], np.uint64(0)), np.append(np.log(times[order]), 0), np.log(totals + 1)))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, hashes, logs, totals = shared.value
        for batch in slices(batches):
            words, offsets = hashed_words(batch.column("text"))
            classes = _classes(words)
            found = np.zeros(len(classes))
            for at in range(0, len(classes), 32 * BATCH):
                place = np.arange(at, min(at + 32 * BATCH, len(classes)))
                found[place] = network.log_probability(_around(classes, offsets, place), classes[place])
            at = np.searchsorted(hashes[:-1], words)
            rare = np.flatnonzero(hashes[at] != words)
            found += np.where(hashes[at] == words, logs[at], 0) - totals[classes]
            total = np.concatenate([[0], np.cumsum(found)])
            # One row for each text, under a word of its own so that no task gets them all, and one for each rare word.
            row, owner = batch.column("row"), pa.array(np.searchsorted(offsets, rare, "right") - 1)
            names = ["row", "word", "doc_id", "n_words", "log_likelihood"]
            own = pa.array(mix(row.to_numpy().view(np.uint64)).view(np.int64))
            yield pa.RecordBatch.from_arrays([row, own, batch.column("doc_id"), pa.array(np.diff(offsets).astype(np.int64)), pa.array(np.diff(total[offsets]))], names)
            none = [pa.nulls(len(rare), kind) for kind in (pa.int64(), pa.int64(), pa.float64())]
            yield pa.RecordBatch.from_arrays([row.take(owner), pa.array(words[rare].view(np.int64)), *none], names)

    rows_in = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    parts = rows_in.mapInArrow(rows, "row bigint, word bigint, doc_id bigint, n_words bigint, log_likelihood double")
    part = F.coalesce("log_likelihood", F.log("n"), F.lit(0.0))
    scored = parts.join(words.where(~often), "word", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.sum(part).alias("log_likelihood")).drop("row")
    return scored.withColumn("per_word", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))


def pseudo_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents scored by a network trained on all of them."""
    docs = documents(spark, base_dir)
    return score_texts(docs, train(docs))
