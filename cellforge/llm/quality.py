"""Text quality from a factorisation machine over hashed words, structure statistics and metadata."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.llm.common import documents
from cellforge.llm.words import coded_words, hash_strings, slices

BUCKETS, STATISTICS, FACTORS = 2048, 10, 8
FIT_ROWS = 8000


def features(texts: pa.Array, n_chars: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashed words as (row, bucket, weight), and a table of structure statistics.

    A bucket's weight is the root of its share of the text's words, so every text has length one. ``n_chars`` is the recorded
    length; where it is null the text's own is used.
    """
    distinct, codes, offsets = coded_words(texts)
    counts = np.diff(offsets)
    rows = len(counts)
    owner = np.repeat(np.arange(rows), counts)
    keys, times = np.unique(owner * BUCKETS + (hash_strings(pc.ascii_lower(distinct)) % np.uint64(BUCKETS)).astype(np.int64)[codes], return_counts=True) if len(codes) else (np.zeros(0, np.int64),) * 2
    row, bucket = keys // BUCKETS, keys % BUCKETS
    weight = np.sqrt(times / np.maximum(counts[row], 1))

    def share(of_word: pa.Array) -> np.ndarray:
        values = pc.cast(of_word, pa.float64()).to_numpy(zero_copy_only=False)
        return np.bincount(owner, values[codes], rows) / np.maximum(counts, 1) if len(codes) else np.zeros(rows)

    filled = pc.fill_null(texts, "")
    number = lambda a: pc.cast(a, pa.float64()).to_numpy(zero_copy_only=False)
    length = number(pc.utf8_length(filled))
    told = number(pc.fill_null(pc.cast(n_chars, pa.float64()), np.nan))
    table = np.stack([
        np.log1p(counts), np.log1p(np.where(np.isnan(told), length, np.maximum(told, 0))),
        np.log1p(number(pc.count_substring(filled, "\n"))), share(pc.utf8_length(distinct)) / 5,
        3 * share(pc.and_(pc.utf8_is_upper(distinct), pc.greater(pc.utf8_length(distinct), 1))),
        3 * share(pc.match_substring_regex(distinct, r"[^\pL\pN.,;:'\-]$")), 3 * share(pc.match_substring_regex(distinct, r"\pN")),
        3 * share(pc.match_substring_regex(distinct, r"^[^\pL\pN]+$")), 3 * share(pc.ends_with(distinct, ".")),
        3 * np.bincount(row, times.astype(float) ** 2, rows) / np.maximum(counts, 1.0) ** 2,
    ], 1) if rows else np.zeros((0, STATISTICS))
    return row, bucket, weight, table


@dataclass
class FactorisationMachine:
    """Weights of single features and of their low-rank pairwise interactions."""

    bias: float
    linear: np.ndarray
    factors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray

    def score(self, row: np.ndarray, bucket: np.ndarray, weight: np.ndarray, table: np.ndarray) -> np.ndarray:
        """Probability of good quality. All pairs cost linear time: half the squared sum less the sum of squares."""
        rows = len(table)
        extra = np.clip((table - self.centre) / self.scale, -4, 4) / 4
        total = self.bias + extra @ self.linear[BUCKETS:] + np.bincount(row, weight * self.linear[bucket], rows)
        for factor in self.factors.T:
            part = weight * factor[bucket]
            summed = np.bincount(row, part, rows) + extra @ factor[BUCKETS:]
            squares = np.bincount(row, part**2, rows) + extra**2 @ factor[BUCKETS:] ** 2
            total = total + (summed**2 - squares) / 2
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(row: np.ndarray, bucket: np.ndarray, weight: np.ndarray, table: np.ndarray, labels: np.ndarray, epochs: int = 30, rate: float = 0.02) -> FactorisationMachine:
    """Log loss with Adam over small batches of the given rows."""
    random = np.random.default_rng(7)
    centre, scale = table.mean(0), table.std(0) + 1e-6
    inputs = np.zeros((len(labels), BUCKETS + STATISTICS), np.float32)
    inputs[row, bucket] = weight
    inputs[:, BUCKETS:] = np.clip((table - centre) / scale, -4, 4) / 4
    values = [np.zeros(1), np.zeros(inputs.shape[1]), random.normal(0, 0.05, (inputs.shape[1], FACTORS))]
    means, squares, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for _ in range(epochs):
        for part in np.array_split(random.permutation(len(labels)), max(1, len(labels) // 256)):
            x = inputs[part].astype(np.float64)
            bias, linear, factors = values
            summed = x @ factors
            guess = bias + x @ linear + (summed**2 - x**2 @ factors**2).sum(1) / 2
            error = (1 / (1 + np.exp(-np.clip(guess, -30, 30))) - labels[part]) / len(part)
            slopes = [error.sum(keepdims=True), x.T @ error + 1e-5 * linear, x.T @ (error[:, None] * summed) - (error @ x**2)[:, None] * factors + 1e-4 * factors]
            step += 1
            for k, slope in enumerate(slopes):
                means[k] = 0.9 * means[k] + 0.1 * slope
                squares[k] = 0.999 * squares[k] + 0.001 * slope**2
                values[k] = values[k] - rate * (means[k] / (1 - 0.9**step)) / (np.sqrt(squares[k] / (1 - 0.999**step)) + 1e-8)
    return FactorisationMachine(float(values[0][0]), values[1], values[2], centre, scale)


def _inputs(docs: DataFrame, id_column: str, text_column: str, length_column: str) -> DataFrame:
    length = F.col(length_column) if length_column in docs.columns else F.lit(None)
    return docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"), length.cast("double").alias("n_chars"))


def fit_quality(
    docs: DataFrame, labels: DataFrame, most: int = FIT_ROWS, id_column: str = "doc_id", text_column: str = "text", length_column: str = "n_chars"
) -> FactorisationMachine:
    """Fit on at most ``most`` labelled documents, taken in an order that hashes of their ids give.

    ``labels`` has the id column and quality (0 or 1); rows where either is null are left out. Without any labelled document
    every score is one half.
    """
    chosen = labels.where(F.col("quality").isNotNull() & F.col(id_column).isNotNull()).select(F.col(id_column).cast("bigint").alias("doc_id"), F.col("quality").cast("int"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)  # so the join below broadcasts no more rows than that

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, bucket, weight, table = features(batch.column("text"), batch.column("n_chars"))
            cuts = np.searchsorted(row, np.arange(batch.num_rows + 1))
            parts = [(bucket[a:b].tolist(), weight[a:b].tolist()) for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality"), pa.array([p[0] for p in parts], pa.list_(pa.int32())), pa.array([p[1] for p in parts], pa.list_(pa.float32())), pa.array(table.tolist(), pa.list_(pa.float64()))],
                ["doc_id", "quality", "buckets", "weights", "statistics"])

    taken = _inputs(docs, id_column, text_column, length_column).join(F.broadcast(chosen), "doc_id")
    found = taken.mapInArrow(rows, "doc_id bigint, quality int, buckets array<int>, weights array<float>, statistics array<double>").toArrow()
    found = found.sort_by("doc_id").combine_chunks()
    if not found.num_rows:
        return FactorisationMachine(0.0, np.zeros(BUCKETS + STATISTICS), np.zeros((BUCKETS + STATISTICS, 1)), np.zeros(STATISTICS), np.ones(STATISTICS))
    flat = lambda name: pc.list_flatten(found.column(name)).to_numpy()
    row = np.repeat(np.arange(found.num_rows), pc.list_value_length(found.column("buckets")).to_numpy())
    return fit(row, flat("buckets"), flat("weights"), flat("statistics").reshape(-1, STATISTICS), found.column("quality").to_numpy().astype(float))


def score_quality(docs: DataFrame, model: FactorisationMachine, id_column: str = "doc_id", text_column: str = "text", length_column: str = "n_chars") -> DataFrame:
    """Return doc_id and score (0 to 1) for every row.

    Null and empty texts are scored by their statistics alone. Repeated rows get equal scores. Columns other than the text and
    its recorded length are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shared.value.score(*features(batch.column("text"), batch.column("n_chars"))))], ["doc_id", "score"])

    return _inputs(docs, id_column, text_column, length_column).mapInArrow(rows, "doc_id bigint, score double")


def keep_good(docs: DataFrame, model: FactorisationMachine, least: float = 0.7, text_column: str = "text", length_column: str = "n_chars") -> DataFrame:
    """The documents that score ``least`` or more, with all their columns; rows are dealt with as in :func:`score_quality`."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            told = batch.column(length_column) if length_column in batch.schema.names else pa.nulls(batch.num_rows, pa.float64())
            yield batch.filter(pa.array(shared.value.score(*features(batch.column(text_column), told)) >= least))

    return docs.mapInArrow(rows, docs.schema)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of all documents, learnt without the quarter of labels that is held out for tests."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = documents(spark, base_dir)
    model = fit_quality(docs, spark.read.parquet(f"{base_dir}/labels.parquet").where(~held_out))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
