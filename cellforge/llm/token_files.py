"""Token ids of a whole collection in compact files: Huffman-coded blocks in document order.

One canonical code, limited to ``MAX_BITS`` bits and built from the counts of all ids, serves every block. A block holds whole
documents and can be read alone; every ``STRIDE`` ids it notes how far the bits have come, so that a reader decodes all strides of
a block side by side from one table. Blocks are rows of a Parquet table, which any store that Spark writes to can hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.llm.common import documents, partitions, tokenizer_text, work_folder
from cellforge.llm.text_tokens import TEXT_BYTES, TokenizerFile, library_encoder
from cellforge.llm.words import slices
from cellforge.session import stage_table

MAX_BITS, STRIDE, BLOCK_IDS = 20, 64, 1 << 20


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Bits of each symbol in an optimal prefix code with at most ``limit`` bits (package-merge); 0 for unused symbols."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} symbols need more than {limit} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    levels = [np.zeros(len(order), bool)]  # of each level's sorted items: whether it is a package
    items = weights
    for _ in range(limit - 1):
        packages = items[: len(items) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([weights, packages])
        place = np.argsort(both, kind="stable")
        items = both[place]
        levels.append(place >= len(weights))
    take, depth = 2 * len(order) - 2, np.zeros(len(order), np.int64)
    for is_package in reversed(levels):
        chosen = int(is_package[:take].sum())
        depth[: take - chosen] += 1
        take = 2 * chosen
    lengths[order] = depth
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes by length, then by symbol."""
    codes, code, before = np.zeros(len(lengths), np.uint64), 0, 0
    for symbol in np.lexsort((np.arange(len(lengths)), lengths)):
        if lengths[symbol]:
            code <<= int(lengths[symbol]) - before
            before = int(lengths[symbol])
            codes[symbol] = code
            code += 1
    return codes


def pack(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bits of the ids in 64-bit words, and the bits that each stride of ids takes."""
    bits = lengths[ids]
    ends = np.cumsum(bits)
    starts = ends - bits
    word, room = starts >> 6, 64 - (starts & 63)
    over = np.maximum(bits - room, 0)
    value = codes[ids]
    here = (value >> over.astype(np.uint64)) << np.maximum(room - bits, 0).astype(np.uint64)
    words = np.zeros(int(ends[-1] >> 6) + 2 if len(ids) else 1, np.uint64)
    first = np.flatnonzero(np.diff(word, prepend=-1))
    if len(ids):
        words[word[first]] = np.add.reduceat(here, first)
        spill = np.flatnonzero(over)  # at most one code runs over into each word
        words[word[spill] + 1] += value[spill] << (64 - over[spill]).astype(np.uint64)
    return words, np.add.reduceat(bits, np.arange(0, len(ids), STRIDE)).astype(np.uint16) if len(ids) else np.zeros(0, np.uint16)


def decoding_table(lengths: np.ndarray, codes: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """For every possible next ``limit`` bits, the symbol times 32 plus its length."""
    table = np.zeros(1 << limit, np.uint64)
    used = np.flatnonzero(lengths)
    order = used[np.argsort(codes[used] << (limit - lengths[used]).astype(np.uint64))]
    spans = 1 << (limit - lengths[order])
    filled = np.repeat(order.astype(np.uint64) * np.uint64(32) + lengths[order].astype(np.uint64), spans)
    table[: len(filled)] = filled
    return table


def unpack(words: np.ndarray, strides: np.ndarray, count: int, table: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """The ids of a block."""
    sizes = strides.astype(np.int64)
    at = np.cumsum(sizes) - sizes
    out = np.zeros((STRIDE, len(sizes)), np.uint32)
    words = np.concatenate([words, np.zeros(1, np.uint64)])
    for k in range(STRIDE):
        lanes = len(sizes) if k < (count - 1) % STRIDE + 1 else len(sizes) - 1  # the last stride may be shorter
        word, shift = at[:lanes] >> 6, (at[:lanes] & 63).astype(np.uint64)
        ahead = (words[word] << shift) | ((words[word + 1] >> np.uint64(1)) >> (np.uint64(63) - shift))
        entry = table[ahead >> np.uint64(64 - limit)]
        out[k, :lanes] = entry >> np.uint64(5)
        at[:lanes] += (entry & np.uint64(31)).astype(np.int64)
    return out.T.reshape(-1)[:count]


def _binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    width = ids.dtype.itemsize
    data = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64) * width), pa.py_buffer(np.ascontiguousarray(ids))])
    return data.cast(pa.binary())


def token_ids(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Rows (doc_id, ids) with the ids of each text and ``end_id``, as little-endian 16-bit integers where the vocabulary fits."""
    file = docs.sparkSession.sparkContext.broadcast(tokenizer)
    small = TokenizerFile(tokenizer).whole.get_vocab_size() <= 1 << 16

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(file.value)
        for batch in slices(batches, most=TEXT_BYTES):
            ids, offsets = encoder(batch.column("text"))
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _binary(ids.astype(np.uint16 if small else np.uint32), offsets)], ["doc_id", "ids"])

    return docs.mapInArrow(rows, "doc_id bigint, ids binary")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode all texts with the tokenizers library and write their ids to ``path`` in ascending id order.

    Every document ends with ``end_id``; a null or empty text holds nothing else. Rows without an id come first, and rows that
    share an id stand side by side. Other columns are not read. An empty table gives an empty file set.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    encoded = stage_table(token_ids(rows, tokenizer, end_id))
    size = TokenizerFile(tokenizer).whole.get_vocab_size()
    kind = np.uint16 if size <= 1 << 16 else np.uint32

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for part in batch.column("ids"):
                total += np.bincount(np.frombuffer(part.as_buffer(), kind), minlength=size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["token", "n"])

    counts = np.zeros(size, np.int64)
    for row in encoded.select("ids").mapInArrow(counted, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n")).collect():
        counts[row["token"]] = row["n"]  # at most one row for each token of the vocabulary
    lengths = code_lengths(counts)
    codes = canonical_codes(lengths)
    code = spark.sparkContext.broadcast((lengths, codes))

    def block(shard: int, start: int, docs: list, parts: list[np.ndarray]) -> pa.RecordBatch:
        words, strides = pack(np.concatenate(parts), *code.value)
        row = {"shard": shard, "start": start, "doc_ids": docs, "sizes": [len(p) for p in parts], "strides": strides.tobytes(), "bits": words.tobytes()}
        return pa.RecordBatch.from_pylist([row], schema=_BLOCK)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start, held, docs, parts = TaskContext.get().partitionId(), 0, 0, [], []
        for batch in batches:
            for doc, part in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                docs.append(doc)
                parts.append(np.frombuffer(part.as_buffer(), kind))
                held += len(parts[-1])
                if held >= BLOCK_IDS:
                    yield block(shard, start, docs, parts)
                    start, held, docs, parts = start + held, 0, [], []
        if docs:
            yield block(shard, start, docs, parts)

    ordered = encoded.repartitionByRange(max(partitions(spark), 1), "doc_id").sortWithinPartitions("doc_id", "ids")
    schema = "shard int, start bigint, doc_ids array<bigint>, sizes array<int>, strides binary, bits binary"
    ordered.mapInArrow(blocks, schema).write.option("compression", "none").parquet(f"{path}/blocks")
    used = [(int(t), int(lengths[t])) for t in np.flatnonzero(lengths)]
    spark.createDataFrame(used, "token int, bits int").coalesce(1).write.parquet(f"{path}/code")


_BLOCK = pa.schema([("shard", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())), ("strides", pa.binary()), ("bits", pa.binary())])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read (doc_id, start, ids) back: start counts the ids of all documents before, ids are little-endian 32-bit integers."""
    blocks = spark.read.parquet(f"{path}/blocks")
    code = [(r["token"], r["bits"]) for r in spark.read.parquet(f"{path}/code").collect()]  # no more rows than tokens
    lengths = np.zeros(max((t for t, _ in code), default=0) + 1, np.int64)
    for token, bits in code:
        lengths[token] = bits
    held = F.aggregate("sizes", F.lit(0).cast("bigint"), lambda total, n: total + n)
    before, offset = {}, 0
    for row in blocks.groupBy("shard").agg(F.sum(held).alias("n")).orderBy("shard").collect():  # one row for each file
        before[row["shard"]] = offset
        offset += row["n"]
    shared = spark.sparkContext.broadcast((lengths, before))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, before = shared.value
        table = decoding_table(lengths, canonical_codes(lengths))
        for batch in batches:
            for row in range(batch.num_rows):
                take = lambda name: batch.column(name)[row]
                sizes = np.array(take("sizes").as_py(), np.int64)
                offsets = np.concatenate([[0], np.cumsum(sizes)])
                ids = unpack(np.frombuffer(take("bits").as_buffer(), np.uint64), np.frombuffer(take("strides").as_buffer(), np.uint16), int(offsets[-1]), table)
                start = before[take("shard").as_py()] + take("start").as_py()
                yield pa.RecordBatch.from_arrays([take("doc_ids").values, pa.array(start + offsets[:-1]), _binary(ids, offsets)], ["doc_id", "start", "ids"])

    return blocks.mapInArrow(rows, "doc_id bigint, start bigint, ids binary")


def stored_token_ids(spark: SparkSession, base_dir: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """All documents written to token files and read back: place, number and checksum of each document's ids."""
    path = work_folder(spark, "token_files")
    write_token_files(documents(spark, base_dir), path, tokenizer or tokenizer_text(), end_id)
    return read_token_files(spark, path).select("doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
