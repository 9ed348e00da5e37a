"""Near duplicates: documents whose sets of word shingles have a high Jaccard similarity, found without loss.

Only shingles that several texts share can make texts similar, so texts with too few of those drop out first. Each remaining set
is listed under the first of its shingles, enough of them that two similar sets meet at least once. The sets that meet are joined
by signature trees: leaves hold a bitmap of a set's shingles, inner nodes the combined bitmaps and the range of set sizes, and a
walk down two trees at once leaves out all pairs of nodes whose greatest possible overlap is too small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.llm.common import documents, partitions
from cellforge.llm.components import components
from cellforge.llm.words import mix, shingles, slices
from cellforge.session import stage_table

DOCUMENT, SHARED, OPEN = 0, 1, 2
FAN_OUT, BLOCK = 8, 1024


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First places and lengths of runs of equal values."""
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)
    return first, np.diff(np.append(first, len(values)))


def _deal(width: int, buckets: int):
    """Deal each batch's shingles out to buckets by hash, packed into one row a bucket.

    A shingle that two texts of the batch hold is shared for sure, so it goes with its texts, and its own bucket gets only one
    entry that tells so. Thus no bucket fills up with one frequent shingle, or with the shingles of one frequent text.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            flat, offsets = shingles(batch.column("text"), width)
            sizes = np.diff(offsets)
            sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(flat), dtype=np.uint64)])
            texts = mix(sums[offsets[1:]] - sums[offsets[:-1]] + sizes.astype(np.uint64)).view(np.int64)
            ids = batch.column("doc_id").to_numpy()
            parts = [(DOCUMENT, (mix(ids.view(np.uint64)) % np.uint64(buckets)).astype(np.int64), texts, sizes, ids)]
            once = np.zeros(len(texts), bool)
            once[np.unique(texts, return_index=True)[1]] = True
            chosen = np.repeat(once, sizes)
            token, owner = flat[chosen], np.repeat(np.flatnonzero(once), sizes[once])
            order = np.argsort(token, kind="stable")
            first, times = _runs(token[order])
            common = np.zeros(len(token), bool)
            common[order] = np.repeat(times > 1, times)
            told = token[order][first[times > 1]]
            home = lambda hashes: (mix(hashes.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
            parts.append((SHARED, home(texts[owner[common]]), texts[owner[common]], sizes[owner[common]], token[common].view(np.int64)))
            alone = ~common
            none = np.zeros(len(told), np.int64)
            parts.append((OPEN, np.concatenate([home(token[alone]), home(told)]), np.concatenate([texts[owner[alone]], none]), np.concatenate([sizes[owner[alone]], none]), np.concatenate([token[alone], told]).view(np.int64)))
            for kind, bucket, text, size, value in parts:
                order = np.argsort(bucket, kind="stable")
                for at, n in zip(*_runs(bucket[order])):
                    mine = order[at : at + n]
                    run, length = _runs(text[mine])
                    packed = [text[mine][run], size[mine][run].astype(np.int32), length.astype(np.int32), value[mine]]
                    yield pa.RecordBatch.from_arrays([pa.array([int(bucket[mine[0]])], pa.int32()), pa.array([kind], pa.int32()), *(pa.array([p.tobytes()], pa.binary()) for p in packed)], ["bucket", "kind", "text", "size", "length", "value"])

    return rows


def _unpacked(table: pa.Table) -> dict[int, list[np.ndarray]]:
    """Texts, sizes and values of packed rows, for each kind."""
    held = {k: ([], [], []) for k in (DOCUMENT, SHARED, OPEN)}
    for kind, text, size, length, value in zip(*(table.column(c).to_pylist() for c in ("kind", "text", "size", "length", "value"))):
        times = np.frombuffer(length, np.int32)
        held[kind][0].append(np.repeat(np.frombuffer(text, np.int64), times))
        held[kind][1].append(np.repeat(np.frombuffer(size, np.int32), times))
        held[kind][2].append(np.frombuffer(value, np.int64))
    return {kind: [np.concatenate(p) if p else np.zeros(0, np.int64) for p in parts] for kind, parts in held.items()}


def _distinct(text: np.ndarray, size: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingles sorted by text, each once."""
    order = np.lexsort((token, text))
    text, size, token = text[order], size[order], token[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (token[1:] != token[:-1])
    return text[new], size[new], token[new]


def _shared(table: pa.Table, buckets: int) -> pa.Table:
    """Of one bucket: its documents, and for each text those of its shingles that another text holds as well.

    The shingles are packed into one row for each bucket that gathers texts, so the rows don't grow with the shared shingles.
    """
    held = _unpacked(table)
    text, size, ids = held[DOCUMENT]
    out = [pa.table({"doc_id": pa.array(ids, pa.int64()), "one_text": pa.array(text, pa.int64()), "one_size": pa.array(size, pa.int32())})]
    text, size, token = held[OPEN]
    order = np.lexsort((text, token))
    text, size, token = text[order], size[order], token[order]
    first, times = _runs(token)
    differ = np.maximum.reduceat(text, first) != np.minimum.reduceat(text, first) if len(first) else np.zeros(0, bool)
    told = np.add.reduceat(size == 0, first) > 0 if len(first) else differ  # such an entry stands for several texts
    kept = np.repeat(differ | told, times) & (size > 0)
    text, size, token = _distinct(*(np.concatenate([a[kept], b]) for a, b in zip((text, size, token), held[SHARED])))  # copies in several batches
    home = (mix(text.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(home, kind="stable")
    for at, n in zip(*_runs(home[order])):
        mine = order[at : at + n]
        run, length = _runs(text[mine])
        packed = {"text": text[mine][run], "size": size[mine][run].astype(np.int32), "length": length.astype(np.int32), "value": token[mine]}
        out.append(pa.table({"home": pa.array([int(home[mine[0]])], pa.int32()), "kind": pa.array([SHARED], pa.int32())} | {k: pa.array([p.tobytes()], pa.binary()) for k, p in packed.items()}))
    schema = pa.schema([("doc_id", pa.int64()), ("one_text", pa.int64()), ("one_size", pa.int32()), ("home", pa.int32()), ("kind", pa.int32()), *((k, pa.binary()) for k in ("text", "size", "length", "value"))])
    return pa.concat_tables([schema.empty_table(), *out], promote_options="default").select(schema.names)


def _gathered(table: pa.Table) -> pa.Table:
    """One row for each text with all its shared shingles."""
    text, size, token = _distinct(*_unpacked(table)[SHARED])
    first, _ = _runs(text)
    lists = pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(np.append(first, len(text)).astype(np.int64) * 8), pa.py_buffer(token)]).cast(pa.binary())
    return pa.table({"text": pa.array(text[first], pa.int64()), "size": pa.array(size[first], pa.int32()), "shared": lists})


def _bitmap(tokens: np.ndarray) -> np.ndarray:
    """About four bits for each token, in a power of two of 64-bit words."""
    words = 1 << max(0, int(np.ceil(np.log2(max(1, len(tokens)) / 16))))
    place = (tokens >> np.uint64(8)) % np.uint64(words * 64)
    bits = np.zeros(words * 64, np.uint8)
    bits[place.astype(np.int64)] = 1
    return np.packbits(bits, bitorder="little").view(np.uint64)


def _listed(percent: int):
    """Whole sets of shared shingles, and those of them under which a set is listed."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, heads, bitmaps, extra = [], [], [], []
            for size, shared in zip(batch.column("size").to_pylist(), batch.column("shared").to_pylist()):
                own = np.sort(np.frombuffer(shared, np.uint64))
                # Shingles that no other text holds come first in the common order; they need no list.
                first = size - -(-percent * size // 100) + 1 - (size - len(own))
                tokens.append(own.tobytes())
                bitmap = _bitmap(own)
                bitmaps.append(bitmap.tobytes())
                extra.append(len(own) - int(np.bitwise_count(bitmap).sum()))  # so many at most share their bit with others
                heads.append(own[: max(0, first)].view(np.int64).tolist())
            yield pa.RecordBatch.from_arrays([batch.column("text"), batch.column("size"), pa.array(tokens, pa.binary()), pa.array(heads, pa.list_(pa.int64())), pa.array(bitmaps, pa.binary()), pa.array(extra, pa.int32())], ["text", "size", "tokens", "heads", "bits", "extra"])

    return rows


class SignatureTree:
    """Nodes of ``FAN_OUT`` children each, from the leaves up."""

    def __init__(self, bitmaps: list[bytes], extra: np.ndarray, size: np.ndarray, part: np.ndarray) -> None:
        own = [np.frombuffer(b, np.uint64) for b in bitmaps]
        words = max(map(len, own))
        bits = np.stack([np.tile(b, words // len(b)) for b in own])  # a shorter bitmap, repeated, holds all bits it could have set
        self.levels = [(bits, extra, size, size, part, part)]
        while len(self.levels[-1][0]) > FAN_OUT:
            at = np.arange(0, len(self.levels[-1][0]), FAN_OUT)
            b, e, low, high, p, q = self.levels[-1]
            self.levels.append((np.bitwise_or.reduceat(b, at), np.maximum.reduceat(e, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.minimum.reduceat(p, at), np.maximum.reduceat(q, at)))

    def pairs(self, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of leaves of different parts that may reach the similarity, nearest first."""
        top = len(self.levels[-1][0])
        a, b = np.triu_indices(top)
        for depth in range(len(self.levels) - 1, -1, -1):
            bits, extra, low, high, part, other = self.levels[depth]
            good = ~((part[a] == other[a]) & (part[b] == other[b]) & (part[a] == part[b]))  # already one component
            good &= (100 * high[a] >= percent * low[b]) & (100 * high[b] >= percent * low[a])
            a, b = a[good], b[good]
            step = max(1, (4 << 20) // bits[0].nbytes)  # so that a long text's bitmap doesn't fill the memory
            most = np.concatenate([np.bitwise_count(bits[a[k : k + step]] & bits[b[k : k + step]]).sum(1, dtype=np.int64) for k in range(0, len(a), step)] or [np.zeros(0, np.int64)])
            most = most + np.minimum(extra[a], extra[b])
            good = (100 + percent) * np.minimum(most, np.minimum(high[a], high[b])) >= percent * (low[a] + low[b])
            a, b, most = a[good], b[good], most[good]
            if depth:
                below = len(self.levels[depth - 1][0])
                step = np.arange(FAN_OUT)
                a, b = (x.ravel() for x in np.broadcast_arrays((a[:, None] * FAN_OUT + step)[:, :, None], (b[:, None] * FAN_OUT + step)[:, None, :]))
                inside = (a < below) & (b < below) & (a <= b)
                a, b = a[inside], b[inside]
        order = np.argsort(-most[a != b], kind="stable")
        return a[a != b][order], b[a != b][order]


def _planted(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, SignatureTree]:
    """The sets of a group, sorted by component and size, with their tree."""
    text, size, part = (table.column(c).to_numpy() for c in ("text", "size", "part"))
    order = np.lexsort((text, size, part))
    text, size, part = text[order], size[order].astype(np.int64), np.unique(part[order], return_inverse=True)[1]
    bitmaps = table.column("bits").to_pylist()
    return text, size, part, SignatureTree([bitmaps[k] for k in order], table.column("extra").to_numpy()[order].astype(np.int64), size, part)


def _close(percent: int):
    """Of a group, the sets that may be similar to a set of another component.

    Two sets often meet in many groups; ``groups`` lists those of each set, and a pair counts only in the first one they share.
    """

    def rows(table: pa.Table) -> pa.Table:
        text, _, _, tree = _planted(table)
        token, low, high = (table.column(c)[0].as_py() for c in ("token", "low", "high"))
        place = {t: k for k, t in enumerate(table.column("text").to_pylist())}
        place = np.array([place[t] for t in text.tolist()])
        slot, groups = table.column("slot").to_numpy()[place], table.column("groups")
        a, b = tree.pairs(percent)
        if low != high:  # sets of one block meet where the block meets itself
            a, b = a[slot[a] != slot[b]], b[slot[a] != slot[b]]
        earlier = {k: {g for g in groups[int(place[k])].as_py() if g < token} for k in np.unique(np.concatenate([a, b])).tolist()}
        near = np.zeros(len(text), bool)
        for i, j in zip(a.tolist(), b.tolist()):
            if not (near[i] and near[j]) and earlier[i].isdisjoint(earlier[j]):
                near[i] = near[j] = True
        return table.filter(pc.is_in(table.column("text"), value_set=pa.array(text[near], pa.int64()))).select(["token", "low", "high", "text", "part"])

    return rows


def _link(percent: int):
    """Links that join the components of one group of sets, each checked exactly."""

    def links(table: pa.Table) -> pa.Table:
        text, size, part, tree = _planted(table)
        values = dict(zip(table.column("text").to_pylist(), table.column("tokens").to_pylist()))
        sets = [np.frombuffer(values[t], np.uint64) for t in text.tolist()]
        found: tuple[list[int], list[int]] = ([], [])
        for a, b in zip(*tree.pairs(percent)):
            if part[a] != part[b]:
                common = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                if 100 * common >= percent * (size[a] + size[b] - common):
                    found[0].append(text[a])
                    found[1].append(text[b])
                    part[part == part[b]] = part[a]
        return pa.table({"a": pa.array(found[0], pa.int64()), "b": pa.array(found[1], pa.int64())})

    return links


def _groups(listed: DataFrame, all_pairs: bool) -> DataFrame:
    """Group sets (token, text, ...) by token, with groups over ``BLOCK`` sets cut into blocks that meet in pairs.

    With ``all_pairs`` every two blocks meet, else each block meets the first one, which is enough to tie copies together.
    """
    counts = listed.groupBy("token").agg(F.count("*").alias("n")).where("n > 1").select("token", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    slot = F.pmod(F.xxhash64("text", F.lit(3)), F.col("blocks")).cast("int")
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    met = others if all_pairs else F.when(F.col("slot") == 0, others).otherwise(F.array(F.lit(0)))
    rows = listed.join(counts.hint("merge"), "token").withColumn("slot", slot)
    return rows.withColumn("other", F.explode(met)).withColumn("low", F.least("slot", "other")).withColumn("high", F.greatest("slot", "other"))


def similar_documents(docs: DataFrame, percent: int = 75, width: int = 5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return doc_id, n_shingles and component_id, the smallest id that links lead to.

    Two documents link when their sets of ``width``-word shingles have a Jaccard similarity of ``percent`` hundredths or more; no
    link between different sets is lost. A text with fewer words is one shingle. A null text or one without words has none and
    links with nothing. Rows that repeat an id give one row for each different text; rows without an id are left out. Other
    columns are not read; an empty table gives no rows. Shingles are compared by 64-bit hashes, sets by hash and size.
    """
    rows = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    buckets = partitions(docs.sparkSession)
    packed = rows.mapInArrow(_deal(width, buckets), "bucket int, kind int, text binary, size binary, length binary, value binary")
    found = stage_table(packed.groupBy("bucket").applyInArrow(
        lambda table: _shared(table, buckets), "doc_id bigint, one_text bigint, one_size int, home int, kind int, text binary, size binary, length binary, value binary"))
    texts = found.where("home is not null").select("home", "kind", "text", "size", "length", "value").groupBy("home").applyInArrow(_gathered, "text bigint, size int, shared binary")
    enough = F.octet_length("shared") / 8 * 100 >= percent * F.col("size")
    sets = stage_table(texts.where(enough).mapInArrow(_listed(percent), "text bigint, size int, tokens binary, heads array<bigint>, bits binary, extra int"))

    tokens = sets.select("text", "size", "tokens", "bits", "extra")
    schema = "a bigint, b bigint"
    # Most similar sets share the first shingle of their lists.
    first = _groups(sets.where(F.size("heads") > 0).select(F.get("heads", F.lit(0)).alias("token"), "text"), False)
    links = first.join(tokens.hint("merge"), "text").withColumn("part", F.col("text")).groupBy("token", "low", "high").applyInArrow(_link(percent), schema)
    early = components(links)
    # The rest meet in groups that still hold several components; groups of the same sets are looked at once.
    part = F.coalesce("component", "text")
    listed = stage_table(sets.select("text", F.explode("heads").alias("token")).join(early.hint("merge"), F.col("text") == F.col("node"), "left").select("token", "text", part.alias("part")))
    mixed = listed.groupBy("token").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.count("*").alias("n"), F.bit_xor("text").alias("x"), F.bit_xor(F.xxhash64("text")).alias("y"))
    mixed = mixed.where("low <> high").groupBy("n", "x", "y").agg(F.min("token").alias("token")).select("token")
    listed = stage_table(listed.join(mixed.hint("merge"), "token"))
    groups = listed.groupBy("text").agg(F.collect_list("token").alias("groups"))  # within one text
    rest = _groups(listed, True).join(sets.select("text", "size", "bits", "extra").join(groups.hint("merge"), "text").hint("merge"), "text")
    rest = stage_table(rest.groupBy("token", "low", "high").applyInArrow(_close(percent), "token bigint, low int, high int, text bigint, part bigint"))
    late = rest.join(tokens.hint("merge"), "text").groupBy("token", "low", "high").applyInArrow(_link(percent), schema)
    joined = components(early.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(late))

    ids = found.where("doc_id is not null").select("doc_id", F.col("one_text").alias("text"), F.col("one_size").cast("bigint").alias("n_shingles"))
    ids = ids.join(joined.hint("merge"), F.col("text") == F.col("node"), "left").withColumn("part", F.coalesce("component", "text"))
    smallest = ids.where("n_shingles > 0").groupBy("part").agg(F.min("doc_id").alias("first_id"))
    return ids.join(smallest.hint("merge"), "part", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("first_id")).otherwise(F.col("doc_id")).alias("component_id"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Component of near duplicates of every document."""
    return similar_documents(documents(spark, base_dir))
