"""Removal of multi-line passages that other documents hold already.

Texts are cut into chunks of lines where a rolling hash over the hashes of their lines says so. A boundary depends on the lines
before it only, so an inserted line shifts no boundary but its neighbours. Chunks with hashes that occur several times are then
compared byte by byte, and repeats are removed. A passage rarely begins and ends at boundaries, and a short one may hold no whole
chunk. So next to removed chunks, and wherever none was found, every few neighbouring lines are compared in the same way.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellforge.llm.common import documents
from cellforge.session import stage_table

CHUNK_LINES = 4  # lines of a chunk on average
ROLLING_LINES = 2  # lines that decide on the boundary after them


def _chunks(hashes: Column) -> Column:
    """Where content-defined chunks begin and how many lines they have."""
    rolling = lambda i: F.xxhash64(F.slice(hashes, F.greatest(i - ROLLING_LINES, F.lit(0)) + 1, F.least(i, F.lit(ROLLING_LINES))))
    inner = F.filter(F.sequence(F.lit(0), F.size(hashes)), lambda i: (i == 0) | (i == F.size(hashes)) | (F.pmod(rolling(i), F.lit(CHUNK_LINES)) == 0))
    ends = lambda begins: F.zip_with(begins, F.slice(begins, 2, F.size(begins)), lambda b, e: F.struct(b.alias("first"), (e - b).alias("size")))
    return F.flatten(F.transform(F.array(inner), ends))  # an array of one binds a value that is used several times


def _places(lines: DataFrame, min_lines: int, line_hash: Callable[[Column], Column]) -> DataFrame:
    """Rows (doc, first, size, hash): all chunks of more than ``min_lines`` lines and each ``min_lines`` neighbouring lines, unless all blank."""
    hashed = lines.select("doc", F.transform("lines", lambda line: line_hash(line)).alias("hashes"), F.transform("lines", lambda line: F.trim(line) != "").alias("filled"))
    each = F.transform(F.sequence(F.lit(0), F.size("hashes") - min_lines), lambda i: F.struct(i.alias("first"), F.lit(min_lines).alias("size")))
    pieces = F.concat(F.filter(_chunks(F.col("hashes")), lambda p: p["size"] > min_lines), each)
    filled = F.filter(pieces, lambda p: F.exists(F.slice("filled", p["first"] + 1, p["size"]), lambda is_filled: is_filled))
    return hashed.select("doc", F.explode(F.transform(filled, lambda p: F.struct(
        p["first"].alias("first"), p["size"].alias("size"), F.xxhash64(F.slice("hashes", p["first"] + 1, p["size"])).alias("hash")))).alias("p")).select("doc", "p.*")


def _compared(lines: DataFrame, places: DataFrame) -> DataFrame:
    """The places, and whether an earlier place holds the same bytes (``repeated``)."""
    found = places.groupBy("doc").agg(F.collect_list(F.struct("first", "size", "later")).alias("found")).hint("merge")  # grows with the documents
    texts = stage_table(lines.join(found, "doc").select("doc", "lines", F.explode("found").alias("p")).select(
        "doc", "p.*", F.array_join(F.slice("lines", F.col("p.first") + 1, F.col("p.size")), "\n").alias("bytes")))
    keepers = texts.groupBy("bytes").agg(F.min(F.struct("doc", "first")).alias("keeper"), F.count("*").alias("n")).where("n > 1")
    apart = (F.col("doc") != F.col("keeper.doc")) | (F.col("first") >= F.col("keeper.first") + F.col("size"))
    return stage_table(texts.join(keepers, "bytes", "left").select("doc", "first", "size", "later", F.coalesce(apart, F.lit(False)).alias("repeated")))


def _merged(ranges: DataFrame) -> DataFrame:
    """Rows (doc, removed): each document's ranges in order, those that overlap or touch as one."""
    in_order = Window.partitionBy("doc").orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    whole = (
        ranges.withColumn("apart", F.coalesce(F.col("first") > reached + 1, F.lit(True)))
        .withColumn("range", F.count_if("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc", "range").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    return stage_table(whole.groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("removed")))


def _without(lines: Column, removed: Column) -> Column:
    """Lines outside the sorted ranges ``removed``."""
    begin = lambda k: F.coalesce(F.get(removed, k - 1)["last"] + 1, F.lit(0))
    end = lambda k: F.coalesce(F.get(removed, k)["first"], F.size(lines))
    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(removed)), lambda k: F.slice(lines, begin(k) + 1, end(k) - begin(k))))


def _document(id_column: str, text_column: str) -> Column:
    """What tells documents apart: the id and, as ids may repeat, a hash of the text."""
    return F.when(F.col(id_column).isNotNull(), F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("version")))


def repeated_ranges(docs: DataFrame, id_column: str, text_column: str, min_lines: int, line_hash: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Rows (doc, removed): the sorted line ranges that each document holds in common with a place that keeps them."""
    lines = docs.select(_document(id_column, text_column).alias("doc"), F.split(text_column, "\n", -1).alias("lines")).where(F.col("doc").isNotNull() & (F.size("lines") >= min_lines))
    places = stage_table(_places(lines, min_lines, line_hash))
    shared = places.groupBy("hash", "size").agg(F.min(F.struct("doc", "first")).alias("keeper"), F.count("*").alias("n")).where("n > 1")
    found = places.join(shared.hint("merge"), ["hash", "size"]).select("doc", "first", "size", (F.struct("doc", "first") != F.col("keeper")).alias("later"))
    # Lines inside a chunk that is going to be removed need no comparison of their own.
    chunk_end = F.max(F.when(F.col("later") & (F.col("size") > min_lines), F.col("first") + F.col("size"))).over(Window.partitionBy("doc").orderBy("first"))
    outside = found.withColumn("chunk_end", chunk_end).where((F.col("size") > min_lines) | F.col("chunk_end").isNull() | (F.col("chunk_end") < F.col("first") + F.col("size")))
    compared = _compared(lines, outside)
    if not compared.where((F.col("size") > min_lines) & F.col("later") & ~F.col("repeated")).isEmpty():
        # Different chunks had equal hashes, so lines inside them have to be compared after all.
        compared = _compared(lines, found.where(F.col("size") == min_lines))
    return _merged(compared.where("repeated").select("doc", "first", (F.col("first") + F.col("size") - 1).alias("last")))


def drop_repeated_chunks(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_lines: int = 2,
                         line_hash: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Return all columns of the documents, with repeated chunks cut from the text, and n_lines before and n_removed.

    Every ``min_lines`` neighbouring lines that occur earlier, with equal bytes, are cut, so a longer passage goes as a whole. The
    first place in the document with the smallest id stays; within one document, only places that do not overlap the first
    one count as repeats. Hashes of lines, by ``line_hash``, only find candidates. Blank lines alone are no chunk. A null text
    stays null, with no lines; an empty text has one empty line and stays. Rows without an id stay as they are. Rows that repeat
    an id and a text lose the same lines; those that share only the id count as documents of their own. Other columns pass
    through, except that n_lines and n_removed are replaced; an empty table gives no rows.
    """
    removed = repeated_ranges(docs, id_column, text_column, min_lines, line_hash)
    text, ranges = F.col(f"row.`{text_column}`"), F.col("removed")
    lines = F.split(text, "\n", -1)
    cleaned = F.when(ranges.isNull(), text).otherwise(F.array_join(_without(lines, ranges), "\n"))
    taken = F.coalesce(F.aggregate(ranges, F.lit(0), lambda n, r: n + r["last"] - r["first"] + 1), F.lit(0))
    kept = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    return docs.select(_document(id_column, text_column).alias("doc"), F.struct("*").alias("row")).join(removed.hint("merge"), "doc", "left").select(
        *((cleaned if c == text_column else F.col(f"row.`{c}`")).alias(c) for c in kept),
        F.when(text.isNull(), 0).otherwise(F.size(lines)).alias("n_lines"), taken.alias("n_removed"),
    )


def repeated_line_chunks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the multi-line chunks that another place of the collection keeps."""
    return drop_repeated_chunks(documents(spark, base_dir).select("doc_id", "text"))
