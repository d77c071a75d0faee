"""Exact duplicates, found by two passes over a Bloom filter.

The first pass counts the filter cells that the text hashes fall into and keeps the
cells hit more than once.  In the second, a document whose cells are not all among
them is unique and passes straight through; only the others are shuffled by hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mortalis.llm.corpus import documents, lower_ascii, saved, texts, without

BLOCK_BITS = 32_768
MAX_BLOCKS = 32_768  # of 4 KB each: at most 128 MB are broadcast, whatever the input


def _cells(digest: str, blocks: int):
    """A hash's block of the filter and its two bits there."""
    block = F.pmod(F.xxhash64(digest), F.lit(blocks)).cast("int")
    bit = lambda seed: F.pmod(F.xxhash64(digest, F.lit(seed)), F.lit(BLOCK_BITS)).cast("int")
    return block, bit(1), bit(2)


def _is_set(bitmap, bit):
    byte = F.conv(F.hex(F.substring(bitmap, (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (byte.bitwiseAND(F.element_at(F.array(*[F.lit(1 << i) for i in range(8)]), bit % 8 + 1))) != 0


def possibly_repeated(hashed: DataFrame, digest: str, rows: int, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """``hashed`` with the column ``maybe_repeated``: false only where no other row
    can have the same ``digest``.

    The filter has about 32 bits a row up to ``max_blocks`` blocks.  Beyond that more
    unique rows are taken for possible copies and shuffled, which costs time but
    changes no result.
    """
    blocks = min(max_blocks, max(1, -(-rows * 32 // BLOCK_BITS)))
    block, one, two = _cells(digest, blocks)
    repeated = (hashed.select(block.alias("block"), F.explode(F.array_distinct(F.array(one, two))).alias("bit"))
                .groupBy("block", "bit").count().where("count > 1")
                .groupBy("block").agg(F.bitmap_construct_agg(F.col("bit").cast("long")).alias("bitmap")))
    return (hashed.withColumns({"block": block, "one": one, "two": two})
            .join(F.broadcast(repeated), "block", "left")
            .withColumn("maybe_repeated", F.coalesce(_is_set(F.col("bitmap"), F.col("one"))
                                                     & _is_set(F.col("bitmap"), F.col("two")), F.lit(False)))
            .drop("block", "bitmap", "one", "two"))


def possibly_among(rows: DataFrame, key: str, ids: DataFrame, max_blocks: int = MAX_BLOCKS // 8) -> DataFrame:
    """The ``rows`` whose ``key`` may be in the only column of ``ids``, and a few others, so
    that an exact join has less to shuffle.  At most 16 MB are broadcast."""
    blocks = min(max_blocks, max(1, -(-ids.count() * 32 // BLOCK_BITS)))
    block, one, two = _cells("_id", blocks)
    known = (ids.toDF("_id").select(block.alias("_block"), F.explode(F.array(one.cast("long"), two.cast("long"))).alias("bit"))
             .groupBy("_block").agg(F.bitmap_construct_agg("bit").alias("_bitmap")))
    block, one, two = _cells(key, blocks)
    return (rows.withColumn("_block", block).join(F.broadcast(known), "_block")
            .where(_is_set(F.col("_bitmap"), one) & _is_set(F.col("_bitmap"), two)).drop("_block", "_bitmap"))


def exact_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """For each document the copy that stays: of texts that are equal but for the case
    of A to Z, the one with the largest id.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, one
    row per input row.  Null texts are copies of the empty text.  Rows that repeat an id
    together with its text are counted and share that id's fate.  An empty table gives
    no rows; further columns of ``docs`` are ignored.
    """
    hashed = saved(texts(docs, doc_id, text)
                   .select("doc_id", F.sha2(lower_ascii(F.col("text")), 256).alias("text_sha256")))
    tested = possibly_repeated(hashed, "text_sha256", hashed.count(), max_blocks)
    maybe = tested.where("maybe_repeated").drop("maybe_repeated")
    groups = maybe.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    columns = ["doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
               "text_sha256"]
    return (maybe.join(groups, "text_sha256").select(columns)
            .union(tested.where("NOT maybe_repeated")
                   .withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}).select(columns)))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns."""
    return without(docs, exact_groups(docs).where("NOT kept").select("doc_id"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_groups(documents(spark, folder))
