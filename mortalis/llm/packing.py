"""Packing documents into training sequences of a fixed number of tokens."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mortalis.llm.bpe import library_table
from mortalis.llm.corpus import blocks, documents, texts, tokenizer_file

CAPACITY = 1024
OPEN_BINS = 4096
GROUP_ROWS = 500_000


def pieces(docs: DataFrame, path: str, end_id: int, capacity: int = CAPACITY,
           with_ids: bool = False) -> DataFrame:
    """Each document's tokens and ``end_id``, cut into pieces of ``capacity`` tokens.

    The first piece takes what is left over, so all others are full.  Returns
    ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``, and the ids
    themselves as 32-bit integers with ``with_ids``.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = library_table(path)
        for block in blocks(batches):
            rows = block.column("text").to_pylist()
            table.prepare(rows)
            out = []
            for doc, ids in zip(block.column("doc_id").to_pylist(), table.encode(rows)):
                ids += end
                n = len(ids) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    part = ids[4 * a:4 * b]
                    out.append((doc, k, a, b - a, zlib.crc32(part), *([part] if with_ids else [])))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)],
                                             schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids_crc32", pa.int64())]
                       + ([("ids", pa.binary())] if with_ids else []))
    kinds = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return texts(docs).mapInArrow(run, kinds)


class OpenBins:
    """A fixed number of open bins, found by their free space.

    Bit ``f`` of ``free`` is set while a bin with ``f`` free tokens is open.  A piece
    goes to the open bin it fills best; when a new bin is needed and all places are
    taken, the fullest bin closes first.
    """

    def __init__(self, capacity: int, places: int):
        self.capacity, self.places, self.open = capacity, places, 0
        self.free = 0
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.made = 0

    def _take(self, free: int) -> int:
        number = self.bins[free].pop()
        if not self.bins[free]:
            self.free ^= 1 << free
        self.open -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        """Bin number and offset for a piece."""
        fitting = self.free >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            number = self._take(free)
        else:
            free, number = self.capacity, self.made
            self.made += 1
        left = free - length
        if left:
            if self.open == self.places:
                self._take((self.free & -self.free).bit_length() - 1)
            if not self.bins[left]:
                self.free ^= 1 << left
            self.bins[left].append(number)
            self.open += 1
        return number, self.capacity - free


def pack(docs: DataFrame, path: str, end_id: int, capacity: int = CAPACITY,
         open_bins: int = OPEN_BINS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    Online best fit with ``open_bins`` open sequences at a time.  Only the places of
    the pieces are shuffled, never their tokens: about ``group_rows`` documents, in an
    order that hashing makes random, are packed by one task, so the loss from sequences
    left open at a task's end stays far below one percent.

    Returns the columns of ``pieces`` with ``sequence_id`` and ``offset``.  A null or
    empty text is a piece that holds ``end_id`` alone; repeated documents are packed
    as often as they occur; an empty table gives no rows.
    """
    groups = max(1, round(docs.count() / group_rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        bins = OpenBins(capacity, open_bins)
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = [bins.place(n) for n in batch.column("length").to_pylist()]
            ids, offsets = np.array(placed, np.int64).reshape(-1, 2).T
            names = [*batch.schema.names, "sequence_id", "offset"]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids + first), pa.array(offsets)], names=names)

    cut = pieces(docs, path, end_id, capacity)
    return (cut.repartition(groups, "doc_id")
            .sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "piece", "start")
            .mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                             "sequence_id long, offset long"))


def sequences(docs: DataFrame, placed: DataFrame, path: str, end_id: int,
              capacity: int = CAPACITY) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and ``ids``, its 32-bit token
    ids in order.  ``placed`` is the stored result of ``pack`` for the same documents,
    whose ids must be unique."""
    tokens = pieces(docs, path, end_id, capacity, with_ids=True).select("doc_id", "piece", "ids")
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return (placed.select("doc_id", "piece", "sequence_id", "offset").join(tokens, ["doc_id", "piece"])
            .groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.aggregate("parts.ids", F.lit(b""), lambda a, b: F.concat(a, b)).alias("ids")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, each ended by token 2."""
    return pack(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), end_id=2)
