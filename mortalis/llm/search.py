"""Ranked search for words in all texts, through an index with block maxima.

The index consists of segments of bounded size, each made in one task from the texts read
there.  A segment lists for every term the documents that hold it, compressed in blocks,
with the greatest impact of each block beside it.  A search knows for every term the most
it can add to a score.  Terms whose bounds together cannot lift a document into the results
name no candidates; they are only asked about those of the other terms, and a block is
decompressed only if its maximum can still decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mortalis.llm.corpus import SIGNS, blocks, documents, saved, texts, whole_runs, word_spans
from mortalis.llm.substring_dedup import BYTE_VALUES, range_hashes
from mortalis.sources.storage import run_folder

TOP = 10
BLOCK = 128
SEGMENT_BYTES, SEGMENT_DOCUMENTS = 16 << 20, 1 << 16
ITEMS_AT_ONCE = 2000
PARTS = (0, 1 / 32, 1 / 4, 1)  # a segment is searched in three parts; the first ones set a threshold for the rest
INDEX = ("segment long, term long, documents long, last array<int>, most array<long>, widths array<int>, "
         "postings binary")


def terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every term, A to Z in lower case, and the number of the first one of each text."""
    data, starts, ends, first = word_spans(column, SIGNS)
    data = np.where((data >= 65) & (data <= 90), data + 32, data)
    return range_hashes(BYTE_VALUES[data], starts, ends).view(np.int64), first


def lengths(docs: DataFrame) -> tuple[int, int]:
    """Number of texts with a term, and of all their terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            size = np.diff(word_spans(block.column("text"), SIGNS)[3])
            yield pa.RecordBatch.from_arrays([pa.array([int((size > 0).sum())]), pa.array([int(size.sum())])], names=["n", "l"])

    return tuple(texts(docs).mapInArrow(run, "n long, l long")
                 .agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("l"), F.lit(0))).first())


def impact(tf: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What ``tf`` occurrences add to a score, before the term's weight."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * norm)


def packed(values: np.ndarray, width: np.ndarray, at: np.ndarray, data: np.ndarray) -> None:
    """Writes each value into ``width`` bytes from ``at`` on."""
    for i in range(4):
        more = width > i
        data[at[more] + i] = values[more] >> 8 * i & 255


def unpacked(data: np.ndarray, width: int | np.ndarray, at: np.ndarray) -> np.ndarray:
    value = data[at].astype(np.int64)
    for i in range(1, 4):
        more = width > i
        if more.any():
            value[more] |= data[at[more] + i].astype(np.int64) << 8 * i
    return value


def segment_rows(number: int, ids: np.ndarray, norm: np.ndarray, term: np.ndarray, doc: np.ndarray,
                 tf: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rows of one segment: first its documents, then one for each term.

    A block has the distances between its documents, then the occurrences, each in as many
    bytes (1, 2 or 4) as its greatest value needs; ``widths`` has both numbers of bytes."""
    yield pa.RecordBatch.from_arrays(
        [pa.array([number]), pa.array([None], pa.int64()), pa.array([len(ids)]), *[pa.array([None], pa.list_(t)) for t in
         (pa.int32(), pa.int64(), pa.int32())], pa.array([ids.tobytes() + norm.tobytes()], pa.binary())], names=NAMES)
    if not len(term):
        return
    order = np.argsort(term, kind="stable")  # documents are in order already
    term, doc, tf = term[order], doc[order], tf[order]
    start = np.flatnonzero(np.r_[True, term[1:] != term[:-1]])
    count = np.diff(np.r_[start, len(term)])
    rank = np.arange(len(term)) - np.repeat(start, count)
    first = np.flatnonzero(rank % BLOCK == 0)
    size = np.diff(np.r_[first, len(term)])
    gap = doc - np.where(rank > 0, np.r_[-1, doc[:-1]], -1)
    width = [np.select([top < 1 << 8, top < 1 << 16], [1, 2], 4) for top in (np.maximum.reduceat(v, first) for v in (gap, tf))]
    end = np.cumsum(size * (width[0] + width[1]))
    data, begin = np.zeros(end[-1], np.uint8), end - size * (width[0] + width[1])
    place = rank % BLOCK
    each = lambda values: np.repeat(values, size)
    packed(gap, each(width[0]), each(begin) + place * each(width[0]), data)
    packed(tf, each(width[1]), each(begin + size * width[0]) + place * each(width[1]), data)
    per_term = np.r_[0, np.cumsum(-(-count // BLOCK))].astype(np.int32)
    lists = [pa.ListArray.from_arrays(pa.array(per_term), pa.array(values)) for values in (
        doc[first + size - 1].astype(np.int32), np.maximum.reduceat(impact(tf, norm[doc]), first),
        (width[0] * 8 + width[1]).astype(np.int32))]
    edges = np.r_[0, end][per_term].astype(np.int32)
    postings = pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(edges.tobytes()), pa.py_buffer(data.tobytes())])
    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(start), number)), pa.array(term[start]), pa.array(count), *lists,
                                      postings], names=NAMES)


NAMES = [column.split()[0] for column in INDEX.split(", ")]


def write_index(docs: DataFrame, path: str) -> int:
    """Writes an index of all texts to ``path`` and returns the number of texts with a term.

    Terms are runs of ASCII letters and digits and of all other characters beyond ASCII, A to
    Z in lower case.  Null texts have none; every row is a document of its own, also where
    ids are repeated; an empty table gives an empty index; further columns are ignored.
    """
    filled, total = lengths(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size, ids = TaskContext.get().partitionId() << 32, [], 0, []

        def segment():
            length = np.concatenate([h[3] for h in held])
            return segment_rows(number, np.concatenate(ids), 10 + 90 * length * filled // max(total, 1),
                                *(np.concatenate([h[i] for h in held]) for i in range(3)))

        for block in blocks(batches):
            for part in (block.slice(i, SEGMENT_DOCUMENTS // 2) for i in range(0, len(block), SEGMENT_DOCUMENTS // 2)):
                if held and (size + part.nbytes > SEGMENT_BYTES or sum(map(len, ids)) + len(part) > SEGMENT_DOCUMENTS):
                    yield from segment()
                    number, held, size, ids = number + 1, [], 0, []
                term, first = terms(part.column("text"))
                doc = np.repeat(np.arange(len(part)), np.diff(first))
                order = np.lexsort((term, doc))
                term, doc = term[order], doc[order]
                new = np.flatnonzero(np.r_[True, (term[1:] != term[:-1]) | (doc[1:] != doc[:-1])][:len(term)])
                held.append((term[new], doc[new] + sum(map(len, ids)), np.diff(np.r_[new, len(term)]), np.diff(first)))
                ids.append(part.column("doc_id").fill_null(-1).to_numpy())
                size += part.nbytes
        if held:
            yield from segment()

    texts(docs).mapInArrow(run, INDEX).write.parquet(path)
    return filled


class Segment:
    """One segment's documents and the terms that a search needs."""

    def __init__(self, rows: pa.Table):
        self.row = {term: i for i, term in enumerate(rows["term"].to_pylist())}
        self.lists = {name: (column.offsets.to_numpy(), column.values.to_numpy()) for name in ("last", "most", "widths")
                      for column in [rows[name].combine_chunks()]}
        self.count, self.postings = rows["documents"].to_numpy(), rows["postings"].combine_chunks()
        self.ids, self.norm = np.frombuffer(self.postings[self.row[None]].as_buffer(), np.int64).reshape(2, -1)

    def blocks(self, name: str, term: int) -> np.ndarray:
        offsets, values = self.lists[name]
        return values[offsets[self.row[term]]:offsets[self.row[term] + 1]]

    def read(self, term: int, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents of the chosen blocks, in order, and the term's impact in each."""
        data = np.frombuffer(self.postings[self.row[term]].as_buffer(), np.uint8)
        last, widths = self.blocks("last", term), self.blocks("widths", term)
        size = np.full(len(last), BLOCK)
        size[-1] = self.count[self.row[term]] - BLOCK * (len(last) - 1)
        begin = np.r_[0, np.cumsum(size * (widths // 8 + widths % 8))][chosen]
        before, size, wide = np.r_[-1, last][chosen], size[chosen], (widths[chosen] // 8, widths[chosen] % 8)
        each = lambda values: np.repeat(values, size)
        start = np.cumsum(size) - size
        place = np.arange(size.sum()) - each(start)
        gap = unpacked(data, each(wide[0]), each(begin) + place * each(wide[0]))
        doc = np.cumsum(gap)
        doc += each(before - doc[start] + gap[start])
        tf = unpacked(data, each(wide[1]), each(begin + size * wide[0]) + place * each(wide[1]))
        return doc, impact(tf, self.norm[doc])

    def search(self, query: dict[int, int], low: int, high: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents from ``low`` to ``high`` whose score is at least ``least``, with their scores."""
        known = sorted(((weight * int(self.blocks("most", term).max()), term, weight) for term, weight in query.items()
                        if term in self.row))
        bound = np.cumsum([k[0] for k in known])
        optional = int(np.searchsorted(bound, least))  # together these stay below the threshold
        score = np.zeros(high - low, np.int64)
        for _, term, weight in known[optional:]:
            last = self.blocks("last", term)
            chosen = np.arange(np.searchsorted(last, low), min(np.searchsorted(last, high - 1) + 1, len(last)))
            if len(chosen):
                doc, gain = self.read(term, chosen)
                inside = slice(*np.searchsorted(doc, (low, high)))
                score[doc[inside] - low] += weight * gain[inside]
        found = np.flatnonzero(score)
        for i in range(optional - 1, -1, -1):
            found = found[score[found] + bound[i] >= least]
            if not len(found):
                break
            _, term, weight = known[i]
            last, most = self.blocks("last", term), self.blocks("most", term)
            block = np.searchsorted(last, found + low)
            hope = np.r_[most, 0][block] * weight
            able = score[found] + hope + (bound[i - 1] if i else 0) >= least
            found, block = found[able], block[able]
            chosen = np.unique(block[block < len(last)])
            if len(chosen):
                doc, gain = self.read(term, chosen)
                at = np.minimum(np.searchsorted(doc, found + low), len(doc) - 1)
                score[found] += np.where(doc[at] == found + low, weight * gain[at], 0)
        found = found[(score[found] >= least) & (score[found] > 0)]
        return found + low, score[found]


def search(index: DataFrame, filled: int, queries: DataFrame, top: int = TOP) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score``: for each item of ``queries`` (``item_id``,
    ``text``) the ``top`` documents with the highest scores above 0, equal scores by ascending id.

    ``index`` is what ``write_index`` wrote and ``filled`` what it returned.  Rows with the same
    item make one query of all their terms.  Items without a known term have no rows.  The
    queries, not the documents, are held whole in every task, ``ITEMS_AT_ONCE`` at a time.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            term, first = terms(block.column("text"))
            item = block.column("item_id").take(pa.array(np.repeat(np.arange(len(block)), np.diff(first))))
            yield pa.RecordBatch.from_arrays([item, pa.array(term)], names=["item_id", "term"])

    asked = saved(queries.select(F.col("item_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
                  .mapInArrow(split, "item_id long, term long").distinct())
    parts = max(1, -(-asked.select("item_id").distinct().count() // ITEMS_AT_ONCE))
    found = None
    for part in range(parts):
        some = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part)
        wanted = some.select("term").distinct()
        held = index.select("term", "documents").join(F.broadcast(wanted), "term").groupBy("term").agg(F.sum("documents").alias("df"))
        rows = some.join(F.broadcast(held), "term").toPandas()
        rows["weight"] = np.floor(1000 * np.log((2 * filled + 2) / (2 * rows["df"] + 1))).astype("int64")
        items = {None if item != item else int(item): dict(zip(group["term"].tolist(), group["weight"].tolist()))
                 for item, group in rows[rows["weight"] > 0].groupby("item_id", dropna=False)}
        one = _ranked(index.join(F.broadcast(wanted.withColumn("wanted", F.lit(True))), "term", "left")
                      .where("wanted OR term IS NULL").select(NAMES), items, top)
        found = one if found is None else found.union(one)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def _ranked(rows: DataFrame, items: dict[int | None, dict[int, int]], top: int) -> DataFrame:
    """The best documents of each item among the segments of each task."""
    shared = rows.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item: (np.empty(0, np.int64), np.empty(0, np.int64)) for item in shared.value}
        for part in whole_runs(batches, ["segment"]):
            number = part["segment"].to_numpy()
            for a, b in pairwise(np.r_[0, np.flatnonzero(np.diff(number)) + 1, len(number)].tolist()):
                segment = Segment(part.slice(a, b - a))
                edges = [int(len(segment.ids) * share) for share in PARTS]
                for item, query in shared.value.items():
                    for low, high in pairwise(edges):
                        score, ids = best[item]
                        doc, gain = segment.search(query, low, high, int(score[-1]) if len(score) == top else 1)
                        score, ids = np.r_[score, gain], np.r_[ids, segment.ids[doc]]
                        order = np.lexsort((ids, -score))[:top]
                        best[item] = score[order], ids[order]
        size = [len(ids) for _, ids in best.values()]
        item = pa.array(list(best), pa.int64()).take(pa.array(np.repeat(np.arange(len(size)), size)))
        yield pa.RecordBatch.from_arrays(
            [item, *(pa.array(np.concatenate([np.empty(0, np.int64), *(b[i] for b in best.values())])) for i in (1, 0))],
            names=["item_id", "doc_id", "score"])

    return (rows.repartition("segment").sortWithinPartitions("segment", "term")
            .mapInArrow(run, "item_id long, doc_id long, score long"))


def matching_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    path = f"{run_folder(spark, 'search')}/index"
    filled = write_index(documents(spark, folder), path)
    return search(spark.read.parquet(path), filled, spark.read.parquet(f"{folder}/benchmark.parquet"))
