"""Near-duplicates whose SimHash fingerprints differ in a few bits.

Fingerprints that differ in at most ``r`` bits agree in at least one of ``r + 1`` blocks
of bits, so equal blocks form the shards in which links are searched.  Each shard is a
BK-tree: a node's children are keyed by their bit distance to it, and a search follows
only the edges that can lead to a fingerprint within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mortalis.llm.components import connected
from mortalis.llm.corpus import blocks, documents, saved, texts, whole_runs, without

SHINGLE = 3
RADIUS = 2
SEARCH_ROWS = 1 << 20


def fingerprint(words: list[bytes], shingle: int) -> np.ndarray:
    """The XXH64 hash of every sequence of ``shingle`` words, as eight bytes each."""
    if len(words) > shingle:
        parts = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    else:
        parts = [b" ".join(words)] if words else []
    return b"".join([xxhash.xxh64_digest(p, 42) for p in parts])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``fingerprint``, a long whose bits are set where more than half of
    the text's shingle hashes have them set.  Text without words has fingerprint zero."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, limit=1 << 20):
            hashes = [fingerprint(t.encode().lower().split(), shingle) for t in block.column("text").to_pylist()]
            sizes = np.array([len(h) // 8 for h in hashes])
            some = sizes > 0
            bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8).reshape(-1, 8), axis=1)
            made = np.zeros(len(hashes), np.int64)
            if some.any():
                starts = (np.cumsum(sizes) - sizes)[some]
                votes = np.add.reduceat(bits, starts, axis=0, dtype=np.int64)
                made[some] = np.packbits(2 * votes > sizes[some, None], axis=1).view(">i8").ravel()
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(made)], names=["doc_id", "fingerprint"])

    return texts(docs).mapInArrow(run, "doc_id long, fingerprint long")


class Forest:
    """One BK-tree for each shard, built and searched level by level for all at once."""

    def __init__(self, shard: np.ndarray, key: np.ndarray):
        """``shard`` is sorted; each shard's keys differ."""
        self.key = key.view(np.uint64)
        first = np.r_[True, shard[1:] != shard[:-1]]
        self.root = np.flatnonzero(first)[np.cumsum(first) - 1]
        rest = np.flatnonzero(~first)
        at, edges, children = self.root[rest], [], []
        while len(rest):
            edge = at * 65 + self.distance(rest, at)
            edge, new, back = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(edge)
            children.append(rest[new])
            at = rest[new][back]
            rest, at = rest[at != rest], at[at != rest]
        self.edge = np.concatenate(edges) if edges else np.empty(0, np.int64)
        self.child = np.concatenate(children) if edges else np.empty(0, np.int64)
        order = np.argsort(self.edge)
        self.edge, self.child = self.edge[order], self.child[order]

    def distance(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bitwise_count(self.key[a] ^ self.key[b]).astype(np.int64)

    def links(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of rows at most ``radius`` bits apart, in parts of bounded size."""
        todo = [(np.arange(len(self.key)), self.root)]
        while todo:
            row, node = todo.pop()
            if len(row) > SEARCH_ROWS:
                half = len(row) // 2
                todo += [(row[:half], node[:half]), (row[half:], node[half:])]
                continue
            far = self.distance(row, node)
            near = (far <= radius) & (node < row)
            yield row[near], node[near]
            low = np.searchsorted(self.edge, node * 65 + np.maximum(far - radius, 1))
            count = np.searchsorted(self.edge, node * 65 + np.minimum(far + radius, 64), side="right") - low
            if total := int(count.sum()):
                step = np.arange(total) - np.repeat(np.cumsum(count) - count, count)
                todo.append((np.repeat(row, count), self.child[np.repeat(low, count) + step]))


def spanning(size: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each row the first row of its component."""
    root = np.arange(size)
    for a, b in pairs:
        while len(a):
            a, b = root[a], root[b]
            a, b = np.maximum(a, b)[a != b], np.minimum(a, b)[a != b]
            np.minimum.at(root, a, b)
            while (root[root] != root).any():
                root = root[root]
    return root


def links(nodes: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a`` > ``b`` that join all ``nodes`` (``fingerprint``, ``node``) of each
    component within a shard; fingerprints must be distinct."""
    cuts = [64 * i // (radius + 1) for i in range(radius + 2)]
    part = lambda i: F.shiftrightunsigned(F.shiftleft("fingerprint", 64 - cuts[i + 1]), 64 - cuts[i + 1] + cuts[i])
    shard = F.explode(F.array(*[F.struct(F.lit(i).alias("block"), part(i).alias("bits")) for i in range(radius + 1)]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_runs(batches, ["block", "bits"]):
            block, bits, key, node = (rows.column(i).to_numpy() for i in range(4))
            forest = Forest(np.cumsum(np.r_[True, (block[1:] != block[:-1]) | (bits[1:] != bits[:-1])]), key)
            root = spanning(len(key), forest.links(radius))
            linked = np.flatnonzero(root != np.arange(len(key)))
            a, b = node[linked], node[root[linked]]
            yield pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], names=["a", "b"])

    return (nodes.select(shard.alias("shard"), "fingerprint", "node")
            .select("shard.block", "shard.bits", "fingerprint", "node")
            .repartition("block", "bits").sortWithinPartitions("block", "bits", "node")
            .mapInArrow(run, "a long, b long"))


def near_groups(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """Groups of documents connected by fingerprints at most ``radius`` bits apart.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id that can be reached.  Texts without words, null included, have
    fingerprint zero and are linked like any other; repeated rows give repeated rows; an
    empty table gives no rows; further columns are ignored.  Copies are joined to their
    group through their fingerprint and never paired with each other.
    """
    prints = saved(fingerprints(docs, shingle))
    nodes = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    groups = connected(links(nodes, radius))
    named = (nodes.join(groups, "node", "left")
             .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return (prints.join(named, "fingerprint")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group, the one with the smallest id, with all its columns."""
    return without(docs, near_groups(docs).where("doc_id != component_id").select("doc_id"))


def grouped_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and group of near copies."""
    return near_groups(documents(spark, folder))
