"""Lines that several documents share, with an index that can grow and shrink.

The index keeps, in files below one shared folder, an exact table of which document holds
which line, and for each delivery cuckoo filters of its lines, one per shard.  A new
delivery asks the filters which of its lines may be known already; only those lines, and
the ones it repeats itself, are ever counted in the exact table.  Deleting documents takes
back their references, and lines that no document of a delivery holds any more leave its
filter, so later answers are as if the documents had never come.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mortalis.llm.corpus import blocks, documents, free_name, texts, whole_runs
from mortalis.llm.cuckoo import CuckooFilter
from mortalis.sources.storage import run_folder

MIN_CHARS = 10
SHARDS = 64
SPACE = " \t\n\r\x0b\x0c"
KEY = ["key0", "key1"]
REFERENCES = "key0 long, key1 long, doc_id long, delivery int"
FILTERS = "delivery int, shard int, filter binary, key0 long, key1 long"


def line_key(line: str) -> bytes | None:
    """128-bit hash of a line without white space around it and with A to Z in lower
    case; None for a line of fewer than ``MIN_CHARS`` characters."""
    line = line.strip(SPACE)
    return xxhash.xxh3_128_digest(line.encode().lower()) if len(line) >= MIN_CHARS else None


def references(docs: DataFrame) -> DataFrame:
    """``key0``, ``key1`` and ``doc_id``: each line of each document, once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            keys = [set(map(line_key, t.split("\n"))) - {None} for t in block.column("text").to_pylist()]
            pair = np.frombuffer(b"".join(k for ks in keys for k in ks), np.int64).reshape(-1, 2)
            doc = np.repeat(block.column("doc_id").to_numpy(), list(map(len, keys)))
            yield pa.RecordBatch.from_arrays([pa.array(pair[:, 0]), pa.array(pair[:, 1]), pa.array(doc)],
                                             names=["key0", "key1", "doc_id"])

    return texts(docs).mapInArrow(run, "key0 long, key1 long, doc_id long")


class LineIndex:
    """The lines of all documents added so far and not deleted since.

    ``state`` names the files that make up the index; pass it to go on with an index
    that an earlier session left in ``path``.
    """

    def __init__(self, spark: SparkSession, path: str, shards: int = SHARDS, state: dict | None = None):
        self.spark, self.path, self.shards = spark, path, shards
        self.state = state or {"deliveries": [], "filters": [], "deleted": []}

    def _read(self, kind: str, schema: str) -> DataFrame:
        paths = [f"{self.path}/{name}" for name in self.state[kind]]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _store(self, kind: str, rows: DataFrame, replace: bool = False) -> None:
        name = f"{kind}-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/{name}")
        self.state[kind] = ([] if replace else self.state[kind]) + [name]

    def held(self) -> DataFrame:
        """The exact table: ``key0``, ``key1``, ``doc_id`` and ``delivery`` for each line of
        each document that is still there."""
        rows = self._read("deliveries", REFERENCES)
        if self.state["deleted"]:
            rows = rows.join(self._read("deleted", "doc_id long, delivery int"), ["doc_id", "delivery"], "left_anti")
        return rows.select(*KEY, "doc_id", "delivery")

    def _filters(self) -> DataFrame:
        return self._read("filters", FILTERS).where("filter IS NOT NULL")

    def _by_shard(self, keys: DataFrame, change) -> DataFrame:
        """Runs ``change`` over each shard's filters, followed by its keys."""
        keys = keys.select("delivery", F.pmod("key1", F.lit(self.shards)).cast("int").alias("shard"),
                           F.lit(None).cast("binary").alias("filter"), *KEY, "n")
        return (self._filters().withColumn("n", F.lit(0).cast("long")).union(keys)
                .repartition("shard").sortWithinPartitions("shard").mapInArrow(change, FILTERS))

    def add(self, docs: DataFrame) -> None:
        """Adds documents that the index does not hold yet."""
        number = len(self.state["deliveries"])
        self._store("deliveries", references(docs).withColumn("delivery", F.lit(number)))
        lines = self.held().where(F.col("delivery") == number).groupBy("delivery", *KEY).agg(F.count("*").alias("n"))
        self._store("filters", self._by_shard(lines, _insert))

    def delete(self, ids: DataFrame) -> None:
        """Takes back all lines of the documents whose ids are in the first column."""
        gone = ids.toDF("_gone").distinct()
        lost = self.held().join(gone, F.col("doc_id") == F.col("_gone"), "left_semi")
        stays = self.held().join(gone, F.col("doc_id") == F.col("_gone"), "left_anti")
        unheld = lost.select("delivery", *KEY).distinct().join(stays, ["delivery", *KEY], "left_anti")
        candidates = self._read("filters", FILTERS).where("filter IS NULL")
        filters = self._by_shard(unheld.withColumn("n", F.lit(1).cast("long")), _forget)
        deleted = lost.select("doc_id", "delivery").distinct()
        self._store("filters", filters.union(candidates), replace=True)
        self._store("deleted", deleted)

    def repeated(self) -> DataFrame:
        """``key0``, ``key1``, ``owner`` (the smallest id) and ``documents`` of every line
        that at least two documents hold."""
        candidates = self._read("filters", FILTERS).where("filter IS NULL").select(*KEY).distinct()
        return (self.held().join(candidates, KEY, "left_semi").groupBy(*KEY)
                .agg(F.min("doc_id").alias("owner"), F.countDistinct("doc_id").alias("documents"))
                .where("documents > 1"))

    def clean(self, docs: DataFrame) -> DataFrame:
        """All columns of ``docs``, whose ids the index holds, without the lines that a
        smaller id holds too, and a last column ``lines`` with ``n_lines`` (before) and
        ``n_dropped``.  Further columns stay as they are; if one is called ``lines``, the new
        one has an underscore at its end."""
        line_id, key0, key1, report = (free_name(docs, name) for name in ("_line_id", "_line_key0", "_line_key1", "lines"))
        drop = (self.held().join(self.repeated(), KEY).where("doc_id > owner")
                .groupBy(F.col("doc_id").alias("_line_id")).agg(F.collect_set(F.struct(*KEY)).alias("_line_keys"))
                .select("_line_id", "_line_keys.key0", "_line_keys.key1").toDF(line_id, key0, key1))

        @F.pandas_udf("text string, n_lines long, n_dropped long")
        def cleaned(text: pd.Series, key0: pd.Series, key1: pd.Series) -> pd.DataFrame:
            return pd.DataFrame([_without_lines(*row) for row in zip(text, key0, key1)],
                                columns=["text", "n_lines", "n_dropped"])

        made = docs.withColumn("text", F.coalesce("text", F.lit(""))).join(
            drop.hint("shuffle_hash"), F.col("doc_id") == F.col(line_id), "left")
        return (made.withColumn(report, cleaned("text", key0, key1))
                .withColumn("text", F.col(report)["text"]).drop(line_id, key0, key1))


def _without_lines(text: str, key0, key1) -> tuple[str, int, int]:
    lines = text.split("\n")
    if key0 is None:
        return text, len(lines), 0
    drop = {a.tobytes() for a in np.stack([key0, key1], 1).astype(np.int64)}
    kept = [line for line in lines if line_key(line) not in drop]
    return "\n".join(kept), len(lines), len(lines) - len(kept)


def _shards(batches: Iterator[pa.RecordBatch]):
    """Each shard's number, its filters by delivery, and its keys as arrays."""
    for part in whole_runs(batches, ["shard"]):
        shards = part.column("shard").to_numpy()
        cuts = np.r_[0, np.flatnonzero(shards[1:] != shards[:-1]) + 1, len(shards)]
        for a, b in zip(cuts, cuts[1:]):
            rows = part.slice(a, b - a)
            is_key = rows.column("filter").is_null()
            stored, keys = rows.filter(pc.invert(is_key)), rows.filter(is_key)
            filters = {d.as_py(): CuckooFilter(data=f.as_py()) for d, f in zip(stored["delivery"], stored["filter"])}
            yield int(shards[a]), filters, *(keys.column(c).to_numpy() for c in ("delivery", *KEY, "n"))


def _rows(shard: int, filters: dict[int, CuckooFilter], key0=(), key1=()) -> pa.RecordBatch:
    """Filters, then keys that may be repeated, in the columns of ``FILTERS``."""
    f, k = len(filters), len(key0)
    return pa.RecordBatch.from_arrays(
        [pa.array([*filters, *[None] * k], pa.int32()), pa.array([shard] * (f + k), pa.int32()),
         pa.array([*(x.slots.tobytes() for x in filters.values()), *[None] * k], pa.binary()),
         pa.array([*[None] * f, *key0], pa.int64()), pa.array([*[None] * f, *key1], pa.int64())],
        names=["delivery", "shard", "filter", *KEY])


def _insert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A filter of each shard's new lines, and the lines that may be repeated."""
    for shard, filters, delivery, key0, key1, n in _shards(batches):
        if len(key0):
            hashes, maybe = key0.view(np.uint64), n > 1
            for known in filters.values():
                maybe = maybe | known.contains(hashes)
            yield _rows(shard, {int(delivery[0]): CuckooFilter.of(hashes)}, key0[maybe], key1[maybe])


def _forget(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each shard's filters without the given lines."""
    for shard, filters, delivery, key0, _, _ in _shards(batches):
        for number, known in filters.items():
            known.remove(key0[delivery == number].view(np.uint64))
        yield _rows(shard, filters)


def drop_repeated_lines(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``clean`` over an index of ``docs`` alone, kept in ``path`` or a new shared folder.

    Null and empty texts have one empty line, which stays; a line repeated only within
    its document stays; of repeated ids all rows lose the same lines; an empty table
    gives no rows.
    """
    index = LineIndex(docs.sparkSession, path or run_folder(docs.sparkSession, "lines"))
    index.add(docs)
    return index.clean(docs)


def line_cleaned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of lines, how many an earlier document holds too, and a
    digest of the text that is left."""
    return (drop_repeated_lines(texts(documents(spark, folder)))
            .select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("text", 256).alias("kept_sha256")))
