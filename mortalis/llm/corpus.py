"""Shared helpers: texts of a documents table as Arrow batches of bounded size."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mortalis.sources.storage import run_folder, shared_root

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
SIGNS = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
BLOCK_BYTES = 4 << 20


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Only the id and the text, null read as the empty text."""
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``limit`` bytes of text each; a longer text
    is a slice of its own."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def word_spans(column: pa.Array, gap: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text, maximal runs of bytes that are not in ``gap``: ASCII white space,
    or with ``SIGNS`` every ASCII character but letters and digits.

    Returns the bytes of all texts, each followed by a line break; the first byte of
    every word and the byte after it; and the number of the first word of each text,
    with the number of words at the end.
    """
    kind = pa.large_string()
    joined = pc.binary_join_element_wise(column.cast(kind), pa.scalar("", kind), pa.scalar("\n", kind))
    offsets = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset:joined.offset + len(joined) + 1]
    data = np.frombuffer(joined.buffers()[2], np.uint8)[:offsets[-1]]
    inside = ~gap[data]
    edge = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(data) and inside[0]:
        edge = np.r_[0, edge]
    starts, ends = edge[::2], edge[1::2]
    return data, starts, ends, np.searchsorted(starts, offsets)


def whole_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroups sorted batches so that rows with equal keys stay together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        changes = np.zeros(batch.num_rows - 1, bool)
        for key in keys:
            values = batch.column(key).to_numpy()
            changes |= values[1:] != values[:-1]
        last = int(np.flatnonzero(changes)[-1]) + 1 if changes.any() else 0
        new = bool(held) and any(held[-1].column(k)[-1] != batch.column(k)[0] for k in keys)
        if last or new:
            ready = [*held, batch.slice(0, last)]
            yield pa.Table.from_batches([b for b in ready if b.num_rows])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def saved(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and kept in the folder that all executors share."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, label: str) -> DataFrame:
    """Like ``saved``, but as compressed Parquet, and the shuffle files that were needed on
    the way are deleted at once.  For tables about as large as the corpus."""
    return _stored(df, run_folder(df.sparkSession, label))


def _stored(df: DataFrame, path: str) -> DataFrame:
    spark, cleanup = df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(cleanup)
    spark.conf.set(cleanup, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(cleanup, before)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def stored_meanwhile(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function like ``stored`` for tables that nothing reads after the block: they are
    deleted at its end."""
    made: list[str] = []

    def store(df: DataFrame, label: str) -> DataFrame:
        made.append(run_folder(spark, label))
        return _stored(df, made[-1])

    try:
        yield store
    finally:
        for name in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores at its end if ``df`` has such a column already."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def without(docs: DataFrame, ids: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is not in the first column of ``ids``, all columns
    unchanged.  The ids are the hashed side, so the texts are never sorted."""
    drop = ids.toDF("_dropped_id").hint("shuffle_hash")
    return docs.join(drop, docs[doc_id].cast("long") == drop["_dropped_id"], "left_anti")


def lower_ascii(column):
    """A to Z in lower case, every other character unchanged."""
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
