"""Passages that already occur elsewhere in the corpus, found through anchors.

Two equal windows may start at any two positions.  Anchors are taken only at positions
whose remainder modulo ``PERIOD`` is in ``COVER``.  Any two remainders have a common
shift that moves both into the cover, so two equal windows always share an anchor at the
same place inside them.  Only windows around repeated anchors are then compared whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mortalis.llm.corpus import blocks, documents, free_name, texts, whole_runs, word_spans

WINDOW = 20
PERIOD = 13
COVER = (0, 1, 3, 9)
BASE = 0x9E3779B97F4A7C15 | 3
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 64, 256, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of the 64-bit values over all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash, modulo 2**64, of ``values[start:end]`` for many ranges at once."""
    power = np.full(len(values) + 1, BASE, np.uint64)
    power[0] = 1
    np.multiply.accumulate(power, out=power)
    back = np.full(len(values) + 1, pow(BASE, -1, 1 << 64), np.uint64)
    back[0] = 1
    np.multiply.accumulate(back, out=back)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * back[starts])


def hashed_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, and the number of the first word of each text."""
    data, starts, ends, first = word_spans(column)
    return range_hashes(BYTE_VALUES[data], starts, ends), first


DEALT = "shard int, key0 binary, key1 binary, doc_id binary, at binary"


def deal(shards: int, key: tuple[np.ndarray, ...], doc: np.ndarray, at: np.ndarray,
         first_known: bool) -> pa.RecordBatch:
    """Deals places to shards by their key, as one row of packed arrays per shard.

    Only the first place of a key in the batch brings it along.  That the later ones
    repeat it is known here already, so they travel without a key, to any shard: a
    passage that fills a third of the corpus sends its shard one place per batch.
    ``first_known`` sends the first place of a repeated key both ways.
    """
    order = np.lexsort((at, doc, *key))
    key, doc, at = [k[order] for k in key], doc[order], at[order]
    same = np.zeros(len(doc) + 1, bool)
    same[1:-1] = np.logical_and.reduce([k[1:] == k[:-1] for k in key])
    known = same[:-1] | same[1:] if first_known else same[:-1]
    rows: dict[str, list] = {name: [] for name in ("shard", "key0", "key1", "doc_id", "at")}
    shard_of = {True: (key[0] % np.uint64(shards)).astype(np.int32), False: at % shards}
    for keyed, chosen in ((True, np.flatnonzero(~same[:-1])), (False, np.flatnonzero(known))):
        shard = shard_of[keyed][chosen]
        chosen = chosen[np.lexsort((at[chosen], doc[chosen], shard))]
        shard = shard_of[keyed][chosen]
        for part in np.split(chosen, np.flatnonzero(np.diff(shard)) + 1) if len(chosen) else ():
            rows["shard"].append(shard_of[keyed][part[0]])
            for i in range(2):
                rows[f"key{i}"].append(key[i][part].tobytes() if keyed and i < len(key) else b"")
            rows["doc_id"].append(doc[part].tobytes())
            rows["at"].append(at[part].tobytes())
    return pa.RecordBatch.from_pydict({"shard": pa.array(rows.pop("shard"), pa.int32()),
                                       **{name: pa.array(data, pa.binary()) for name, data in rows.items()}})


def repeated(rows: DataFrame, first_too: bool) -> DataFrame:
    """``doc_id`` and ``places``, the sorted places whose key occurs earlier in the
    corpus, or with ``first_too`` anywhere else."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_runs(batches, ["shard"]):
            shard = part.column("shard").to_numpy()
            cuts = np.r_[0, np.flatnonzero(np.diff(shard)) + 1, len(shard)]
            for a, b in zip(cuts, cuts[1:]):
                one = part.slice(a, b - a)
                has_key = np.array([len(k) > 0 for k in one["key0"].to_pylist()])
                for keyed in (one.filter(pa.array(has_key)), one.filter(pa.array(~has_key))):
                    key0, key1, doc, at = (np.frombuffer(b"".join(keyed[name].to_pylist()), kind) for name, kind in (
                        ("key0", np.uint64), ("key1", np.uint32), ("doc_id", np.int64), ("at", np.int32)))
                    if len(key0):
                        order = np.lexsort((at, doc, *([key1] if len(key1) else []), key0))
                        key0, doc, at = key0[order], doc[order], at[order]
                        same = np.zeros(len(doc) + 1, bool)
                        same[1:-1] = key0[1:] == key0[:-1]
                        if len(key1):
                            key1 = key1[order]
                            same[1:-1] &= key1[1:] == key1[:-1]
                        found = same[:-1] | same[1:] if first_too else same[:-1]
                        doc, at = doc[found], at[found]
                    yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(at)], names=["doc_id", "at"])

    return (rows.repartition("shard").sortWithinPartitions("shard")
            .mapInArrow(run, "doc_id long, at int")
            .groupBy("doc_id").agg(F.array_sort(F.collect_set("at")).alias("places")))


def anchors(docs: DataFrame, window: int, shards: int) -> DataFrame:
    """Hashes of the word sequences at the positions of the cover."""
    length = window - PERIOD + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for block in blocks(iter([batch])):
                words, first = hashed_words(block.column("text"))
                sizes = np.diff(first)
                at = np.arange(len(words)) - np.repeat(first[:-1], sizes)
                use = np.flatnonzero(np.isin(at % PERIOD, COVER) & (at + length <= np.repeat(sizes, sizes)))
                doc = np.repeat(block.column("doc_id").to_numpy(), sizes)
                found.append((range_hashes(words, use, use + length), doc[use], at[use].astype(np.int32)))
            if found:
                key, doc, at = map(np.concatenate, zip(*found))
                yield deal(shards, (key,), doc, at, first_known=True)

    return docs.mapInArrow(run, DEALT)


def windows(docs: DataFrame, window: int, shards: int) -> DataFrame:
    """96-bit hashes of the windows that hold one of the anchors in ``places``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, limit=16 << 20):
            words, first = hashed_words(block.column("text"))
            sizes, places = np.diff(first), block.column("places")
            anchor = places.flatten().to_numpy() + np.repeat(first[:-1], places.value_lengths().to_numpy())
            at = np.arange(len(words)) - np.repeat(first[:-1], sizes)
            near = np.zeros(len(words) + 1, np.int32)
            np.add.at(near, anchor + 1, -1)
            np.add.at(near, np.maximum(anchor - PERIOD + 1, np.repeat(first[:-1], places.value_lengths().to_numpy())), 1)
            use = np.flatnonzero((np.cumsum(near)[:-1] > 0) & (at + window <= np.repeat(sizes, sizes)))
            doc = np.repeat(block.column("doc_id").to_numpy(), sizes)
            key = (range_hashes(words, use, use + window),
                   (range_hashes(mix(words + np.uint64(1)), use, use + window) >> np.uint64(32)).astype(np.uint32))
            yield deal(shards, key, doc[use], at[use].astype(np.int32), first_known=False)

    return docs.mapInArrow(run, DEALT)


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id`` and ``places``: the first words of all windows of ``window`` words whose
    sequence starts earlier, in a smaller id or before in the same text."""
    if window < PERIOD:
        raise ValueError(f"a window needs at least {PERIOD} words")
    rows = identified(texts(docs))
    shards = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    anchored = repeated(anchors(rows, window, shards), first_too=True)
    candidates = rows.join(anchored.hint("shuffle_hash"), "doc_id")
    return repeated(windows(candidates, window, shards), first_too=False)


def identified(rows: DataFrame) -> DataFrame:
    """A null id read as -1.  Ids that are never null also let Spark shuffle the texts
    once for all joins."""
    return rows.withColumn("doc_id", F.coalesce("doc_id", F.lit(-1).cast("long")))


def cut(text: str | None, places, window: int) -> tuple[str, int, int]:
    """The text without the words that the windows at ``places`` cover, its number of
    words before, and how many went.  Kept words keep the white space that follows them."""
    data = (text or "").encode()
    if places is None or not len(places):
        return text or "", len(data.split()), 0
    data, starts, _, _ = word_spans(pa.array([data], pa.binary()).cast(pa.string()))
    change = np.zeros(len(starts) + 1, np.int32)
    np.add.at(change, places, 1)
    np.add.at(change, places + window, -1)
    gone = np.cumsum(change)[:-1] > 0
    edges = np.flatnonzero(np.diff(np.r_[False, gone, False]))
    at = np.r_[0, np.r_[starts, len(data) - 1][edges], len(data) - 1].tolist()
    data = data.tobytes()
    return b"".join([data[a:b] for a, b in zip(at[::2], at[1::2])]).decode(), len(starts), int(gone.sum())


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """All columns of ``docs``, with the repeated passages cut out of ``text``, and a last
    column ``removal`` with ``n_words`` (before) and ``n_removed``.  Further columns stay as
    they are; if one is called ``removal``, the new one has an underscore at its end.

    A word goes if any window of ``window`` words that covers it starts earlier in the
    corpus; all windows are judged on the texts as given.  Null texts become empty;
    texts shorter than a window stay as they are; of repeated ids, which must not occur,
    the windows are joined; an empty table gives no rows.
    """
    @F.pandas_udf("text string, n_words long, n_removed long")
    def shortened(text: pd.Series, places: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cut(t, p, window) for t, p in zip(text, places)],
                            columns=["text", "n_words", "n_removed"])

    cut_id, places, removal = (free_name(docs, name) for name in ("_cut_id", "_cut_places", "removal"))
    found = repeated_windows(docs, window).toDF(cut_id, places).hint("shuffle_hash")
    made = docs.withColumn("text", F.coalesce("text", F.lit(""))).join(
        found, F.col("doc_id") == F.col(cut_id), "left").withColumn(removal, shortened("text", places))
    return made.withColumn("text", F.col(removal)["text"]).drop(cut_id, places)


def shortened_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of words, how many repeated earlier passages, and a digest
    of the words that are left."""
    docs = remove_repeats(identified(texts(documents(spark, folder))))
    kept = F.regexp_replace(F.trim(F.translate("text", "\t\n\x0b\f\r", "     ")), " +", " ")
    return docs.select("doc_id", "removal.n_words", "removal.n_removed", F.sha2(kept, 256).alias("kept_sha256"))
