"""Toxicity scores from averaged subword embeddings.

A word is the bag of its character n-grams, each with an embedding; a passage is the mean
of its words, and a linear softmax over it tells clean from toxic.  A misspelt or inflected
word shares most n-grams with the word it was made from, and so its embedding too.  A
document is as toxic as its worst passage, however long the text around that is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mortalis.llm.corpus import SIGNS, blocks, documents, texts, word_spans
from mortalis.llm.substring_dedup import BYTE_VALUES, range_hashes

GRAMS = (3, 4, 5)
BUCKETS = 1 << 17
DIMENSIONS = 8
PASSAGE = 16
MAX_LABELLED = 4000  # documents of each label that the model learns from, at most
MAX_BYTES = 16 << 20  # of their texts
STEPS, RATE, CALM = 120, 0.3, 1e-4
THRESHOLD = 0.3


class Model(NamedTuple):
    """An embedding for every n-gram bucket, and the softmax weights and biases of the
    classes clean and toxic."""

    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def evidence(self) -> tuple[np.ndarray, float]:
        """What each bucket adds to the log odds of toxic.  As everything before the softmax
        is linear, averaging these equals averaging the embeddings first."""
        return self.embeddings @ (self.weights[:, 1] - self.weights[:, 0]), float(self.biases[1] - self.biases[0])


class Words(NamedTuple):
    """Texts as numbers: the different words with their n-gram buckets, and which of them
    each passage has."""

    gram: np.ndarray  # buckets of the different words, one word after the other
    owner: np.ndarray  # the word that each bucket belongs to
    word: np.ndarray  # each different word of each passage
    place: np.ndarray  # and the passage
    start: np.ndarray  # first running word of each passage
    size: np.ndarray  # and its number of running words, at least 1
    first: np.ndarray  # first passage of each text

    def scores(self, evidence: np.ndarray, bias: float) -> np.ndarray:
        """Log odds of each passage."""
        by_word = np.bincount(self.owner, evidence[self.gram]) / np.maximum(np.bincount(self.owner), 1)
        return np.bincount(self.place, by_word[self.word], len(self.size)) / self.size + bias


def read_words(column: pa.Array) -> Words:
    """The words of the texts, A to Z in lower case, with the n-grams of their bytes and of
    one space on either side.  Passages have ``PASSAGE`` words; the last one of a text ends
    with it and may overlap the one before.  A word counts once in a passage, so that
    endless repetition proves nothing.  A text without words is one empty passage."""
    data, starts, ends, first = word_spans(column, SIGNS)
    data = np.r_[np.uint8(32), np.where(SIGNS[data], 32, data)].astype(np.uint8)
    data = np.where((data >= 65) & (data <= 90), data + 32, data)
    starts, ends, values = starts + 1, ends + 1, BYTE_VALUES[data]
    _, chosen, word = np.unique(range_hashes(values, starts, ends), return_index=True, return_inverse=True)
    low, high = starts[chosen] - 1, ends[chosen] + 1
    owner, begin, stop = [], [], []
    for n in GRAMS:
        of, step = spread(np.maximum(high - low - n + 1, 0))
        owner.append(of)
        begin.append(low[of] + step)
        stop.append(begin[-1] + n)
    owner, begin, stop = map(np.concatenate, (owner, begin, stop))
    gram = (range_hashes(values, begin, stop) % np.uint64(BUCKETS)).astype(np.int32)

    length = np.diff(first)
    passages = np.maximum(-(-length // PASSAGE), 1)
    text, number = spread(passages)
    start = np.minimum(number * PASSAGE, np.maximum(length[text] - PASSAGE, 0))
    size = np.minimum(length[text], PASSAGE)
    place, step = spread(size)
    pairs = np.unique(place * max(len(low), 1) + word[(first[text] + start)[place] + step])
    place, word = np.divmod(pairs, max(len(low), 1))
    return Words(gram, owner, word, place, start, np.maximum(size, 1), np.cumsum(passages) - passages)


def read_blocks(column: pa.Array) -> Words:
    """Like ``read_words``, for many texts in little memory: words are numbered anew in each
    block of texts."""
    batch = pa.RecordBatch.from_arrays([column], names=["text"])
    parts = [read_words(block.column("text")) for block in blocks(iter([batch]))]
    words = np.cumsum([0, *(int(part.owner.max(initial=-1)) + 1 for part in parts)])
    places = np.cumsum([0, *(len(part.size) for part in parts)])
    joined = lambda name, offsets: np.concatenate([(getattr(part, name) + offset).astype(np.int32)
                                                   for part, offset in zip(parts, offsets)])
    none = np.zeros(len(parts), int)
    return Words(joined("gram", none), joined("owner", words), joined("word", words), joined("place", places),
                 joined("start", none), joined("size", none), joined("first", places))


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each i, ``counts[i]`` times the number i, with 0, 1, 2 and so on beside it."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


def fit(column: pa.Array, toxic: np.ndarray, steps: int = STEPS, rate: float = RATE, calm: float = CALM) -> Model:
    """Embeddings and softmax weights, learned together by Adam over all texts at once.

    A label tells about the worst passage of a text only, so the passages share one example
    in proportion to their present odds.  ``calm`` slows down n-grams of few texts, which
    would otherwise be learned by heart.
    """
    words = read_blocks(column)
    draw = np.random.default_rng(11)
    model = Model(draw.normal(0, 0.1, (BUCKETS, DIMENSIONS)), draw.normal(0, 0.5, (DIMENSIONS, 2)),
                  np.array([1.0, -1.0]))
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in model]
    grams = np.bincount(words.owner)
    text = np.repeat(np.arange(len(toxic)), np.diff(np.r_[words.first, len(words.size)]))
    for step in range(1, steps + 1):
        odds = words.scores(*model.evidence())
        p = 1 / (1 + np.exp(-odds))
        share = np.exp(odds - np.maximum.reduceat(odds, words.first)[text])
        share /= np.add.reduceat(share, words.first)[text]
        wrong = share * (p - toxic[text]) / len(toxic)
        by_word = np.bincount(words.word, (wrong / words.size)[words.place], len(grams)) / grams
        slope = np.bincount(words.gram, by_word[words.owner], BUCKETS)
        lean, bias = model.embeddings.T @ slope, wrong.sum()
        toward = model.weights[:, 1] - model.weights[:, 0]
        slopes = (slope[:, None] * toward, np.stack([-lean, lean], 1), np.array([-bias, bias]))
        for value, gradient, (mean, square) in zip(model, slopes, moments):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient ** 2 - square)
            value -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + calm)
    return model


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED, max_bytes: int = MAX_BYTES) -> Model:
    """A model of the labelled texts (``doc_id``, ``toxic``).

    It learns from at most ``max_labelled`` documents of each label, the first by a hash of
    the id, as far as ``max_bytes`` of text go.  One task fits them, so that a lost executor
    costs only a repetition.  Copies of a text count once.  Rows without a label or a text are
    left out.  Without both
    labels the model calls everything as toxic as the share of toxic texts.
    """
    known = (labels.select(F.col("doc_id").cast("long").alias("_labelled"), F.col("toxic").cast("int").alias("_toxic"))
             .where("_labelled IS NOT NULL AND _toxic IN (0, 1)").groupBy("_labelled").agg(F.max("_toxic").alias("_toxic"))
             .withColumn("_order", F.xxhash64("_labelled")))
    chosen = [known.where(F.col("_toxic") == label).orderBy("_order", "_labelled").limit(max_labelled) for label in (0, 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = {}, 0
        for block in blocks(batches, limit=1 << 20):
            if size < max_bytes:
                size += block.column("text").nbytes
                for text, toxic in zip(block.column("text").to_pylist(), block.column("_toxic").to_pylist()):
                    held[text] = max(toxic, held.get(text, 0))
        toxic = np.array(list(held.values()))
        if len(toxic) and 0 < toxic.sum() < len(toxic):
            model = fit(pa.array(held, pa.string()), toxic)
            yield pa.RecordBatch.from_arrays([pa.array([p.astype(np.float32).tobytes()], pa.binary()) for p in model],
                                             names=list(Model._fields))

    rows = (texts(docs.where("text IS NOT NULL")).join(F.broadcast(chosen[0].union(chosen[1])), F.col("doc_id") == F.col("_labelled"))
            .select("text", "_toxic", "_order", "doc_id").repartition(1).sortWithinPartitions("_order", "doc_id", "text"))
    found = rows.mapInArrow(run, ", ".join(f"{name} binary" for name in Model._fields)).collect()
    if not found:
        share = known.agg(F.avg("_toxic")).first()[0] or 0.0
        bias = np.log(np.clip([1 - share, share], 1e-4, 1))
        return Model(np.zeros((BUCKETS, DIMENSIONS), np.float32), np.zeros((DIMENSIONS, 2), np.float32), bias)
    parts = [np.frombuffer(part, np.float32) for part in found[0]]
    return Model(parts[0].reshape(BUCKETS, DIMENSIONS), parts[1].reshape(DIMENSIONS, 2), parts[2])


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``score`` (probability that the worst passage is toxic) and that passage's
    ``first_word``, counted from 0, for every whole text.

    Null and empty texts get the score of no words at all; repeated rows give repeated
    rows; an empty table gives no rows; further columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.evidence())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = read_words(block.column("text"))
            odds = words.scores(*shared.value)
            text = np.repeat(np.arange(len(block)), np.diff(np.r_[words.first, len(odds)]))
            worst = np.lexsort((words.start, -odds, text))[words.first]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(1 / (1 + np.exp(-odds[worst]))),
                 pa.array(words.start[worst])], names=["doc_id", "score", "first_word"])

    return texts(docs).mapInArrow(run, "doc_id long, score double, first_word long")


def held_out(doc_id="doc_id"):
    """True for the quarter of all ids whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from the labels of three quarters of the ids."""
    docs, labels = documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    return (score(docs, train(docs, labels.where(~held_out())))
            .select("doc_id", held_out().alias("held_out"), "score",
                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "first_word"))
