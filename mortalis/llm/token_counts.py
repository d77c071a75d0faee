"""Exact token counts of texts and of every prefix of their words."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mortalis.llm.bpe import ChunkTable
from mortalis.llm.corpus import blocks, documents, texts, tokenizer_file

LIMIT = 1024
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


class PrefixTable(ChunkTable):
    """Chunk to its number of tokens, by dynamic programming over prefixes.

    A prefix ends in the one token that does not merge with the last token of the
    prefix before it, so each prefix's count is one more than an earlier one's.
    """

    def __init__(self, path: str):
        super().__init__(path)
        by_size: dict[int, list[str]] = {}
        for text in self.rules.words:
            by_size.setdefault(len(text), []).append(text)
        self.by_size = {}
        for size, words in by_size.items():
            code = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(-1, size)
            hashes = np.zeros(len(words), np.uint64)
            for i in range(size):
                hashes = hashes * HASH_BASE + code[:, i]
            order = np.argsort(hashes)
            self.by_size[size] = hashes[order], np.array([self.rules.words[w] for w in words])[order]

    def tokens_inside(self, words: list[str], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every vocabulary entry inside a word: the end in the joined words, size and id."""
        code = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.uint64)
        start, stop = np.arange(len(code)), np.repeat(np.cumsum(sizes), sizes)
        hashes, found = np.zeros(len(code), np.uint64), []
        for size in range(1, min(self.rules.longest, int(sizes.max(initial=0))) + 1):
            room = start + size <= stop
            start, stop, hashes = start[room], stop[room], hashes[room]
            hashes = hashes * HASH_BASE + code[start + size - 1]
            known, token = self.by_size.get(size, (hashes[:0], start[:0]))
            if len(known):
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hit = np.flatnonzero(known[at] == hashes)
                found.append((start[hit] + size, np.full(len(hit), size), token[at[hit]]))
        return tuple(map(np.concatenate, zip(*found))) if found else (start, start, start)

    def prefix_counts(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of the first 0, 1, 2, ... symbols of each word, joined, and where
        each word's counts end.

        All words advance together, one symbol at a time.  The candidates for a
        prefix's last token are the vocabulary entries that end there.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        word = np.repeat(np.arange(len(words)), sizes)
        last = np.full(len(word) + len(words), -1, np.int64)
        count = np.zeros(len(last), np.int32)
        end, size, token = self.tokens_inside(words, sizes)
        word = word[end - 1]
        step = end - (np.cumsum(sizes) - sizes)[word]
        order = np.argsort(step, kind="stable")
        at, size, token = (end + word)[order], size[order], token[order]
        for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(step[order])) + 1):
            here, before, new = at[part], at[part] - size[part], token[part]
            old = last[before]
            fits = old < 0
            fits[~fits] = ~self.rules.crossed(old[~fits], new[~fits])
            last[here[fits]] = new[fits]
            count[here[fits]] = count[before[fits]] + 1
        return count, np.cumsum(sizes + 1) - 1

    def learn(self, keys: list[str]) -> None:
        words = self.words(keys)
        distinct = list({w for ws in words for w in ws})
        counts, ends = self.prefix_counts(distinct)
        tokens = dict(zip(distinct, counts[ends].tolist()))
        for key, ws in zip(keys, words):
            self[key] = sum([tokens[w] for w in ws])

    def count(self, text: str) -> int:
        """Tokens of a whole text, special strings included."""
        total = 0
        for part in self.special_pattern.split(text) if self.special_pattern.search(text) else (text,):
            if part in self.special:
                total += 1
            elif part:
                keys = self.chunks(part)
                try:
                    total += sum(map(self.__getitem__, keys))
                except KeyError:
                    self.ensure(keys)
                    total += sum(map(self.__getitem__, keys))
        return total

    def word_ends(self, text: str) -> tuple[list[int], list[int]]:
        """Length in characters of every prefix that ends with a whole word, and its
        exact number of tokens."""
        ends, tokens, at, total = [], [], 0, 0
        for part in self.special_pattern.split(text):
            keys = [part] if part in self.special else self.chunks(part) if part else []
            self.ensure(k for k in keys if k not in self.special)
            for i, key in enumerate(keys):
                at += len(key) + (self.spaced and i > 0) - (self.spaced and i == 0 and part not in self.special)
                total += 1 if part in self.special else self[key]
                ends.append(at)
                tokens.append(total)
        return ends, tokens


@lru_cache(maxsize=2)
def prefix_table(path: str) -> PrefixTable:
    """The worker's own table for a tokenizer file, kept between tasks."""
    return PrefixTable(path)


def count_tokens(docs: DataFrame, path: str, limit: int = LIMIT, prefixes: bool = False) -> DataFrame:
    """Exact token count of every whole text under a byte-level tokenizer file.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.  With
    ``prefixes`` also ``text``, ``prefix_chars`` and ``prefix_tokens``: for each prefix
    that ends with a whole word its length and token count, from which ``truncate``
    answers any budget without encoding again.  A null text counts as empty, with no
    tokens; repeated documents give repeated rows; an empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = prefix_table(path)
        for block in blocks(batches):
            rows = block.column("text").to_pylist()
            table.prepare(rows)
            columns = {"doc_id": block.column("doc_id"),
                       "n_bytes": pa.array([len(t.encode()) for t in rows], pa.int64()),
                       "n_tokens": pa.array([table.count(t) for t in rows], pa.int64())}
            if prefixes:
                ends = [table.word_ends(t) for t in rows]
                columns |= {"text": block.column("text"),
                            "prefix_chars": pa.array([e for e, _ in ends], pa.list_(pa.int32())),
                            "prefix_tokens": pa.array([t for _, t in ends], pa.list_(pa.int32()))}
            yield pa.RecordBatch.from_pydict(columns)

    kinds = "doc_id long, n_bytes long, n_tokens long"
    kinds += ", text string, prefix_chars array<int>, prefix_tokens array<int>" * prefixes
    return texts(docs).mapInArrow(run, kinds).withColumn("over_limit", F.col("n_tokens") > limit)


def truncate(counted: DataFrame, budget: int) -> DataFrame:
    """Each text of ``count_tokens(..., prefixes=True)`` cut after the last whole word
    with which it has at most ``budget`` tokens."""
    fitting = F.size(F.filter("prefix_tokens", lambda n: n <= budget))
    chars = F.when(fitting > 0, F.element_at("prefix_chars", fitting)).otherwise(0)
    tokens = F.when(fitting > 0, F.element_at("prefix_tokens", fitting)).otherwise(0)
    return counted.select("doc_id", F.substring("text", F.lit(1), chars).alias("text"), tokens.alias("n_tokens"))


def counted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's length in bytes and tokens, and whether it exceeds 1024 tokens."""
    return count_tokens(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))
