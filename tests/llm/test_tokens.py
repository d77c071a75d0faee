"""Encoding, counting and packing against the tokenizers library itself."""

import hashlib
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from mortalis.llm import codec, packing, token_counts
from mortalis.llm.bpe import MergeRules, TokenTable

# Invented texts: white space of every kind, special strings, contractions, long words.
ODD = ["", None, " ", "  ", " a", "a ", "a  b", "a   b\n\n c \n", "don't we'LL 's ' s", "<|endoftext|>",
       "x  <|endoftext|> y", "Σας ΑΣ İ ǅ é é ́x", "\x1c a\x1c b\x85c\xa0 d 　x", "日本語 123 ٣٤ ²",
       "a\tb\r\nc", "\n", "\n a", " \n a", "<|startoftext|>hi<|ENDOFTEXT|>", "aaaaaaaaaaaa bbbbbb 11111",
       "the" * 300, "zq" * 5000, "\x00 \x00a", "The end.\nThe start. thereafter", "a  b  ", "they'r 'r"]
FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "other") for i, t in enumerate(ODD)] + [(100, "a  b", "same text again")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)


def library(name, text):
    return Tokenizer.from_file(file(name)).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", FILES)
def test_encoding_equals_the_library(docs, name):
    tokenizer = Tokenizer.from_file(file(name))
    for row in codec.encode(docs, file(name)).collect():
        text = ODD[row.doc_id] if row.doc_id < 100 else "a  b"
        ids = library(name, text)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids, text
        assert row.n_tokens == len(ids)
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_digests_describe_the_same_ids(docs):
    full = {r.doc_id: r for r in codec.encode(docs, file(FILES[1])).collect()}
    for row in codec.encode(docs, file(FILES[1]), digests=True).collect():
        assert row.ids_sha256 == hashlib.sha256(full[row.doc_id].ids).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(full[row.doc_id].decoded.encode()).hexdigest()


@pytest.mark.parametrize("name", FILES)
def test_exact_merging_agrees_for_short_and_long_words(name):
    table = TokenTable(file(name))
    words = [w for ws in table.words([" thereafter", " nonthering", " aaaaaaaaa", " xyzzyqq"]) for w in ws]
    assert table.rules.merge(words) == [table.rules.merge_long(w) for w in words] == table.rules.encode(words)


def test_merge_rules_mark_tokens_that_never_arise():
    rules = MergeRules({"vocab": {"a": 0, "b": 1, "c": 2, "ab": 3, "bc": 4, "abc": 5},
                        "merges": [["a", "b"], ["b", "c"], ["a", "bc"]]})
    assert "abc" not in rules.words
    assert rules.encode(["abc", "bc", "aabc"]) == [[3, 2], [4], [0, 3, 2]]


def test_counts_and_truncation(docs):
    counted = token_counts.count_tokens(docs, file(FILES[0]), limit=3, prefixes=True)
    for row in counted.collect():
        text = row.text
        assert row.n_tokens == len(library(FILES[0], text))
        assert row.n_bytes == len(text.encode())
        assert row.over_limit == (row.n_tokens > 3)
        for chars, tokens in list(zip(row.prefix_chars, row.prefix_tokens))[:50]:
            assert tokens == len(library(FILES[0], text[:chars])), (text, chars)
    for row in token_counts.truncate(counted, 4).collect():
        assert row.n_tokens == len(library(FILES[0], row.text)) <= 4


def test_packing_places_every_token_once(spark, docs):
    path, capacity = file(FILES[0]), 16
    placed = packing.pack(docs, path, end_id=2, capacity=capacity, open_bins=3)
    rows = placed.collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    assert len(by_doc) == len(ODD) + 1
    for doc, own in by_doc.items():
        ids = library(FILES[0], ODD[doc] if doc < 100 else "a  b") + [2]
        own.sort(key=lambda r: r.piece)
        assert [r.start for r in own] == np.cumsum([0] + [r.length for r in own])[:-1].tolist()
        assert all(r.length == capacity for r in own[1:]) and sum(r.length for r in own) == len(ids)
        for r in own:
            part = np.array(ids[r.start:r.start + r.length], "<u4").tobytes()
            assert r.ids_crc32 == zlib.crc32(part)
    for own in by_sequence.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == np.cumsum([0] + [r.length for r in own])[:-1].tolist()
        assert sum(r.length for r in own) <= capacity
    whole = {r.sequence_id: r.ids for r in packing.sequences(docs, placed, path, 2, capacity).collect()}
    assert {k: len(v) // 4 for k, v in whole.items()} == \
        {k: sum(r.length for r in own) for k, own in by_sequence.items()}


def test_best_fit_leaves_little_room():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 1025, 50_000).tolist()
    bins = packing.OpenBins(1024, 4096)
    for n in lengths:
        bins.place(n)
        assert bins.open <= 4096
    assert bins.made < 1.02 * sum(lengths) / 1024


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert codec.encode(none, file(FILES[1])).count() == 0
    assert token_counts.count_tokens(none, file(FILES[0])).count() == 0
    assert packing.pack(none, file(FILES[0]), 2).count() == 0
