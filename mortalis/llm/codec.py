"""Encoding texts to token ids and decoding them again."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from mortalis.llm.bpe import token_table
from mortalis.llm.corpus import blocks, documents, texts, tokenizer_file


@lru_cache(maxsize=2)
def _token_texts(path: str) -> np.ndarray:
    tokenizer = token_table(path).tokenizer
    return np.array([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())], object)


def decode(path: str, ids: bytes) -> str:
    """Text of little-endian 32-bit ids, special tokens kept."""
    table = token_table(path)
    tokens = _token_texts(path)[np.frombuffer(ids, "<u4")].tolist()
    decoder = table.tokenizer.decoder
    return decoder.decode(tokens) if decoder else " ".join(tokens)


def encode(docs: DataFrame, path: str, digests: bool = False) -> DataFrame:
    """Token ids of every whole text, and the text they decode to.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit integers)
    and ``decoded``; with ``digests`` the last two are replaced by their SHA-256 in
    lowercase hex, ``ids_sha256`` and ``decoded_sha256``, made next to the text so that
    no token leaves its task.  A null text is read as empty and has no tokens; repeated
    documents give repeated rows; an empty table gives no rows.  ``docs`` may have any
    further columns.
    """
    kinds = ("ids_sha256 string, decoded_sha256 string" if digests else "ids binary, decoded string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_table(path)
        for block in blocks(batches):
            rows = block.column("text").to_pylist()
            table.prepare(rows)
            ids = table.encode(rows)
            plain = (decode(path, i) for i in ids)
            if digests:
                made = [pa.array([hashlib.sha256(i).hexdigest() for i in ids], pa.string()),
                        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in plain], pa.string())]
            else:
                made = [pa.array(ids, pa.binary()), pa.array(plain, pa.string())]
            names = ["ids_sha256", "decoded_sha256"] if digests else ["ids", "decoded"]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array([len(i) // 4 for i in ids], pa.int64()), *made],
                names=["doc_id", "n_tokens", *names])

    return texts(docs).mapInArrow(run, f"doc_id long, n_tokens long, {kinds}")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count and the digests of its ids and of the decoded text."""
    return encode(documents(spark, folder), tokenizer_file("word_bpe_49k.json"), digests=True)
