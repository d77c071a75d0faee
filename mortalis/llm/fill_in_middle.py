"""Rearranges texts so that a model learns to fill in a missing middle.

A text is cut into pieces of a bounded number of units (words or single other characters).
Each piece is keyed by its document and its place in the rearranged text, so that one
shuffle with a secondary sort brings every document's pieces to one task in output order.
From there they are streamed, into texts or digests.  Sorted once more in the same task, by
what the markers say, they give back the original text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mortalis.llm.corpus import BLOCK_BYTES, blocks, documents, texts

MARKS = {"prefix": b"<P>", "suffix": b"<S>", "middle": b"<M>"}
ORDER = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
ORIGINAL = ("prefix", "middle", "suffix")
PLAIN_FROM, SPM_BELOW = 90, 20  # draws per cent: from 90 on a text stays plain; of the others, under 20 are spm
PIECE_UNITS = 2048
LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123)]] = True

KEY = [("doc_id", pa.int64()), ("text_id", pa.int64())]
ABOUT = [("form", pa.string()), ("n", pa.int64()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())]
PIECE = pa.schema([*KEY, ("place", pa.int64()), ("mark", pa.binary()), ("piece", pa.binary()), *ABOUT])
SORTED_BACK = pa.schema([*KEY, ("part", pa.int64()), ("place", pa.int64()), ("piece", pa.binary()), *ABOUT])
DIGESTS = pa.schema([KEY[0], *ABOUT, ("output_sha256", pa.string()), ("restored_sha256", pa.string())])
TEXTS = pa.schema([KEY[0], ("form", pa.string()), ("text", pa.string())])


def unit_starts(data: np.ndarray) -> np.ndarray:
    """First byte of every unit of a UTF-8 text, and its end.  A unit is a run of A to Z in
    either case, or any other character."""
    letter = LETTER[data]
    inside = (data & 0xC0) == 0x80
    inside[1:] |= letter[1:] & letter[:-1]
    return np.r_[np.flatnonzero(~inside), len(data)]


def parts(text: bytes, n: int, draws: list[int]) -> tuple[str, dict[str, tuple[int, int]]]:
    """The form of a text of ``n`` units, and for each part its first unit and the one after
    it, in output order.

    The first two draws give the ends of prefix and middle, the others the form.  Empty texts
    and texts that hold a marker stay plain."""
    if not text or any(mark in text for mark in MARKS.values()) or draws[2] % 100 >= PLAIN_FROM:
        return "plain", {"prefix": (0, n)}
    low, high = sorted(draw % (n + 1) for draw in draws[:2])
    spans = {"prefix": (0, low), "middle": (low, high), "suffix": (high, n)}
    form = "spm" if draws[3] % 100 < SPM_BELOW else "psm"
    return form, {name: spans[name] for name in ORDER[form]}


def cut(doc_id: int | None, text_id: int, text: bytes, seed: int, units: int) -> Iterator[tuple]:
    """The pieces of one text in output order, in the columns of ``PIECE``."""
    data = np.frombuffer(text, np.uint8)
    starts = unit_starts(data)
    draws = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    form, spans = parts(text, len(starts) - 1, np.frombuffer(draws, ">u4")[:4].tolist())
    chars = {name: int(((data[starts[a]:starts[b]] & 0xC0) != 0x80).sum()) for name, (a, b) in spans.items()}
    about = form, len(starts) - 1, *((None, None) if form == "plain" else (chars["prefix"], chars["middle"]))
    place = 0
    for name, (a, b) in spans.items():
        mark = b"" if form == "plain" else MARKS[name]
        edges = starts[[*range(a, max(b, a + 1), units), b]].tolist()
        for start, end in zip(edges, edges[1:]):
            yield doc_id, text_id, place, mark, text[start:end], *about
            place, mark = place + 1, b""


def streamed(rows: DataFrame, change, schema: pa.Schema, text: str = "piece") -> DataFrame:
    """Passes the rows of each task, as tuples, through the generator ``change``.  Rows
    are read and written in batches of bounded size; ``text`` is their longest column."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        pack = lambda: pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in
                                                   zip(zip(*held), schema)], schema=schema)
        for row in change(row for b in blocks(batches, text) for row in zip(*(column.to_pylist() for column in b.columns))):
            held.append(row)
            size += 100 + sum(len(value) for value in row if isinstance(value, (bytes, str)))
            if size > BLOCK_BYTES:
                yield pack()
                held, size = [], 0
        if held:
            yield pack()

    return rows.mapInArrow(run, ", ".join(f"{field.name} {field.type}" for field in schema).replace("int64", "long"))


def pieces(docs: DataFrame, seed: int = 1, units: int = PIECE_UNITS) -> DataFrame:
    """The rearranged texts in pieces of at most ``units`` units, in the columns of ``PIECE``.

    All pieces of a document are in one task and follow each other in output order; ``mark``
    is the marker that stands before a piece.  The draws of a document come from a SHA-256 of
    the seed and its id.  Null texts count as empty and have one empty piece; a null id draws
    like an empty one; an id with several texts has each of them rearranged; equal rows have
    equal pieces side by side; an empty table gives no rows; further columns are ignored.
    """
    def all_cut(rows: Iterable[tuple]) -> Iterator[tuple]:
        for doc_id, text, text_id in rows:
            yield from cut(doc_id, text_id, text, seed, units)

    rows = texts(docs).withColumn("text_id", F.xxhash64("text")).withColumn("text", F.col("text").cast("binary"))
    return (streamed(rows, all_cut, PIECE, "text").repartition("doc_id", "text_id")
            .sortWithinPartitions("doc_id", "text_id", "place"))


def rearrange(docs: DataFrame, seed: int = 1) -> DataFrame:
    """``doc_id``, ``form`` and the rearranged ``text`` of every row; see ``pieces``."""
    def joined(rows: Iterable[tuple]) -> Iterator[tuple]:
        for (doc_id, _), group in groupby(rows, lambda row: row[:2]):
            copies, last, text, form = 0, None, bytearray(), None
            for _, _, place, mark, piece, form, *_ in group:
                copies += place == 0
                if place != last:
                    text += mark + piece
                last = place
            for _ in range(copies):
                yield doc_id, form, text.decode()

    return streamed(pieces(docs, seed), joined, TEXTS)


def restore(rearranged: DataFrame) -> DataFrame:
    """All columns, with the original ``text`` made from the rearranged one and its ``form``."""
    back = lambda pattern, order: F.regexp_replace("text", f"(?s)^{pattern}$", order)
    return rearranged.withColumn("text", F.when(F.col("form") == "psm", back("<P>(.*)<S>(.*)<M>(.*)", "$1$3$2"))
                                 .when(F.col("form") == "spm", back("<S>(.*)<P>(.*)<M>(.*)", "$2$3$1")).otherwise(F.col("text")))


def digests(arranged: DataFrame) -> DataFrame:
    """For each document of ``pieces`` its form, numbers of units and characters, and SHA-256
    digests of the rearranged text and of the text restored from that.

    Both are fed piece by piece.  Which part a piece restores is told by the last marker
    before it, and one more sort within the task puts the parts in their old order.
    """
    part_of = {MARKS[name]: number for number, name in enumerate(ORIGINAL)}

    def told_apart(rows: Iterable[tuple]) -> Iterator[tuple]:
        for key, group in groupby(rows, lambda row: row[:2]):
            digest, part, copies, last, about = hashlib.sha256(), 0, 0, None, ()
            for _, _, place, mark, piece, *about in group:
                copies += place == 0
                if place != last:
                    digest.update(mark)
                    digest.update(piece)
                    part = part_of.get(mark, part)
                    yield *key, part, place, piece, None, None, None, None
                last = place
            yield *key, -1, copies, digest.hexdigest().encode(), *about

    def restored(rows: Iterable[tuple]) -> Iterator[tuple]:
        for (doc_id, _), group in groupby(rows, lambda row: row[:2]):
            _, _, _, copies, output, *about = next(group)
            digest = hashlib.sha256()
            for row in group:
                digest.update(row[4])
            for _ in range(copies):
                yield doc_id, *about, output.decode(), digest.hexdigest()

    back = streamed(arranged, told_apart, SORTED_BACK).sortWithinPartitions("doc_id", "text_id", "part", "place")
    return streamed(back, restored, DIGESTS)


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is rearranged, with digests of its new text and of the restored one."""
    return (digests(pieces(documents(spark, folder)))
            .select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"))
