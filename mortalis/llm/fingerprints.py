"""Short fingerprints whose likeness estimates how many word sequences two texts share.

One-permutation MinHash: each sequence of five words is hashed once, the hashes are
dealt into bins, and every bin keeps the low bits of its smallest hash.  An empty bin
borrows from another one, chosen by a fixed order of probes that is the same for all
texts, so that texts with the same sequences borrow alike.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mortalis.llm.corpus import documents, texts

WORDS = 5
BINS = 256
BITS = 8
PROBES = 12
VALUE_BITS = 56
LARGEST = (1 << VALUE_BITS) - 1
LOW_MASK = (1 << BITS) - 1
PRIME = BINS + 1


def _literal(values, kind: str = "bigint") -> Column:
    """A constant array, written as one SQL literal that is evaluated once."""
    return F.from_json(F.lit(str(list(values))), f"array<{kind}>")


def with_signature(df: DataFrame, text: str, name: str) -> DataFrame:
    """Adds the array ``name`` of ``BINS`` values of ``BITS`` bits for the column ``text``.

    A text of fewer than five words is one sequence; one without words has the
    signature of the empty sequence.
    """
    words, hashes, lowest, lows, filled = (f"_{name}_{x}" for x in ("words", "hashes", "lowest", "lows", "filled"))
    bin_of = lambda h: F.shiftright(h, VALUE_BITS)
    # One marker per bin, larger than any hash in it: a bin whose marker comes first is empty.
    markers = F.transform(F.sequence(F.lit(-BINS // 2), F.lit(BINS // 2 - 1)),
                          lambda b: F.shiftleft(b.cast("long"), VALUE_BITS).bitwiseOR(F.lit(LARGEST)))
    df = df.withColumn(words, F.split(F.trim(F.translate(text, "\t\n\x0b\f\r", "     ")), " +"))
    df = df.withColumn(hashes, F.sort_array(F.concat(markers, F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(words) - WORDS, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WORDS)])))))
    df = df.withColumn(lowest, F.filter(hashes, lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get(hashes, i - 1)))))
    df = df.withColumn(lows, F.transform(lowest, lambda h: F.when(
        h.bitwiseAND(F.lit(LARGEST)) != LARGEST, h.bitwiseAND(F.lit(LOW_MASK)).cast("int"))))
    df = df.withColumn(filled, F.filter(F.transform(lows, lambda v, i: (i + 1) * (1 << BITS) + v),
                                        lambda v: v.isNotNull()))
    return (df.withColumn(name, F.when(F.size(filled) == BINS, F.col(lows)).otherwise(_densified(lows, filled)))
            .drop(words, hashes, lowest, lows, filled))


def _densified(lows: str, filled: str) -> Column:
    """``lows`` with every null replaced by the value of the first filled bin on that bin's own route.

    Bin ``b`` (from 1) visits the bins ``b * k`` modulo a prime for k = 2, 3, ...: each route
    passes every bin once, and no two routes meet at the same step.  If the first steps find
    nothing, few bins are filled, and the earliest of those on the route is looked up instead.
    """
    routes = [_literal([(b * k) % PRIME - 1 for b in range(1, BINS + 1)], "int") for k in range(2, 2 + PROBES)]
    inverse = _literal([pow(b, -1, PRIME) for b in range(1, BINS + 1)], "int")
    step = lambda v, i: (F.shiftright(v, BITS) * F.get(inverse, i)) % PRIME
    earliest = lambda i: F.array_min(F.transform(
        filled, lambda v: step(v, i) * (1 << BITS) + v.bitwiseAND(F.lit(LOW_MASK)))).bitwiseAND(F.lit(LOW_MASK))
    probed = lambda i: F.coalesce(*[F.get(lows, F.get(r, i)) for r in routes], earliest(i))
    return F.transform(lows, lambda v, i: F.coalesce(
        v, F.when(F.size(filled) > PROBES, probed(i)).otherwise(earliest(i))))


def packed(signature: str) -> Column:
    """The signature as a string of two hex digits per bin."""
    digits = F.array(*[F.lit(f"{i:02x}") for i in range(1 << BITS)])
    return F.array_join(F.transform(signature, lambda v: F.get(digits, v)), "")


def likeness(a: str, b: str) -> Column:
    """Estimated share of word sequences in common, corrected for bins that agree by chance."""
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda e: e))
    chance = 2.0 ** -BITS
    return F.greatest((same / BINS - chance) / (1 - chance), F.lit(0.0))


def with_next(rows: DataFrame, ranges: int) -> DataFrame:
    """Deals rows into ranges of ids such that each range also holds, marked as
    ``borrowed``, the row that follows its last one in descending order of ids (the
    first row follows the last).  Adds ``range``; ids are taken to be unique."""
    ids = rows.select("doc_id")
    marks = ids.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges + 1)], 100 * ranges)).first()[0]
    found = ids.groupBy(_range_of(sorted(set(marks or [0]))).alias("range")).agg(F.max("doc_id")).collect()
    tops = sorted(top for _, top in found if top is not None) or [0]
    at = _range_of(tops)
    own = F.struct(F.col("at").alias("range"), F.lit(False).alias("borrowed"))
    lent = F.struct(((F.col("at") + 1) % len(tops)).alias("range"), F.lit(True).alias("borrowed"))
    is_top = F.get(_literal(tops), F.col("at")) == F.col("doc_id")
    return (rows.withColumn("at", at)
            .withColumn("place", F.explode(F.when(is_top, F.array(own, lent)).otherwise(F.array(own))))
            .select("*", "place.*").drop("at", "place"))


def _range_of(tops: list[int]) -> Column:
    """How many of the sorted ``tops`` lie below the id, looked up in two steps."""
    step = isqrt(len(tops)) + 1
    parts = [tops[i:i + step] for i in range(0, len(tops), step)]
    part = F.size(F.filter(_literal(p[-1] for p in parts[:-1]), lambda t: t < F.col("doc_id")))
    inner = F.get(F.from_json(F.lit(str(parts)), "array<array<bigint>>"), part)
    return (part * step + F.size(F.filter(inner, lambda t: t < F.col("doc_id")))).cast("int")


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited one, whose second half is replaced by
    the beginning of the next document in descending order of ids.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.  Null texts count as
    empty; an only document follows itself; an empty table gives no rows; further
    columns are ignored.  The texts are shuffled once, by ranges of ids.
    """
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = "PARTITION BY range ORDER BY borrowed, doc_id DESC"
    rows = with_next(texts(docs), ranges).withColumn("next_text", F.expr(f"lead(text) OVER ({order})"))
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.char_length("text") - half),
                      F.coalesce(F.substring("next_text", F.lit(1), half), F.lit("")))
    rows = rows.select("range", "borrowed", "doc_id", "text", edited.alias("edited"))
    rows = with_signature(with_signature(rows, "text", "own"), "edited", "changed")
    rows = rows.select("range", "borrowed", "doc_id", F.char_length("text").cast("long").alias("n_chars"),
                       F.sha2("edited", 256).alias("edited_sha256"), "own", "changed")
    rows = rows.withColumn("following", F.expr(f"lead(own) OVER ({order})")).where("NOT borrowed")
    return rows.select("doc_id", "n_chars", "edited_sha256", packed("own").alias("fingerprint"),
                       packed("changed").alias("edited_fingerprint"),
                       likeness("own", "changed").alias("near_edited"),
                       likeness("own", "following").alias("near_next"))


def fingerprinted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, compared with an edited copy and the next document."""
    return compare_with_next(documents(spark, folder))
