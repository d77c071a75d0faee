"""Fill-in-the-middle against a version that works on one text at a time."""

import hashlib
import re

import pytest

from mortalis.llm import fill_in_middle

SCHEMA = "doc_id long, text string, form string, place long"


def expected(doc_id, text):
    """Made from the description alone: n, form, lengths, output."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    h = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i:i + 8], 16) for i in (0, 8, 16, 24))
    low, high = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return len(units), "plain", None, None, text
    if h4 % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def rows():
    odd = [None, "", " ", "a", "é", "<P>", "a<M>b", "<S", "<<P>>", "\x00\n\r\n", "日本語 text 😀 é", "$1\\2 $", "x" * 9000, "1 " * 9000]
    return [(i, text) for i, text in enumerate(odd + [f"Some words, number {i}.\nAnd more – übrig" for i in range(150)])]


def test_equals_one_text_at_a_time(spark, rows):
    table = spark.createDataFrame([(i, text, "own", 7) for i, text in rows], SCHEMA)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = {i: (*made[:4], digest(made[4]), digest(text or "")) for i, text in rows for made in [expected(i, text)]}
    for units in (3, fill_in_middle.PIECE_UNITS):
        found = fill_in_middle.digests(fill_in_middle.pieces(table, units=units)).collect()
        assert {r.doc_id: (r.n, r.form, *r[3:]) for r in found} == want
        assert len(found) == len(rows)
    assert {made[1] for made in want.values()} == {"plain", "psm", "spm"}


def test_texts_come_back(spark, rows):
    made = fill_in_middle.rearrange(spark.createDataFrame([(*row, "own", 7) for row in rows], SCHEMA))
    assert {r.doc_id: (r.form, r.text) for r in made.collect()} == {
        i: (e[1], e[4]) for i, text in rows for e in [expected(i, text)]}
    assert {r.doc_id: r.text for r in fill_in_middle.restore(made).collect()} == {i: text or "" for i, text in rows}


def test_repeated_rows_and_no_rows(spark):
    table = [(1, "one two three", "", 0)] * 3 + [(1, "another text", "", 0), (None, "no id", "", 0), (None, None, "", 0)]
    arranged = fill_in_middle.pieces(spark.createDataFrame(table, SCHEMA), units=1)
    restored = sorted(r.restored_sha256 for r in fill_in_middle.digests(arranged).collect())
    assert restored == sorted(hashlib.sha256((row[1] or "").encode()).hexdigest() for row in table)
    assert fill_in_middle.rearrange(spark.createDataFrame(table, SCHEMA)).count() == len(table)
    assert not fill_in_middle.digests(fill_in_middle.pieces(spark.createDataFrame([], SCHEMA))).collect()
