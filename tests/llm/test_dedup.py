"""Duplicate detection, cleaning and filtering against brute force on small made-up rows."""

import hashlib
import random
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from mortalis.llm import (cuckoo, exact_dedup, fingerprints, line_dedup, simhash, substring_dedup,
                          url_filter)
from mortalis.llm.corpus import stored_meanwhile
from mortalis.sources.storage import run_folder

SCHEMA = "doc_id long, text string, lang string, quality string, `Removal` int"


def made_up(seed=3, n=120):
    """Texts of invented words with copies, shared passages and lines, and odd rows."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 4)))
    passage = " ".join(word() for _ in range(45))
    texts = [None, "", " ", "\n\n", "one two", "a " * 60, "x" * 3000, passage, passage.upper()]
    while len(texts) < n:
        text = "".join(word() + draw.choice([" ", " ", " ", "  ", "\n", "\t"]) for _ in range(draw.randint(1, 90)))
        kind = draw.random()
        if kind < 0.2:
            text = draw.choice(texts) or ""
        elif kind < 0.5:
            text += "\n" + passage + "\n  " + text[:40]
        texts.append(text)
    return [(7 * i, t, None if i % 9 == 0 else "en", "clash", i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("blocks", [1, 64])
def test_exact_groups(docs, rows, blocks):
    groups = {}
    for doc, text, *_ in rows:
        groups.setdefault(lower(text), []).append(doc)
    text = {r[0]: lower(r[1]) for r in rows}
    got = exact_dedup.exact_groups(docs, max_blocks=blocks).collect()
    assert len(got) == len(rows)
    for r in got:
        own = groups[text[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (max(own), len(own), r.doc_id == max(own))
    assert sorted(r.doc_id for r in exact_dedup.drop_copies(docs).collect()) == sorted(map(max, groups.values()))


def test_unique_rows_are_recognised(spark):
    hashed = spark.range(2000).select(F.sha2(F.least("id", F.lit(1990)).cast("string"), 256).alias("h"))
    tested = exact_dedup.possibly_repeated(hashed, "h", 2000)
    assert 10 <= tested.where("maybe_repeated").count() < 60


def test_substring_removal(docs, rows):
    seen, want = set(), {}
    for doc, text, *_ in rows:
        words = re.findall(r"[^ \t-\r]+", text or "")
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            key = tuple(words[i:i + 20])
            if key in seen:
                gone[i:i + 20] = [True] * 20
            seen.add(key)
        want[doc] = [w for w, g in zip(words, gone) if not g], len(words), sum(gone)
    cut = substring_dedup.remove_repeats(docs)
    assert cut.columns == [*docs.columns, "removal_"]
    got, own = cut.collect(), {r.doc_id: r.Removal for r in docs.collect()}
    assert len(got) == len(rows) and sum(r.removal_.n_removed for r in got) > 500
    for r in got:
        assert (re.findall(r"[^ \t-\r]+", r.text), r.removal_.n_words, r.removal_.n_removed) == want[r.doc_id]
        assert r.Removal == own[r.doc_id]


def test_simhash_groups(docs, rows):
    got = {r.doc_id: r for r in simhash.near_groups(docs, radius=6).collect()}
    value = {d: int(r.fingerprint, 16) for d, r in got.items()}
    root = {d: d for d in value}
    changed = True
    while changed:
        changed = False
        for a in value:
            low = min(root[b] for b in value if (value[a] ^ value[b]).bit_count() <= 6)
            changed |= low < root[a]
            root[a] = min(low, root[a])
    assert {d: r.component_id for d, r in got.items()} == root
    assert value[0] == value[7] == 0


def expected_lines(rows):
    key = lambda line: (k := lower(line.strip(" \t\n\r\x0b\x0c"))) if len(line.strip(" \t\n\r\x0b\x0c")) > 9 else None
    holders = {}
    for doc, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc)
    return {doc: "\n".join(line for line in (text or "").split("\n")
                           if key(line) is None or min(holders[key(line)]) == doc) for doc, text, *_ in rows}


def test_line_index_is_reversible(spark, docs, rows):
    index = line_dedup.LineIndex(spark, run_folder(spark, "lines"), shards=3)
    index.add(docs.where("doc_id < 500"))
    index.add(docs.where("doc_id >= 500"))
    cleaned = lambda d: {r.doc_id: r.text for r in index.clean(d).collect()}
    assert cleaned(docs) == expected_lines(rows)
    gone = docs.where("doc_id % 2 = 0")
    index.delete(gone.select("doc_id"))
    left = [r for r in rows if r[0] % 2]
    assert cleaned(docs.where("doc_id % 2 = 1")) == expected_lines(left)
    index.add(gone)
    assert cleaned(docs) == expected_lines(rows)


def test_cuckoo_filter_forgets_only_what_it_is_told():
    hashes = np.random.default_rng(5).integers(0, 1 << 64, 20_000, np.uint64)
    known = cuckoo.CuckooFilter.of(hashes[:10_000])
    assert known.contains(hashes[:10_000]).all() and known.contains(hashes[10_000:]).mean() < 0.01
    assert known.remove(hashes[:5_000]).all()
    assert known.contains(hashes[5_000:10_000]).all() and known.contains(hashes[:5_000]).mean() < 0.01


def test_fingerprints(docs, rows):
    order = sorted(rows, key=lambda r: -r[0])
    text = {r[0]: r[1] or "" for r in rows}
    after = {a[0]: b[0] for a, b in zip(order, order[1:] + order[:1])}
    shingles = lambda t: {tuple(t.split()[i:i + 5]) for i in range(max(1, len(t.split()) - 4))}
    got = {r.doc_id: r for r in fingerprints.compare_with_next(docs).collect()}
    assert len(got) == len(rows)
    errors = []
    for doc, r in got.items():
        own, following = text[doc], text[after[doc]]
        edited = own[:len(own) - len(own) // 2] + following[:len(own) // 2]
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and r.n_chars == len(own)
        a, b = shingles(own), shingles(edited)
        errors.append(r.near_edited - len(a & b) / len(a | b))
        assert 0 <= r.near_next <= 1
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.12
    assert len({got[d].fingerprint for d in (0, 7)}) == 1


def test_url_rules_and_classifier(spark):
    hosts = ["good.com", "www.example.com", "a.example.com", "x.net", "y.net", "z.org"]
    urls = [f"http://{h}/{p}/{i}?q#f" for i in range(30) for h in hosts for p in ("en", "es", "fr")]
    odd = [None, "", "no scheme", "http://", "HTTP://A.B.Com", "http://com/x", "http://xcom/en/"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls + odd)],
                                  "page_id long, url string, host string")
    got = {r.page_id: r for r in url_filter.judge(pages).collect()}
    rule = {u: got[i].rule for i, u in enumerate(urls + odd)}
    assert rule["http://www.example.com/en/0?q#f"] == "www.example.com/en/"
    assert rule["http://a.example.com/en/0?q#f"] == "example.com/en/" and rule["http://com/x"] == "com/"
    assert rule["http://x.net/en/0?q#f"] is rule["HTTP://A.B.Com"] is rule["http://xcom/en/"] is rule[None] is None
    assert {r.verdict for r in got.values()} == {"allow", "block"}
    labelled = pages.select("url", F.when(F.col("url").contains(".org"), "block").otherwise("allow").alias("verdict"))
    learned = url_filter.judge(pages, rules=(), labelled=labelled).where("host LIKE '%.org'")
    assert {r.verdict for r in learned.collect()} == {"block"}


def test_url_classifier_learns_from_different_addresses(spark):
    rows = [(host, f"/{i}", verdict) for i in range(5) for host, verdict in (("aaaa.com", "allow"), ("zzzz.org", "block"))]
    labelled = spark.createDataFrame(rows * 40, "host string, path string, verdict string")
    model = url_filter.train(labelled, max_labelled=20)
    grams = F.concat(url_filter._grams("host"), url_filter._grams("path"))
    judged = model.transform(labelled.distinct().withColumn("grams", grams)).collect()
    assert all((r.prediction == 1) == (r.verdict == "block") for r in judged)


def test_tables_stored_meanwhile_are_deleted(spark):
    with stored_meanwhile(spark) as store:
        table = store(spark.range(5).toDF("n"), "numbers")
        path = Path(table.inputFiles()[0].removeprefix("file:")).parent
        assert table.count() == 5 and path.exists()
    assert not path.exists() and path.parent.exists()


def test_pipeline_keeps_columns_and_drops_copies(spark, sf001):
    import corpus_pipeline
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf001).schema.names == docs.schema.names, name
    packed = corpus_pipeline.run(spark, sf001)
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()


def test_line_removal_keeps_a_column_called_lines(docs):
    named = docs.withColumn("lines", F.col("doc_id") * 2)
    cleaned = line_dedup.drop_repeated_lines(named)
    assert cleaned.columns == [*named.columns, "lines_"]
    assert cleaned.where("lines = doc_id * 2 AND lines_.n_lines > 0").count() == named.count()
