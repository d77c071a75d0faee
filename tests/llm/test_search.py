"""Ranked search against a version that scores every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from mortalis.llm import search

SCHEMA = "doc_id long, text string, score long, term string"


def words(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w)
            for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def expected(docs, items, top):
    bags = [(i, Counter(words(text))) for i, text in docs]
    filled, total = sum(bool(bag) for _, bag in bags), sum(bag.total() for _, bag in bags)
    df = Counter(term for _, bag in bags for term in bag)
    found = {}
    for item, text in items:
        scores = []
        for i, bag in bags:
            m = 10 + 90 * bag.total() * filled // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
                        for t in set(words(text)) & bag.keys())
            if score > 0:
                scores.append((-score, i))
        found[item] = [(i, -score) for score, i in sorted(scores)[:top]]
    return found


def found(spark, docs, items, top, path):
    filled = search.write_index(spark.createDataFrame([(*d, 5, "x") for d in docs], SCHEMA).repartition(3), path)
    rows = search.search(spark.read.parquet(path), filled, spark.createDataFrame(items, "item_id long, text string"), top)
    made = {item: [] for item, _ in items}
    for r in sorted(rows.collect(), key=lambda r: (r.item_id, r.rank)):
        made[r.item_id].append((r.doc_id, r.score))
        assert r.rank == len(made[r.item_id])
    return made


@pytest.mark.parametrize("top", [1, 10])
def test_equals_scoring_everything(spark, tmp_path, monkeypatch, top):
    draw = random.Random(top)
    names = [f"w{i}" for i in range(400)]
    text = lambda size: " ".join(draw.choices(names, [1 / (i + 1) for i in range(400)], k=size))
    docs = [(i, text(draw.choice([3, 30, 300]))) for i in range(1500)]
    docs += [(3000 + i, docs[7][1]) for i in range(40)] + [(4000, None), (4001, ""), (4002, "w399 " * 70_000), (4003, "É café W1-w2_ñ 5")]
    items = [(i, text(draw.choice([1, 4, 40]))) for i in range(40)] + [(50, None), (51, "unknown"), (52, "W399 café!"), (53, docs[7][1])]
    monkeypatch.setattr(search, "SEGMENT_BYTES", 200_000)
    monkeypatch.setattr(search, "ITEMS_AT_ONCE", 20)
    assert found(spark, docs, items, top, f"{tmp_path}/index") == expected(docs, items, top)


def test_repeated_rows_and_no_rows(spark, tmp_path):
    docs = [(1, "one two"), (1, "one two"), (2, "three"), (5, "six seven eight nine")]
    assert found(spark, docs, [(1, "ONE"), (2, "four")], 10, f"{tmp_path}/a") == expected(docs, [(1, "ONE"), (2, "four")], 10)
    assert found(spark, docs[:0], [(1, "one")], 10, f"{tmp_path}/b") == {1: []}
    assert found(spark, docs, [(1, "one"), (1, "three")], 10, f"{tmp_path}/c") == expected(docs, [(1, "one three")], 10)
