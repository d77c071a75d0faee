"""The whole pipeline over small tables with odd rows and further columns."""

import random

import corpus_pipeline
from mortalis.llm.corpus import documents

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, removal string, lines int, half int, shard string"


def write(spark, folder, rows):
    spark.createDataFrame([(i, text, "en", "s", len(text or ""), f"r{i}", i, None, "x") for i, text in rows],
                          DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    (spark.createDataFrame([(i, 1, 0) for i, text in rows if text], "doc_id long, quality int, toxic int")
     .write.parquet(f"{folder}/labels.parquet"))


def test_keeps_clean_documents_and_their_columns(spark, tmp_path):
    draw = random.Random(3)
    names = ["".join(draw.choices("abcdeinorst", k=draw.randint(1, 9))) for _ in range(3000)]
    text = lambda size: " ".join(draw.choices(names, k=size))
    passage = text(60)
    rows = [(i, text(100)) for i in range(60)] + [(70, None), (71, ""), (72, passage), (73, f"{text(50)} {passage}")]
    rows += [(80 + i, rows[5][1].upper() if i % 2 else rows[5][1]) for i in range(9)]
    write(spark, tmp_path, rows)
    docs, kept = documents(spark, str(tmp_path)), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        kept[name] = {r.doc_id: r for r in docs.collect()}
        assert docs.columns == documents(spark, str(tmp_path)).columns
        assert all((r.removal, r.lines, r.half, r.shard) == (f"r{i}", i, None, "x") for i, r in kept[name].items())
    assert set(kept["quality"]) >= {i for i, text in rows if not text}
    assert not set(range(80, 88)) & set(kept["exact copies"]) and 88 in kept["exact copies"] and 5 not in kept["exact copies"]
    assert passage not in kept["repeated passages"][73].text
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == set(kept["repeated passages"])


def test_no_documents(spark, tmp_path):
    write(spark, tmp_path, [])
    assert not corpus_pipeline.run(spark, str(tmp_path)).collect()
