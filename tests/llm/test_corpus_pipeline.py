import random

import corpus_pipeline
import pytest

from quotaflow.llm.quality import COMMON_WORDS

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(draw, n):
    common = COMMON_WORDS["en"].split()
    return " ".join(draw.choice(common) if draw.random() < 0.4 else "".join(draw.choices("abcdefghij", k=5)) for _ in range(n)) + "."


@pytest.fixture
def folder(spark, tmp_path):
    draw = random.Random(3)
    texts = {i: prose(draw, 500) for i in range(30)}
    benchmark = prose(draw, 40)
    texts[40] = texts[1] + " more"
    texts[41] = f"{prose(draw, 300)}\n{benchmark}\n{prose(draw, 300)}"
    texts[42] = "junk$$$ " * 300
    texts[43] = None
    for i in (2, 3, 4):
        texts[i] += "\nThis line is on every page of the site"
    rows = [(i, text, "en", "s", len(text or "")) for i, text in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, benchmark)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_takes_effect(spark, folder):
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert [(f.name, f.dataType) for f in docs.schema] == [(f.name, f.dataType) for f in spark.createDataFrame([], SCHEMA).schema]
        docs = docs.cache()
        left.append({r["doc_id"]: r["text"] for r in docs.collect()})
    clean = set(range(30))
    assert [set(texts) for texts in left] == [clean | {40, 41}, clean | {40, 41}, clean | {41}, clean]
    assert ["every page" in left[1][i] for i in (2, 3, 4)] == [False, False, True]


def test_run_packs_what_is_left(spark, folder):
    found = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in found} == set(range(30))
    assert all(0 <= r["offset"] and r["offset"] + r["length"] <= 4096 for r in found)


def test_empty_documents(spark, folder):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, folder)
        assert found.collect() == []
