"""The corpus pipeline's stages on invented documents whose columns clash with the operators' own."""

import random

import pytest

import corpus_pipeline

WORDS = "river stone quiet morning light under bridge walks slowly garden window letter winter paper".split()
CLASHING = ("words", "lines", "m", "stratum", "_row", "_digest", "_node", "kept", "keep_id", "text_sha256", "node", "group")


def prose(seed, n=80):
    r = random.Random(seed)
    return " ".join(f"{r.choice(WORDS)}{r.randrange(300)}" for _ in range(n))


@pytest.fixture()
def corpus(spark, tables_dir):
    near = prose(1, 200)
    texts = [prose(i) for i in range(20)] + [prose(3), near, near + " end", "too short", None, ""]
    docs = spark.createDataFrame([(i, t, *[f"{c}{i}" for c in CLASHING]) for i, t in enumerate(texts)],
                                 ", ".join(["doc_id long", "text string", *(f"{c} string" for c in CLASHING)]))
    docs.write.parquet(f"{tables_dir}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(20)], "doc_id long, quality int").write.parquet(
        f"{tables_dir}/labels.parquet")
    return tables_dir


def test_stages_keep_every_column_and_drop_copies(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    left = {"quality rules": {*range(23)}, "exact duplicates": {*range(26)} - {20, 25}, "near duplicates": {*range(26)} - {20, 22}}
    for name, ids in left.items():
        kept = stages[name](spark, docs, corpus)
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert {r.doc_id for r in rows} == ids and len(rows) == len(ids), name
        assert all(r[c] == f"{c}{r.doc_id}" for r in rows for c in CLASHING)


def test_whole_pipeline_packs_what_is_left(spark, corpus):
    assert {r.doc_id for r in corpus_pipeline.run(spark, corpus).collect()} == {*range(20), 21}
