"""The corpus pipeline, stage by stage and as a whole, on a small corpus made up for the test."""

import random
import tempfile

import numpy as np
import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(9)
    texts = {i: f"{sentence(rng, 60)}." for i in range(60)}
    texts |= {60 + i: "".join(rng.choices("#$%&@!0123456789 ", k=400)) for i in range(60)}  # junk made up for the test
    passage = sentence(rng, 70)
    texts |= {200: texts[1], 201: texts[2] + " tail", 202: f"{passage} {sentence(rng, 90)}", 203: f"{sentence(rng, 90)} {passage}", 204: None, 205: ""}
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60)) for i in range(120)], "doc_id long, quality int").write.parquet(f"{base}/labels.parquet")
    return base, texts, passage


def frame(spark, texts, ids):
    return spark.createDataFrame([(i, texts[i], "en", "web", len(texts[i] or "")) for i in ids], SCHEMA)


def test_quality_stage_keeps_clean_documents(spark, corpus):
    base, texts, _ = corpus
    docs = spark.read.parquet(f"{base}/documents.parquet")
    kept = pipeline.keep_good(spark, docs, base)
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == docs.columns and set(range(60)) | {200, 201, 202, 203} <= ids and not ids & set(range(60, 120))


def test_near_duplicate_stage_keeps_the_first_of_each_group(spark, corpus):
    base, texts, _ = corpus
    docs = frame(spark, texts, [0, 1, 2, 2, 200, 201, 204, 205]).union(frame(spark, {None: "no id"}, [None]))
    kept = pipeline.keep_distinct(spark, docs, base)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect()) == [(False, i) for i in (0, 1, 2, 204, 205)] + [(True, 0)]


def test_repeats_stage_cuts_the_later_copy_of_a_passage(spark, corpus):
    base, texts, passage = corpus
    docs = frame(spark, texts, [0, 200, 1, 202, 203, 204, 205])
    rows = {r.doc_id: r for r in pipeline.cut_repeats(spark, docs, base).collect()}
    assert rows.keys() == {0, 1, 202, 203, 204, 205}  # 200 is a copy of 1 and has nothing else
    assert rows[202].text == texts[202] and passage in texts[203] and passage not in rows[203].text
    assert all(r.n_chars == len(r.text or "") for r in rows.values() if r.text)


def test_whole_pipeline_packs_what_is_left(spark, corpus):
    base, texts, _ = corpus
    rows = pipeline.run(spark, base).collect()
    ids = {r.doc_id for r in rows}
    assert set(range(60)) | {202, 203} <= ids and not ids & ({200, 201} | set(range(60, 120)))
    filled = {}
    for r in rows:
        assert len(np.frombuffer(r.ids, "<u4")) == r.length
        filled[r.sequence_id] = filled.get(r.sequence_id, 0) + r.length
    assert max(filled.values()) <= 2048
