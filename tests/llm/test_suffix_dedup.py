"""Removal of repeated passages against a byte-by-byte model."""

import random

import pytest
from pyspark.sql import functions as F

from haemoflow.llm.suffix_dedup import LENGTH, SuffixIndex, batch_sizes, remove_repeats


def model(docs: list[tuple[int, str | None]]) -> dict[tuple[int, str], tuple[int, int, bytes]]:
    seen: set[bytes] = set()
    out = {}
    for key, text in sorted({(k, t or "") for k, t in docs}):
        data = text.encode()
        covered = [False] * len(data)
        for i in range(len(data) - LENGTH + 1):
            if data[i : i + LENGTH] in seen:
                covered[i : i + LENGTH] = [True] * LENGTH
            seen.add(data[i : i + LENGTH])
        spans = sum(c and not (i and covered[i - 1]) for i, c in enumerate(covered))
        out[key, text] = len(data), spans, bytes(b for b, c in zip(data, covered) if not c)
    return out


def corpus() -> list[tuple[int, str | None]]:
    """Made-up texts with shared passages, edited copies, runs of one letter and letters of several bytes."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéñ日", k=rng.randint(1, 9))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    shared = [text(40) for _ in range(4)]
    docs = [text(rng.randint(0, 60)) + rng.choice(shared)[rng.randint(0, 60) :] + text(rng.randint(0, 30)) for _ in range(60)]
    docs += [docs[3], docs[3], docs[4].replace("a", "b", 1), docs[5][:50] + "x" + docs[5][50:], "a" * 500, "a" * 130, "ab" * 300, "", "short"]
    return [*enumerate(docs), (1000, None), (3, docs[3])]


@pytest.mark.parametrize(("batches", "together"), [(1, 10_000), (2, 5), (6, 10_000)])
def test_equals_the_model(spark, batches, together):
    docs = corpus()
    df = spark.createDataFrame(docs, "doc_id long, text string").withColumn("kept", F.lit("of the input")).withColumn("lang", F.lit("en"))
    got = remove_repeats(df.repartition(3), batches=batches, most_together=together)
    assert got.columns == ["doc_id", "lang", "n_bytes", "n_removed", "spans", "kept"]
    want = {k: v for (k, _), v in model(docs).items()}
    rows = got.collect()
    assert len(rows) == len(docs)
    for r in rows:
        size, spans, kept = want[r.doc_id]
        assert (r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept)) == (size, size - len(kept), spans, kept)


def test_whole_characters_stay_readable(spark):
    rows = remove_repeats(spark.createDataFrame(corpus(), "doc_id long, text string"), whole_characters=True).collect()
    assert sum(r.n_removed for r in rows) > 0
    for r in rows:
        bytes(r.kept).decode()


def test_empty_table_and_rows_without_a_key(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    long = " ".join(map(str, range(100, 140)))
    rows = remove_repeats(spark.createDataFrame([(None, long[:150]), (5, long[:150])], "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_removed > 100 for r in rows} == {None: False, 5: True}


def test_levels_merge_and_hold_each_entry_once(spark):
    rng = random.Random(8)
    text = lambda: " ".join(str(rng.random()) for _ in range(30))
    docs = [(i, text()) for i in range(60)]
    index = SuffixIndex(spark)
    rows = spark.createDataFrame([(k, 0, t) for k, t in docs], "_doc long, _tag long, _text string")
    sizes = []
    for i, size in enumerate(batch_sizes(4)):
        low, high = 10 * i, 10 * (i + size)
        index.add(rows.where((F.col("_doc") >= low) & (F.col("_doc") < high)), size, low - 1 if i else None)
        sizes.append([level.size for level in index.levels])
        held = [r.doc for level in index.levels for r in spark.read.parquet(level.path).select("doc", "at").distinct().collect()]
        written = sum(spark.read.parquet(level.path).count() for level in index.levels)
        assert len(held) == written and set(held) == set(range(high))
    assert sizes == [[1], [2], [2, 1], [6]]


def test_the_usual_batches_merge_levels(spark, monkeypatch):
    merged = []
    add = SuffixIndex.add
    monkeypatch.setattr(SuffixIndex, "add", lambda self, *a, **k: (add(self, *a, **k), merged.append([x.size for x in self.levels])))
    docs = spark.range(48).select(F.col("id").alias("doc_id"), F.repeat(F.sha2(F.col("id").cast("string"), 256), 2).alias("text"))
    assert remove_repeats(docs).count() == 48
    assert merged == [[1], [2], [2, 1], [6], [6]]
