"""Sharding, similarity and quality operators against brute force on small made-up rows."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from haemoflow.llm import embedding_dedup, jaccard_join, quality, sharding, vector_search


def test_shards_keep_the_mixture(spark):
    rows = [(i, ["hot", "b", None][0 if i % 4 < 2 else i % 4 - 1], None if i % 50 == 0 else "é" * (i % 7)) for i in range(403)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, source string, text string").withColumn("shard", F.lit("clash"))
    got = sharding.interleave(docs, 10).collect()
    source = {i: s for i, s, _ in rows}
    assert len(got) == 404
    sizes = Counter(r.shard for r in got)
    assert set(sizes) == set(range(10)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(n)) for s, n in sizes.items())
    for name in ("hot", "b", None):
        counts = Counter(r.shard for r in got if source[r.doc_id] == name)
        assert max(counts.values()) - min(counts.values()) <= 3
    assert sharding.interleave(docs.limit(0), 10).count() == 0


def vectors() -> list[tuple]:
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 16))
    x = [centres[i % 6] + 0.1 * rng.normal(size=16) if i % 3 else rng.normal(size=16) for i in range(300)]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)]
    rows += [(300, rows[1][1], 1), (301, rows[1][1], 0), (302, None, 1), (303, [0.0] * 16, 1), (304, [float("nan")] * 16, 1)]
    return [*rows, (305, [None] * 16, 1), (306, rows[2][1], None), (307, [1.0, 2.0], 1), rows[1]]


def cosines(rows: list[tuple]) -> dict[tuple[int, int], float]:
    ok = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows if v and len(v) == 16 and None not in v and np.isfinite(v).all() and any(v)}
    return {(a, b): float(ok[a] @ ok[b]) for a in ok for b in ok if a != b}


def test_near_duplicate_vectors_equal_brute_force(spark):
    rows = vectors()
    label = {i: y for i, _, y in rows}
    links = {p for p, c in cosines(rows).items() if c >= 0.93 and label[p[0]] == label[p[1]] is not None}
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = embedding_dedup.near_duplicates(df, window=8, block=64).collect()
    assert len(got) == len(rows)
    count = Counter(a for a, _ in links)
    for r in got:
        assert r.n_links == count[r.vec_id] and r.kept == (r.component_id == r.vec_id)
    component = {r.vec_id: r.component_id for r in got}
    assert all(component[a] == component[b] for a, b in links) and links


def test_links_in_dense_regions_are_found(spark):
    """Pairs just above the threshold among vectors that all have a cosine of about 0.8 with each other."""
    rng = np.random.default_rng(5)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    e = unit(rng.normal(size=(3000, 63)))
    e[1::2][:300] = unit(0.68 * e[::2][:300] + (1 - 0.68**2) ** 0.5 * e[1::2][:300])
    x = np.hstack([np.full((3000, 1), 0.8**0.5), 0.2**0.5 * e])
    links = np.argwhere(np.triu(x @ x.T >= 0.93, 1))
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in embedding_dedup.near_duplicates(df).collect()}
    found = [got[a].component_id == got[b].component_id for a, b in links.tolist()]
    assert len(links) > 100 and np.mean(found) >= 0.98
    assert sum(r.n_links for r in got.values()) == 2 * sum(found)


def test_nearest_vectors(spark):
    rows = vectors()
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = vector_search.nearest(df, df.where("vec_id % 10 = 0"), shard_rows=100).collect()
    near = cosines(rows)
    hits = 0
    for r in got:
        if r.query_id != 307 and r.vec_id != 307:
            assert abs(near[r.query_id, r.vec_id] - r.score) < 1e-9
            best = sorted((-round(c, 12), b) for (a, b), c in near.items() if a == r.query_id)[:5]
            hits += r.vec_id in [b for _, b in best]
    assert hits >= 0.9 * len(got) and Counter(r.query_id for r in got)[0] == 5


def test_many_queries_of_one_shard_are_all_answered(spark):
    x = np.random.default_rng(3).normal(size=(600, 8))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = vector_search.nearest(df, df).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = np.argsort(-(unit @ unit.T - 3 * np.eye(600)), 1)
    assert len(got) == 3000
    assert np.mean([near[r.query_id, r.rank - 1] == r.vec_id for r in got]) >= 0.9


def test_equally_near_vectors_are_taken_by_key(spark):
    """One direction at many lengths: all are equally near, so the smallest keys come first."""
    rng = np.random.default_rng(9)
    x = [(rng.normal(size=16)).tolist() for _ in range(60)]
    same = np.array(x[0])
    rows = [(i, (same * rng.uniform(0.1, 9)).tolist() if i < 40 else x[i]) for i in range(60)]
    df = spark.createDataFrame([rows[i] for i in rng.permutation(60)], "vec_id long, embedding array<double>")
    got = vector_search.nearest(df, df.where("vec_id in (2, 30)")).orderBy("query_id", "rank").collect()
    assert [r.vec_id for r in got] == [0, 1, 3, 4, 5, 0, 1, 2, 3, 4]


def test_similar_documents_equal_brute_force(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    docs: list[tuple] = [(i, " ".join(rng.choices(words, k=rng.randint(1, 80)))) for i in range(120)]
    for i in range(120, 200):
        copy = docs[i % 7 + 20][1].split()
        copy[rng.randrange(len(copy))] = "new"
        docs.append((i, " ".join(copy)))
    docs += [(200, None), (201, ""), (202, " \n"), (203, "two words"), (204, "two  words"), (205, docs[3][1]), docs[5], (None, docs[5][1])]
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} for i, t in docs if i is not None and (w := (t or "").split())}
    links = {(a, b) for a in sets for b in sets if a != b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    got = jaccard_join.similar_documents(spark.createDataFrame(docs, "doc_id long, text string"), block=16).collect()
    count, classes = Counter(a for a, _ in links), {r.doc_id: r.class_id for r in got}
    assert len(got) == len(docs) and all(r.n_links == count[r.doc_id] for r in got if r.doc_id is not None)
    assert all(classes[a] == classes[b] for a, b in links) and classes[204] == 203 and classes[205] == 3


def test_rows_of_a_trie_node_meet_like_all_pairs():
    rng = np.random.default_rng(8)
    base = rng.integers(0, 256, (12, 140), np.uint8)
    sketch = base[rng.integers(0, 12, 300)]
    change = rng.random(sketch.shape) < rng.random((300, 1)) * 0.5
    sketch = np.where(change, rng.integers(0, 256, sketch.shape), sketch).astype(np.uint8)
    node = rng.integers(0, 25, 300)
    got = jaccard_join.alike(sketch, node, sketch[:, 5:7], 90)
    near = ((sketch[:, None] == sketch).sum(-1) >= 90) & (node[:, None] == node)
    reach = near
    for _ in range(9):
        reach = reach @ reach
    assert ((got[:, None] == got) == reach).all() and (got != np.arange(300)).sum() > 50


def test_shared_boilerplate_makes_no_candidates(spark):
    # Texts made up for the test: a third of the words is the same in all of them.
    rng = random.Random(9)
    frame = " ".join(f"f{i}" for i in range(40))
    docs = [(i, frame + " " + " ".join(f"w{rng.randrange(9000)}" for _ in range(80))) for i in range(1500)]
    docs.append((1500, docs[7][1] + " end"))
    got = jaccard_join.similar_documents(spark.createDataFrame(docs, "doc_id long, text string")).where("n_links > 0").collect()
    assert {(r.doc_id, r.n_links, r.class_id) for r in got} == {(7, 1, 7), (1500, 1, 7)}


def test_quality_is_learnt_from_document_labels(spark):
    rng = random.Random(6)
    good = lambda: " ".join(rng.choices(["river", "stone", "walks", "under", "morning"], k=300))
    bad = lambda: good()[:1100] + " BUY!! NOW$$ " * 60
    docs = [(i, good() if i % 3 else bad()) for i in range(400)] + [(400, None), (401, "")]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(None, 1), (5, None)], "doc_id long, quality int")
    model = quality.train(df, labels)
    rows = quality.score(df, model).withColumn("held", quality.held_out("doc_id")).collect()
    held = [r for r in rows if r.held and r.doc_id < 400]
    assert len(held) > 80 and np.mean([(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in held]) > 0.95
    assert len({r.score for r in rows if r.doc_id >= 400}) == 1
    assert quality.train(df, labels.limit(0)) is None and quality.score(df.limit(1), None).first().score == 0.5
