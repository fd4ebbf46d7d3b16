"""Repeated words, SentencePiece coding and whitening: against plain searches, the library and floating-point algebra."""

import hashlib
import math
import os
import random

import numpy as np
import pytest
import sentencepiece

from haemoflow.llm import periodic_runs, pieces, queries, whitening

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def plain_runs(words: list, shortest: int, repeats: int) -> list[tuple[int, int, int]]:
    """All maximal runs, by trying every period at every place."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            if length >= max(shortest, repeats * period):
                found.setdefault((at, length), period)
            at = max(end, at + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive_words(rng: random.Random) -> list[str]:
    words = []
    for _ in range(rng.randint(0, 4)):
        unit = [rng.choice("abcd"[: rng.randint(1, 4)]) for _ in range(rng.randint(1, 14))]
        words += (unit * rng.randint(1, 12))[: rng.randint(1, 90)]
        words += [f"x{rng.randint(0, 30)}" for _ in range(rng.choice((0, 0, 3)))]
    return words


def test_runs_equal_a_plain_search(spark):
    rng = random.Random(4)
    texts = [rng.choice((" ", "\n", " \t")).join(repetitive_words(rng)) for _ in range(500)]
    texts += [None, "", " \t ", "é " * 30, "a b " * 24, "a b c " * 5000, "a b c " * 5000]
    docs = spark.createDataFrame([*enumerate(texts), (None, "z " * 24)], "doc_id long, text string").selectExpr("*", "text runs", "1 kept")
    rows = periodic_runs.collapse_runs(docs).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        words = ("z " * 24 if r.doc_id is None else texts[r.doc_id] or "").encode().split()
        runs = [tuple(x) for x in r.runs]
        if len(words) < 1000:
            assert runs == plain_runs(words, 24, 3)
        else:
            assert runs == [(0, 15000, 3)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r.kept.encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)


def test_run_digests_pick_the_run_of_most_periods(spark):
    text = " ".join(["a b"] * 13 + ["c"] + ["d e f g"] * 13 + ["h"] * 25)
    docs = spark.createDataFrame([(1, text), (2, "no runs"), (3, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in queries.run_digests(docs).collect()}
    one, none = rows[1], hashlib.sha256(b"").hexdigest()
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (3, 79, 25, 1, 25000)
    assert one.runs_sha256 == hashlib.sha256(b"0,26,2\n27,52,4\n79,25,1\n").hexdigest()
    assert one.collapsed_sha256 == hashlib.sha256(b"a b c d e f g h").hexdigest()
    assert tuple(rows[2])[1:7] == (0, None, None, None, None, none)
    assert rows[3].n_runs == 0 and rows[3].collapsed_sha256 == none


def test_pieces_equal_the_library(spark):
    rng = random.Random(6)
    parts = ["ab ", "the and ing", " \n\t'.,", "0123456789abcdef", "漢字かなカナ ", "éèüß ▁", "🙂🙃 a", "".join(map(chr, range(0x80, 0x3000, 7)))]
    texts = ["".join(rng.choices(part, k=rng.randint(0, 200))) for part in parts for _ in range(150)]
    texts += [None, "", " ", "▁", "<s></s><0x41><unk>", "\x00", "ab" * 3000, "a" * 9999, " " * 3000, "".join(rng.choices("acgt", k=9000))]
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string").selectExpr("*", "text ids")
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rows = pieces.encode_documents(docs, MODEL, decoded=True).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        want = library.encode(texts[r.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r.ids, "<u4").tolist() == want and r.n_tokens == len(want)
        assert r.decoded == library.decode(want)


def test_pieces_decode_any_ids_as_the_library():
    rng, library = random.Random(7), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    codec = pieces.codec(open(MODEL, "rb").read())
    for ids in ([rng.choice((rng.randrange(3, 259), rng.randrange(32000))) for _ in range(rng.randint(0, 12))] for _ in range(2000)):
        assert codec.decode(np.array(ids, np.int64), np.array([len(ids)])) == [library.decode(ids)]


def whitened_plainly(rows: list, components: int) -> dict:
    x = {key: [math.floor(256 * v) for v in vector] for key, vector in rows}
    distinct = np.array(sorted(set(map(tuple, x.values()))), float)
    centre = distinct.mean(0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    white = {key: (np.array(v) - centre) @ vectors[:, ::-1][:, :components] / np.sqrt(values[::-1][:components]) for key, v in x.items()}
    n, sums = len(distinct), [sum(int(v) for v in column) for column in distinct.T]
    deviation = {key: sum((n * a - s) ** 2 for a, s in zip(v, sums)) for key, v in x.items()}
    return {"n": n, "white": white, "deviation": deviation, "explained": values[::-1] / values.sum()}


@pytest.mark.parametrize("size", [1.0, 1e7])
def test_whitening_equals_floating_point_algebra(spark, size):
    rng = np.random.default_rng(8)
    vectors = (rng.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 1] * size).tolist()
    good = [*enumerate(vectors), *((1000 + i, v) for i, v in enumerate(vectors[:40]))]
    bad = [(2000, None), (2001, [1.0, None] + [0.0] * 4), (2002, [math.nan] * 6), (2003, [math.inf] * 6), (2004, [])]
    table = spark.createDataFrame(good + bad, "vec_id long, embedding array<double>").selectExpr("*", "1 n", "2 whitened")
    want, rows = whitened_plainly(good, 4), whitening.whiten(table).collect()
    assert len(rows) == 4 * len(good) and {r.n for r in rows} == {want["n"]}
    assert max(r.identity_error for r in rows) < 1e-9
    signs = {r.component: np.sign(r.whitened * want["white"][0][r.component - 1]) for r in rows if r.vec_id == 0}
    for r in rows:
        assert int(r.deviation) == want["deviation"][r.vec_id]
        assert r.whitened == pytest.approx(signs[r.component] * want["white"][r.vec_id][r.component - 1], abs=1e-9)
        assert r.explained == pytest.approx(want["explained"][r.component - 1], rel=1e-9)


def test_whitening_of_equal_variances_and_of_none(spark):
    corners = [(i, [float(i >> b & 1) for b in range(5)]) for i in range(32)]
    rows = whitening.whiten(spark.createDataFrame(corners, "vec_id long, embedding array<float>")).collect()
    assert len(rows) == 128 and max(r.identity_error for r in rows) < 1e-9
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 0.0]) for i in range(9)], "vec_id long, embedding array<float>")
    assert {r.component for r in whitening.whiten(line).collect()} == {1}
    assert whitening.whiten(line.where("vec_id = 3")).count() == 0
    assert whitening.whiten(line.where("vec_id > 99")).count() == 0
    uneven = spark.createDataFrame([(0, [1.0]), (1, [1.0, 2.0])], "vec_id long, embedding array<float>")
    with pytest.raises(Exception, match="entries"):
        whitening.whiten(uneven).count()


def test_characteristic_polynomial_of_known_matrices(spark):
    rng = np.random.default_rng(2)
    for _ in range(3):
        a = rng.integers(-50, 50, (5, 3))
        m = (a @ a.T).astype(object)  # rank 3: two roots are 0
        found = whitening.characteristic_polynomial(spark, m)
        assert found[:2] == [0, 0] and found[5] == 1 and found[4] == -np.trace(m)
        assert np.allclose(np.array(found[::-1], float), np.poly(m.astype(float)), rtol=1e-6, atol=1e-2 * abs(found[2]))
