"""BPE coding, packing, token totals and archives: against libraries, models and exact round trips."""

import gzip
import os
import random
import tempfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from haemoflow.llm import bpe, packing, quality, queries, token_rollups, warc

SPEC = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts(n: int) -> list[str]:
    rng = random.Random(3)
    parts = [*"aabcdest' \n\t.,!1234éñ日語ß\x00\x85", "'s", "'re", "'ll", "the", " and", "<|endoftext|>", "\r\n", "　", "\U0001f600"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(n)] + ["", "a" * 3000, " " * 90 + "x", "ab" * 99]


def test_codec_equals_the_library():
    texts, library, codec = odd_texts(3000), Tokenizer.from_file(SPEC), bpe.codec(bpe.read_spec(SPEC))
    ids, counts = codec.encode(texts)
    ends = np.r_[0, np.cumsum(counts)]
    want = [x.ids for x in library.encode_batch(texts, add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == want
    assert codec.decode(ids, counts) == texts


def test_batches_without_short_words_and_words_with_equal_sums():
    library, codec = Tokenizer.from_file(SPEC), bpe.ByteBPE(bpe.read_spec(SPEC))
    # Made-up words of two letters each in the order of the Thue-Morse sequence: sums of powers can't tell them apart.
    order = [bin(i).count("1") % 2 for i in range(1024)]
    twins = ["".join("ab"[x] for x in order), "".join("ba"[x] for x in order)]
    for texts in (["x" * 100], ["hello"], ["hello " + "y" * 90], twins):
        ids, counts = codec.encode(texts)
        ends = np.r_[0, np.cumsum(counts)]
        assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_packing_places_every_id_once(spark):
    texts = [*odd_texts(200), None, "one two three " * 900]
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string").withColumn("length", F.lit("clash"))
    rows = packing.pack(packing.cut_documents(docs, SPEC, length=256), 256, open_bins=8).collect()
    library, sequences = Tokenizer.from_file(SPEC), {}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) == r.length and (r.piece == 0 or r.length == 256)
        want = [*library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 0]
        assert ids.tolist() == want[r.start : r.start + r.length]
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) <= 1.1 * sum(r.length for r in rows) / 256 + 1


def test_totals_follow_inserts_deletes_and_revisions_once(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    changes = lambda rows: spark.createDataFrame(rows, "source string, lang string, text string, sign int")
    totals = token_rollups.TokenRollups(spark, folder)
    assert totals.totals().count() == 0
    first = changes([("a", "en", "hello world", 1), ("a", "en", None, 1), (None, None, "x", 1), ("b", "de", "gone", 1)])
    assert totals.apply(first, "one", SPEC, "v1")
    assert not totals.apply(first, "one", SPEC, "v1")
    assert totals.apply(changes([("b", "de", "gone", -1), ("a", "en", "hello world", -1), ("a", "en", "hello", 1)]), "two", SPEC, "v1")
    got = {(r.source, r.lang, r.tokenizer): (r.documents, r.tokens, r.bytes) for r in totals.totals().collect()}
    assert got == {("a", "en", "v1"): (2, 1, 5), (None, None, "v1"): (1, 1, 1)}


def test_token_totals_of_a_corpus_that_changes(spark, monkeypatch):
    texts = [*odd_texts(200), None]
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs = spark.createDataFrame([(f"s{i % 3}", t) for i, t in enumerate(texts)], "source string, text string").withColumn("lang", F.lit("en"))
    docs.write.parquet(f"{base}/documents.parquet")
    apply, added, signs = token_rollups.TokenRollups.apply, [], set()

    def watched(self, changes, *rest):
        signs.update(r.sign for r in changes.select("sign").distinct().collect())
        added.append(apply(self, changes, *rest))

    monkeypatch.setattr(token_rollups.TokenRollups, "apply", watched)
    got = {r.source: (r.documents, r.tokens, r.bytes) for r in queries.token_totals(spark, base, SPEC).collect()}
    library, want = Tokenizer.from_file(SPEC), {}
    for i, t in enumerate(texts):
        one = 1, len(library.encode(t or "", add_special_tokens=False).ids), len((t or "").encode())
        want[f"s{i % 3}"] = tuple(a + b for a, b in zip(want.get(f"s{i % 3}", (0, 0, 0)), one))
    assert got == want and added == [True, True, True, False] and signs == {1, -1}


def test_long_texts_teach_the_quality_model(spark):
    good, bad = "a calm and ordinary sentence. " * 4000, "#$%@! 4711 ~~ " * 8000  # made up for the test; 110 KB each
    rows = [(i, good if i % 2 else bad, i % 2) for i in range(60)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").withColumn("score", F.lit("clash"))
    model = quality.train(docs, spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, quality int"))
    assert all((r.score > 0.5) == (r.doc_id % 2 == 1) for r in quality.score(docs, model).collect())


def test_archive_round_trip_with_equal_null_and_tricky_pages(spark):
    trap = "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"  # made-up page that looks like a record
    pages = [(5, "u", "same é"), (2, None, "same é"), (9, "u\r\nX: y", None), (7, "u", trap), (8, "u", "")]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/archive"
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, "2026-01-01T00:00:00Z")
    rows = {r.id: r for r in warc.read_archive(spark, folder).withColumn("id", warc.page_key(F.col("record_id"))).collect()}
    assert {k: r.record_type for k, r in rows.items()} == {2: "response", 5: "revisit", 7: "response", 8: "response", 9: "revisit"}
    assert rows[5].refers_to == "<urn:page:2>" and rows[5].payload_digest == rows[2].payload_digest and rows[5].payload_bytes == 7
    assert bytes(rows[7].payload).decode() == trap and not any(r.problem for r in rows.values())


@pytest.mark.parametrize("zipped", [False, True])
def test_damaged_archives_lose_only_the_damaged_record(zipped):
    body = [f"page {i} ".encode() * 20 for i in range(4)]
    records = [b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(b), b) for b in body]
    members = [gzip.compress(r) if zipped else r for r in records]
    members[1] = members[1][: len(members[1]) // 2]  # deliberately cut short
    found = list(warc.salvage(b"".join(members)))
    assert [r.block for r, *_ in found if r] == [body[0], body[2], body[3]]
    start = len(members[0])
    assert [(a, b) for r, a, b, _ in found if r is None] == [(start, start + len(members[1]))]


def made_up_records(n: int) -> tuple[list[bytes], list[bytes]]:
    """Payloads, made up for the tests, and the records that hold them."""
    rng = random.Random(8)
    body = [f"page {i} ".encode() + rng.randbytes(300) for i in range(n)]
    return body, [b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(b), b) for b in body]


def test_plain_archive_with_a_damaged_start_and_zipped_payloads():
    body, records = made_up_records(4)
    zipped = gzip.compress(b"a payload that was sent compressed")
    records[2] = b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(zipped), zipped)
    for start in (b"WXRC" + records[0][4:], records[0][150:]):  # deliberately damaged
        found = list(warc.salvage(start + b"".join(records[1:])))
        assert [r.block for r, *_ in found if r] == [body[1], zipped, body[3]]
        assert [(a, b) for r, a, b, _ in found if r is None] == [(0, len(start))]


def test_members_of_several_records_lose_only_the_damaged_ones():
    body, records = made_up_records(6)
    broken = records[1].replace(b"Content-Length: 3", b"Content-Length: 9")  # deliberately wrong
    whole, last = gzip.compress(records[0] + broken + records[2]), gzip.compress(records[5])
    cut = gzip.compress(records[3] + records[4])[:-150]  # deliberately cut short
    found = list(warc.salvage(whole + cut + last + records[0]))
    assert [r.block for r, *_ in found if r] == [body[i] for i in (0, 2, 3, 5, 0)]
    gaps = [(a, b) for r, a, b, _ in found if r is None]
    assert gaps == [(0, len(whole)), (len(whole), len(whole + cut))]
    flipped = bytearray(gzip.compress(b"".join(records), 1))
    flipped[-5] ^= 1  # a deliberately wrong checksum
    assert [r.block for r, *_ in warc.salvage(bytes(flipped)) if r] == body
