"""Corpus jobs ``job(spark, base, ...)`` over the tables in ``base``, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haemoflow.llm import (
    bpe,
    embedding_dedup,
    jaccard_join,
    packing,
    periodic_runs,
    pieces,
    quality,
    sharding,
    suffix_dedup,
    token_rollups,
    vector_search,
    warc,
    whitening,
)
from haemoflow.session import new_run_dir

RECORD_HEADER = 16  # bytes that a stored record takes besides its text


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def _tokenizer(path: str | None, name: str = "byte_bpe_50k.json") -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def corpus_shards(spark: SparkSession, base: str, shards: int = 40) -> DataFrame:
    """All documents in shards of equal row counts, each with the corpus's mixture of sources."""
    dealt = sharding.interleave(_table(spark, base, "documents"), shards)
    return dealt.select(
        "doc_id",
        (F.col("size") + RECORD_HEADER).alias("size"),
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def similar_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near-duplicate embeddings within each label, with the links of every vector."""
    return embedding_dedup.near_duplicates(_table(spark, base, "embeddings"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all vectors."""
    vectors = _table(spark, base, "embeddings")
    return vector_search.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Classes of documents that share at least 0.8 of their five-word shingles, with the links of every document."""
    return jaccard_join.similar_documents(_table(spark, base, "documents"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what is left without it."""
    cut = suffix_dedup.remove_repeats(_table(spark, base, "documents").select("doc_id", "text"))
    return cut.select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def corpus_changes(docs: DataFrame) -> dict[str, DataFrame]:
    """Batches of signed changes that together leave each document once, with its own text.

    All documents are inserted, a quarter of them as drafts of half their text.
    The drafts are then revised, while another quarter is deleted and comes back.
    """
    share = F.pmod(F.xxhash64("text"), F.lit(4))
    draft, text = F.expr("left(text, cast(char_length(text) / 2 as int))"), F.col("text")
    change = lambda value, sign: F.struct(value.alias("text"), F.lit(sign).alias("sign"))
    revised = F.when(share == 0, F.array(change(draft, -1), change(text, 1))).otherwise(F.array(change(text, -1)))
    return {
        "inserts": docs.select("source", "lang", F.when(share == 0, draft).otherwise(text).alias("text"), F.lit(1).alias("sign")),
        "revisions and deletes": docs.where(share < 2).select("source", "lang", F.inline(revised)),
        "returns": docs.where(share == 1).select("source", "lang", "text", F.lit(1).alias("sign")),
    }


def token_totals(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Documents, tokens and bytes by source, language and tokenizer, after batches of changes of which one arrives twice."""
    rollups = token_rollups.TokenRollups(spark, new_run_dir(spark, "token-totals"))
    path = _tokenizer(tokenizer)
    batches = corpus_changes(_table(spark, base, "documents"))
    for name in [*batches, "revisions and deletes"]:
        rollups.apply(batches[name], name, path, os.path.basename(path).partition(".")[0])
    return rollups.totals()


def packed_sequences(spark: SparkSession, base: str, tokenizer: str | None = None, length: int = 2048) -> DataFrame:
    """Where each piece of each document lies in training sequences of ``length`` tokens."""
    pieces = packing.cut_documents(_table(spark, base, "documents"), _tokenizer(tokenizer), length)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), length)


def token_round_trip(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return _coding_digests(bpe.encode_documents(_table(spark, base, "documents"), _tokenizer(tokenizer), decoded=True))


def piece_round_trip(spark: SparkSession, base: str, model: str | None = None) -> DataFrame:
    """Digests of every document's ids under a SentencePiece model and of the text decoded from them."""
    model = _tokenizer(model, "piece_bpe_32k.model")
    return _coding_digests(pieces.encode_documents(_table(spark, base, "documents"), model, decoded=True))


def _coding_digests(coded: DataFrame) -> DataFrame:
    return coded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )


def page_archive(spark: SparkSession, base: str, date: str = "2026-12-01T00:00:00Z") -> DataFrame:
    """Write all pages to a web archive and list the records read back from it."""
    folder = new_run_dir(spark, "archive")
    warc.write_archive(_table(spark, base, "pages"), folder, date)
    records = warc.read_archive(spark, folder).where(F.col("problem").isNull())
    return records.select(
        warc.page_key(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.page_key(F.col("refers_to")).alias("refers_to"),
    )


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """A quality score for every document, learnt from the labels that aren't held out."""
    docs = _table(spark, base, "documents")
    model = quality.train(docs, _table(spark, base, "labels"))
    scored = quality.score(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", quality.held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """The run of most periods in each document, and digests of all runs and of the text without repeats."""
    found = periodic_runs.collapse_runs(docs)
    # Of equally many periods the run that comes first stays.
    more = "if(r.length * best.period > best.length * r.period, r, best)"
    best = found.withColumn("best", F.expr(f"reduce(runs, get(runs, 0), (best, r) -> {more})"))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    lines = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("kept", 256).alias("collapsed_sha256"),
    )


def whitened_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding on the four leading components, each with mean 0 and variance 1."""
    white = whitening.whiten(_table(spark, base, "embeddings"))
    return white.withColumn("deviation", F.col("deviation").try_cast("long"))
