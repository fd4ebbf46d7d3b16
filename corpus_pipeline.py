"""From raw documents to packed training sequences.

Each stage takes what the one before has kept, written as Parquet and read
again, so that a lost executor never costs more than the current stage:

1. ``quality`` drops documents that the quality classifier rejects.
2. ``near_duplicates`` keeps one document of each group of similar ones.
3. ``repeats`` cuts passages that occur earlier in the corpus.
4. ``packing`` lays the documents out in sequences of 2048 tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haemoflow.llm import jaccard_join, packing, quality, suffix_dedup
from haemoflow.llm.support import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a quality score of 0.5 or more, by a model learnt from the labels.

    A null text counts as an empty one; repeated rows are judged alike; all
    columns pass through.
    """
    model = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.score(docs, model, name="_score").where("_score >= 0.5").drop("_score")


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each class of similar documents; those without an id stay.

    Rows with one id are one document, of which one row stays.  Null and blank
    texts are similar to nothing.
    """
    classes = jaccard_join.similar_documents(docs.select("doc_id", "text"))
    first = classes.where("doc_id = class_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.union(docs.where("doc_id is null"))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occur earlier; one that has nothing else is dropped.

    Null and empty texts stay.  ``n_chars`` follows the new text.
    """
    cut = suffix_dedup.remove_repeats(docs, whole_characters=True)
    left = cut.withColumn("text", F.col("kept").cast("string")).where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their token ids, and the place of each in a training sequence.

    A null or empty text is a piece with the separator alone; repeated rows are packed each.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(packing.cut_documents(docs, tokenizer))


STAGES = [("quality", keep_good), ("near_duplicates", keep_distinct), ("repeats", cut_repeats), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in a row, from ``documents`` on."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
