"""Token totals of a changing corpus, kept up to date by signed deltas.

Totals by source, language and tokenizer version are sums, so a batch of
changes is reduced to its own small table of signed sums and stored beside the
earlier ones.  Nothing already counted is read again.  A batch counts once: its
rows are written to a new folder first and a one-row commit names that folder;
of several commits with one batch id the first holds.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haemoflow.llm.bpe import codec, read_spec
from haemoflow.llm.support import chunks, lean_batches

KEYS = ["source", "lang", "tokenizer"]
SUMS = ["documents", "tokens", "bytes"]
_COMMITS = "batch string, folder string, at timestamp"


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``n_tokens`` and ``n_bytes``; null counts as empty, other columns stay."""
    lean_batches(docs.sparkSession)
    spec = docs.sparkSession.sparkContext.broadcast(read_spec(tokenizer))
    others = [c for c in docs.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(spec.value)
        for batch in chunks(batches, "_text"):
            _, counts = bpe.encode(batch.column("_text").fill_null("").to_pylist(), ids=False)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(counts, pa.int64())], names=[*batch.schema.names[1:], "n_tokens"])

    rows = docs.select(docs[text].alias("_text"), *others, F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[1:])
    return rows.mapInArrow(run, f"{schema}, n_tokens long")


class TokenRollups:
    """Totals stored in ``folder``, which all executors can reach."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")

    def _commits(self) -> DataFrame:
        # The commit folder is made with the first commit; an append of no rows makes it ahead of that.
        self.spark.createDataFrame([], _COMMITS).write.mode("append").parquet(f"{self.folder}/commits")
        return self.spark.read.schema(_COMMITS).parquet(f"{self.folder}/commits")

    def apply(self, changes: DataFrame, batch: str, tokenizer: str, version: str) -> bool:
        """Add one batch of changes; returns False, changing nothing, if ``batch`` was committed before.

        ``changes`` has ``source``, ``lang``, ``text`` and ``sign``: 1 for an
        inserted text, -1 for a deleted one.  A revised text is the old one with
        -1 and the new one with 1; a recount under another tokenizer version is
        a batch of its own with that ``version``.  A null sign counts as 1.
        """
        if not self._commits().where(F.col("batch") == batch).isEmpty():
            return False
        folder = f"{self.folder}/deltas/{uuid.uuid4().hex}"
        sign = F.coalesce(F.col("sign"), F.lit(1)).cast("long")
        counted = count_tokens(changes.select("source", "lang", sign.alias("sign"), "text"), tokenizer)
        sums = counted.groupBy("source", "lang").agg(
            F.sum("sign").alias("documents"),
            F.sum(F.col("sign") * F.col("n_tokens")).alias("tokens"),
            F.sum(F.col("sign") * F.col("n_bytes")).alias("bytes"),
        )
        sums.withColumn("tokenizer", F.lit(version)).select(*KEYS, *SUMS).write.parquet(folder)
        commit = self.spark.range(1).select(F.lit(batch).alias("batch"), F.lit(folder).alias("folder"), F.current_timestamp().alias("at"))
        commit.coalesce(1).write.mode("append").parquet(f"{self.folder}/commits")
        return True

    def totals(self) -> DataFrame:
        """Documents, tokens and bytes by source, language and tokenizer version; groups that are empty again are left out."""
        held = self._commits().groupBy("batch").agg(F.min_by("folder", F.struct("at", "folder")).alias("folder"))
        folders = [r.folder for r in held.select("folder").collect()]  # one short path for each batch
        schema = "source string, lang string, tokenizer string, documents long, tokens long, bytes long"
        rows = self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)
        sums = rows.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in SUMS])
        return sums.where((F.col("documents") != 0) | (F.col("tokens") != 0) | (F.col("bytes") != 0))
