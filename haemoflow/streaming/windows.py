"""Rate limits and one-time codes as streams: exact for any order and cut of arrivals.

Entries are stored by key.  A late entry can change what was decided after it,
but only up to the next pause after which nothing carries over.  So a
micro-batch cuts the histories of the keys it touches at such pauses and judges
again only the pieces with new entries.  The latest verdict on an entry holds.
Batch folders are overwritten when a batch runs again, so restarts neither lose
nor repeat anything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from haemoflow.operators import accounts, codes
from haemoflow.session import new_run_dir
from haemoflow.sources.publish import read_if_written
from haemoflow.streaming.common import run_until_caught_up, stream_table

BUCKETS = 64


def _known_entries(batch: DataFrame, batch_id: int, store: str, key: str, columns: Sequence[str]) -> DataFrame | None:
    """Store a batch; all entries of the keys it touches, once each, with ``new`` for those not seen before."""
    bucket = F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")
    rows = batch.where(F.col(key).isNotNull()).select(*columns).distinct().withColumn("bucket", bucket)
    rows.write.mode("overwrite").partitionBy("bucket").parquet(f"{store}/batch_id={batch_id}")
    found = read_if_written(batch.sparkSession, store)
    if found is None:
        return None
    own = found.where(F.col("batch_id") == batch_id)
    buckets = [r.bucket for r in own.select("bucket").distinct().collect()]  # BUCKETS at most
    found = found.where(F.col("bucket").isin(buckets) & (F.col("batch_id") <= batch_id))
    found = found.join(own.select(key).distinct(), key, "left_semi")
    return found.groupBy(*columns).agg((F.min("batch_id") == batch_id).alias("new"))


def _touched(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of those sessions that hold a new one."""
    rows = rows.withColumn("session", F.coalesce("session", F.lit(-1)))
    return rows.join(rows.where("new").select(*keys, "session").distinct(), [*keys, "session"], "left_semi")


def _latest(spark: SparkSession, path: str, keys: Sequence[str], before: int = 1 << 62) -> DataFrame | None:
    """The last verdict on each entry."""
    found = read_if_written(spark, path)
    if found is None:
        return None
    newest = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return found.where(F.col("batch_id") < before).withColumn("_n", F.row_number().over(newest)).where("_n = 1").drop("_n", "batch_id")


def stream_rate_limits(spark: SparkSession, source: str, run_dir: str | None = None) -> DataFrame:
    """Hits beyond the clients' limits, from audit extracts arriving in ``source``."""
    run = run_dir or new_run_dir(spark, "stream-rate-limits")
    entry = ["class", "log_id"]

    def write(batch: DataFrame, batch_id: int) -> None:
        known = _known_entries(batch, batch_id, f"{run}/entries", "ip_address", ["log_id", "ip_address", "action", "created_at"])
        if known is None:
            return
        hits = _touched(accounts.rate_hits(known, "new"), ["client", "class"])
        hits.write.mode("overwrite").parquet(f"{run}/hits/batch_id={batch_id}")
        hits = spark.read.parquet(f"{run}/hits/batch_id={batch_id}")
        found = accounts.breaches_of(hits).withColumn("holds", F.lit(True))
        earlier = _latest(spark, f"{run}/breaches", entry, batch_id)
        if earlier is not None:
            gone = earlier.where("holds").join(hits.select(*entry), entry, "left_semi").join(found.select(*entry), entry, "left_anti")
            found = found.unionByName(gone.withColumn("holds", F.lit(False)))
        found.write.mode("overwrite").parquet(f"{run}/breaches/batch_id={batch_id}")

    run_until_caught_up(stream_table(spark, source, "audit_log"), write, f"{run}/checkpoint")
    return _latest(spark, f"{run}/breaches", entry).where("holds").drop("holds")


def stream_challenges(spark: SparkSession, source: str, run_dir: str | None = None) -> DataFrame:
    """What became of every one-time code and entry, from code events arriving in ``source``."""
    run = run_dir or new_run_dir(spark, "stream-challenges")

    def write(batch: DataFrame, batch_id: int) -> None:
        known = _known_entries(batch, batch_id, f"{run}/events", "code_key", ["event_id", "code_key", "kind", "code", "created_at"])
        if known is not None:
            events = _touched(codes.code_sessions(known), ["code_key"])
            codes.judge_codes(events).write.mode("overwrite").parquet(f"{run}/outcomes/batch_id={batch_id}")

    run_until_caught_up(stream_table(spark, source, "code_event"), write, f"{run}/checkpoint")
    return _latest(spark, f"{run}/outcomes", ["event_id"])
