"""Audit activity per 15-minute window as a stream, exact however late rows arrive.

Every micro-batch stores its new entries once per log_id (an anti-join
against earlier batches, pruned to the months the batch touches), then
recounts only the (window, action) pairs it touched and writes them as a
new version.  The latest version per pair is the answer.  Batch folders
are overwritten on replay, so restarts neither lose nor double-count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haemoflow.session import new_run_dir
from haemoflow.streaming.common import latest, read_if_written, run_until_caught_up, stream_table

WINDOW = "15 minutes"


def window_counts(entries: DataFrame) -> DataFrame:
    return entries.groupBy("window_start", "action").agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        F.count_distinct("user_id").cast("long").alias("users"),
        F.count_if(F.col("action").isin("LOGIN_FAILED", "LOGIN_LOCKED")).cast("long").alias("failures"),
    )


def audit_activity(audit: DataFrame) -> DataFrame:
    """The same counts over a whole table (batch form)."""
    return window_counts(_entries(audit).distinct())


def _entries(df: DataFrame) -> DataFrame:
    return df.select(
        "log_id", F.window("created_at", WINDOW).start.alias("window_start"), "action", "user_id",
    ).withColumn("month", F.trunc(F.to_date("window_start"), "month"))


def _batch_writer(run: str):
    store, counts = f"{run}/entries", f"{run}/counts"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = _entries(batch).dropDuplicates(["log_id"]).persist()
        # One row per calendar month touched: bounded by the calendar.
        months = [r.month for r in fresh.select("month").distinct().collect()]
        if not months:
            fresh.unpersist()
            return
        earlier = read_if_written(spark, store)
        if earlier is not None:
            earlier = earlier.filter((F.col("batch_id") < batch_id) & F.col("month").isin(months))
        new = fresh if earlier is None else fresh.join(earlier.select("log_id"), "log_id", "left_anti")
        new.write.mode("overwrite").partitionBy("month").parquet(f"{store}/batch_id={batch_id}")
        touched = new.select("window_start", "action").distinct()
        everything = spark.read.parquet(store).filter((F.col("batch_id") <= batch_id) & F.col("month").isin(months))
        recount = window_counts(everything.join(touched, ["window_start", "action"], "left_semi"))
        recount.withColumn("_seq", F.lit(0).cast("long")).write.mode("overwrite").parquet(f"{counts}/batch_id={batch_id}")
        fresh.unpersist()

    return write


def stream_audit_activity(spark: SparkSession, source: str, run_dir: str | None = None) -> DataFrame:
    """Count audited actions per 15-minute window from extracts arriving in ``source``."""
    run = run_dir or new_run_dir(spark, "stream-audit")
    run_until_caught_up(stream_table(spark, source, "audit_log"), _batch_writer(run), f"{run}/checkpoint")
    return latest(spark, f"{run}/counts", ["window_start", "action"],
                  ["window_start", "action", "events", "users", "failures"])
