"""Donation admission as a stream: exact for any arrival order.

A donor's decisions depend only on its own attempts and stored state (the
admitted attempt is its earliest qualifying one), so each micro-batch
stores its new attempts once per donation_id in an attempts table bucketed
by donor, then re-decides every attempt of the donors it touched with the
batch admission operator and writes those decisions as the batch's
version.  The latest version per donation is the answer.  Work per batch
is bounded by the touched donors' histories (how often one person gives),
all of it JVM-side; batch folders are overwritten on replay, so restarts
neither lose nor repeat output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haemoflow.operators.supply import admit_donations
from haemoflow.session import new_run_dir
from haemoflow.sources.tables import once, read_table
from haemoflow.streaming.common import latest, read_if_written, run_until_caught_up, stream_table

BUCKETS = 64


def _bucket():
    return F.pmod(F.xxhash64("donor_id"), F.lit(BUCKETS)).cast("int")


def _batch_writer(donor: DataFrame, run: str):
    store, decisions = f"{run}/attempts", f"{run}/decisions"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = once(batch, "donation_id", "donor_id", "donation_date").withColumn("bucket", _bucket()).persist()
        # One row per touched bucket: bounded by BUCKETS.
        buckets = [r.bucket for r in fresh.select("bucket").distinct().collect()]
        if not buckets:
            fresh.unpersist()
            return
        earlier, new = read_if_written(spark, store), fresh
        if earlier is not None:
            earlier = earlier.filter((F.col("batch_id") < batch_id) & F.col("bucket").isin(buckets))
            new = fresh.join(earlier.select("donation_id"), "donation_id", "left_anti")
        new.write.mode("overwrite").partitionBy("bucket").parquet(f"{store}/batch_id={batch_id}")
        touched = fresh.select("donor_id").distinct()
        history = spark.read.parquet(store).filter((F.col("batch_id") <= batch_id) & F.col("bucket").isin(buckets)) \
            .join(touched, "donor_id", "left_semi")
        decided = admit_donations(history, donor).drop("donation_date")
        decided.withColumn("_seq", F.lit(0).cast("long")).write.mode("overwrite").parquet(f"{decisions}/batch_id={batch_id}")
        fresh.unpersist()

    return write


def stream_admissions(spark: SparkSession, source: str, base: str, run_dir: str | None = None) -> DataFrame:
    """Admit donations arriving in ``source`` against the donor table in ``base``.

    Runs until all available files are processed; rerunning with the same
    ``run_dir`` resumes from its checkpoint.  Returns the current decision
    per donation.
    """
    run = run_dir or new_run_dir(spark, "stream-admissions")
    donor = read_table(spark, base, "donor")
    run_until_caught_up(stream_table(spark, source, "donation"), _batch_writer(donor, run), f"{run}/checkpoint")
    return latest(spark, f"{run}/decisions", ["donation_id"], ["donation_id", "donor_id", "admitted", "reason"])
