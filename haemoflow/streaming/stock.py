"""Stock as a stream: donations, stock postings and served requests in time order, however donations arrive.

A late donation can change what happened on every later day.  So a micro-batch
finds the earliest day whose credits it changes and replays supply from there;
allocations of earlier days stand.  What it keeps between batches is small:
the admitted donation of each donor it touched, the changes of units credited by
blood group and day, and the allocations from the replayed day on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haemoflow.operators import postings, replay
from haemoflow.operators.reports import blood_stock, stock_levels
from haemoflow.operators.supply import admit_donations
from haemoflow.session import new_run_dir
from haemoflow.sources.publish import read_if_written
from haemoflow.sources.tables import once, read_table
from haemoflow.streaming.common import run_until_caught_up, stream_table

DONATION = ["donation_id", "donor_id", "blood_group_id", "donation_date", "units_donated"]
BUCKETS = 64


def _earlier(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """What batches before ``batch_id`` wrote to ``path``: a batch that runs again must not see itself."""
    rows = read_if_written(spark, path)
    return None if rows is None else rows.where(F.col("batch_id") < batch_id)


def _changed_credits(batch: DataFrame, batch_id: int, donor: DataFrame, run: str) -> DataFrame:
    """Store the new donations; units that each blood group and day gains or loses as donors' admitted donations change."""
    spark = batch.sparkSession
    bucket = F.pmod(F.xxhash64("donor_id"), F.lit(BUCKETS)).cast("int")
    fresh = once(batch, *DONATION).withColumn("bucket", bucket)
    fresh.write.mode("overwrite").partitionBy("bucket").parquet(f"{run}/attempts/batch_id={batch_id}")
    attempts = read_if_written(spark, f"{run}/attempts")
    if attempts is None:
        return spark.createDataFrame([], "blood_group_id long, donation_date date, units_donated decimal(18,2)")
    buckets = [r.bucket for r in attempts.where(F.col("batch_id") == batch_id).select("bucket").distinct().collect()]  # BUCKETS at most
    attempts = attempts.where(F.col("bucket").isin(buckets) & (F.col("batch_id") <= batch_id))
    touched = attempts.where(F.col("batch_id") == batch_id).select("donor_id").distinct()
    history = attempts.join(touched, "donor_id", "left_semi")

    def admitted(rows: DataFrame, sign: int) -> DataFrame:
        rows = once(rows, *DONATION)
        taken = rows.join(admit_donations(rows, donor).where("admitted").select("donation_id"), "donation_id", "left_semi")
        return taken.select("blood_group_id", "donation_date", (F.col("units_donated") * sign).alias("units_donated"))

    both = admitted(history, 1).union(admitted(history.where(F.col("batch_id") < batch_id), -1))
    changes = both.groupBy("blood_group_id", "donation_date").agg(F.sum("units_donated").cast("decimal(18,2)").alias("units_donated"))
    return changes.where("units_donated != 0")


def allocations(spark: SparkSession, run: str, before: int = 1 << 62) -> DataFrame | None:
    """The allocations that hold: those of each batch on days that no later batch has replayed."""
    found = _earlier(spark, f"{run}/allocations", before)
    replayed = _earlier(spark, f"{run}/replayed", before)
    if found is None or replayed is None:
        return None
    later = F.broadcast(replayed.select(F.col("batch_id").alias("_later"), "since"))  # one row for each batch
    overtaken = (F.col("_later") > F.col("batch_id")) & (F.col("served_on") >= F.col("since"))
    return found.join(later, overtaken, "left_anti")


def _batch_writer(base: str, run: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        donor, inventory = read_table(spark, base, "donor"), read_table(spark, base, "blood_inventory")
        pending = read_table(spark, base, "blood_request").where("status = 'Pending'")
        _changed_credits(batch, batch_id, donor, run).write.mode("overwrite").parquet(f"{run}/credits/batch_id={batch_id}")
        credited = spark.read.parquet(f"{run}/credits").where(F.col("batch_id") <= batch_id)
        changed = credited.where(F.col("batch_id") == batch_id).agg(F.min("donation_date")).first()[0]
        served = allocations(spark, run, batch_id)
        if changed is None and served is not None:
            return
        # The first batch has no earlier days to keep.
        since = changed if served is not None else None
        days = credited.groupBy("blood_group_id", "donation_date").agg(F.sum("units_donated").alias("units_donated"))
        credits = replay.daily_credits(days.where("units_donated != 0"), inventory)
        waiting, taken = pending, None
        if since is not None:
            kept = served.where(F.col("served_on") < F.lit(since))
            waiting = pending.join(kept.select("request_id"), "request_id", "left_anti")
            taken = kept.select("blood_group_id", "inventory_id", "opened_on", "units_required")
        new = replay.replay(waiting, replay.stock_before(inventory, credits, taken, since), credits, since)
        new = new.join(pending.select("request_id", "blood_group_id", "units_required"), "request_id")
        new.write.mode("overwrite").parquet(f"{run}/allocations/batch_id={batch_id}")
        first = spark.createDataFrame([(since,)], "since date").select(F.coalesce("since", F.lit("0001-01-01").cast("date")).alias("since"))
        first.coalesce(1).write.mode("overwrite").parquet(f"{run}/replayed/batch_id={batch_id}")

        stock = balances(inventory, credits, allocations(spark, run, batch_id + 1))
        last = credits.agg(F.max("day").alias("as_of"))
        alerts = stock_levels(blood_stock(stock)).where("alert").crossJoin(F.broadcast(last))
        stock.write.mode("overwrite").parquet(f"{run}/stock/batch_id={batch_id}")
        alerts.write.mode("overwrite").parquet(f"{run}/alerts/batch_id={batch_id}")

    return write


def balances(inventory: DataFrame, credits: DataFrame, served: DataFrame) -> DataFrame:
    """All batches, opened ones included, after all credits and allocations."""
    columns = ["blood_group_id", "inventory_id", "opened_on", "expiry_date", "units"]
    given = served.withColumn("expiry_date", F.lit(None).cast("date")).withColumn("units", -F.col("units_required"))
    return postings.moved_stock(inventory, credits.select(*columns).unionByName(given.select(*columns)))


def stream_stock(spark: SparkSession, source: str, base: str, run_dir: str | None = None) -> dict[str, DataFrame]:
    """Run the stock stream over donation extracts arriving in ``source``.

    Returns the allocations that hold, the latest batch balances and the
    alerts of every micro-batch.  The outcome is that of replaying all
    donations at once, whatever their order and cuts.
    """
    run = run_dir or new_run_dir(spark, "stream-stock")
    run_until_caught_up(stream_table(spark, source, "donation"), _batch_writer(base, run), f"{run}/checkpoint")
    stock = spark.read.parquet(f"{run}/stock")
    newest = stock.agg(F.max("batch_id")).first()[0]
    return {
        "allocations": allocations(spark, run),
        "inventory": stock.where(F.col("batch_id") == newest).drop("batch_id"),
        "alerts": spark.read.parquet(f"{run}/alerts"),
    }
