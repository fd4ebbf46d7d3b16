"""Payment callbacks as a stream: verify, drop repeats, settle.

Callbacks arrive as Parquet files anywhere below one folder kept for them, in
any order and however late.  Each micro-batch's decisions -- accepted, or
refused with a reason -- are written to the batch's own folder with the invoices
and requests that they settle.  Repeats of one callback (same event_id) count
once, and an accepted one always counts.  The settled tables are the base tables
with the latest accepted callback per invoice applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haemoflow.operators.billing import verify_callbacks
from haemoflow.session import new_run_dir
from haemoflow.sources.tables import read_table
from haemoflow.streaming.common import run_until_caught_up

CALLBACK_SCHEMA = (
    "event_id bigint, ts timestamp, invoice_id bigint, hospital_id bigint, order_ref string, "
    "payment_ref string, signature string"
)


def callback_stream(spark: SparkSession, folder: str) -> DataFrame:
    return (spark.readStream.schema(CALLBACK_SCHEMA)
            .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(folder))


def counted_once(decisions: DataFrame) -> DataFrame:
    """One decision for each event_id: the first accepted one if there is any, so that a forged repeat hides no real callback."""
    row = F.struct(*decisions.columns)
    first = F.struct(F.col("reason").isNotNull(), "ts", F.xxhash64(*decisions.columns))
    return decisions.groupBy("event_id").agg(F.min_by(row, first).alias("_row")).select("_row.*")


def _decider(invoice: DataFrame, request_fulfillment: DataFrame, key: str, run: str):
    bills = invoice.select("invoice_id", "fulfillment_id", F.col("hospital_id").alias("_owner"))
    requests = request_fulfillment.select("fulfillment_id", "request_id")

    def write(batch: DataFrame, batch_id: int) -> None:
        v = verify_callbacks(batch, key).join(bills, "invoice_id", "left")
        reason = (F.when(~F.col("verified"), "bad_signature")
                  .when(F.col("_owner").isNull(), "unknown_invoice")
                  .when(~F.col("hospital_id").eqNullSafe(F.col("_owner")), "not_owner"))
        decided = v.select("event_id", "ts", "invoice_id", "hospital_id", "payment_ref", reason.alias("reason"))
        counted_once(decided).write.mode("overwrite").parquet(f"{run}/decisions/batch_id={batch_id}")
        # What this arrival settles: at most one row for each of its invoices.
        ok = batch.sparkSession.read.parquet(f"{run}/decisions/batch_id={batch_id}").where("reason is null")
        paid = ok.groupBy("invoice_id").agg(F.max_by("payment_ref", F.struct("ts", "event_id")).alias("payment_reference"), F.max("ts").alias("ts"))
        paid.join(bills.drop("_owner"), "invoice_id").join(requests, "fulfillment_id", "left").write.mode("overwrite").parquet(
            f"{run}/settled/batch_id={batch_id}")

    return write


def settle(invoice: DataFrame, request_fulfillment: DataFrame, blood_request: DataFrame,
           decisions: DataFrame) -> dict[str, DataFrame]:
    """Invoices and requests after applying the latest accepted callback per invoice."""
    ok = decisions.filter(F.col("reason").isNull())
    latest = ok.groupBy("invoice_id").agg(F.max_by("payment_ref", F.struct("ts", "event_id")).alias("_ref"))
    inv = invoice.join(latest, "invoice_id", "left").select(*[
        F.when(F.col("_ref").isNotNull(), F.lit("Paid")).otherwise(F.col("status")).alias(c) if c == "status" else
        F.coalesce("_ref", "payment_reference").alias(c) if c == "payment_reference" else F.col(c)
        for c in invoice.columns])
    paid_requests = invoice.join(latest.select("invoice_id"), "invoice_id", "left_semi").select("fulfillment_id") \
        .join(request_fulfillment.select("fulfillment_id", "request_id"), "fulfillment_id").select("request_id").distinct()
    req = blood_request.join(paid_requests.withColumn("_paid", F.lit(True)), "request_id", "left").select(*[
        F.when(F.col("_paid") & (F.col("status") == "Approved"), F.lit("Fulfilled")).otherwise(F.col("status")).alias(c)
        if c == "status" else F.col(c) for c in blood_request.columns])
    return {"invoice": inv, "blood_request": req, "refused": decisions.filter(F.col("reason").isNotNull())}


def stream_payments(spark: SparkSession, source: str, base: str, key: str, run_dir: str | None = None) -> dict[str, DataFrame]:
    """Settle callbacks arriving in ``source`` against the tables in ``base``.

    While it runs, ``settled`` in the run's folder gets a row for each invoice that an arrival pays.
    """
    run = run_dir or new_run_dir(spark, "stream-payments")
    invoice = read_table(spark, base, "invoice")
    fulfilled = read_table(spark, base, "request_fulfillment")
    run_until_caught_up(callback_stream(spark, source), _decider(invoice, fulfilled, key, run), f"{run}/checkpoint")
    decisions = counted_once(spark.read.parquet(f"{run}/decisions").drop("batch_id"))
    return settle(invoice, fulfilled, read_table(spark, base, "blood_request"), decisions)
