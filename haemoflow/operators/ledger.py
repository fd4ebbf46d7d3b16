"""Every movement of every batch, and where rejected units went."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haemoflow.functions.ordering import running_totals
from haemoflow.operators.supply import admit_donations, admitted_donations, batch_for_day, credit_postings
from haemoflow.sources.tables import once

UNITS, BALANCE = "decimal(6,2)", "decimal(18,2)"


def batch_movements(blood_inventory: DataFrame, donation: DataFrame, donor: DataFrame, request_fulfillment: DataFrame) -> DataFrame:
    """Every batch's balance before and after each credit (admitted donation) and debit (fulfilment), in time order.

    The last balance of a stored batch is the stored one, so earlier balances
    may be negative where the records don't tell the whole story.  Batches
    opened by donations start from 0.  A batch of very many movements is spread
    over several tasks.
    """
    credits = credit_postings(admitted_donations(donation, admit_donations(donation, donor)), blood_inventory).select(
        F.lit("credit").alias("kind"), F.col("donation_id").alias("record_id"), "inventory_id", "blood_group_id", "opened_on", "expiry_date",
        F.col("donation_date").cast("timestamp").alias("moved_at"), F.col("units_donated").cast(UNITS).alias("units"),
    )
    stock = blood_inventory.select("inventory_id", "blood_group_id", "expiry_date")
    debits = request_fulfillment.join(stock, "inventory_id").select(
        F.lit("debit").alias("kind"), F.col("fulfillment_id").alias("record_id"), "inventory_id", "blood_group_id",
        F.lit(None).cast("date").alias("opened_on"), "expiry_date", F.col("fulfilled_at").alias("moved_at"), F.col("units_provided").alias("units"),
    )
    moves = credits.unionByName(debits).withColumn("_signed", F.when(F.col("kind") == "debit", -F.col("units")).otherwise(F.col("units")))
    order = [F.col("moved_at").asc_nulls_first(), F.col("kind").asc(), F.col("record_id").asc()]
    moves = running_totals(moves, ["inventory_id", "blood_group_id", "opened_on"], order, "_signed", "_so_far", "seq", "_in_all")
    stored = blood_inventory.select("inventory_id", F.col("units_available").cast(BALANCE).alias("_stored"))
    rows = moves.join(stored, "inventory_id", "left")
    after = F.coalesce(F.col("_stored") - F.col("_in_all"), F.lit(0)) + F.col("_so_far")
    return rows.select(
        "kind", "record_id", "inventory_id", "expiry_date", F.col("seq").cast("int").alias("seq"), "moved_at", "units",
        (after - F.col("_signed")).cast(BALANCE).alias("balance_before"), after.cast(BALANCE).alias("balance_after"),
    )


def trace_rejected_units(donation: DataFrame, blood_inventory: DataFrame, request_fulfillment: DataFrame, blood_request: DataFrame) -> DataFrame:
    """The requests served from the batch of each rejected donation, from the day of the donation on.

    Fulfilments without a time count as exposed.  Donations meet fulfilments
    month by month, so that a busy batch is spread over several tasks.
    """
    rejected = once(donation.where("status = 'Rejected'"), "donation_id", "donor_id", "blood_group_id", "donation_date")
    held = batch_for_day(rejected, blood_inventory).where("inventory_id is not null")
    held = held.select("blood_group_id", "donation_date", "inventory_id")  # one row for each group and day
    rejected = rejected.join(F.broadcast(held), ["blood_group_id", "donation_date"])

    never = F.lit(dt.date(9999, 12, 1))
    given = request_fulfillment.select("fulfillment_id", "request_id", "inventory_id", "fulfilled_at", "units_provided").withColumn(
        "_month", F.coalesce(F.trunc("fulfilled_at", "month"), never)
    )
    months = given.select("inventory_id", "_month").distinct()
    sought = rejected.join(months, "inventory_id").where(F.col("_month") >= F.trunc("donation_date", "month"))
    exposed = F.col("fulfilled_at").isNull() | (F.col("fulfilled_at") >= F.col("donation_date").cast("timestamp"))
    met = sought.join(given, ["inventory_id", "_month"]).where(exposed)
    return met.join(blood_request.select("request_id", "hospital_id"), "request_id", "left").select(
        "donation_id", "donor_id", "donation_date", "inventory_id", "fulfillment_id", "request_id", "hospital_id", "fulfilled_at", "units_provided"
    )
