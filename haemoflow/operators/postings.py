"""What supply decisions change in the stored tables: new rows, and whole tables with their new states."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haemoflow.operators.replay import number_opened
from haemoflow.sources.schemas import schema

# Credits can carry a batch past the 9999.99 that the source column holds.
BALANCE = "decimal(18,2)"


def _shaped(rows: DataFrame, name: str) -> DataFrame:
    """The columns of table ``name``, NULL where ``rows`` has none of that name."""
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema(name)])


def _after(table: DataFrame, key: str):
    """The largest key of a table, as one row."""
    return F.broadcast(table.agg(F.coalesce(F.max(key), F.lit(0)).alias("_top")))


def new_fulfilments(served: DataFrame, request_fulfillment: DataFrame, staff_id: int) -> DataFrame:
    """A fulfilment for each served request: request_id, inventory_id, units_provided and fulfilled_at.

    A request is served once, so its id counted on from the largest fulfilment id is free.
    """
    rows = served.crossJoin(_after(request_fulfillment, "fulfillment_id"))
    rows = rows.withColumn("fulfillment_id", F.col("_top") + F.col("request_id")).withColumn("fulfilled_by", F.lit(staff_id))
    return _shaped(rows, "request_fulfillment")


def new_invoices(fulfilled: DataFrame, invoice: DataFrame) -> DataFrame:
    """A Pending invoice for each fulfilment: fulfillment_id, request_id, hospital_id, amount and issued_date."""
    rows = fulfilled.crossJoin(_after(invoice, "invoice_id"))
    return _shaped(rows.withColumn("invoice_id", F.col("_top") + F.col("request_id")).withColumn("status", F.lit("Pending")), "invoice")


def with_status(blood_request: DataFrame, request_ids: DataFrame, status: str) -> DataFrame:
    """All requests; those listed have the new status."""
    marked = request_ids.select("request_id").distinct().withColumn("_new", F.lit(status))
    rows = blood_request.join(marked, "request_id", "left").withColumn("status", F.coalesce("_new", "status"))
    return rows.select(*blood_request.columns)


def debited_stock(blood_inventory: DataFrame, moves: DataFrame) -> DataFrame:
    """All existing batches after ``moves`` (inventory_id and signed units)."""
    held = moves.groupBy("inventory_id").agg(F.sum("units").alias("_moved"))
    balance = (F.col("units_available") + F.coalesce("_moved", F.lit(0))).cast(BALANCE)
    return blood_inventory.join(held, "inventory_id", "left").withColumn("units_available", balance).select(*blood_inventory.columns)


def moved_stock(blood_inventory: DataFrame, moves: DataFrame) -> DataFrame:
    """All batches after ``moves`` (blood_group_id, inventory_id, opened_on, expiry_date and signed units), opened ones with new ids."""
    existing = debited_stock(blood_inventory, moves.where("inventory_id is not null"))
    opened = moves.where("opened_on is not null").groupBy("blood_group_id", "opened_on").agg(
        F.max("expiry_date").alias("expiry_date"), F.sum("units").cast(BALANCE).alias("units_available")
    )
    opened = opened.join(number_opened(opened, blood_inventory), ["blood_group_id", "opened_on"])
    opened = opened.select(F.col("new_id").alias("inventory_id"), "blood_group_id", "units_available", "expiry_date", F.lit(None).cast("timestamp").alias("last_updated"))
    return existing.select(*opened.columns).unionByName(opened)


def with_batch_ids(moves: DataFrame, blood_inventory: DataFrame) -> DataFrame:
    """``moves`` with the new ids of opened batches in place of a NULL inventory_id."""
    ids = number_opened(moves, blood_inventory)
    rows = moves.join(F.broadcast(ids), ["blood_group_id", "opened_on"], "left")
    return rows.withColumn("inventory_id", F.coalesce("inventory_id", "new_id")).select(*moves.columns)
