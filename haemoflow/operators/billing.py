"""Billing: payment orders, signed payment callbacks and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haemoflow.functions.columns import trim_ws
from haemoflow.policy import POLICY
from haemoflow.sources.tables import once


def payment_orders(invoice: DataFrame, asks: DataFrame | None = None) -> DataFrame:
    """A payment order per unpaid invoice asked for by its own hospital.

    ``asks`` holds (invoice_id, hospital_id); by default every unpaid
    invoice is asked for by its owner.
    """
    unpaid = invoice.filter(F.col("status").isin("Pending", "Overdue"))
    if asks is not None:
        unpaid = unpaid.join(asks.select("invoice_id", "hospital_id"), ["invoice_id", "hospital_id"], "left_semi")
    return unpaid.select(
        "invoice_id", "hospital_id",
        F.round(F.col("amount") * 100, 0).cast("long").alias("amount_paise"),
        F.lit("INR").alias("currency"),
        F.concat(F.lit("invoice_"), F.col("invoice_id").cast("string")).alias("receipt"),
    )


def hmac_sha256_hex(key: str, message) -> F.Column:
    """Hex HMAC-SHA256 (RFC 2104) of a string column under a text key, with built-ins only."""
    block = 64
    kb = key.encode("utf-8")
    if len(kb) > block:
        import hashlib

        kb = hashlib.sha256(kb).digest()
    kb = kb.ljust(block, b"\0")
    ipad = bytes(b ^ 0x36 for b in kb).hex()
    opad = bytes(b ^ 0x5C for b in kb).hex()
    inner = F.unhex(F.sha2(F.concat(F.unhex(F.lit(ipad)), F.encode(message, "UTF-8")), 256))
    return F.sha2(F.concat(F.unhex(F.lit(opad)), inner), 256)


def verify_callbacks(callbacks: DataFrame, key: str) -> DataFrame:
    """Callbacks with ``verified``: every field present and the signature equal
    to the hex HMAC of ``order_ref|payment_ref``."""
    fields = ["invoice_id", "order_ref", "payment_ref", "signature"]
    present = F.lit(True)
    for c in fields:
        present = present & F.col(c).isNotNull() & (F.col(c).cast("string") != "")
    expected = hmac_sha256_hex(key, F.concat(F.col("order_ref"), F.lit("|"), F.col("payment_ref")))
    return callbacks.withColumn("verified", F.coalesce(present & (F.col("signature") == expected), F.lit(False)))


def reconcile_payments(invoice: DataFrame, request_fulfillment: DataFrame, blood_request: DataFrame,
                       callbacks: DataFrame, key: str) -> dict[str, DataFrame]:
    """Settle verified callbacks for invoices owned by the calling hospital.

    The latest verified callback per invoice (by ts, then event_id) sets
    it Paid with its payment reference; the invoice's request moves from
    Approved to Fulfilled.  Returns ``invoice``, ``blood_request`` and
    ``refused`` (callbacks with a reason).
    """
    v = verify_callbacks(callbacks, key)
    owned = v.join(invoice.select("invoice_id", F.col("hospital_id").alias("_owner")), "invoice_id", "left")
    reason = (
        F.when(~F.col("verified"), "bad_signature")
        .when(F.col("_owner").isNull(), "unknown_invoice")
        .when(~F.col("hospital_id").eqNullSafe(F.col("_owner")), "not_owner")
    )
    decided = owned.withColumn("reason", reason)
    ok = decided.filter(F.col("reason").isNull())
    latest = ok.groupBy("invoice_id").agg(F.max_by("payment_ref", F.struct("ts", "event_id")).alias("_ref"))
    inv = invoice.join(latest, "invoice_id", "left").select(
        *[
            F.when(F.col("_ref").isNotNull(), F.lit("Paid")).otherwise(F.col("status")).alias("status") if c == "status"
            else F.coalesce("_ref", "payment_reference").alias("payment_reference") if c == "payment_reference"
            else F.col(c)
            for c in invoice.columns
        ]
    )
    settled_requests = (
        invoice.join(latest.select("invoice_id"), "invoice_id", "left_semi")
        .select("fulfillment_id")
        .join(request_fulfillment.select("fulfillment_id", "request_id"), "fulfillment_id")
        .select("request_id")
        .distinct()
    )
    req = blood_request.join(settled_requests.withColumn("_paid", F.lit(True)), "request_id", "left").select(
        *[
            F.when(F.col("_paid") & (F.col("status") == "Approved"), F.lit("Fulfilled")).otherwise(F.col("status")).alias("status")
            if c == "status" else F.col(c)
            for c in blood_request.columns
        ]
    )
    refused = decided.filter(F.col("reason").isNotNull()).drop("_owner", "verified")
    return {"invoice": inv, "blood_request": req, "refused": refused}


def unapplied_payments(callbacks: DataFrame, invoice: DataFrame, key: str) -> DataFrame:
    """Genuine payments that settled nothing, so that the money can be returned.

    A payment belongs to the invoice of its earliest callback from that
    invoice's own hospital.  Of an invoice's payments the earliest settles it;
    the others are ``already_paid``.  Payments that no owner sent are ``not_owned``.
    """
    sent = once(callbacks, "callback_id", "hospital_id", "invoice_id", "order_ref", "payment_ref", "signature", "received_at")
    bills = invoice.select("invoice_id", F.col("hospital_id").alias("_owner"), "amount")
    calls = verify_callbacks(sent, key).where("verified").join(bills, "invoice_id", "left")
    at = F.struct("received_at", "callback_id")
    owned = F.coalesce(F.col("hospital_id") == F.col("_owner"), F.lit(False))
    calls = calls.select("payment_ref", at.alias("at"), owned.alias("owned"), F.struct("callback_id", "hospital_id", "invoice_id", "amount").alias("call"))
    paid = calls.groupBy("payment_ref").agg(
        F.max("owned").alias("owned"), F.min(F.when(F.col("owned"), F.col("at"))).alias("owned_at"),
        F.min_by("call", F.when(F.col("owned"), F.col("at"))).alias("own_call"), F.min_by("call", "at").alias("any_call"),
    )
    paid = paid.select("payment_ref", "owned", "owned_at", F.when(F.col("owned"), F.col("own_call")).otherwise(F.col("any_call")).alias("call"))
    settled = paid.where("owned").groupBy(F.col("call.invoice_id").alias("_invoice")).agg(F.min_by("payment_ref", "owned_at").alias("_by"))
    rows = paid.join(settled, F.col("owned") & (F.col("call.invoice_id") == F.col("_invoice")), "left")
    rows = rows.where(~F.col("owned") | (F.col("_by") != F.col("payment_ref")))
    return rows.select(
        "payment_ref", F.when(F.col("owned"), "already_paid").otherwise("not_owned").alias("reason"), "call.*", F.col("_by").alias("settled_by")
    )


def billing_reconciliation(invoice: DataFrame, request_fulfillment: DataFrame, blood_request: DataFrame,
                           unit_price: str = POLICY.unit_price) -> DataFrame:
    """Billing records that break the rules: missing invoices, unknown fulfilments,
    wrong amounts, hospital mismatches, Paid without reference, reused references."""
    price = F.lit(unit_price).cast("decimal(6,2)")
    f = request_fulfillment.select("fulfillment_id", "request_id", "units_provided")
    r = blood_request.select("request_id", F.col("hospital_id").alias("_req_hospital"))
    fr = f.join(r, "request_id", "left").withColumn("_expected", (F.col("units_provided") * price).cast("decimal(18,2)"))

    missing = fr.join(invoice.select("fulfillment_id"), "fulfillment_id", "left_anti").select(
        F.lit("missing_invoice").alias("issue"), F.col("fulfillment_id").alias("record_id"),
        F.col("_req_hospital").alias("hospital_id"), F.lit(None).cast("decimal(10,2)").alias("amount"),
        F.col("_expected").alias("expected_amount"),
    )
    ref = trim_ws("payment_reference")
    inv = invoice.withColumn("_ref", F.when(F.length(ref) > 0, ref))
    shared = inv.filter(F.col("_ref").isNotNull()).groupBy("_ref").agg(F.count(F.lit(1)).alias("_uses")).filter(
        F.col("_uses") > 1
    )
    j = inv.join(fr, "fulfillment_id", "left").join(shared, "_ref", "left")
    issues = F.filter(
        F.array(
            F.when(F.col("request_id").isNull(), F.lit("unknown_fulfillment")),
            F.when(F.col("request_id").isNotNull() & (F.col("amount") != F.col("_expected")), F.lit("amount_mismatch")),
            F.when(F.col("_req_hospital").isNotNull() & (F.col("hospital_id") != F.col("_req_hospital")), F.lit("hospital_mismatch")),
            F.when((F.col("status") == "Paid") & F.col("_ref").isNull(), F.lit("paid_without_reference")),
            F.when(F.col("_uses").isNotNull(), F.lit("reused_reference")),
        ),
        lambda x: x.isNotNull(),
    )
    inv_issues = j.select(
        F.explode(issues).alias("issue"), F.col("invoice_id").alias("record_id"), "hospital_id", "amount",
        F.col("_expected").alias("expected_amount"),
    )
    return missing.unionByName(inv_issues)
