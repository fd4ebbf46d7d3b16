"""Late arrivals in streams, and cases with answers written by hand."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from haemoflow.functions.text import fold
from haemoflow.operators import billing, supply
from haemoflow.operators.quality import strip_markup
from haemoflow.plans import jobs
from haemoflow.streaming import common, lockouts, payments

from .test_streams import feed, multiset, split_into_files

KEY = "made-up-test-key"


def folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_lockouts_are_exact_when_old_entries_arrive_last(spark, data_root):
    base, src, run = os.path.join(data_root, "sf0.001"), folder(), folder()
    parts = split_into_files(pq.read_table(f"{base}/audit_log.parquet"), "audit_log", src, 2, shuffle=True)
    feed(parts, 1)
    lockouts.stream_lockouts(spark, src, run_dir=run)
    feed(parts, 2)
    got = lockouts.stream_lockouts(spark, src, run_dir=run)
    want = jobs.lockout_timeline(spark, base)
    columns = [c for c in want.columns if c in got.columns]
    assert multiset(got.select(columns).collect()) == multiset(want.select(columns).collect())


def test_every_callback_is_decided_however_late(spark, data_root):
    base, src, run = os.path.join(data_root, "sf0.001"), folder(), folder()
    unpaid = spark.read.parquet(f"{base}/invoice.parquet").where("status != 'Paid'").select("invoice_id", "hospital_id").limit(40)
    text = lambda p: F.concat(F.lit(p), F.col("invoice_id").cast("string"))
    # Callbacks made up for the test: each invoice's arrives twice, and the older half of them last.
    calls = unpaid.select(
        F.col("invoice_id").alias("event_id"),
        F.timestamp_seconds(F.lit(1_700_000_000) + F.col("invoice_id") * 86_400).alias("ts"),
        "invoice_id", "hospital_id", text("order_").alias("order_ref"), text("pay_").alias("payment_ref"),
    ).withColumn("signature", billing.hmac_sha256_hex(KEY, F.concat_ws("|", "order_ref", "payment_ref")))
    rows = calls.orderBy(F.desc("ts")).collect()
    for part in (rows[:25], rows[15:]):
        spark.createDataFrame(part, payments.CALLBACK_SCHEMA).write.mode("append").parquet(f"{src}/{len(os.listdir(src))}")
        out = payments.stream_payments(spark, src, base, KEY, run_dir=run)
    settled = out["invoice"].where(F.col("payment_reference") == text("pay_")).where("status = 'Paid'")
    assert {r.invoice_id for r in settled.collect()} >= {r.invoice_id for r in rows}
    assert out["refused"].count() == 0


def test_only_a_missing_state_table_reads_as_none(spark):
    assert common.read_if_written(spark, f"{folder()}/none") is None
    with pytest.raises(Exception, match="nosuchstore"):
        common.read_if_written(spark, "nosuchstore://host/state")


def test_markup_and_folding_by_hand(spark):
    cases = {
        "a<script>x=1</script foo>b": "ab",
        "a<script-x>kept</script-x>b": "akeptb",
        "<STYLE type='x'>p{}</STYLE>text": "text",
        "1 < 2 & 3": "1 &lt; 2 &amp; 3",
    }
    rows = spark.createDataFrame(list(cases.items()), "raw string, want string").select("want", strip_markup(F.col("raw")).alias("got"))
    assert all(r.want == r.got for r in rows.collect())
    folded = [r[0] for r in spark.createDataFrame([("Élan",), ("élan",), ("राम",), ("रम",)], "t string").select(fold(F.col("t"))).collect()]
    assert folded[0] == folded[1] == "elan" and folded[2] != folded[3]


def test_allocation_keeps_ids_above_the_range_of_floats(spark):
    big = 2**53 + 1
    pending = spark.createDataFrame(
        [(big, 1, 2.0, "Critical", dt.date(2026, 1, 9))],
        "request_id long, blood_group_id int, units_required double, urgency string, required_by_date date",
    ).withColumn("units_required", F.col("units_required").cast("decimal(6,2)"))
    stock = spark.createDataFrame([(big + 2, 1, 5.0, dt.date(2027, 1, 1))], "inventory_id long, blood_group_id int, units_available double, expiry_date date")
    stock = stock.withColumn("units_available", F.col("units_available").cast("decimal(6,2)"))
    row = supply.allocate(pending, stock, dt.date(2026, 1, 1)).first()
    assert (row.request_id, row.inventory_id, float(row.balance_after)) == (big, big + 2, 3.0)


def test_ledger_ends_at_the_stored_balance(spark):
    stock = spark.createDataFrame([(1, 10)], "inventory_id long, u int").select("inventory_id", F.col("u").cast("decimal(6,2)").alias("units_available"))
    at = [None, dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)]
    debits = spark.createDataFrame([(i, 1, i + 1, t) for i, t in enumerate(at)], "fulfillment_id long, inventory_id long, u int, fulfilled_at timestamp")
    debits = debits.withColumn("units_provided", F.col("u").cast("decimal(6,2)"))
    got = [(r.seq, int(r.balance_before), int(r.balance_after)) for r in supply.stock_ledger(stock, debits).orderBy("seq").collect()]
    assert got == [(1, 20, 19), (2, 19, 17), (3, 17, 14), (4, 14, 10)]
