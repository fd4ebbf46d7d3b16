"""Streams equal their batch jobs across file cuts, disorder and a restart."""

import datetime as dt
import hashlib
import hmac
import os
import random
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from haemoflow.plans import jobs
from haemoflow.sources.publish import Store
from haemoflow.sources.schemas import schema
from haemoflow.streaming import admissions, audit_activity, lockouts, payments, stock

from .compare import duck, norm, rows_of_duck
from haemoflow.operators.expected_sql import expected_sql


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def split_into_files(table: pa.Table, name: str, folder: str, parts: int, shuffle: bool, seed: int = 7):
    """Write ``table`` as ``parts`` extract files; rows shuffled across files when asked."""
    idx = list(range(table.num_rows))
    if shuffle:
        random.Random(seed).shuffle(idx)
    chunks = [idx[i::parts] if shuffle else idx[i * len(idx) // parts:(i + 1) * len(idx) // parts] for i in range(parts)]
    paths = []
    for i, c in enumerate(chunks):
        p = os.path.join(folder, f"{name}-{i:03d}.parquet")
        paths.append((p, table.take(c)))
    return paths


def feed(paths, upto):
    for p, t in paths[:upto]:
        if not os.path.exists(p):
            pq.write_table(t, p)


def multiset(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def test_admissions_stream_equals_batch_with_restart(spark, base):
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = split_into_files(pq.read_table(f"{base}/donation.parquet"), "donation", src, 5, shuffle=True)
    feed(paths, 2)
    admissions.stream_admissions(spark, src, base, run_dir=run)
    feed(paths, 5)
    got = admissions.stream_admissions(spark, src, base, run_dir=run)
    want = jobs.admit_donations(spark, base)
    assert got.count() == want.count()
    assert multiset(got.collect()) == multiset(want.collect())


def test_audit_activity_stream_equals_sql_with_restart(spark, base):
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = split_into_files(pq.read_table(f"{base}/audit_log.parquet"), "audit_log", src, 4, shuffle=True)
    feed(paths, 1)
    audit_activity.stream_audit_activity(spark, src, run_dir=run)
    feed(paths, 4)
    got = audit_activity.stream_audit_activity(spark, src, run_dir=run)
    want = rows_of_duck(duck(base), expected_sql("stream_audit_activity"))
    assert multiset(got.collect()) == want


def test_lockout_stream_equals_batch_with_restart(spark, base):
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # files in arrival (log_id) order: late rows stay within the source's few hours of lateness
    paths = split_into_files(pq.read_table(f"{base}/audit_log.parquet"), "audit_log", src, 4, shuffle=False)
    feed(paths, 2)
    lockouts.stream_lockouts(spark, src, run_dir=run)
    feed(paths, 4)
    got = lockouts.stream_lockouts(spark, src, run_dir=run)
    want = jobs.lockout_timeline(spark, base)
    assert multiset(got.collect()) == multiset(want.collect())


@pytest.mark.parametrize("parts, shuffled", [(1, False), (3, False), (3, True)])
def test_stock_stream_equals_the_replay_however_donations_arrive(spark, base, parts, shuffled):
    src, run, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(3))
    paths = split_into_files(pq.read_table(f"{base}/donation.parquet"), "donation", src, parts, shuffle=shuffled)
    for upto in sorted({1, max(1, parts - 1), parts}):
        feed(paths, upto)
        got = stock.stream_stock(spark, src, base, run_dir=run)
    want = jobs.replay_supply(spark, base, out).where("served_on is not null")
    columns = ["request_id", "served_on", "inventory_id"]
    assert multiset(got["allocations"].select(*columns).collect()) == multiset(want.select(*columns).collect())
    balances = Store(spark, out).table("blood_inventory").select("inventory_id", "units_available").collect()
    assert multiset(got["inventory"].select("inventory_id", "units_available").collect()) == multiset(balances)


@pytest.mark.parametrize("arrivals", [[["bad", "good"]], [["good", "bad"]], [["bad"], ["good"]], [["good"], ["bad"]]])
def test_a_forged_callback_hides_no_real_one(spark, arrivals):
    key = "a key made up for the test"
    base, src, run = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(3))
    tables = {
        "invoice": [(i, 7, 10 + i, 100, "Pending", None, None) for i in (1, 2)],
        "request_fulfillment": [(10 + i, 20 + i, 1, 1, None, None, None, 1) for i in (1, 2)],
        "blood_request": [(20 + i, 7, 1, None, None, None, 1, None, "Approved", None, None, None, None) for i in (1, 2)],
    }
    for name, values in tables.items():
        spark.createDataFrame([tuple(Decimal(v) if "decimal" in f.dataType.simpleString() and v else v for v, f in zip(r, schema(name))) for r in values],
                              schema(name)).write.parquet(f"{base}/{name}.parquet")
    signature = {"good": hmac.new(key.encode(), b"order|payment", hashlib.sha256).hexdigest(), "bad": "0" * 64}
    for n, kinds in enumerate(arrivals):
        at = dt.datetime(2026, 1, 1)
        rows = [(5, at, 1, 7, "order", "payment", signature[kind]) for kind in kinds]
        spark.createDataFrame(rows, payments.CALLBACK_SCHEMA).coalesce(1).write.parquet(f"{src}/arrival-{n}")
        out = payments.stream_payments(spark, src, base, key, run_dir=run)
    assert {r.invoice_id: (r.status, r.payment_reference) for r in out["invoice"].collect()} == {1: ("Paid", "payment"), 2: ("Pending", None)}
    assert {r.request_id: r.status for r in out["blood_request"].collect()} == {21: "Fulfilled", 22: "Approved"}
    assert [(r.invoice_id, r.request_id) for r in spark.read.parquet(f"{run}/settled").collect()] == [(1, 21)]
