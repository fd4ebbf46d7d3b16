"""Batch movements against a plain model, and spread over tasks where one batch holds most of them."""

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from haemoflow.functions.ordering import running_totals
from haemoflow.plans import jobs

from . import models
from .test_folds import distinct, naive_utc, rows


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_movements_equal_a_plain_ledger(spark, data_root, name):
    base = os.path.join(data_root, name)
    donations, batches = distinct(rows(base, "donation"), "donation_id"), rows(base, "blood_inventory")
    reasons = models.admit(donations, rows(base, "donor"))
    admitted = {d["donation_id"]: d for d in donations if reasons[d["donation_id"]] is None}
    moves = defaultdict(list)
    for i, (batch, _) in models.post(list(admitted.values()), batches).items():
        d = admitted[i]
        key = (*batch, d["blood_group_id"]) if isinstance(batch, tuple) else batch
        moves[key].append((dt.datetime.combine(d["donation_date"], dt.time()), "credit", i, d["units_donated"]))
    stored = {b["inventory_id"]: b["units_available"] for b in batches}
    for f in rows(base, "request_fulfillment"):
        if f["inventory_id"] in stored:
            moves[f["inventory_id"]].append((naive_utc(f["fulfilled_at"]), "debit", f["fulfillment_id"], f["units_provided"]))
    want = {}
    for key, own in moves.items():
        own.sort(key=lambda m: (m[0] is not None, m[0] or dt.datetime.min, m[1], m[2]))
        signed = [-m[3] if m[1] == "debit" else m[3] for m in own]
        balance = stored[key] - sum(signed) if key in stored else Decimal(0)
        for seq, (m, units) in enumerate(zip(own, signed), 1):
            want[m[1], m[2]] = (key if key in stored else None, seq, balance, balance + units)
            balance += units
    got = jobs.batch_movements(spark, base).collect()
    assert {(r.kind, r.record_id): (r.inventory_id, r.seq, r.balance_before, r.balance_after) for r in got} == want
    assert len(got) == len(want)


def test_running_totals_of_a_group_that_holds_most_rows(spark):
    df = spark.range(5000).select("id", F.when(F.col("id") % 10 == 0, F.col("id") % 7).alias("g"), (F.col("id") % 13 - 3).alias("v"))
    out = running_totals(df, ["g"], [F.col("id").desc()], "v", "total", "place", "whole")
    want, sums, places = {}, defaultdict(int), defaultdict(int)
    for r in sorted(df.collect(), key=lambda r: -r.id):
        sums[r.g] += r.v
        places[r.g] += 1
        want[r.id] = (sums[r.g], places[r.g])
    assert {r.id: (r.total, r.place) for r in out.collect()} == want
    assert all(r.whole == sums[r.g] for r in out.collect())
    ranges = df.repartitionByRange(8, F.col("g").asc_nulls_first(), F.col("id").desc()).where("g is null")
    assert ranges.select(F.spark_partition_id()).distinct().count() > 3
