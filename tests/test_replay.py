"""Supply replayed day by day equals a plain model, and its written tables agree with it."""

import datetime as dt
import os
import random
import tempfile
from decimal import Decimal

import pytest

from haemoflow.operators import replay, supply
from haemoflow.plans import jobs
from haemoflow.sources.publish import Store
from haemoflow.sources.schemas import schema

from . import models
from .test_folds import distinct, rows

DAY = dt.date(2026, 1, 1)


def made_up_supply(seed: int):
    """Random donors, donations, requests and batches, dense enough for requests to wait and batches to run out."""
    rng = random.Random(seed)
    day = lambda span: DAY + dt.timedelta(days=rng.randrange(span))
    units = lambda most: Decimal(rng.randint(1, most)) / 4
    donors = [dict(donor_id=i, is_eligible=rng.random() < 0.9, last_donation_date=rng.choice((None, DAY))) for i in range(120)]
    donations = [dict(donation_id=i, donor_id=rng.randrange(125), blood_group_id=rng.choice((1, 1, 2)), donation_date=day(150),
                      units_donated=units(8)) for i in range(200)]
    requests = [dict(request_id=i, blood_group_id=rng.choice((1, 1, 2, 3)), units_required=units(20), status=rng.choice(("Pending", "Pending", "Approved")),
                     urgency=rng.choice(("Critical", "Urgent", "Normal", None)), request_date=day(150),
                     required_by_date=rng.choice((None, day(160)))) for i in range(150)]
    batches = [dict(inventory_id=i, blood_group_id=rng.choice((1, 2, 3)), units_available=units(30) - Decimal("0.25"), expiry_date=day(120))
               for i in range(1, 12)]
    return donations, donors, requests, batches


def frames(spark, *tables):
    names = ("donation", "donor", "blood_request", "blood_inventory")
    return [spark.createDataFrame([tuple(r.get(f.name) for f in schema(n)) for r in t], schema(n)) for n, t in zip(names, tables)]


@pytest.mark.parametrize("seed", range(6))
def test_replay_equals_plain_days(spark, seed):
    tables = made_up_supply(seed)
    donation, donor, request, inventory = frames(spark, *tables)
    want, _ = models.replay(*tables)
    admitted = supply.admitted_donations(donation, supply.admit_donations(donation, donor))
    credits = replay.daily_credits(admitted, inventory)
    got = replay.replay(request.where("status = 'Pending'"), replay.stock_before(inventory, credits), credits).collect()
    assert {r.request_id: (r.served_on, r.inventory_id or ("opened", r.opened_on)) for r in got} == want
    assert len(want) > 20

    # Starting on a later day, with what was served before, changes nothing.
    since = DAY + dt.timedelta(days=70)
    before = {i for i, (day, _) in want.items() if day < since}
    taken = [(r["blood_group_id"], *((None, want[i][1][1]) if isinstance(want[i][1], tuple) else (want[i][1], None)), r["units_required"])
             for r in tables[2] if (i := r["request_id"]) in before]
    taken = spark.createDataFrame(taken, "blood_group_id long, inventory_id long, opened_on date, units_required decimal(6,2)")
    stock = replay.stock_before(inventory, credits, taken, since)
    left = request.where("status = 'Pending'").where(~request.request_id.isin(list(before)))
    again = replay.replay(left, stock, credits, since).collect()
    assert {r.request_id: (r.served_on, r.inventory_id or ("opened", r.opened_on)) for r in again} == {
        i: x for i, x in want.items() if i not in before}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_replay_job_writes_what_it_reports(spark, data_root, name):
    base, out = os.path.join(data_root, name), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    donations = distinct(rows(base, "donation"), "donation_id")
    requests = rows(base, "blood_request")
    want, balances = models.replay(donations, rows(base, "donor"), requests, rows(base, "blood_inventory"))
    got = {r.request_id: r for r in jobs.replay_supply(spark, base, out).collect()}
    dated = {r["request_id"]: r["request_date"] for r in requests if r["status"] == "Pending"}
    assert got.keys() == dated.keys()
    for i, r in got.items():
        day, batch = want.get(i, (None, None))
        assert (r.served_on, r.inventory_id) == (day, None if isinstance(batch, tuple) else batch)
        assert r.wait_days == (None if day is None else (day - dated[i]).days)
    store = Store(spark, out)
    given = store.table("request_fulfillment").collect()
    assert sorted(r.request_id for r in given) == sorted(want) and len({r.fulfillment_id for r in given}) == len(given)
    stock = {r.inventory_id: r.units_available for r in store.table("blood_inventory").collect()}
    assert len(stock) == len(balances) and {r.inventory_id for r in given} <= stock.keys()
    existing = {i: b for i, b in balances.items() if not isinstance(i, tuple)}
    assert {i: stock[i] for i in existing} == existing
    assert sorted(b for i, b in stock.items() if i not in existing) == sorted(b for i, b in balances.items() if i not in existing)
