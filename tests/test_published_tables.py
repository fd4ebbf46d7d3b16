"""Jobs publish every table they change, together and once."""

import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from haemoflow.plans import jobs
from haemoflow.sources.publish import Store
from haemoflow.sources.tables import Tables

from .compare import norm


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture
def out():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def bag(df, *columns):
    return sorted((tuple(norm(v) for v in r) for r in df.select(*(columns or df.columns)).collect()), key=repr)


def test_a_run_shows_all_of_its_tables_or_none(spark, out):
    store, rows = Store(spark, out), lambda *ids: spark.createDataFrame([(i,) for i in ids], "id long")
    with pytest.raises(KeyError):
        store.table("a")
    with store.publish("one") as run:
        assert bag(run.replace(a=rows(1, 2), b=rows(3))["a"]) == bag(rows(1, 2))
        assert store.runs() == []
    with pytest.raises(ValueError), store.publish("two") as run:
        run.replace(a=rows(9))
        raise ValueError("stopped half-way")
    assert store.runs() == ["one"] and bag(store.table("a")) == bag(rows(1, 2)) and bag(store.table("b")) == bag(rows(3))
    for _ in range(2):  # the same rows sent twice
        with store.publish("three") as run:
            run.append(a=rows(4), c=rows())
    assert bag(store.table("a")) == bag(rows(1, 2, 4)) and bag(store.table("c")) == []
    with store.publish("four") as run:
        run.replace(a=rows(5))
    assert bag(store.table("a")) == bag(rows(5)) and store.runs() == ["one", "three", "four"]


@pytest.mark.parametrize("job, name, key", [
    ("validate_accounts", "user_account", "user_id"), ("validate_donors", "donor", "donor_id"),
    ("validate_hospitals", "hospital", "hospital_id"), ("validate_donations", "donation", "donation_id"),
    ("validate_requests", "blood_request", "request_id"), ("validate_appointments", "appointment", "appointment_id"),
    ("validate_camps", "donation_camp", "camp_id"),
])
def test_validation_splits_a_table(spark, base, out, job, name, key):
    verdicts = getattr(jobs, job)(spark, base, out=out)
    store, source = Store(spark, out), Tables(spark, base).get(name).distinct()
    valid, failed = store.table(name), store.table(f"{name}_quarantine")
    assert bag(valid.unionByName(failed.drop("reason"))) == bag(source)
    assert bag(valid, key) == bag(verdicts.where("valid"), key)
    assert bag(failed, key, "reason") == bag(verdicts.where("not valid"), key, "reason")


def test_recorded_donations_reach_every_table(spark, base, out):
    t, moves = Tables(spark, base), jobs.record_donations(spark, base, out)
    store, decided = Store(spark, out), jobs.admit_donations(spark, base)
    assert bag(store.table("donation")) == bag(t.donations.join(decided.where("admitted"), "donation_id", "left_semi"))
    assert bag(store.table("refused_donation"), "donation_id", "reason") == bag(decided.where("not admitted"), "donation_id", "reason")
    donors = {r.donor_id: r for r in store.table("donor").collect()}
    assert len(donors) == t.donor.count()
    for r in store.table("donation").collect():
        assert donors[r.donor_id].is_eligible is False and donors[r.donor_id].last_donation_date == r.donation_date
    total = lambda df, c: df.agg(F.sum(c)).first()[0] or Decimal(0)
    stock = store.table("blood_inventory")
    assert total(stock, "units_available") == total(t.blood_inventory, "units_available") + total(moves, "units_donated")
    assert stock.count() == stock.select("inventory_id").distinct().count()


def test_posted_donations_move_stock(spark, base, out):
    t, credited = Tables(spark, base), jobs.post_donations_to_stock(spark, base, out)
    store = Store(spark, out)
    assert bag(store.table("stock_movement"), "donation_id") == bag(t.donations, "donation_id")
    stock = {r.inventory_id: r.units_available for r in store.table("blood_inventory").collect()}
    touched = credited.collect()
    assert all(stock[r.inventory_id] == r.units_available for r in touched if r.inventory_id is not None)
    opened = sorted(r.units_available for r in touched if r.inventory_id is None)
    existing = {r.inventory_id for r in t.blood_inventory.collect()}
    assert sorted(u for i, u in stock.items() if i not in existing) == opened


def test_fulfilled_requests_reach_every_table(spark, base, out):
    t = Tables(spark, base)
    served = {r.request_id: r for r in jobs.fulfil_requests(spark, base, out=out).collect() if r.inventory_id is not None}
    store = Store(spark, out)
    given = {r.fulfillment_id: r for r in store.table("request_fulfillment").collect()}
    assert {r.request_id: (r.inventory_id, r.units_provided) for r in given.values()} == {
        i: (r.inventory_id, r.units_provided) for i, r in served.items()}
    assert not given.keys() & {r.fulfillment_id for r in t.request_fulfillment.collect()}
    bills = store.table("invoice").collect()
    assert len(bills) == len(served) == len({b.invoice_id for b in bills})
    for b in bills:
        request = served[given[b.fulfillment_id].request_id]
        assert (b.hospital_id, b.amount, b.status) == (request.hospital_id, request.amount, "Pending")
    status = {r.request_id: r.status for r in store.table("blood_request").collect()}
    for r in t.blood_request.collect():
        assert status[r.request_id] == ("Approved" if r.request_id in served else r.status)
    stock = {r.inventory_id: r.units_available for r in store.table("blood_inventory").collect()}
    for r in t.blood_inventory.collect():
        taken = sum((s.units_provided for s in served.values() if s.inventory_id == r.inventory_id), Decimal(0))
        assert stock[r.inventory_id] == r.units_available - taken


def test_account_transitions_reach_the_accounts(spark, base, out):
    changed = {r.user_id: r for r in jobs.apply_account_transitions(spark, base, out).collect()}
    after = {r.user_id: r for r in Store(spark, out).table("user_account").collect()}
    before = Tables(spark, base).user_account.collect()
    fields = ("is_active", "role", "failed_login_count", "locked_until")
    assert len(after) == len(before)
    for r in before:
        source = changed.get(r.user_id, r)
        assert all(after[r.user_id][c] == source[c] for c in fields) and after[r.user_id].username == r.username


def test_cleaned_tables_and_outbox_are_written(spark, base, out):
    camps, donors = jobs.clean_text(spark, base, out), jobs.normalize_donors(spark, base, out)
    sent = [jobs.notification_outbox(spark, base, out, batch="monday") for _ in range(2)]
    store = Store(spark, out)
    assert bag(store.table("donation_camp")) == bag(camps)
    assert bag(store.table("donor"), *donors.columns) == bag(donors)
    assert bag(store.table("donor"), "donor_id", "date_of_birth") == bag(Tables(spark, base).donor, "donor_id", "date_of_birth")
    assert bag(store.table("outbox")) == bag(sent[0]) == bag(sent[1])
