"""Sequential jobs against plain-Python models, on the sample tables and on built edge cases."""

import datetime as dt
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from haemoflow.operators import supply
from haemoflow.plans import jobs
from haemoflow.policy import DEFAULT_AS_OF

from . import models


def rows(base, table):
    return pq.read_table(os.path.join(base, f"{table}.parquet")).to_pylist()


def distinct(rs, key):
    seen = {}
    for r in rs:
        seen.setdefault(r[key], r)
    return list(seen.values())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    b = os.path.join(data_root, request.param)
    if not os.path.isdir(b):
        pytest.skip(f"{request.param} not present")
    return b


def naive_utc(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts is not None and ts.tzinfo else ts


def test_allocation_matches_model(spark, base):
    want = models.allocate(rows(base, "blood_request"), rows(base, "blood_inventory"), DEFAULT_AS_OF)
    got = {r.request_id: (r.inventory_id, r.balance_after) for r in jobs.allocate_requests(spark, base).collect()}
    assert got == want


def test_fulfilment_amounts(spark, base):
    out = jobs.fulfil_requests(spark, base).collect()
    for r in out:
        if r.inventory_id is None:
            assert r.units_provided is None and r.amount is None
        else:
            assert r.amount == r.units_provided * Decimal("1500.00")


def test_admission_matches_model(spark, base):
    want = models.admit(distinct(rows(base, "donation"), "donation_id"), rows(base, "donor"))
    got = {r.donation_id: r.reason for r in jobs.admit_donations(spark, base).collect()}
    assert got == want


def test_posting_matches_model(spark, base):
    dons = distinct(rows(base, "donation"), "donation_id")
    want = models.post(dons, rows(base, "blood_inventory"))
    moves = supply.credit_postings(
        spark.createDataFrame(dons).select("donation_id", "blood_group_id", "donation_date", "units_donated"),
        spark.read.parquet(os.path.join(base, "blood_inventory.parquet")),
    ).collect()
    got = {m.donation_id: ((m.inventory_id if m.inventory_id is not None else ("opened", m.opened_on)), m.expiry_date)
           for m in moves}
    assert got == want


def test_record_donations_credits_only_admitted(spark, base):
    dons = distinct(rows(base, "donation"), "donation_id")
    reasons = models.admit(dons, rows(base, "donor"))
    admitted = [d for d in dons if reasons[d["donation_id"]] is None]
    want = models.post(admitted, rows(base, "blood_inventory"))
    got = {r.donation_id: (r.inventory_id, r.batch_expiry) for r in jobs.record_donations(spark, base).collect()}
    assert set(got) == set(want)
    for k, (inv, exp) in want.items():
        assert got[k][1] == exp
        assert got[k][0] == (None if isinstance(inv, tuple) else inv)


def test_posting_totals(spark, base):
    out = jobs.post_donations_to_stock(spark, base).collect()
    dons = distinct(rows(base, "donation"), "donation_id")
    assert sum(r.credited for r in out) == sum(Decimal(d["units_donated"]) for d in dons)


def test_lockouts_match_model(spark, base):
    entries = distinct(rows(base, "audit_log"), "log_id")
    for e in entries:
        e["created_at"] = naive_utc(e["created_at"])
    want = models.lockouts(entries)
    got = {r.user_id: (r.failures, naive_utc(r.locked_until), r.locks, r.ignored)
           for r in jobs.lockout_timeline(spark, base).collect()}
    assert got == want


def test_rate_breaches_match_model(spark, base):
    entries = distinct(rows(base, "audit_log"), "log_id")
    for e in entries:
        e["created_at"] = naive_utc(e["created_at"])
    want = models.breaches(entries)
    got = {(r["class"], r.log_id): (r.client, r.hit_number, naive_utc(r.window_start))
           for r in jobs.rate_limit_breaches(spark, base).collect()}
    assert got == want


# ------------------------------------------------------------------ built edge cases

D = dt.date(2024, 6, 30)


def inventory_df(spark, rows_):
    return spark.createDataFrame(rows_, "inventory_id long, blood_group_id long, units_available decimal(6,2), expiry_date date, last_updated timestamp")


def request_df(spark, rows_):
    return spark.createDataFrame(
        rows_, "request_id long, hospital_id long, blood_group_id long, units_required decimal(6,2), urgency string, "
        "status string, request_date date, required_by_date date",
    )


def test_allocation_example_from_definition(spark):
    # batches of 3 (expiring first) and 4; requests of 5, 4, 2, 2 in queue order
    inv = inventory_df(spark, [(1, 1, Decimal("3"), D + dt.timedelta(1), None), (2, 1, Decimal("4"), D + dt.timedelta(2), None)])
    req = request_df(spark, [(i, 1, 1, Decimal(u), "Normal", "Pending", D, D + dt.timedelta(i)) for i, u in
                             [(1, "5"), (2, "4"), (3, "2"), (4, "2")]])
    got = {r.request_id: (r.inventory_id, r.balance_after) for r in supply.allocate_requests(req, inv, D).collect()}
    assert got == {1: (None, None), 2: (2, Decimal("0.00")), 3: (1, Decimal("1.00")), 4: (None, None)}


def test_allocation_skips_batch_expiring_on_the_day(spark):
    inv = inventory_df(spark, [(1, 1, Decimal("9"), D, None)])
    req = request_df(spark, [(1, 1, 1, Decimal("1"), None, "Pending", D, None)])
    assert supply.allocate_requests(req, inv, D).collect()[0].served is False


def test_queue_order_puts_unknown_urgency_and_missing_due_date_first(spark):
    inv = inventory_df(spark, [(1, 1, Decimal("1"), D + dt.timedelta(10), None)])
    req = request_df(spark, [
        (1, 1, 1, Decimal("1"), "Critical", "Pending", D, None),
        (2, 1, 1, Decimal("1"), None, "Pending", D, D + dt.timedelta(3)),
        (3, 1, 1, Decimal("1"), "Critical", "Pending", D, D + dt.timedelta(1)),
    ])
    served = [r.request_id for r in supply.allocate_requests(req, inv, D).collect() if r.served]
    assert served == [2]


def test_posting_opens_one_batch_for_two_donations_on_the_last_day(spark):
    inv = inventory_df(spark, [(1, 1, Decimal("2"), D, None)])
    dons = spark.createDataFrame(
        [(10, 1, D, Decimal("1")), (11, 1, D, Decimal("0.5"))],
        "donation_id long, blood_group_id long, donation_date date, units_donated decimal(4,2)",
    )
    out = supply.post_donations_to_stock(dons, inv).collect()
    assert len(out) == 1
    assert out[0].inventory_id is None and out[0].opened_on == D
    assert out[0].expiry_date == D + dt.timedelta(42) and out[0].credited == Decimal("1.50")


def test_sticky_flag_admits_once_even_after_cooldown(spark):
    donor = spark.createDataFrame([(1, True, None)], "donor_id long, is_eligible boolean, last_donation_date date")
    dons = spark.createDataFrame(
        [(i, 1, D + dt.timedelta(days)) for i, days in [(1, 0), (2, 30), (3, 59), (4, 100)]],
        "donation_id long, donor_id long, donation_date date",
    )
    got = {r.donation_id: r.reason for r in supply.admit_donations(dons, donor).collect()}
    assert got == {1: None, 2: "not_eligible", 3: "not_eligible", 4: "not_eligible"}


def test_cooldown_boundary(spark):
    donor = spark.createDataFrame([(1, True, D), (2, True, D)], "donor_id long, is_eligible boolean, last_donation_date date")
    dons = spark.createDataFrame(
        [(1, 1, D + dt.timedelta(58)), (2, 2, D + dt.timedelta(59)), (3, 9, D)],
        "donation_id long, donor_id long, donation_date date",
    )
    got = {r.donation_id: r.reason for r in supply.admit_donations(dons, donor).collect()}
    assert got == {1: "cooldown", 2: None, 3: "unknown_donor"}


def audit_df(spark, rows_):
    return spark.createDataFrame(
        rows_, "log_id long, user_id long, action string, entity_type string, entity_id long, details string, "
        "ip_address string, created_at timestamp",
    )


def test_rejection_ignores_status_and_reports_it(spark):
    from haemoflow.operators import maintenance

    req = request_df(spark, [(1, 1, 1, Decimal("1"), "Normal", "Approved", D, None),
                             (2, 1, 1, Decimal("1"), "Normal", "Pending", D, None)])
    table, applied = maintenance.reject_requests(req, spark.createDataFrame([(1, 5)], "request_id long, seq long"))
    assert {r.request_id: r.status for r in table.collect()} == {1: "Rejected", 2: "Pending"}
    assert [(r.request_id, r.earlier_status) for r in applied.collect()] == [(1, "Approved")]


def test_lookup_by_phone_for_a_table_of_keys(spark):
    from haemoflow.operators.listings import lookup

    donors = spark.createDataFrame([(1, "9000000001"), (2, "9000000002")], "donor_id long, phone string")
    keys = spark.createDataFrame([("9000000002",), ("9000000002",), (None,)], "phone string")
    assert [r.donor_id for r in lookup(donors, keys, "phone").collect()] == [2]


def test_integrity_report_agrees_with_key_and_reference_checks(spark, base):
    ints = jobs.check_integrity(spark, base)
    pk = {(r.table_name, r.record_key) for r in ints.filter("constraint_type = 'primary_key'").collect()}
    dup = {(r.table_name, r.key_value) for r in jobs.duplicate_keys(spark, base).filter("versions > 1").collect()}
    nulls = {(r.table_name, None) for r in ints.filter("constraint_type = 'primary_key' AND record_key IS NULL").collect()}
    assert pk - nulls == dup
    fk = {(r.table_name, r.constraint_name, r.record_key) for r in ints.filter("constraint_type = 'foreign_key'").collect()}
    orphans = {(r.child_table, r.child_column, r.child_key) for r in jobs.orphan_references(spark, base).collect()}
    assert fk == orphans
    # every enum break names a value outside its domain
    from haemoflow.operators.quality import ENUMS
    for r in ints.filter("constraint_type = 'enum'").collect():
        assert r.constraint_name in ENUMS[r.table_name]


def test_cooldown_option_admits_again_after_the_cooldown(spark):
    donor = spark.createDataFrame([(1, True, None), (2, False, D)], "donor_id long, is_eligible boolean, last_donation_date date")
    dons = spark.createDataFrame(
        [(i, 1, D + dt.timedelta(days)) for i, days in [(1, 0), (2, 30), (3, 59), (4, 100)]]
        + [(5, 2, D + dt.timedelta(59)), (6, 9, D)],
        "donation_id long, donor_id long, donation_date date",
    )
    got = {r.donation_id: r.reason for r in supply.admit_with_cooldown(dons, donor).collect()}
    assert got == {1: None, 2: "cooldown", 3: None, 4: "cooldown", 5: None, 6: "unknown_donor"}
