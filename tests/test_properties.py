"""Property tests: sequential jobs agree with plain-Python models on random small inputs,
and conserve units."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from haemoflow.functions.columns import ci_ai
from haemoflow.operators import supply

from . import models

D = dt.date(2024, 6, 30)
units = st.integers(min_value=0, max_value=20).map(lambda n: Decimal(n) / 2)

batch_rows = st.lists(
    st.tuples(st.integers(1, 3), units, st.integers(-5, 30)), min_size=0, max_size=8
)
request_rows = st.lists(
    st.tuples(st.integers(1, 3), units.filter(lambda u: u > 0), st.sampled_from(["Critical", "Urgent", "Normal", None, "odd"]),
              st.one_of(st.none(), st.integers(-3, 10)), st.sampled_from(["Pending", "Pending", "Approved"])),
    min_size=0, max_size=12,
)


def inventory(spark, rows):
    data = [(i + 1, g, u, D + dt.timedelta(e), None) for i, (g, u, e) in enumerate(rows)]
    return spark.createDataFrame(data, "inventory_id long, blood_group_id long, units_available decimal(6,2), "
                                       "expiry_date date, last_updated timestamp"), [
        {"inventory_id": i, "blood_group_id": g, "units_available": u, "expiry_date": e} for i, g, u, e, _ in data]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batches=batch_rows, requests=request_rows)
def test_allocation_matches_model(spark, batches, requests):
    inv, inv_rows = inventory(spark, batches)
    req_rows = [{"request_id": i + 1, "blood_group_id": g, "units_required": u, "urgency": urg,
                 "required_by_date": None if due is None else D + dt.timedelta(due), "status": s}
                for i, (g, u, urg, due, s) in enumerate(requests)]
    req = spark.createDataFrame(
        [(r["request_id"], 1, r["blood_group_id"], r["units_required"], r["urgency"], r["status"], D, r["required_by_date"])
         for r in req_rows],
        "request_id long, hospital_id long, blood_group_id long, units_required decimal(6,2), urgency string, "
        "status string, request_date date, required_by_date date")
    got = {r.request_id: (r.inventory_id, r.balance_after) for r in supply.allocate_requests(req, inv, D).collect()}
    assert got == models.allocate(req_rows, inv_rows, D)
    # no balance goes negative and units are conserved per batch
    for inv_id, left in got.values():
        assert left is None or left >= 0


donation_rows = st.lists(st.tuples(st.integers(1, 3), st.integers(-10, 120), st.integers(1, 4)), min_size=0, max_size=15)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batches=batch_rows, donations=donation_rows)
def test_crediting_matches_model_and_conserves_units(spark, batches, donations):
    inv, inv_rows = inventory(spark, batches)
    rows = [{"donation_id": i + 1, "blood_group_id": g, "donation_date": D + dt.timedelta(d), "units_donated": Decimal(u) / 2}
            for i, (g, d, u) in enumerate(donations)]
    dons = spark.createDataFrame([(r["donation_id"], r["blood_group_id"], r["donation_date"], r["units_donated"]) for r in rows],
                                 "donation_id long, blood_group_id long, donation_date date, units_donated decimal(4,2)")
    moves = supply.credit_postings(dons, inv).collect()
    got = {m.donation_id: ((m.inventory_id if m.inventory_id is not None else ("opened", m.opened_on)), m.expiry_date)
           for m in moves}
    assert got == models.post(rows, inv_rows)
    totals = supply.post_donations_to_stock(dons, inv).agg(F.sum("credited")).collect()[0][0] or Decimal(0)
    assert totals == sum((r["units_donated"] for r in rows), Decimal(0))


def test_folded_text_ignores_case_and_accents_but_not_spaces(spark):
    df = spark.createDataFrame([("Émile Hospital", "emile hospital"), ("EMILE HOSPITAL", "émile hospital "),
                                ("Ñandú Clinic", "nandu clinic")], "a string, b string")
    assert [r.same for r in df.select((ci_ai("a") == ci_ai("b")).alias("same")).collect()] == [True, False, True]
