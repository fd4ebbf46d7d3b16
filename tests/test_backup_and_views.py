"""Backups restore every value, views follow their tables, and purges and rejections settle in one run."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from haemoflow.operators import maintenance
from haemoflow.plans import jobs
from haemoflow.policy import DEFAULT_AS_OF
from haemoflow.sources.publish import Store
from haemoflow.sources.schemas import TABLES, schema
from haemoflow.sources.tables import Tables

from .compare import duck
from .test_published_tables import bag


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def test_restored_tables_equal_the_backed_up_ones(spark, base):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    counts = {(r.table_name, r.column_name): tuple(r)[2:] for r in jobs.restore_backup(spark, base, out).collect()}
    con, store = duck(base), Store(spark, out)
    for name in TABLES:
        source = Tables(spark, base).get(name)
        restored = store.table(name)
        assert restored.schema == source.schema and restored.exceptAll(source).isEmpty() and source.exceptAll(restored).isEmpty()
        for f in schema(name):
            text = f"coalesce(sum(length({f.name})), 0)" if f.dataType.simpleString() == "string" else "0"
            want = con.sql(f"SELECT count(*), count(*) - count({f.name}), count(DISTINCT {f.name}), {text} FROM {name}").fetchall()[0]
            assert counts[name, f.name] == want, (name, f.name)


def test_views_follow_their_tables(spark, base):
    copy = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = Tables(spark, base)
    for name in ("blood_inventory", "donor", "donation", "blood_request", "hospital", "donation_camp", "ngo"):
        t.get(name).write.parquet(f"{copy}/{name}.parquet")
    views = {r.view_name: r for r in jobs.register_views(spark, copy).collect()}
    assert views["vw_blood_stock"].rows == 8 and views["vw_blood_stock"].column_names == ["blood_group_id", "group_name", "total_units", "earliest_expiry"]
    known = t.donations.join(t.donor, "donor_id", "left_semi").count()
    assert views["vw_donor_history"].rows == known == spark.sql("SELECT * FROM vw_donor_history").count()
    camps = spark.table("vw_upcoming_camps")
    assert camps.columns == [*t.donation_camp.columns, "organizer_display_name"] and camps.where("organizer_display_name is null").isEmpty()
    pending = spark.sql("SELECT count(*) AS n FROM vw_pending_requests").first().n
    assert pending == views["vw_pending_requests"].rows
    t.blood_request.where("status = 'Pending'").limit(1).write.mode("append").parquet(f"{copy}/blood_request.parquet")
    assert spark.sql("SELECT count(*) AS n FROM vw_pending_requests").first().n == pending + 1


def test_a_second_purge_and_a_second_rejection_change_nothing(spark, base):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t, store = Tables(spark, base), Store(spark, out)
    counts = {r.table_name: r for r in jobs.purge_records(spark, base, out).collect()}
    assert counts["donor"].rows_after == store.table("donor").count()
    left = {name: t.get(name) for name in TABLES} | {name: store.table(name) for name in ("donor", "hospital", "donation_camp")}
    again = maintenance.purge_counts(left, maintenance.purge_records(left)).collect()
    assert all(r.deleted == r.unlinked == 0 for r in again)
    reasons = {r.reason for r in store.table("refused").collect()}
    assert reasons <= {"has_donations_or_appointments", "has_pending_requests", "has_requests", "has_invoices"}

    lapsed = jobs.reject_lapsed_requests(spark, base, out=out)
    after = store.table("blood_request")
    assert bag(after.drop("status")) == bag(t.blood_request.drop("status"))
    assert maintenance.lapsed_requests(after, t.hospital, DEFAULT_AS_OF).isEmpty()
    assert bag(store.table("outbox"), "request_id", "recipient") == bag(lapsed.where("recipient is not null"), "request_id", "recipient")
