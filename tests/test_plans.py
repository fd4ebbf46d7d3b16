"""Physical-plan checks: no row-at-a-time Python UDFs and no cartesian
products, and filters reach the scan for the headline reports."""

import inspect
import os

import pytest

from haemoflow.plans import jobs

# Jobs that write or run streams while they are built; their plans are checked elsewhere.
EAGER = {"load_tables", "export_snapshot", "stream_admissions", "stream_lockouts", "stream_audit_activity", "stream_stock"}
NAMES = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
               if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in EAGER)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", NAMES)
def test_no_row_udf_or_cartesian_product(spark, base, name):
    text = plan_text(getattr(jobs, name)(spark, base))
    assert "BatchEvalPython" not in text
    assert "CartesianProduct" not in text


def test_filters_reach_the_scan(spark, base):
    text = plan_text(jobs.monthly_trend(spark, base))
    assert "PushedFilters: [IsNotNull(status), IsNotNull(donation_date), EqualTo(status,Approved)" in text
    text = plan_text(jobs.expiring_stock(spark, base))
    assert "GreaterThan(units_available,0.00)" in text


def test_scans_read_only_needed_columns(spark, base):
    text = plan_text(jobs.blood_stock(spark, base))
    assert "ReadSchema: struct<blood_group_id:bigint,units_available:decimal(6,2),expiry_date:date>" in text
