"""Streams read a table whether it is one file or a folder of part files."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from haemoflow.plans import jobs
from haemoflow.sources.schemas import schema

START = dt.datetime(2026, 1, 1)
DAY = START.date()
# Logins, codes and donations made up for the test.
ROWS = {
    "audit_log": [{"log_id": i, "user_id": 1, "action": "LOGIN_FAILED", "ip_address": "192.0.2.1", "created_at": START + dt.timedelta(seconds=i)} for i in range(12)],
    "code_event": [{"event_id": i, "code_key": "a", "kind": k, "code": "000123", "created_at": START} for i, k in enumerate(["issue", "verify"])],
    "donor": [{"donor_id": 1, "is_eligible": True}],
    "donation": [{"donation_id": 1, "donor_id": 1, "blood_group_id": 1, "donation_date": DAY, "units_donated": Decimal(1)}],
    "blood_inventory": [{"inventory_id": 1, "blood_group_id": 1, "units_available": Decimal(5), "expiry_date": DAY + dt.timedelta(days=30)}],
    "blood_request": [{"request_id": 1, "blood_group_id": 1, "units_required": Decimal(1), "status": "Pending", "request_date": DAY, "required_by_date": DAY}],
}
FOUND = [
    ("stream_admissions", [{"donation_id": 1, "admitted": True}]),
    ("stream_audit_activity", [{"window_start": START, "events": 12, "users": 1, "failures": 12}]),
    ("stream_challenges", [{"event_id": 0, "outcome": "issued"}, {"event_id": 1, "outcome": "success"}]),
    ("stream_lockouts", [{"user_id": 1, "failures": 4, "locks": 1, "ignored": 8}]),
    ("stream_rate_limits", [{"log_id": 10, "hit_number": 11}, {"log_id": 11, "hit_number": 12}]),
    ("stream_stock", [{"request_id": 1}]),
]


@pytest.mark.parametrize(("stream", "want"), FOUND)
def test_part_files_are_read(spark, stream, want):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, rows in ROWS.items():
        columns = schema(name)
        values = [tuple(r.get(f.name) for f in columns) for r in rows]
        spark.createDataFrame(values, columns).repartition(2).write.parquet(f"{base}/{name}.parquet")
    got = getattr(jobs, stream)(spark, base).collect()
    assert sorted(({c: r[c] for c in want[0]} for r in got), key=str) == want
