"""Written tables read back to the expected rows; estimates stay within their stated error."""

import os
import tempfile

import duckdb
import pytest

from haemoflow.plans import jobs
from haemoflow.sources import load
from haemoflow.sources.schemas import TABLES, schema

from .compare import duck, norm


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def multiset(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def test_load_writes_inputs_without_exact_repeats(spark, base):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    counts = {r.table_name: r for r in load.load_tables(spark, base, out).collect()}
    con = duck(base)
    for t in TABLES:
        back = spark.read.schema(schema(t)).parquet(f"{out}/{t}")
        assert multiset(back.collect()) == multiset(con.sql(f"SELECT DISTINCT * FROM {t}").fetchall())
        assert counts[t].rows_written == back.count()
    again = {r.table_name: tuple(r) for r in load.load_tables(spark, base, out).collect()}
    assert again == {k: tuple(v) for k, v in counts.items()}


def test_snapshot_reads_back_as_input(spark, base):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    manifest = load.export_snapshot(spark, base, out).collect()
    con = duck(base)
    for t in TABLES:
        back = load.read_snapshot(spark, out, t)
        assert multiset(back.collect()) == multiset(con.sql(f"SELECT * FROM {t}").fetchall())
        assert sum(r.rows for r in manifest if r.table_name == t) == con.sql(f"SELECT count(*) FROM {t}").fetchall()[0][0]
    assert os.path.isdir(f"{out}/audit_log") and any(p.startswith("month=") for p in os.listdir(f"{out}/audit_log"))


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "sf0.1"])
def test_distinct_clients_within_five_percent(spark, data_root, sf):
    b = os.path.join(data_root, sf)
    got = {r.day: r for r in jobs.approx_distinct_clients(spark, b).collect()}
    con = duck(b)
    want = con.sql(
        "SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, count(DISTINCT log_id), count(DISTINCT ip_address) "
        "FROM audit_log GROUP BY 1"
    ).fetchall()
    assert len(got) == len(want)
    for day, entries, clients in want:
        assert got[day].entries == entries
        assert abs(got[day].clients - clients) <= 0.05 * clients


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_turnaround_quantiles_within_one_percent_of_rank(spark, data_root, sf):
    b = os.path.join(data_root, sf)
    got = {r.urgency: r for r in jobs.turnaround_quantiles(spark, b).collect()}
    con = duck(b)
    hours = con.sql(
        "SELECT r.urgency, (epoch_us(f.fulfilled_at) - epoch_us(CAST(r.request_date AS TIMESTAMP))) / 3.6e9 AS h "
        "FROM request_fulfillment f JOIN blood_request r USING (request_id) WHERE f.fulfilled_at IS NOT NULL"
    ).fetchall()
    groups = {}
    for u, h in hours:
        groups.setdefault(u, []).append(h)
    assert set(groups) == set(got)
    for u, hs in groups.items():
        hs.sort()
        n = len(hs)
        assert got[u].fulfilments == n
        for q, v in ((0.5, got[u].p50_hours), (0.9, got[u].p90_hours)):
            ranks = [i + 1 for i, h in enumerate(hs) if abs(h - v) < 1e-6]
            assert ranks, "the estimate must be one of the group's values"
            assert min(abs(r - q * n) for r in ranks) <= max(1, 0.01 * n)
