"""Rate limits and one-time codes as streams equal their batch forms for any arrival, and the codes a plain model."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from haemoflow.operators import codes
from haemoflow.plans import jobs
from haemoflow.sources.tables import Tables
from haemoflow.streaming import windows

from . import models
from .test_folds import distinct, rows
from .test_streams import feed, multiset, split_into_files


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_codes_equal_a_plain_model(spark, data_root, name):
    base = os.path.join(data_root, name)
    want = models.codes(distinct(rows(base, "code_event"), "event_id"))
    got = codes.code_outcomes(Tables(spark, base).code_event).collect()
    assert {r.event_id: r.outcome for r in got} == want and len(got) == len(want)
    assert set(want.values()) >= {"issued", "miss", "success"}


@pytest.mark.parametrize("shuffled", [False, True])
@pytest.mark.parametrize("stream, table", [("stream_rate_limits", "audit_log"), ("stream_challenges", "code_event")])
def test_streams_equal_batches_over_arrivals_and_a_restart(spark, data_root, stream, table, shuffled):
    base = os.path.join(data_root, "sf0.001")
    src, run = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    paths = split_into_files(pq.read_table(f"{base}/{table}.parquet"), table, src, 3, shuffle=shuffled)
    for upto in (1, 2, 3):
        feed(paths, upto)
        got = getattr(windows, stream)(spark, src, run_dir=run)
    want = jobs.rate_limit_breaches(spark, base) if table == "audit_log" else codes.code_outcomes(Tables(spark, base).code_event)
    assert got.columns == want.columns and want.count() > 0
    assert multiset(got.collect()) == multiset(want.collect())
