"""Every job with an expected-result SQL file returns the same rows as DuckDB running that SQL."""

import pytest

from haemoflow.operators.expected_sql import available, expected_sql
from haemoflow.plans import jobs

from .compare import columns_of_duck, duck, rows_of_duck, rows_of_spark

DATASETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request, data_root):
    import os

    base = os.path.join(data_root, request.param)
    if not os.path.isdir(base):
        base = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(base):
        pytest.skip(f"{request.param} not present")
    return base


@pytest.mark.parametrize("name", available())
def test_matches_reference(spark, dataset, name):
    df = getattr(jobs, name)(spark, dataset)
    con = duck(dataset)
    sql = expected_sql(name)
    assert df.columns == columns_of_duck(con, sql)
    got, want = rows_of_spark(df), rows_of_duck(con, sql)
    assert len(got) == len(want)
    diff = [r for r in got if r not in set(want)][:5]
    assert got == want, f"first differing spark rows: {diff}"
