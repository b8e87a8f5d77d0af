"""Every job with reference SQL gives the same rows as DuckDB, on the regular
tables and on the copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from ebbtide.plans.catalog import JOBS, reference_sql
from tests.sqlcheck import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, data_root, name, scale):
    data_dir = os.path.join(data_root, scale)
    got = JOBS[name](spark, data_dir).toPandas()
    exp = duck(data_dir, reference_sql(name))
    assert_same(got, exp)
