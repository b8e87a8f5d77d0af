import contextlib
import io

import pytest

from ebbtide.operators import relational as r


def test_relational_steps(spark):
    # made-up rows for the test
    df = spark.createDataFrame([(1, "P2P", 5.0), (2, "p2p", 7.0), (3, "BillPay", 7.0)], "k long, t string, v double")
    cohort = spark.createDataFrame([(1,), (3,)], "ACCOUNT_ID long")
    assert {x.k for x in r.restrict_to_cohort(df, cohort, "k").collect()} == {1, 3}
    m = spark.createDataFrame([("P2P", 0.5)], "t string, enc double")
    got = {x.k: x.enc for x in r.lookup(df, m, "t", "enc", -1.0).collect()}
    assert got == {1: 0.5, 2: -1.0, 3: -1.0}
    assert r.union_all([df, df]).count() == 6


def _plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize("limit,broadcast", [(2, False), (10, True)])
def test_lookup_broadcasts_only_under_the_row_limit(spark, monkeypatch, limit, broadcast):
    monkeypatch.setattr(r, "BROADCAST_ROWS", limit)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "z"), (4, None)], "k long, t string")
        m = spark.createDataFrame([("a", 0.1), ("b", 0.2), ("c", 0.3)], "t string, enc double")
        out = r.lookup(df, m, "t", "enc", -1.0)
        assert ("BroadcastHashJoin" in _plan_text(out)) == broadcast
        assert {x.k: x.enc for x in out.collect()} == {1: 0.1, 2: 0.2, 3: -1.0, 4: -1.0}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
