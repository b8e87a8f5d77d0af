"""The cutoff is wall-clock time of the wallet, whatever the session's time zone is."""

import os

import pytest

from ebbtide.plans import audits, transactions

JOBS = [transactions.observed_transactions, transactions.trx_window_stats, audits.transaction_type_audit, audits.input_coverage_report]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_rows_do_not_depend_on_the_session_time_zone(spark, data_root, job):
    before, found = spark.conf.get("spark.sql.session.timeZone"), []
    try:
        for zone in ("UTC", "America/New_York", "Asia/Dhaka"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = job(spark, os.path.join(data_root, "sf0.001"))
            found.append(sorted(map(str, df.selectExpr(*(f"cast(`{c}` as string)" for c in df.columns)).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found[0] == found[1] == found[2]


def test_the_cutoff_reaches_the_scan(spark, data_root):
    plan = transactions.observed_transactions(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "LessThan(TRX_DATETIME,2024-04-01" in plan
