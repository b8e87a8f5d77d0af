"""Data-quality and concentration jobs over the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.config import DEFAULT
from ebbtide.operators import audits, concentration
from ebbtide.operators import transactions as tx
from ebbtide.plans.common import table


def transaction_type_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, late rows and missing fields per stored transfer type, unknown types flagged."""
    return audits.transaction_type_audit(table(spark, data_dir, "trx"), DEFAULT)


def duplicate_transfer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfer rows delivered more than once, with their number of copies."""
    return audits.duplicate_transfers(table(spark, data_dir, "trx"))


def input_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many labelled and scoring accounts have transfers, balances and a register row."""
    names = ("trx", "dayend_balance", "kyc", "train_labels", "test_ids")
    return audits.input_coverage(*[table(spark, data_dir, n) for n in names], DEFAULT)


def churn_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per stored region and account type."""
    return audits.churn_rate_by_segment(table(spark, data_dir, "train_labels"), table(spark, data_dir, "kyc"), DEFAULT)


def _labelled_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = tx.observed(table(spark, data_dir, "trx"), DEFAULT, DEFAULT.mix_days)
    totals = tx.event_totals(obs, table(spark, data_dir, "train_labels"), DEFAULT)
    return totals.withColumnRenamed(tx.SRC, "ACCOUNT_ID")


def pareto_concentration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled senders by falling 90-day activity with cumulative shares of accounts and transfers."""
    return concentration.pareto_curve(_labelled_totals(spark, data_dir), "ACCOUNT_ID", "total_trx_90d")


def pareto_breakpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest share of active labelled senders carrying 80% of 90-day transfers."""
    return concentration.pareto_breakpoint(_labelled_totals(spark, data_dir), "total_trx_90d", 80)


def profile_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 99th percentile of each sender's 90-day amount sum.

    ``percentile_approx`` with accuracy 10000 keeps the rank error within
    n / 10000, a fixed-size sketch per task, so any number of senders fits.
    """
    obs = tx.observed(table(spark, data_dir, "trx"), DEFAULT, DEFAULT.mix_days).where(F.col(tx.AGE) >= 0)
    sums = obs.groupBy(tx.SRC).agg(F.coalesce(F.sum(tx.AMT), F.lit(0.0)).alias("s"))
    q = sums.agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("s", [0.5, 0.99], 10_000).alias("q"))
    return q.select("n", F.col("q")[0].alias("median_sum"), F.col("q")[1].alias("p99_sum"))
