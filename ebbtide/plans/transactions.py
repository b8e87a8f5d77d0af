"""Jobs over the transfer log: the per-sender and per-receiver feature blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbtide.config import DEFAULT
from ebbtide.operators import transactions as tx
from ebbtide.plans.common import table


def _obs(spark: SparkSession, data_dir: str, lookback: int | None = None) -> DataFrame:
    return tx.observed(table(spark, data_dir, "trx"), DEFAULT, lookback)


def observed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transfer before the cutoff, unchanged, with its whole-day age ``days_ago``."""
    return _obs(spark, data_dir)


def trx_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender: counts and amount sum, mean, sample std and max over 7, 30 and 90 days."""
    return tx.window_stats(_obs(spark, data_dir, max(DEFAULT.windows)))


def daily_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender and day age before the cutoff: the compact table every look-back window is rebuilt from."""
    return tx.daily_rollup(_obs(spark, data_dir))


def trx_recent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender: transfers in the last 1, 2, 3 and 5 full days."""
    return tx.recent_counts(_obs(spark, data_dir, max(DEFAULT.recent_days)))


def trx_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender: days since its newest transfer before the cutoff."""
    return tx.recency(_obs(spark, data_dir))


def trx_type_mix_90d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender: 90-day counts and shares of the five known transfer types."""
    return tx.type_mix(_obs(spark, data_dir, DEFAULT.mix_days))


def counterparty_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender: exact distinct receivers over 30 and 90 days."""
    return tx.counterparty_breadth(_obs(spark, data_dir, max(DEFAULT.breadth_windows)))


def p2p_inbound_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per receiver: P2P transfers received over 90 days."""
    return tx.inbound_count(_obs(spark, data_dir, DEFAULT.mix_days))


def type_recency_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: days since it last sent and last received each known type."""
    return tx.type_recency_by_side(_obs(spark, data_dir))


def weekly_activity_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender: count and sum of amounts in 14 weekly bins back from the cutoff."""
    return tx.weekly_activity(_obs(spark, data_dir, DEFAULT.mix_days))


def weekly_trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender: weekly roll-ups, least-squares activity trend, weeks since active."""
    return tx.weekly_trends(_obs(spark, data_dir, DEFAULT.mix_days))


def billpay_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bill payer: monthly bill counts, a missed-recent-bill flag and bill recency."""
    return tx.billpay_regularity(_obs(spark, data_dir))


def event_totals_90d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per labelled sender: all transfer rows in the 90 full days before the cutoff."""
    return tx.event_totals(_obs(spark, data_dir, DEFAULT.mix_days), table(spark, data_dir, "train_labels"))


def last_transfer_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender, the last transfer's amount against the sender's own earlier mean and spread."""
    return tx.last_transfer_anomaly(table(spark, data_dir, "trx"), DEFAULT)
