"""Jobs over day-end balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbtide.config import DEFAULT
from ebbtide.operators import balances as bal
from ebbtide.plans.common import cohort, table


def _obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return bal.observed(table(spark, data_dir, "dayend_balance"), DEFAULT)


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return bal.balance_features(_obs(spark, data_dir), DEFAULT)


def observed_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balances dated before the cutoff, each with its position in its account's date order."""
    return bal.with_positions(_obs(spark, data_dir))


def balance_level_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: mean, spread, range, first and last balance, volatility, drain ratio."""
    return _features(spark, data_dir).select(bal.KEY, *bal.LEVEL_COLS)


def balance_zero_and_period_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: non-positive rows and the mean balance of the last 30 days and before the last 60."""
    return _features(spark, data_dir).select(bal.KEY, *bal.ZERO_PERIOD_COLS)


def balance_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: least-squares balance trend over all rows and over the last 14 days."""
    return _features(spark, data_dir).select(bal.KEY, *bal.SLOPE_COLS)


def balance_dormancy_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: length of the final run of zero and of near-zero balances."""
    return _features(spark, data_dir).select(bal.KEY, *bal.STREAK_COLS)


def days_since_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort account: days since its balance first fell to a tenth of its peak, or -1."""
    return bal.days_since_drain(_features(spark, data_dir), cohort(spark, data_dir))


def balance_series_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: repeated days, missing days and null or negative balances."""
    return bal.series_audit(_obs(spark, data_dir))
