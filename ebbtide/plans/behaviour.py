"""Jobs on how accounts behave over time, beyond the features of the churn models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ebbtide.operators import behaviour
from ebbtide.operators import transactions as tx
from ebbtide.plans.common import cohort, table

FIRST_DAY = dt.date(2024, 1, 1)


def silence_against_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender, its current silence against its usual gaps, to tell who went quiet from who is seldom active."""
    return behaviour.silence_against_rhythm(table(spark, data_dir, "trx"))


def new_customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of new customers still sending transfers in each week after opening, by month of opening."""
    return behaviour.new_customer_retention(table(spark, data_dir, "trx"), table(spark, data_dir, "kyc"), FIRST_DAY)


def partner_churn_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort account, how many of its payment partners went silent or churned, to see whether churn spreads."""
    return behaviour.partner_churn_exposure(tx.observed(table(spark, data_dir, "trx")), cohort(spark, data_dir))


def transfer_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort account, its whole transfer history in time order, the input of sequence models."""
    return behaviour.transfer_sequences(table(spark, data_dir, "trx"), cohort(spark, data_dir))
