"""Data-quality reports over the raw inputs: types, re-delivered rows, coverage, segments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.config import DEFAULT, ChurnConfig
from ebbtide.functions.columns import wall_clock

TRX_COLS = ["TRX_DATETIME", "SRC_ACCOUNT", "DST_ACCOUNT", "TRX_AMT", "TRX_TYPE"]


def transaction_type_audit(trx: DataFrame, cfg: ChurnConfig = DEFAULT) -> DataFrame:
    """Per stored transfer type (null is a type of its own): rows, late rows, missing fields."""
    known = F.col("TRX_TYPE").isin(*cfg.trx_types)
    return trx.groupBy("TRX_TYPE").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("TRX_DATETIME") >= wall_clock(cfg.cutoff_ts)).alias("rows_after_cutoff"),
        F.count_if(F.col("TRX_AMT").isNull()).alias("null_amount"),
        F.count_if(F.col("TRX_AMT") < 0).alias("negative_amount"),
        F.count_if(F.col("DST_ACCOUNT").isNull()).alias("null_receiver"),
        F.max(F.coalesce(known, F.lit(False)).cast("int")).alias("known"),
    )


def duplicate_transfers(trx: DataFrame) -> DataFrame:
    """Transfers whose five columns (nulls equal) occur more than once, with their copy count.

    Grouping on all columns combines map-side, so a transfer re-delivered many
    times costs one partial row per map task.
    """
    return trx.groupBy(*TRX_COLS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def _keys(df: DataFrame, col: str, name: str) -> DataFrame:
    return df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("ACCOUNT_ID")).agg(F.lit(1).alias(name))


def input_coverage(trx: DataFrame, balances: DataFrame, kyc: DataFrame, labels: DataFrame,
                   test_ids: DataFrame, cfg: ChurnConfig = DEFAULT) -> DataFrame:
    """For the labelled and the scoring cohort: accounts with sent, received, balance and register rows."""
    obs = trx.where(F.col("TRX_DATETIME") < wall_clock(cfg.cutoff_ts))
    sent = _keys(obs, "SRC_ACCOUNT", "_sent")
    recv = _keys(obs, "DST_ACCOUNT", "_recv")
    bal = _keys(balances.where(F.col("DATE") < F.lit(cfg.cutoff)), "ACCOUNT_ID", "_bal")
    reg = _keys(kyc, "ACCOUNT_ID", "_kyc")
    cohorts = labels.select("ACCOUNT_ID", F.lit("train").alias("cohort")).unionByName(
        test_ids.select("ACCOUNT_ID", F.lit("test").alias("cohort")))
    j = cohorts
    for k in (sent, recv, bal, reg):
        j = j.join(k, "ACCOUNT_ID", "left")
    flags = [F.coalesce(F.col(c), F.lit(0)) for c in ("_sent", "_recv", "_bal", "_kyc")]
    nothing = (flags[0] + flags[1] + flags[2] + flags[3]) == 0
    return j.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum(flags[0]).cast("long").alias("with_sent"),
        F.sum(flags[1]).cast("long").alias("with_received"),
        F.sum(flags[2]).cast("long").alias("with_balance"),
        F.sum(flags[3]).cast("long").alias("with_kyc"),
        F.count_if(nothing).alias("with_nothing"),
    )


def churn_rate_by_segment(labels: DataFrame, kyc: DataFrame, cfg: ChurnConfig = DEFAULT) -> DataFrame:
    """Labelled accounts and churn rate per stored region and account type (UNK when unknown)."""
    j = labels.join(kyc.select("ACCOUNT_ID", "REGION", "ACCOUNT_TYPE"), "ACCOUNT_ID", "left")
    y = F.col("CHURN").cast("long")
    out = j.groupBy(F.coalesce(F.col("REGION"), F.lit(cfg.region_fill)).alias("region"),
                    F.coalesce(F.col("ACCOUNT_TYPE"), F.lit(cfg.region_fill)).alias("account_type")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(y).alias("positives"))
    return out.select("region", "account_type", "n", "positives", (F.col("positives") / F.col("n")).alias("churn_rate"))
