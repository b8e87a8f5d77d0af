"""Features derived from several blocks, computed after they are joined.

Nulls propagate, except where a count is read as zero with :func:`z`.
Ratios divide with ``try_divide``, so a zero divisor gives null, not an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ebbtide.config import DEFAULT, ChurnConfig
from ebbtide.functions.columns import ratio, z


def c(name: str) -> Column:
    return F.col(name)


def momentum(cfg: ChurnConfig = DEFAULT) -> list[Column]:
    return [ratio(c("trx_count_30d"), F.coalesce(c("days_since_last_trx"), F.lit(cfg.missing_recency)) + 1)
            .alias("activity_momentum")]


def count_shift() -> list[Column]:
    return [ratio(c("trx_count_30d"), c("trx_count_90d") / 3).alias("channel_shift_ratio")]


def silence_flags() -> list[Column]:
    return [(z(c(f"trx_count_{n}d")) == 0).cast("int").alias(f"is_silent_{n}d") for n in (30, 7, 3)]


def balance_shifts(cfg: ChurnConfig = DEFAULT) -> list[Column]:
    eps = F.lit(cfg.eps)
    return [
        (c("bal_30d_avg") / (F.abs(c("bal_early_avg")) + eps)).alias("bal_recent_vs_early"),
        (c("bal_last") / (F.abs(c("bal_30d_avg")) + eps)).alias("bal_last_vs_30davg"),
    ]


def social_ratio(cfg: ChurnConfig = DEFAULT) -> list[Column]:
    n = cfg.mix_days
    return [ratio(c(f"trxtype_{cfg.p2p_type}_{n}d"), z(c(f"p2p_recv_count_{n}d")) + 1).alias("p2p_social_ratio")]


def amount_shifts() -> list[Column]:
    return [
        ratio(c("trx_amt_sum_7d"), c("trx_amt_sum_30d") / 4).alias("sum_shift_ratio_7_30"),
        ratio(c("trx_amt_sum_30d"), c("trx_amt_sum_90d") / 3).alias("sum_shift_ratio_30_90"),
        ratio(c("trx_amt_mean_30d"), c("trx_amt_mean_90d")).alias("mean_amt_shift_30_90"),
    ]


def breadth_shift() -> list[Column]:
    return [ratio(c("unique_counterparties_30d"), c("unique_counterparties_90d") / 3).alias("counterparty_shift_30_90")]


def activity_per_tenure() -> list[Column]:
    return [ratio(c("trx_count_90d"), F.nullif(c("account_age_days"), F.lit(0)) + 1).alias("activity_per_tenure")]


def dormancy_flags() -> list[Column]:
    s3 = z(c("trx_count_3d")) == 0
    s30 = z(c("trx_count_30d")) == 0
    nz = z(c("trailing_near_zero_bal_days"))
    zz = z(c("trailing_zero_bal_days"))
    return [
        F.when(s3, nz).otherwise(F.lit(0)).cast("long").alias("dormant_combo"),
        (s3 & (nz > 0)).cast("int").alias("is_fully_dormant"),
        (s30 & (zz > 0)).cast("int").alias("is_fully_dormant_30d"),
    ]


def all_interactions(cfg: ChurnConfig = DEFAULT) -> list[Column]:
    return (momentum(cfg) + count_shift() + silence_flags() + balance_shifts(cfg) + social_ratio(cfg)
            + amount_shifts() + breadth_shift() + activity_per_tenure() + dormancy_flags())
