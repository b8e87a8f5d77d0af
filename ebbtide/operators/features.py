"""The per-account feature table: every block left-joined onto a cohort.

Five aggregates feed it - the fused sender block, the pair-based breadth block,
the receiver block, the balance block and the register attributes - each with
one row per account. They join on the single account key, so each join is a
plain equi-join whose inputs are already hash-partitioned on that key by their
own aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.config import DEFAULT, ChurnConfig
from ebbtide.operators import accounts, balances, interactions
from ebbtide.operators import transactions as tx

KEY = "ACCOUNT_ID"


def feature_groups(cfg: ChurnConfig = DEFAULT) -> dict[str, list[str]]:
    """The 118 model features before missing flags, in table order, by what they are built from."""
    weeks = ["wm1", *(f"w{i}" for i in range(cfg.weeks))]
    return {
        "window_stats": [name for n in cfg.windows for name in (
            f"trx_count_{n}d", f"trx_amt_sum_{n}d", f"trx_amt_mean_{n}d", f"trx_amt_std_{n}d", f"trx_amt_max_{n}d")],
        "recent_counts": [f"trx_count_{d}d" for d in cfg.recent_days],
        "recency": ["days_since_last_trx"],
        "type_mix": [f"trxtype_{t}_{cfg.mix_days}d{end}" for end in ("", "_ratio") for t in cfg.trx_types],
        "breadth": [f"unique_counterparties_{n}d" for n in cfg.breadth_windows],
        "p2p_inbound": [f"p2p_recv_count_{cfg.mix_days}d"],
        "type_recency": [f"days_since_last_{t}_{side}" for side in ("sent", "recv") for t in cfg.trx_types],
        "weekly": [f"trx_{what}_{w}" for w in weeks for what in ("count", "sum")] + [
            "trx_count_7d_v2", "trx_count_30d_v2", "trx_count_90d_v2", "trx_sum_7d_v2", "trx_sum_30d_v2",
            "trx_sum_90d_v2", "activity_decay_slope", "weeks_since_active"],
        "billpay": [f"bill_m{j}" for j in range(cfg.bill_periods)] + ["bill_missed_recent", "days_since_last_billpay"],
        "balance": balances.LEVEL_COLS + balances.ZERO_PERIOD_COLS + balances.SLOPE_COLS + balances.STREAK_COLS + ["days_since_drain"],
        "account": ["account_age_days", "GENDER_enc"],
        "interactions": [
            "activity_momentum", "channel_shift_ratio", "is_silent_30d", "is_silent_7d", "is_silent_3d",
            "bal_recent_vs_early", "bal_last_vs_30davg", "p2p_social_ratio", "sum_shift_ratio_7_30",
            "sum_shift_ratio_30_90", "mean_amt_shift_30_90", "counterparty_shift_30_90", "activity_per_tenure",
            "dormant_combo", "is_fully_dormant", "is_fully_dormant_30d"],
    }


def base_feature_names(cfg: ChurnConfig = DEFAULT) -> list[str]:
    """The names of all groups, in table order."""
    return [name for group in feature_groups(cfg).values() for name in group]


def joined_blocks(trx: DataFrame, bal: DataFrame, kyc: DataFrame, cohort: DataFrame,
                  cfg: ChurnConfig = DEFAULT) -> DataFrame:
    """The cohort with every block's columns; an account absent from a block gets nulls."""
    obs = tx.observed(trx, cfg)
    sender = tx.sender_features(obs, cfg).withColumnRenamed(tx.SRC, KEY)
    breadth = tx.counterparty_breadth(obs, cfg).withColumnRenamed(tx.SRC, KEY)
    receiver = tx.receiver_features(obs, cfg).withColumnRenamed(tx.DST, KEY)
    balance = balances.balance_features(balances.observed(bal, cfg), cfg)
    attrs = accounts.account_attributes(kyc, cfg)
    out = cohort
    for block in (sender, breadth, receiver, balance, attrs):
        out = out.join(block, KEY, "left")
    return out


def base_features(trx: DataFrame, bal: DataFrame, kyc: DataFrame, cohort: DataFrame,
                  cfg: ChurnConfig = DEFAULT) -> DataFrame:
    """``ACCOUNT_ID``, the cohort's other columns, ``REGION`` and the 118 base features."""
    j = joined_blocks(trx, bal, kyc, cohort, cfg)
    extra = [c for c in cohort.columns if c != KEY]
    inter = interactions.all_interactions(cfg)
    inter_names = feature_groups(cfg)["interactions"]
    plain = [n for n in base_feature_names(cfg) if n not in inter_names]
    cols = [F.col(KEY), *[F.col(c) for c in extra], accounts.fill_category(F.col("REGION"), cfg).alias("REGION")]
    for n in plain:
        if n == "days_since_drain":
            cols.append(F.coalesce(F.col(n), F.lit(-1)).alias(n))
        else:
            cols.append(F.col(n))
    return j.select(*cols, *inter)


# Eighteen activity and balance features for the cheaper experiments (tuning,
# imbalance strategies); they need no register row.
COMPACT_FEATURES = [
    "trx_count_7d", "trx_count_30d", "trx_count_90d", "trx_amt_sum_30d", "trx_amt_sum_90d", "trx_amt_mean_90d",
    "trx_count_3d", "days_since_last_trx", "unique_counterparties_30d", "unique_counterparties_90d",
    "activity_decay_slope", "weeks_since_active", "bal_mean", "bal_last", "bal_slope", "zero_bal_days",
    "trailing_zero_bal_days", "days_since_drain",
]


def compact_features(trx: DataFrame, bal: DataFrame, cohort: DataFrame, cfg: ChurnConfig = DEFAULT) -> DataFrame:
    """``ACCOUNT_ID``, the cohort's other columns and the compact features (before imputation)."""
    obs = tx.observed(trx, cfg)
    sender = tx.sender_features(obs, cfg).withColumnRenamed(tx.SRC, KEY)
    breadth = tx.counterparty_breadth(obs, cfg).withColumnRenamed(tx.SRC, KEY)
    balance = balances.balance_features(balances.observed(bal, cfg), cfg)
    j = cohort.join(sender, KEY, "left").join(breadth, KEY, "left").join(balance, KEY, "left")
    extra = [c for c in cohort.columns if c != KEY]
    cols = [F.coalesce(F.col(c), F.lit(-1)).alias(c) if c == "days_since_drain" else F.col(c) for c in COMPACT_FEATURES]
    return j.select(KEY, *extra, *cols)
