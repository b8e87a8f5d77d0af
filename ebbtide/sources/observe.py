"""The leakage guard: keep facts before the cutoff and attach day ages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.config import DEFAULT, ChurnConfig
from ebbtide.functions.columns import day_age, wall_clock


def parse_time(df: DataFrame, col: str, as_date: bool = False) -> DataFrame:
    """Coerces a column to a naive timestamp (or a date)."""
    conv = F.to_date(F.col(col)) if as_date else F.to_timestamp_ntz(F.col(col).cast("string"))
    return df.withColumn(col, conv)


def observe_before(df: DataFrame, col: str, cfg: ChurnConfig = DEFAULT) -> DataFrame:
    """Keeps rows strictly before the cutoff.

    The predicate compares the stored column with a literal, so it reaches the
    Parquet scan as a pushed filter.
    """
    field = df.schema[col].dataType.typeName()
    bound = F.lit(cfg.cutoff) if field == "date" else wall_clock(cfg.cutoff_ts)
    return df.where(F.col(col) < bound)


def with_days_ago(df: DataFrame, col: str = "TRX_DATETIME", name: str = "days_ago",
                  cfg: ChurnConfig = DEFAULT) -> DataFrame:
    """Adds the whole-day age of each event, floored, relative to the age anchor."""
    return df.withColumn(name, day_age(F.col(col), cfg))


def observed_transactions(trx: DataFrame, cfg: ChurnConfig = DEFAULT) -> DataFrame:
    """Transfers before the cutoff with their day age; nothing else is cleaned."""
    return with_days_ago(observe_before(trx, "TRX_DATETIME", cfg), cfg=cfg)


def observed_balances(balances: DataFrame, cfg: ChurnConfig = DEFAULT) -> DataFrame:
    """Day-end balances dated before the cutoff, with their 1-based position per account.

    Rows of one account and day are copies of each other, so ``pos`` among them
    is arbitrary but the set of positions is fixed.
    """
    kept = observe_before(balances, "DATE", cfg)
    w = Window.partitionBy("ACCOUNT_ID").orderBy("DATE")
    return kept.withColumn("pos", F.row_number().over(w))


def lookback(col_age: Column, days: int, min_age: int | None = None) -> Column:
    """``age <= days`` (and ``age >= min_age`` when given)."""
    cond = col_age <= F.lit(days)
    if min_age is not None:
        cond = cond & (col_age >= F.lit(min_age))
    return cond
