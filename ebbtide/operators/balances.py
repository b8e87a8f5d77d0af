"""Day-end balance features per account.

Balance rows of one account and day are copies, and a group of copies may be
very large, so nothing here windows over raw rows. The series is first
compacted map-side to one row per (account, day, balance) with its multiplicity
``c``. Row positions then come from a running sum of ``c`` in a window
partitioned by account over the compacted rows, which hold at most one row per
calendar day. Statistics over positions (least-squares slopes, trailing runs,
first and last values) use closed forms over these weighted rows, so a repeated
row still counts as its own row, exactly as if every copy were kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.config import DEFAULT, ChurnConfig
from ebbtide.sources.observe import observe_before

KEY, DATE, BAL = "ACCOUNT_ID", "DATE", "AVAILABLE_BALANCE"


def observed(balances: DataFrame, cfg: ChurnConfig = DEFAULT) -> DataFrame:
    return observe_before(balances, DATE, cfg)


def positioned_days(obs: DataFrame) -> DataFrame:
    """One row per (account, day, balance) with copies ``c``, positions and account totals.

    ``start`` is the number of the account's rows before this group in date
    order, so the group's rows hold positions ``start+1 .. start+c`` of ``rows``. ``peak``
    is the account's largest non-null balance and ``mean`` its mean over
    non-null rows, both repeated on each row for the streak and spread sums.
    """
    days = obs.groupBy(KEY, DATE, BAL).agg(F.count(F.lit(1)).alias("c"))
    by_acct = Window.partitionBy(KEY)
    ordered = by_acct.orderBy(F.col(DATE), F.col(BAL).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cb = F.when(F.col(BAL).isNotNull(), F.col("c"))
    return days.select(
        KEY, DATE, BAL, "c",
        (F.sum("c").over(ordered) - F.col("c")).alias("start"),
        F.sum("c").over(by_acct).alias("rows"),
        F.max(BAL).over(by_acct).alias("peak"),
        (F.sum(cb * F.col(BAL)).over(by_acct) / F.sum(cb).over(by_acct)).alias("mean"),
    )


def _slope_parts(in_slice: Column) -> dict[str, Column]:
    """Weighted sums giving the least-squares slope of balance on row position over the latest rows.

    Positions count back from the account's last row and balances from the account's mean, so
    the sums stay as small as the slice, however many rows precede it. A group of ``c`` rows
    contributes its middle position ``c`` times.
    """
    c = F.col("c").cast("double")
    y = F.col(BAL)
    x = (F.col("start") - F.col("rows")).cast("double") + (c + 1) / 2

    def pick(v: Column) -> Column:
        return F.sum(F.when(in_slice, v))

    return {
        "n": F.sum(F.when(in_slice, F.col("c"))),
        "nulls": F.sum(F.when(in_slice & y.isNull(), F.col("c"))),
        "sx": pick(c * x),
        "sy": pick(c * (y - F.col("mean"))),
        "sxy": pick(c * x * (y - F.col("mean"))),
    }


def _slope(p: dict[str, Column]) -> Column:
    """Slope from the sums; ``n`` positions in a row have the squared spread ``n (n^2 - 1) / 12``."""
    n = p["n"].cast("double")
    return (
        F.when(p["n"].isNull() | (p["n"] == 0), F.lit(None).cast("double"))
        .when(p["n"] == 1, F.lit(0.0))
        .when(F.coalesce(p["nulls"], F.lit(0)) > 0, F.lit(None).cast("double"))
        .otherwise((p["sxy"] - p["sx"] * p["sy"] / n) / (n * (n * n - 1) / 12))
    )


def balance_features(obs: DataFrame, cfg: ChurnConfig = DEFAULT, blocks=None) -> DataFrame:
    """All balance features in one aggregate over the positioned days.

    One row per account with any balance row before the cutoff.
    """
    d = positioned_days(obs)
    c = F.col("c")
    y = F.col(BAL)
    nn = F.sum(F.when(y.isNotNull(), c))
    end = F.col("start") + c
    recent = F.col(DATE) >= F.lit(cfg.date_from(cfg.bal_recent_days))
    early = F.col(DATE) < F.lit(cfg.date_from(cfg.bal_early_days))
    slope_days = F.col(DATE) >= F.lit(cfg.date_from(cfg.bal_slope_days))
    near = y <= F.lit(cfg.near_zero_frac) * F.greatest(F.col("peak"), F.lit(cfg.eps))
    drained = (F.col("peak") > 0) & (y <= F.lit(cfg.drain_frac) * F.col("peak"))
    not_zero = F.coalesce(~(y <= 0), F.lit(True))
    not_near = F.coalesce(~near, F.lit(True))
    all_parts = _slope_parts(F.lit(True))
    tail_parts = _slope_parts(slope_days)
    nonnull_date = F.when(y.isNotNull(), F.col(DATE))
    agg = d.groupBy(KEY).agg(
        F.sum(c).alias("_rows"),
        nn.alias("_nn"),
        (F.sum(c * y) / nn).alias("bal_mean"),
        F.sum(F.when(y.isNotNull(), c * (y - F.col("mean")) * (y - F.col("mean")))).alias("_m2"),
        F.min(y).alias("bal_min"),
        F.max(y).alias("bal_max"),
        F.min_by(y, nonnull_date).alias("bal_first"),
        F.max_by(y, nonnull_date).alias("bal_last"),
        F.coalesce(F.sum(F.when(y <= 0, c)), F.lit(0)).alias("zero_bal_days"),
        (F.sum(F.when(recent, c * y)) / F.sum(F.when(recent & y.isNotNull(), c))).alias("bal_30d_avg"),
        (F.sum(F.when(early, c * y)) / F.sum(F.when(early & y.isNotNull(), c))).alias("bal_early_avg"),
        _slope(all_parts).alias("bal_slope"),
        _slope(tail_parts).alias("bal_slope_14d"),
        (F.sum(c) - F.coalesce(F.max(F.when(not_zero, end)), F.lit(0))).alias("trailing_zero_bal_days"),
        (F.sum(c) - F.coalesce(F.max(F.when(not_near, end)), F.lit(0))).alias("trailing_near_zero_bal_days"),
        F.min(F.when(drained, F.col(DATE))).alias("_drain_date"),
    )
    std = F.when(F.col("_nn") >= 2, F.sqrt(F.col("_m2") / (F.col("_nn") - 1))).otherwise(F.lit(0.0))
    return agg.select(
        KEY,
        "bal_mean",
        std.alias("bal_std"),
        "bal_min",
        "bal_max",
        "bal_first",
        "bal_last",
        (std / (F.abs(F.col("bal_mean")) + F.lit(cfg.eps))).alias("bal_cv"),
        (F.col("bal_last") / (F.abs(F.col("bal_first")) + F.lit(cfg.eps))).alias("bal_drain_ratio"),
        F.col("zero_bal_days").cast("long").alias("zero_bal_days"),
        "bal_30d_avg",
        "bal_early_avg",
        "bal_slope",
        "bal_slope_14d",
        F.col("trailing_zero_bal_days").cast("long").alias("trailing_zero_bal_days"),
        F.col("trailing_near_zero_bal_days").cast("long").alias("trailing_near_zero_bal_days"),
        F.datediff(F.lit(cfg.cutoff), F.col("_drain_date")).alias("days_since_drain"),
    )


LEVEL_COLS = ["bal_mean", "bal_std", "bal_min", "bal_max", "bal_first", "bal_last", "bal_cv", "bal_drain_ratio"]
ZERO_PERIOD_COLS = ["zero_bal_days", "bal_30d_avg", "bal_early_avg"]
SLOPE_COLS = ["bal_slope", "bal_slope_14d"]
STREAK_COLS = ["trailing_zero_bal_days", "trailing_near_zero_bal_days"]


def days_since_drain(features: DataFrame, cohort: DataFrame) -> DataFrame:
    """Per cohort account: days from the first drained day to the cutoff, else -1."""
    j = cohort.select(KEY).join(features.select(KEY, "days_since_drain"), KEY, "left")
    return j.select(KEY, F.coalesce(F.col("days_since_drain"), F.lit(-1)).cast("int").alias("days_since_drain"))


def with_positions(obs: DataFrame, chunk: int = 65_536) -> DataFrame:
    """The observed rows again, each with its 1-based position in its account's date order.

    Rows are regenerated from the compacted groups. A large group of copies is
    first split into chunks of at most ``chunk`` positions that are spread over
    tasks, so no task expands more than one chunk of one group at a time.
    """
    d = positioned_days(obs).select(KEY, DATE, BAL, "c", "start")
    pieces = d.withColumn("_k", F.explode(F.sequence(F.lit(0), F.floor((F.col("c") - 1) / chunk).cast("long"))))
    pieces = pieces.repartition(int(obs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    lo = F.col("start") + F.col("_k") * chunk + 1
    hi = F.least(F.col("start") + F.col("c"), F.col("start") + (F.col("_k") + 1) * chunk)
    rows = pieces.select(KEY, DATE, BAL, F.explode(F.sequence(lo, hi)).alias("pos"))
    return rows.withColumn("pos", F.col("pos").cast("int"))


def series_audit(obs: DataFrame) -> DataFrame:
    """Per account: date span, rows, distinct days, repeats, missing days, null and negative rows."""
    per_day = obs.groupBy(KEY, DATE).agg(
        F.count(F.lit(1)).alias("r"),
        F.count_if(F.col(BAL).isNull()).alias("nulls"),
        F.count_if(F.col(BAL) < 0).alias("neg"),
    )
    a = per_day.groupBy(KEY).agg(
        F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"),
        F.sum("r").alias("rows"),
        F.count(F.lit(1)).alias("days"),
        F.sum("nulls").alias("null_balances"),
        F.sum("neg").alias("negative_balances"),
    )
    return a.select(
        KEY, "first_date", "last_date",
        F.col("rows").cast("long"), F.col("days").cast("long"),
        (F.col("rows") - F.col("days")).cast("long").alias("repeated_rows"),
        ((F.datediff("last_date", "first_date") + 1) - F.col("days")).cast("long").alias("missing_days"),
        F.col("null_balances").cast("long"), F.col("negative_balances").cast("long"),
    )
