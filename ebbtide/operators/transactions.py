"""Transfer-log features per account.

Each feature block is a list of aggregate expressions plus the projection that
finishes it. A block's columns are null for an account with no qualifying row
(the presence guard), so fusing all blocks into one ``groupBy`` gives the same
values as filtering, grouping and left-joining each block on its own. The fused
sender aggregate reads the log once; map-side partial aggregation means a hot
sender or receiver never concentrates raw rows in one task.

``obs`` below is the output of :func:`observed`: transfers before the cutoff
with their day age in ``days_ago``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.config import DEFAULT, ChurnConfig
from ebbtide.functions.columns import age_bucket, guarded, wall_clock
from ebbtide.operators.relational import restrict_to_cohort
from ebbtide.sources.observe import observed_transactions

AGE = "days_ago"
SRC, DST, AMT, TYPE = "SRC_ACCOUNT", "DST_ACCOUNT", "TRX_AMT", "TRX_TYPE"


def observed(trx: DataFrame, cfg: ChurnConfig = DEFAULT, lookback_days: int | None = None) -> DataFrame:
    """Transfers before the cutoff with ``days_ago``.

    With ``lookback_days`` only rows with ``days_ago <= lookback_days`` are kept,
    as a time-range predicate on the stored column that the scan pushes down.
    """
    if lookback_days is not None:
        trx = trx.where(F.col("TRX_DATETIME") > wall_clock(cfg.lookback_start(lookback_days)))
    return observed_transactions(trx, cfg)


@dataclass
class Block:
    """Aggregates of one feature family and the columns that finish it."""

    aggs: list[Column]
    post: list[Column] = field(default_factory=list)


def _age() -> Column:
    return F.col(AGE)


def _present(days: int, min_age: int | None = None) -> Column:
    cond = _age() <= days
    if min_age is not None:
        cond = cond & (_age() >= min_age)
    return F.count_if(cond) > 0


def window_stats_block(cfg: ChurnConfig = DEFAULT, windows=None, min_age: int | None = None) -> Block:
    """Count of non-null amounts and amount sum, mean, sample std and max per look-back.

    A look-back ``n`` spans ages ``-1..n``. Present with any row in the window;
    inside a present window, only-null amounts give count, sum and std 0.
    """
    aggs = []
    for n in windows or cfg.windows:
        inw = _age() <= n
        if min_age is not None:
            inw = inw & (_age() >= min_age)
        amt = F.when(inw, F.col(AMT))
        p = F.count_if(inw) > 0
        aggs += [
            guarded(p, F.count(amt)).alias(f"trx_count_{n}d"),
            guarded(p, F.coalesce(F.sum(amt), F.lit(0.0))).alias(f"trx_amt_sum_{n}d"),
            guarded(p, F.avg(amt)).alias(f"trx_amt_mean_{n}d"),
            guarded(p, F.coalesce(F.stddev_samp(amt), F.lit(0.0))).alias(f"trx_amt_std_{n}d"),
            guarded(p, F.max(amt)).alias(f"trx_amt_max_{n}d"),
        ]
    return Block(aggs)


def recent_counts_block(cfg: ChurnConfig = DEFAULT) -> Block:
    """Rows with ``0 <= age < d``: the final partial day never counts.

    Present with any row at ``age <= max(d)``, the -1 day included.
    """
    p = _present(max(cfg.recent_days))
    aggs = [guarded(p, F.count_if((_age() >= 0) & (_age() < d))).alias(f"trx_count_{d}d")
            for d in cfg.recent_days]
    return Block(aggs)


def recency_block() -> Block:
    return Block([F.min(_age()).alias("days_since_last_trx")])


def type_mix_block(cfg: ChurnConfig = DEFAULT) -> Block:
    """Rows per configured type in the mix window and their shares of the listed types."""
    n = cfg.mix_days
    p = _present(n)
    counts = [guarded(p, F.count_if((_age() <= n) & (F.col(TYPE) == t))).alias(f"trxtype_{t}_{n}d")
              for t in cfg.trx_types]
    total = sum((F.col(f"trxtype_{t}_{n}d") for t in cfg.trx_types), F.lit(0))
    post = [F.col(f"trxtype_{t}_{n}d") for t in cfg.trx_types] + [
        (F.col(f"trxtype_{t}_{n}d") / F.greatest(total, F.lit(1))).alias(f"trxtype_{t}_{n}d_ratio")
        for t in cfg.trx_types
    ]
    return Block(counts, post)


def sent_type_recency_block(cfg: ChurnConfig = DEFAULT) -> Block:
    return Block([F.min(F.when(F.col(TYPE) == t, _age())).alias(f"days_since_last_{t}_sent")
                  for t in cfg.trx_types])


def _wname(i: int) -> str:
    return "wm1" if i == -1 else f"w{i}"


def weekly_block(cfg: ChurnConfig = DEFAULT, with_trend: bool = True, with_bins: bool = True) -> Block:
    """Counts and sums of non-null amounts per week bin ``floor(age / 7)``, -1..weeks-1.

    Empty bins are 0. The trend columns use bins 0..weeks-1 only: roll-ups of
    1, 4 and all weeks, the least-squares slope of the counts from the oldest
    bin to the newest, and the newest active bin (``weeks`` if none).
    """
    last_age = cfg.mix_days
    p = _present(last_age)
    wk = age_bucket(_age(), 7)
    aggs = []
    for i in range(-1, cfg.weeks):
        amt = F.when((_age() <= last_age) & (wk == i), F.col(AMT))
        aggs += [guarded(p, F.count(amt)).alias(f"trx_count_{_wname(i)}"),
                 guarded(p, F.coalesce(F.sum(amt), F.lit(0.0))).alias(f"trx_sum_{_wname(i)}")]
    post = []
    if with_bins:
        for i in range(-1, cfg.weeks):
            post += [F.col(f"trx_count_{_wname(i)}"), F.col(f"trx_sum_{_wname(i)}")]
    if with_trend:
        post += weekly_trend_columns(cfg)
    return Block(aggs, post)


def weekly_trend_columns(cfg: ChurnConfig = DEFAULT) -> list[Column]:
    weeks = cfg.weeks
    c = [F.col(f"trx_count_w{i}") for i in range(weeks)]
    s = [F.col(f"trx_sum_w{i}") for i in range(weeks)]
    mid = (weeks - 1) / 2.0
    sxx = sum((x - mid) ** 2 for x in range(weeks))
    slope = sum(((mid - i) * c[i] for i in range(weeks)), F.lit(0.0)) / F.lit(sxx)
    active = F.coalesce(*[F.when(c[i] > 0, F.lit(i)) for i in range(weeks)], F.lit(weeks))
    return [
        c[0].alias("trx_count_7d_v2"),
        sum(c[:4], F.lit(0)).alias("trx_count_30d_v2"),
        sum(c, F.lit(0)).alias("trx_count_90d_v2"),
        s[0].alias("trx_sum_7d_v2"),
        sum(s[:4], F.lit(0.0)).alias("trx_sum_30d_v2"),
        sum(s, F.lit(0.0)).alias("trx_sum_90d_v2"),
        F.when(c[0].isNotNull(), slope).alias("activity_decay_slope"),
        F.when(c[0].isNotNull(), active).cast("int").alias("weeks_since_active"),
    ]


def billpay_block(cfg: ChurnConfig = DEFAULT) -> Block:
    """Bill payments per 30-day period 0..2, a missed-recent-bill flag, bill recency.

    Periods -1 and 3 count nowhere. The counts and the flag are null without a
    bill payment in the mix window.
    """
    is_bill = F.col(TYPE) == cfg.bill_type
    inw = is_bill & (_age() <= cfg.mix_days)
    p = F.count_if(inw) > 0
    per = age_bucket(_age(), cfg.bill_period_days)
    aggs = [guarded(p, F.count_if(inw & (per == j))).alias(f"bill_m{j}") for j in range(cfg.bill_periods)]
    aggs.append(F.min(F.when(is_bill, _age())).alias("days_since_last_billpay"))
    post = [F.col(f"bill_m{j}") for j in range(cfg.bill_periods)] + [
        ((F.col("bill_m1") > 0) & (F.col("bill_m0") == 0)).cast("int").alias("bill_missed_recent"),
        F.col("days_since_last_billpay"),
    ]
    return Block(aggs, post)


def event_totals_block(cfg: ChurnConfig = DEFAULT) -> Block:
    """Rows per sender with ``0 <= age <= 90`` whatever their amount or type."""
    return Block([F.count_if((_age() >= 0) & (_age() <= cfg.mix_days)).alias("total_trx_90d")])


def aggregate(obs: DataFrame, key: str, blocks: list[Block], keep: Column | None = None) -> DataFrame:
    """One ``groupBy`` over all blocks, then each block's finishing projection."""
    aggs = [a for b in blocks for a in b.aggs]
    out = obs.groupBy(key).agg(*aggs)
    if keep is not None:
        out = out.where(keep)
    names = out.columns[1:]
    posts: list[Column] = [F.col(key)]
    start = 0
    for b in blocks:
        mine = names[start:start + len(b.aggs)]
        start += len(b.aggs)
        posts += b.post if b.post else [F.col(c) for c in mine]
    return out.select(*posts)


# ---------------------------------------------------------------- standalone


def window_stats(obs: DataFrame, cfg: ChurnConfig = DEFAULT) -> DataFrame:
    """Per sender with a transfer in the longest window: counts and amount statistics per look-back."""
    rows = obs.where(_age() <= max(cfg.windows))
    return aggregate(rows, SRC, [window_stats_block(cfg)])


def daily_rollup(obs: DataFrame) -> DataFrame:
    """Per sender and day age: rows, non-null amounts, and amount sum, sum of squares and max.

    These are the additive pieces of every look-back statistic: a window's row
    and amount counts, sum and max are sums and maxima over its day ages, and
    its sample standard deviation follows from count, sum and sum of squares.
    Grouping by the same ``days_ago`` the window features use keeps those
    recomputations exact. Partial aggregation collapses a hot sender's rows on
    the map side, so the shuffle carries at most one row per sender, day and
    input partition.
    """
    amt = F.col(AMT)
    return obs.groupBy(SRC, AGE).agg(
        F.count(F.lit(1)).alias("trx_rows"),
        F.count(amt).alias("amt_count"),
        F.sum(amt).alias("amt_sum"),
        F.sum(amt * amt).alias("amt_sumsq"),
        F.max(amt).alias("amt_max"),
    )


def recent_counts(obs: DataFrame, cfg: ChurnConfig = DEFAULT) -> DataFrame:
    rows = obs.where(_age() <= max(cfg.recent_days))
    return aggregate(rows, SRC, [recent_counts_block(cfg)])


def recency(obs: DataFrame) -> DataFrame:
    out = obs.groupBy(SRC).agg(F.min(_age()).alias("days_since_last_trx"))
    return out.select(SRC, F.col("days_since_last_trx").cast("int"))


def type_mix(obs: DataFrame, cfg: ChurnConfig = DEFAULT) -> DataFrame:
    rows = obs.where(_age() <= cfg.mix_days)
    return aggregate(rows, SRC, [type_mix_block(cfg)])


def weekly_activity(obs: DataFrame, cfg: ChurnConfig = DEFAULT) -> DataFrame:
    rows = obs.where(_age() <= cfg.mix_days)
    return aggregate(rows, SRC, [weekly_block(cfg, with_trend=False)])


def weekly_trends(obs: DataFrame, cfg: ChurnConfig = DEFAULT) -> DataFrame:
    rows = obs.where(_age() <= cfg.mix_days)
    return aggregate(rows, SRC, [weekly_block(cfg, with_bins=False)])


def billpay_regularity(obs: DataFrame, cfg: ChurnConfig = DEFAULT) -> DataFrame:
    rows = obs.where(F.col(TYPE) == cfg.bill_type)
    return aggregate(rows, SRC, [billpay_block(cfg)])


def event_totals(obs: DataFrame, cohort: DataFrame, cfg: ChurnConfig = DEFAULT) -> DataFrame:
    """Rows per cohort sender in ages 0..90; the cohort is applied after aggregating."""
    rows = obs.where((_age() >= 0) & (_age() <= cfg.mix_days))
    totals = rows.groupBy(SRC).agg(F.count(F.lit(1)).alias("total_trx_90d"))
    return restrict_to_cohort(totals, cohort, SRC)


def counterparty_breadth(obs: DataFrame, cfg: ChurnConfig = DEFAULT, windows=None,
                         min_age: int | None = None) -> DataFrame:
    """Exact distinct non-null receivers per sender in each breadth window.

    Two-step distinct count: the newest age per (sender, receiver) pair, then
    a conditional count per sender. Both steps combine map-side, and unlike two
    ``count_distinct`` aggregates this adds no row-multiplying ``Expand``.
    Null when the sender has no transfer in the window; 0 when all its
    receivers there are null.
    """
    windows = list(windows or cfg.breadth_windows)
    longest = max(windows)
    rows = obs.where(_age() <= longest)
    if min_age is not None:
        rows = rows.where(_age() >= min_age)
    pairs = rows.groupBy(SRC, DST).agg(F.min(_age()).alias("_newest"))
    aggs = []
    for n in windows:
        present = F.count_if(F.col("_newest") <= n) > 0
        aggs.append(guarded(present, F.count_if((F.col("_newest") <= n) & F.col(DST).isNotNull()))
                    .alias(f"unique_counterparties_{n}d"))
    return pairs.groupBy(SRC).agg(*aggs)


def inbound_count(obs: DataFrame, cfg: ChurnConfig = DEFAULT) -> DataFrame:
    """P2P transfers received per receiver in the mix window; self-transfers count."""
    rows = obs.where((_age() <= cfg.mix_days) & (F.col(TYPE) == cfg.p2p_type) & F.col(DST).isNotNull())
    return rows.groupBy(DST).agg(F.count(F.lit(1)).alias(f"p2p_recv_count_{cfg.mix_days}d"))


def received_type_recency(obs: DataFrame, cfg: ChurnConfig = DEFAULT) -> DataFrame:
    rows = obs.where(F.col(DST).isNotNull())
    return rows.groupBy(DST).agg(
        *[F.min(F.when(F.col(TYPE) == t, _age())).alias(f"days_since_last_{t}_recv") for t in cfg.trx_types]
    )


def receiver_features(obs: DataFrame, cfg: ChurnConfig = DEFAULT) -> DataFrame:
    """Receiver-side block of the feature table: P2P inbound count and receive recency.

    One aggregate by receiver. The hot biller is a single key here, and the
    aggregate combines map-side, so it costs one row per map task.
    """
    rows = obs.where(F.col(DST).isNotNull())
    n = cfg.mix_days
    inbound = F.count_if((_age() <= n) & (F.col(TYPE) == cfg.p2p_type))
    return rows.groupBy(DST).agg(
        F.when(inbound > 0, inbound).alias(f"p2p_recv_count_{n}d"),
        *[F.min(F.when(F.col(TYPE) == t, _age())).alias(f"days_since_last_{t}_recv") for t in cfg.trx_types],
    )


def type_recency_by_side(obs: DataFrame, cfg: ChurnConfig = DEFAULT) -> DataFrame:
    """Newest age per known type as sender and as receiver, for every account seen."""
    sent = obs.groupBy(SRC).agg(*sent_type_recency_block(cfg).aggs).withColumnRenamed(SRC, "ACCOUNT_ID")
    recv = received_type_recency(obs, cfg).withColumnRenamed(DST, "ACCOUNT_ID")
    both = sent.join(recv, "ACCOUNT_ID", "full")
    cols = [f"days_since_last_{t}_sent" for t in cfg.trx_types] + [f"days_since_last_{t}_recv" for t in cfg.trx_types]
    return both.select("ACCOUNT_ID", *[F.col(c).cast("int").alias(c) for c in cols])


def sender_features(obs: DataFrame, cfg: ChurnConfig = DEFAULT) -> DataFrame:
    """The fused sender block of the feature table (all sender-side blocks).

    One pass over the observed log, grouped by sender.
    """
    blocks = [
        window_stats_block(cfg),
        recent_counts_block(cfg),
        recency_block(),
        type_mix_block(cfg),
        sent_type_recency_block(cfg),
        weekly_block(cfg),
        billpay_block(cfg),
    ]
    return aggregate(obs, SRC, blocks)


def last_transfer_anomaly(trx: DataFrame, cfg: ChurnConfig = DEFAULT) -> DataFrame:
    """Per sender, how far the last amount lies from the sender's own earlier amounts.

    The last transfer is the latest with an amount, the largest amount if several share its
    time. Earlier ones are strictly before it, repeats included. ``z_score`` is null without a spread.
    """
    rows = observed_transactions(trx, cfg).where(F.col(AMT).isNotNull()).select(SRC, F.col("TRX_DATETIME").alias("at"), AMT)
    last = rows.groupBy(SRC).agg(F.max("at").alias("last_time"))
    joined = rows.join(last, SRC)
    earlier = F.when(F.col("at") < F.col("last_time"), F.col(AMT))
    spread = F.when(F.min(earlier) == F.max(earlier), F.lit(0.0)).otherwise(F.stddev_samp(earlier))
    found = joined.groupBy(SRC, "last_time").agg(
        F.max(F.when(F.col("at") == F.col("last_time"), F.col(AMT))).alias("last_amt"),
        F.count(earlier).alias("earlier_count"), F.avg(earlier).alias("earlier_mean"), spread.alias("_std"))
    std = F.when(F.col("earlier_count") > 1, F.col("_std"))
    score = (F.col("last_amt") - F.col("earlier_mean")) / F.nullif(F.col("earlier_std"), F.lit(0.0))
    return found.withColumn("earlier_std", std).select(SRC, "last_time", "last_amt", "earlier_count", "earlier_mean", "earlier_std", score.alias("z_score"))
