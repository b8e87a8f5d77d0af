"""Activity concentration: the Pareto curve of senders and its 80% breakpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.columns import attach_scalars
from ebbtide.operators.ranking import row_ranks, running_totals


def pareto_curve(totals: DataFrame, key: str, total: str) -> DataFrame:
    """Accounts by falling total (ties by key) with cumulative % of events and of accounts.

    The running event sum of a row is the sum over all larger totals plus its
    place among equal totals times that total, so only distinct totals need an
    ordered running sum.
    """
    active = totals.where(F.col(total) > 0)
    ranked = row_ranks(active.select(key, total), total, key, descending=True,
                       name="rank")
    vt = active.groupBy(total).agg(F.count(F.lit(1)).alias("_c"), F.sum(total).alias("_s"))
    cum = running_totals(vt, [], [total], ["_c", "_s"], descending=True)
    cum = cum.select(total, (F.col("_c_cum") - F.col("_c")).alias("_cb"), (F.col("_s_cum") - F.col("_s")).alias("_sb"))
    grand = active.agg(F.count(F.lit(1)).alias("_n"), F.sum(total).alias("_T"))
    j = attach_scalars(ranked.join(cum, total), grand)
    running = F.col("_sb") + (F.col("rank") - F.col("_cb")) * F.col(total)
    return j.select(
        F.col("rank").cast("long"), key, F.col(total).cast("long"),
        (F.lit(100.0) * running / F.col("_T")).alias("cum_event_pct"),
        (F.lit(100.0) * F.col("rank") / F.col("_n")).alias("account_pct"),
    )


def pareto_breakpoint(totals: DataFrame, total: str, share_pct: int = 80) -> DataFrame:
    """Smallest % of active accounts whose largest totals carry ``share_pct``% of all events.

    Exact in integers: the first rank ``r`` with ``100 * cum(r) >= share * T``.
    Within a run of equal totals ``t`` starting after ``cb`` accounts and ``sb``
    events, that rank is ``cb + ceil((share * T - 100 * sb) / (100 * t))``.
    """
    active = totals.where(F.col(total) > 0)
    vt = active.groupBy(total).agg(F.count(F.lit(1)).alias("_c"), F.sum(total).alias("_s"))
    cum = running_totals(vt, [], [total], ["_c", "_s"], descending=True)
    grand = active.agg(F.count(F.lit(1)).alias("active_accounts"), F.sum(total).alias("total_events"))
    j = attach_scalars(cum, grand)
    target = F.lit(share_pct) * F.col("total_events")
    reached = F.lit(100) * F.col("_s_cum") >= target
    first = j.where(reached).agg(F.max_by(F.struct(total, "_c_cum", "_c", "_s_cum", "_s"), F.col(total)).alias("g"))
    cb = F.col("g._c_cum") - F.col("g._c")
    sb = F.col("g._s_cum") - F.col("g._s")
    need = target - F.lit(100) * sb
    step = F.lit(100) * F.col(f"g.{total}")
    r = cb + F.floor((need + step - 1) / step)
    out = attach_scalars(grand, first)
    return out.select(
        F.col("active_accounts").cast("long"), F.col("total_events").cast("long"),
        (F.lit(100.0) * r / F.col("active_accounts")).alias("account_pct_at_80"),
    )
