"""How accounts behave over time: rhythm, retention after opening, payment partners and whole histories.

Repeated transfers and hot accounts shrink before anything is joined: to one row per sender
and day, or one row per pair of partners.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.config import DEFAULT, ChurnConfig
from ebbtide.functions.columns import ratio, z
from ebbtide.operators.transactions import AGE, AMT, DST, SRC, TYPE
from ebbtide.sources.observe import observe_before

KEY = "ACCOUNT_ID"


def _active_days(trx: DataFrame, cfg: ChurnConfig) -> DataFrame:
    return observe_before(trx, "TRX_DATETIME", cfg).select(SRC, F.to_date("TRX_DATETIME").alias("day")).distinct()


def silence_against_rhythm(trx: DataFrame, cfg: ChurnConfig = DEFAULT) -> DataFrame:
    """Per sender, days since it last sent something against the gaps between its active days.

    ``overdue`` marks a silence longer than any earlier gap. Gaps are null with one active day.
    """
    gap = F.datediff("day", F.lag("day").over(Window.partitionBy(SRC).orderBy("day")))
    rhythm = _active_days(trx, cfg).withColumn("gap", gap).groupBy(SRC).agg(
        F.count("*").alias("active_days"),
        F.median("gap").alias("median_gap"),
        F.max("gap").alias("longest_gap"),
        F.datediff(F.lit(cfg.cutoff), F.max("day")).alias("silence"),
    )
    return rhythm.withColumn("overdue", (F.col("silence") > F.col("longest_gap")).cast("int"))


def new_customer_retention(trx: DataFrame, kyc: DataFrame, opened_from: dt.date, cfg: ChurnConfig = DEFAULT) -> DataFrame:
    """Per month of opening and week since opening, the share of new customers that sent a transfer.

    Only weeks that end before the cutoff count, so later weeks hold fewer accounts.
    """
    opened = F.col("ACCOUNT_OPEN_DATE")
    new = kyc.where((F.col("ACCOUNT_TYPE") == cfg.customer_type) & (opened >= F.lit(opened_from)) & (opened < F.lit(cfg.cutoff)))
    new = new.select(KEY, opened.alias("opened"), F.floor(F.datediff(F.lit(cfg.cutoff), opened) / 7).cast("int").alias("weeks")).where("weeks > 0")
    month = F.trunc("opened", "month").alias("open_month")

    by_day = new.groupBy("opened", "weeks").agg(F.count("*").alias("n"))
    accounts = by_day.select(month, "n", F.explode(F.sequence(F.lit(0), F.col("weeks") - 1)).alias("week"))
    accounts = accounts.groupBy("open_month", "week").agg(F.sum("n").alias("accounts"))

    week = F.floor(F.datediff("day", "opened") / 7).cast("int")
    sent = _active_days(trx, cfg).withColumnRenamed(SRC, KEY).join(new, KEY).withColumn("week", week).where("week >= 0 and week < weeks")
    active = sent.select(KEY, month, "week").distinct().groupBy("open_month", "week").agg(F.count("*").alias("active"))
    both = accounts.join(active, ["open_month", "week"], "left").withColumn("active", z(F.col("active")))
    return both.select("open_month", "week", "accounts", "active", ratio(F.col("active"), F.col("accounts")).alias("retention"))


def partner_churn_exposure(obs: DataFrame, cohort: DataFrame, quiet_days: int = 30, cfg: ChurnConfig = DEFAULT) -> DataFrame:
    """Per cohort account, its P2P partners and how many of them fell silent or are known to have churned.

    ``cohort`` has a CHURN label, null for accounts without one. A partner is silent if it
    sent transfers of any type, but none in the last ``quiet_days``.
    """
    paid = obs.where((F.col(TYPE) == cfg.p2p_type) & (F.col(SRC) != F.col(DST)))
    sides = F.array(F.struct(F.col(SRC).alias(KEY), F.col(DST).alias("partner")), F.struct(F.col(DST).alias(KEY), F.col(SRC).alias("partner")))
    pairs = paid.select(F.inline(sides)).distinct().join(cohort.select(KEY), KEY, "left_semi")
    silent = obs.groupBy(F.col(SRC).alias("partner")).agg((F.min(AGE) > quiet_days).alias("silent"))
    labels = cohort.where(F.col("CHURN").isNotNull()).select(F.col(KEY).alias("partner"), "CHURN")
    found = pairs.join(silent, "partner", "left").join(labels, "partner", "left").groupBy(KEY).agg(
        F.count("*").alias("partners"),
        F.count_if("silent").alias("silent_partners"),
        F.count("CHURN").alias("labelled_partners"),
        F.count_if(F.col("CHURN") == 1).alias("churned_partners"),
    )
    counts = [z(F.col(c)).alias(c) for c in found.columns[1:]]
    exposure = ratio(F.col("churned_partners"), F.nullif(F.col("labelled_partners"), F.lit(0)))
    return cohort.select(KEY).join(found, KEY, "left").select(KEY, *counts, exposure.alias("churn_exposure"))


def transfer_sequences(trx: DataFrame, cohort: DataFrame, cfg: ChurnConfig = DEFAULT) -> DataFrame:
    """Per cohort account, all its transfers in time order as four lists of equal length.

    A transfer to itself counts as sent and as received. Ties are ordered by received before
    sent, amount and type, nulls first. An account's history is one row, so it has to fit in
    an executor; only the cohort's transfers are gathered.
    """
    entry = F.struct(F.col("TRX_DATETIME").alias("time"), "sent", F.col(AMT).alias("amount"), F.col(TYPE).alias("type"))
    sides = F.array(*(F.struct(F.col(side).alias(KEY), F.lit(sent).alias("sent")) for side, sent in ((SRC, 1), (DST, 0))))
    entries = observe_before(trx, "TRX_DATETIME", cfg).select("TRX_DATETIME", AMT, TYPE, F.inline(sides))
    mine = entries.join(cohort.select(KEY), KEY, "left_semi").groupBy(KEY).agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    lists = {"times": ("time", "timestamp_ntz"), "sent": ("sent", "int"), "amounts": ("amount", "double"), "types": ("type", "string")}
    columns = [F.coalesce(F.col(f"entries.{part}"), F.array().cast(f"array<{kind}>")).alias(name) for name, (part, kind) in lists.items()]
    return cohort.select(KEY, "CHURN").join(mine, KEY, "left").select(KEY, "CHURN", *columns)
