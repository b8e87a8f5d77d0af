"""Ranking metrics of churn scores, exact and grouped.

Every metric takes optional grouping columns ``by`` so folds, models, blend
weights or regions are evaluated in one job. All of them reduce the rows to a
table of distinct scores with positive and negative counts first; the ordered
sums over that table come from :mod:`ebbtide.operators.ranking`, which never
puts a whole group into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.functions.columns import attach_scalars
from ebbtide.operators.ranking import kth_value, row_ranks, running_totals


def score_table(df: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """One row per group and distinct score: positives ``p`` and negatives ``n``."""
    y = F.col(label).cast("long")
    return df.groupBy(*by, score).agg(F.sum(y).alias("p"), F.sum(1 - y).alias("n"))


def _descending_cum(df: DataFrame, score: str, label: str, by: Sequence[str]) -> DataFrame:
    vt = score_table(df, score, label, by)
    return running_totals(vt, by, [score], ["p", "n"], descending=True)


def roc_auc(df: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Exact ROC AUC per group; a tie between a positive and a negative earns half.

    ``sum over scores of n * (positives scored higher + p / 2) / (P * N)``.
    Null when a group lacks either class.
    """
    by = list(by)
    cum = _descending_cum(df, score, label, by)
    above = F.col("p_cum") - F.col("p")
    agg = cum.groupBy(*by).agg(
        F.sum(F.col("n") * (above + F.col("p") / 2.0)).alias("_u"),
        F.sum("p").alias("_P"), F.sum("n").alias("_N"))
    auc = F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_u") / (F.col("_P") * F.col("_N")))
    return agg.select(*by, auc.alias("auc"))


def average_precision(df: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Step-wise average precision: ``sum of precision at each distinct score x recall gain``.

    Null when a group has no positive.
    """
    by = list(by)
    cum = _descending_cum(df, score, label, by)
    prec = F.col("p_cum") / (F.col("p_cum") + F.col("n_cum"))
    agg = cum.groupBy(*by).agg(F.sum(prec * F.col("p")).alias("_s"), F.sum("p").alias("_P"))
    return agg.select(*by, F.when(F.col("_P") > 0, F.col("_s") / F.col("_P")).alias("avg_precision"))


def top_k_size(n: Column, frac: float) -> Column:
    return F.ceil(n * F.lit(frac)).cast("long")


def precision_recall_with_ties(df: DataFrame, score: str, label: str, frac: float = 0.10,
                               by: Sequence[str] = ()) -> DataFrame:
    """Precision and recall over every row scoring at least the k-th highest score.

    ``k = ceil(n * frac)`` counting repeats; ties at the threshold are all
    selected, so ``selected`` can exceed ``k``. Recall divides by ``max(P, 1)``.
    """
    by = list(by)
    cum = _descending_cum(df, score, label, by)
    totals = cum.groupBy(*by).agg(F.sum("p").alias("_P"), (F.sum("p") + F.sum("n")).alias("_rows"))
    cum = (cum.join(totals, by) if by else attach_scalars(cum, totals))
    cum = cum.withColumn("_k", top_k_size(F.col("_rows"), frac)).withColumn("_w", F.col("p") + F.col("n")) \
        .withColumn("_w_cum", F.col("p_cum") + F.col("n_cum"))
    hit = cum.where(F.col("_w_cum") >= F.col("_k"))
    pick = hit.groupBy(*by).agg(F.max_by(F.struct("_k", score, "_w_cum", "p_cum", "_P"), F.col(score)).alias("t"))
    return pick.select(
        *by,
        F.col("t._k").alias("k"),
        F.col(f"t.{score}").alias("threshold"),
        F.col("t._w_cum").alias("selected"),
        (F.col("t.p_cum") / F.col("t._w_cum")).alias("precision_at_10"),
        (F.col("t.p_cum") / F.greatest(F.col("t._P"), F.lit(1))).alias("recall_at_10"),
    )


def precision_recall_exact(df: DataFrame, score: str, label: str, key: str, frac: float = 0.10,
                           by: Sequence[str] = ()) -> DataFrame:
    """Precision and recall over exactly the first ``k = ceil(n * frac)`` rows.

    Rows are ordered by score descending, ties broken by ``key`` ascending.
    """
    by = list(by)
    ranked = row_ranks(df.select(*by, key, score, label), score, key, by=by, descending=True)
    totals = ranked.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows"), F.sum(F.col(label).cast("long")).alias("_P"))
    j = ranked.join(totals, by) if by else attach_scalars(ranked, totals)
    j = j.withColumn("_k", top_k_size(F.col("_rows"), frac))
    agg = j.groupBy(*by).agg(
        F.first("_k").alias("k"),
        F.first("_P").alias("_P"),
        F.sum(F.when(F.col("rank") <= F.col("_k"), F.col(label).cast("long")).otherwise(0)).alias("_tp"),
    )
    return agg.select(
        *by, "k",
        (F.col("_tp") / F.col("k")).alias("precision_at_10"),
        (F.col("_tp") / F.greatest(F.col("_P"), F.lit(1))).alias("recall_at_10"),
    )


def lift_by_group(df: DataFrame, score: str, label: str, key: str, groups: int = 10) -> DataFrame:
    """Accounts, churners, churn rate and lift in each of ``groups`` equal score groups.

    Rows are ordered by score descending, ties by ``key`` ascending, and cut
    like SQL ``NTILE``: with ``n = q * groups + r`` rows the first ``r`` groups
    hold ``q + 1`` rows and the rest ``q`` (fewer rows than groups give one
    row per group). Group 1 holds the highest scores. ``lift`` is the group's
    churn rate over the overall rate, ``cum_lift`` the same for groups 1..g,
    and ``capture_rate`` the share of all churners in groups 1..g; all three
    are null without churners. The rank is a distributed global rank, and the
    running sums run over the per-group table of at most ``groups`` rows.
    """
    ranked = row_ranks(df.select(key, score, label), score, key, descending=True)
    y = F.col(label).cast("long")
    totals = df.agg(F.count(F.lit(1)).alias("_n"), F.sum(y).alias("_P"))
    j = attach_scalars(ranked, totals)
    q = F.floor(F.col("_n") / groups)
    r = F.col("_n") - q * groups
    big = r * (q + 1)
    k = F.col("rank") - 1
    grp = F.when(F.col("rank") <= big, F.floor(k / (q + 1)) + 1).otherwise(r + F.floor((k - big) / F.greatest(q, F.lit(1))) + 1)
    per = j.groupBy(grp.cast("int").alias("decile")).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum(y).alias("churners"),
        F.min(score).alias("min_score"),
        F.max(score).alias("max_score"),
        F.first("_n").alias("_n"),
        F.first("_P").alias("_P"),
    )
    upto = Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    base = F.col("_P") / F.col("_n")
    has_pos = F.col("_P") > 0
    cum_acc = F.sum("accounts").over(upto)
    cum_churn = F.sum("churners").over(upto)
    return per.select(
        "decile", "accounts", "churners",
        (F.col("churners") / F.col("accounts")).alias("churn_rate"),
        "min_score", "max_score",
        F.when(has_pos, F.col("churners") / F.col("accounts") / base).alias("lift"),
        cum_acc.alias("cum_accounts"),
        cum_churn.alias("cum_churners"),
        F.when(has_pos, cum_churn / cum_acc / base).alias("cum_lift"),
        F.when(has_pos, cum_churn / F.col("_P")).alias("capture_rate"),
    )


def calibration(df: DataFrame, score: str, label: str, bins: int = 10) -> DataFrame:
    """Accounts, mean score and churn rate per equal-width bin of a score in [0, 1]; the last bin is closed.

    Empty bins are listed with null means. Whether a score can be read as a rate shows in how
    close the two means of each bin are.
    """
    all_bins = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    edges = [F.lit(i / bins) for i in range(1, bins)]
    placed = df.withColumn("bin", sum(((F.col(score) >= edge).cast("int") for edge in edges), F.lit(0)))
    found = placed.groupBy("bin").agg(F.count(F.lit(1)).alias("accounts"), F.avg(score).alias("mean_score"), F.avg(F.col(label).cast("double")).alias("churn_rate"))
    return all_bins.join(found, "bin", "left").select(
        "bin", (F.col("bin") / bins).alias("bin_lo"), ((F.col("bin") + 1) / bins).alias("bin_hi"),
        F.coalesce("accounts", F.lit(0)).cast("long").alias("accounts"), "mean_score", "churn_rate")


def kth_largest(df: DataFrame, score: str, k: int | Column, by: Sequence[str] = ()) -> DataFrame:
    """The exact k-th largest value (repeats counted) per group."""
    by = list(by)
    vt = df.groupBy(*by, score).agg(F.count(F.lit(1)).alias("_w"))
    vt = vt.withColumn("_k", k if isinstance(k, Column) else F.lit(int(k)))
    return kth_value(vt, score, "_w", "_k", by=by, descending=True)


def top_fraction_threshold(df: DataFrame, score: str, frac: float) -> DataFrame:
    """One row: the ``ceil(n * frac)``-th highest score over ``df``."""
    n = df.agg(F.count(F.lit(1)).alias("n"))
    vt = attach_scalars(df.groupBy(score).agg(F.count(F.lit(1)).alias("_w")), n)
    vt = vt.withColumn("_k", top_k_size(F.col("n"), frac)).drop("n")
    return kth_value(vt, score, "_w", "_k", descending=True)


def flag_top(scores: DataFrame, score: str, threshold: DataFrame) -> DataFrame:
    """Marks rows at or above a one-row threshold table (the outreach list)."""
    t = threshold.select(F.col(score).alias("_t"))
    return attach_scalars(scores, t).withColumn("flagged", (F.col(score) >= F.col("_t")).cast("int")).drop("_t")


def lift_at(labelled: DataFrame, score: str, label: str, threshold: DataFrame) -> DataFrame:
    """Precision of the rows at or above the threshold divided by the base rate; null without positives."""
    t = threshold.select(F.col(score).alias("_t"))
    j = attach_scalars(labelled, t)
    y = F.col(label).cast("double")
    sel = F.col(score) >= F.col("_t")
    agg = j.agg(F.avg(F.when(sel, y)).alias("_prec"), F.avg(y).alias("_base"), F.sum(y).alias("_P"))
    return agg.select(F.when(F.col("_P") > 0, F.col("_prec") / F.col("_base")).alias("lift"))


def fold_summary(df: DataFrame, score: str, label: str, fold: str) -> DataFrame:
    """AUC per fold, a pooled row with ``fold`` null, and the population std of fold AUCs."""
    per = roc_auc(df, score, label, by=[fold])
    pooled = roc_auc(df, score, label).select(
        F.lit(None).cast(df.schema[fold].dataType).alias(fold), "auc")
    both = per.select(fold, "auc").unionByName(pooled)
    std = per.agg(F.stddev_pop("auc").alias("fold_auc_std"))
    return attach_scalars(both, std)


def label_summary(df: DataFrame, label: str = "CHURN") -> DataFrame:
    y = F.col(label).cast("long")
    return df.agg(F.count(F.lit(1)).alias("n"), F.sum(y).alias("positives")).select(
        "n", F.coalesce(F.col("positives"), F.lit(0)).alias("positives"),
        (F.col("positives") / F.col("n")).alias("churn_rate"))


def score_summary(df: DataFrame, score: str) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(score).alias("mean_score"),
        F.avg((F.col(score) > 0.5).cast("double")).alias("share_above_half"),
    )


def blend_search(df: DataFrame, a: str, b: str, label: str, steps: int = 20) -> DataFrame:
    """AUC of ``w a + (1 - w) b`` for ``w = i / steps``, i = 0..steps; the best weight flagged.

    Each weight ranks rows by ``i a + (steps - i) b``, the blend times ``steps``,
    which orders rows the same way; with integer-valued inputs the comparison
    is exact. The smallest weight with the highest AUC wins.
    """
    rows = df.select(a, b, label).withColumn("_i", F.explode(F.sequence(F.lit(0), F.lit(steps))))
    rows = rows.withColumn("_blend", F.col("_i") * F.col(a) + (F.lit(steps) - F.col("_i")) * F.col(b))
    auc = roc_auc(rows, "_blend", label, by=["_i"])
    best = auc.agg(F.max("auc").alias("_best"))
    first = attach_scalars(auc, best).where(F.col("auc") == F.col("_best")).agg(F.min("_i").alias("_first"))
    out = attach_scalars(auc, first)
    return out.select(
        (F.col("_i") / F.lit(float(steps))).alias("weight"),
        "auc",
        F.coalesce((F.col("_i") == F.col("_first")).cast("int"), F.lit(0)).alias("is_best"),
    )


def blend(a: Column, b: Column, w: float) -> Column:
    return F.lit(float(w)) * a + F.lit(1.0 - float(w)) * b


def finalize_scores(template: DataFrame, scores: DataFrame, score: str, key: str = "ACCOUNT_ID",
                    position: str = "position", places: int = 6) -> DataFrame:
    """One row per template row in its order: clipped score rounded half-to-even, 0 when absent."""
    s = scores.select(key, F.least(F.greatest(F.col(score), F.lit(0.0)), F.lit(1.0)).alias("_s"))
    j = template.join(s, key, "left")
    return j.select(position, key, F.bround(F.coalesce(F.col("_s"), F.lit(0.0)), places).alias("CHURN_PROB"))

