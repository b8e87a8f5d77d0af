"""Metric jobs over stand-in churn scores.

The stand-in scores are simple functions of each account's own transfers, so
the metric, threshold, blend and template steps of the pipeline can be checked
exactly without a model:

* ``d`` = newest day age of the account's sent transfers (120 without any),
  ``score_recency = round((d + 1) / (d + 8), 2)`` - high for quiet accounts;
* ``n`` = sent rows at age <= 30, ``score_volume = round(1 / (1 + n), 2)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions.columns import attach_scalars
from ebbtide.config import DEFAULT, ChurnConfig
from ebbtide.operators import metrics
from ebbtide.operators import transactions as tx
from ebbtide.operators.ranking import with_position
from ebbtide.plans.common import table
from ebbtide.sources.tables import write_csv

NO_ACTIVITY_AGE = 120


def standin_scores(trx: DataFrame, ids: DataFrame, cfg: ChurnConfig = DEFAULT) -> DataFrame:
    """``ids`` with ``d``, ``n``, ``score_recency`` and ``score_volume``."""
    obs = tx.observed(trx, cfg)
    per = obs.groupBy(tx.SRC).agg(F.min(tx.AGE).alias("_d"), F.count_if(F.col(tx.AGE) <= 30).alias("_n")) \
        .withColumnRenamed(tx.SRC, "ACCOUNT_ID")
    j = ids.join(per, "ACCOUNT_ID", "left")
    d = F.coalesce(F.col("_d"), F.lit(NO_ACTIVITY_AGE))
    n = F.coalesce(F.col("_n"), F.lit(0))
    return j.select(*ids.columns, d.alias("d"), n.alias("n"),
                    F.round((d + 1) / (d + 8), 2).alias("score_recency"),
                    F.round(1 / (1 + n), 2).alias("score_volume"))


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return standin_scores(table(spark, data_dir, "trx"), table(spark, data_dir, "train_labels"))


def _long_scores(df: DataFrame) -> DataFrame:
    return df.select("ACCOUNT_ID", "CHURN", "score_recency", "score_volume").unpivot(
        ["ACCOUNT_ID", "CHURN"], ["score_recency", "score_volume"], "score", "value")


def roc_auc_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the two stand-in scores against the labels."""
    return metrics.roc_auc(_long_scores(_labelled(spark, data_dir)), "value", "CHURN", by=["score"])


def average_precision_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-wise average precision of the two stand-in scores."""
    return metrics.average_precision(_long_scores(_labelled(spark, data_dir)), "value", "CHURN", by=["score"])


def precision_recall_top_decile_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of every account at or above the top-decile recency score."""
    return metrics.precision_recall_with_ties(_labelled(spark, data_dir), "score_recency", "CHURN", DEFAULT.top_frac)


def precision_recall_top_decile_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of exactly the top tenth by recency score, ties by id."""
    return metrics.precision_recall_exact(_labelled(spark, data_dir), "score_recency", "CHURN", "ACCOUNT_ID",
                                          DEFAULT.top_frac)


def outreach_list_and_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring accounts flagged at the labelled top-decile threshold, with that cut's lift."""
    trx = table(spark, data_dir, "trx")
    labelled = standin_scores(trx, table(spark, data_dir, "train_labels")).select(
        "ACCOUNT_ID", "CHURN", F.col("score_recency").alias("score"))
    scoring = standin_scores(trx, table(spark, data_dir, "test_ids")).select(
        "ACCOUNT_ID", F.col("score_recency").alias("score"))
    t = metrics.top_fraction_threshold(labelled, "score", DEFAULT.top_frac)
    lift = metrics.lift_at(labelled, "score", "CHURN", t)
    flagged = metrics.flag_top(scoring, "score", t)
    return attach_scalars(flagged, lift).select("ACCOUNT_ID", "score", "flagged", "lift")


def fold_auc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency-score AUC per id-based fold, pooled, and the spread across folds."""
    df = _labelled(spark, data_dir).withColumn("fold", F.pmod(F.col("ACCOUNT_ID"), F.lit(5)).cast("int"))
    return metrics.fold_summary(df, "score_recency", "CHURN", "fold")


def label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled accounts and their churn rate."""
    return metrics.label_summary(table(spark, data_dir, "train_labels"), "CHURN")


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, mean and share above one half of the recency score over scoring accounts."""
    s = standin_scores(table(spark, data_dir, "trx"), table(spark, data_dir, "test_ids"))
    return metrics.score_summary(s, "score_recency")


def blend_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of 21 blends of the two stand-in scores; the smallest best weight flagged.

    Both scores sit on a grid of hundredths, so the blend is ranked on exact
    integer hundredths.
    """
    s = _labelled(spark, data_dir).select(
        "CHURN", F.round(F.col("score_recency") * 100).cast("long").alias("a"),
        F.round(F.col("score_volume") * 100).cast("long").alias("b"))
    return metrics.blend_search(s, "a", "b", "CHURN", steps=20)


def read_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """The output template with its 1-based file position."""
    return with_position(table(spark, data_dir, "sample_submission")).select("position", "ACCOUNT_ID")


def finalize_scores_to_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 0.6 / 0.4 blend of the stand-in scores, clipped, rounded and laid out in template order."""
    s = standin_scores(table(spark, data_dir, "trx"), table(spark, data_dir, "test_ids"))
    s = s.select("ACCOUNT_ID", metrics.blend(F.col("score_recency"), F.col("score_volume"), 0.6).alias("blend"))
    template = read_template(spark, data_dir)
    return metrics.finalize_scores(template, s, "blend").orderBy("position")


def write_final_scores(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Writes the stand-in scores as headed CSV in template order."""
    write_csv(finalize_scores_to_template(spark, data_dir), out_path, order_by=["position"], columns=["ACCOUNT_ID", "CHURN_PROB"])


def account_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account of the labels, the scoring ids or the template, with its label and its place in the template."""
    labels = table(spark, data_dir, "train_labels").select("ACCOUNT_ID", "CHURN")
    scoring = table(spark, data_dir, "test_ids").select("ACCOUNT_ID", F.lit(1).alias("to_score"))
    template = read_template(spark, data_dir).withColumnRenamed("position", "template_position")
    rows = labels.join(scoring, "ACCOUNT_ID", "full").join(template, "ACCOUNT_ID", "full")
    return rows.select("ACCOUNT_ID", "CHURN", F.coalesce("to_score", F.lit(0)).alias("to_score"), "template_position")


def roc_auc_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency-score AUC within each registered region (as stored, UNK when unknown)."""
    s = _labelled(spark, data_dir)
    kyc = table(spark, data_dir, "kyc").select("ACCOUNT_ID", "REGION")
    j = s.join(kyc, "ACCOUNT_ID", "left").withColumn("region", F.coalesce(F.col("REGION"), F.lit("UNK")))
    auc = metrics.roc_auc(j, "score_recency", "CHURN", by=["region"])
    counts = j.groupBy("region").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("CHURN").cast("long")).alias("positives"))
    return counts.join(auc, "region").select("region", "n", "positives", "auc")


def feature_auc_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-feature AUC of simple activity features, strongest separators first."""
    obs = tx.observed(table(spark, data_dir, "trx"))
    stats = tx.aggregate(obs, tx.SRC, [tx.window_stats_block(DEFAULT), tx.recency_block()])
    breadth = tx.counterparty_breadth(obs, DEFAULT, windows=[30])
    feats = ["trx_count_7d", "trx_count_30d", "trx_count_90d", "days_since_last_trx", "unique_counterparties_30d"]
    labels = table(spark, data_dir, "train_labels")
    j = labels.join(stats.withColumnRenamed(tx.SRC, "ACCOUNT_ID"), "ACCOUNT_ID", "left") \
        .join(breadth.withColumnRenamed(tx.SRC, "ACCOUNT_ID"), "ACCOUNT_ID", "left")
    long = j.select("ACCOUNT_ID", "CHURN", *[F.coalesce(F.col(c).cast("double"), F.lit(-999.0)).alias(c) for c in feats]) \
        .unpivot(["ACCOUNT_ID", "CHURN"], feats, "feature", "value")
    auc = metrics.roc_auc(long, "value", "CHURN", by=["feature"])
    return auc.select("feature", "auc", F.greatest(F.col("auc"), 1 - F.col("auc")).alias("strength")) \
        .orderBy(F.col("strength").desc_nulls_last(), "feature")
