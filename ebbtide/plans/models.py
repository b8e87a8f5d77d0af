"""Model jobs: cross-validated boosted trees, fold averages, explanations and the scoring run.

Fits are the expensive part, so within one session the fitted cross-validation
runs are kept per (session, data folder, setting) and shared by the jobs that
need them; the feature matrix they read is checkpointed once.
"""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.config import DEFAULT
from ebbtide.functions.columns import attach_scalars
from ebbtide.operators import metrics, modeling
from ebbtide.operators.explain import TreeExplainer, attributions, importance
from ebbtide.operators.features import COMPACT_FEATURES, base_feature_names, compact_features
from ebbtide.operators.imputation import Imputer, fit_imputer
from ebbtide.operators.ranking import row_ranks
from ebbtide.operators.sampling import stratified_folds
from ebbtide.plans.common import table
from ebbtide.plans.features import prepared_matrix
from ebbtide.plans.scores import read_template
from ebbtide.sources.storage import stored
from ebbtide.sources.tables import SCHEMAS, write_csv

_CACHE: dict = {}
_LOCKS: dict = defaultdict(threading.RLock)


def files_state(spark: SparkSession, data_dir: str, tables: Sequence[str] = tuple(SCHEMAS)) -> int | None:
    """A number that changes when a file of the tables does; lists the files without reading them."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load([f"{data_dir}/{name}.*" for name in tables])
    return files.agg(F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()[0]


def _memo(spark: SparkSession, data_dir: str, what: str, build):
    """The result of ``build``, kept for the session until an input file changes."""
    k = (spark.sparkContext.applicationId, data_dir, what)
    with _LOCKS[k]:
        state = files_state(spark, data_dir)
        if k not in _CACHE or _CACHE[k][0] != state:
            _CACHE[k] = state, build()
        return _CACHE[k][1]


def model_features() -> list[str]:
    names = base_feature_names(DEFAULT)
    ratio = [n for n in names if any(m in n for m in DEFAULT.ratio_markers)]
    return names + [f"{c}_isnan" for c in ratio]


def _prepared(spark: SparkSession, data_dir: str):
    def build():
        matrix, imputer = prepared_matrix(spark, data_dir)
        return stored(matrix), imputer
    return _memo(spark, data_dir, "prepared", build)


def fitted_imputer(spark: SparkSession, data_dir: str) -> Imputer:
    """The values that fill missing features, fitted on the labelled accounts."""
    return _prepared(spark, data_dir)[1]


def full_matrix(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Checkpointed prepared matrix: (labelled rows with folds, scoring rows)."""
    def build():
        mat, _ = _prepared(spark, data_dir)
        labelled = mat.where(F.col("CHURN").isNotNull())
        folds = stratified_folds(labelled.select("ACCOUNT_ID", "CHURN"), "CHURN", "ACCOUNT_ID", DEFAULT.folds, DEFAULT.seed)
        labelled = stored(modeling.mark_stopping_rows(labelled.join(folds.select("ACCOUNT_ID", "fold"), "ACCOUNT_ID")))
        scoring = mat.join(table(spark, data_dir, "test_ids").select("ACCOUNT_ID"), "ACCOUNT_ID", "left_semi")
        return labelled, scoring
    return _memo(spark, data_dir, "full_matrix", build)


def compact_matrix(spark: SparkSession, data_dir: str, k: int) -> DataFrame:
    """Checkpointed compact features of the labelled accounts, imputed, with ``k`` stratified folds and stopping rows."""
    def features():
        base = stored(compact_features(table(spark, data_dir, "trx"), table(spark, data_dir, "dayend_balance"),
                                       table(spark, data_dir, "train_labels"), DEFAULT))
        ready = fit_imputer(base, COMPACT_FEATURES, DEFAULT).transform(base)
        return ready.drop(*[c for c in ready.columns if c.endswith("_isnan")])

    def build():
        ready = _memo(spark, data_dir, "compact", features)
        folds = stratified_folds(ready.select("ACCOUNT_ID", "CHURN"), "CHURN", "ACCOUNT_ID", k, DEFAULT.seed)
        return stored(modeling.mark_stopping_rows(ready.join(folds.select("ACCOUNT_ID", "fold"), "ACCOUNT_ID")))
    return _memo(spark, data_dir, f"compact_{k}", build)


def cv_run(spark: SparkSession, data_dir: str, preset: modeling.BoostingPreset) -> modeling.CVResult:
    def build():
        labelled, _ = full_matrix(spark, data_dir)
        res = modeling.cross_val_predict(labelled, model_features(), preset, DEFAULT.folds, category="REGION")
        # The scores are one row per labelled account, read by several reports;
        # storing them once keeps the five model transforms out of every later plan.
        res.oof = stored(res.oof)
        return res
    return _memo(spark, data_dir, f"cv_{preset.name}", build)


def cv_runs(spark: SparkSession, data_dir: str) -> list[modeling.CVResult]:
    """The runs of both models, fitted side by side."""
    with ThreadPoolExecutor(2) as pool:
        return list(pool.map(lambda preset: cv_run(spark, data_dir, preset), (modeling.PRIMARY, modeling.SECONDARY)))


def oof_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled accounts with the out-of-fold scores of both models, a and b."""
    a, b = (run.oof for run in cv_runs(spark, data_dir))
    return a.select("ACCOUNT_ID", "CHURN", F.col("oof_score").alias("a")).join(b.select("ACCOUNT_ID", F.col("oof_score").alias("b")), "ACCOUNT_ID")


def boosted_oof_primary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold scores of the primary boosted-tree model, with each fold model's best round."""
    return cv_run(spark, data_dir, modeling.PRIMARY).oof.select("ACCOUNT_ID", "fold", "CHURN", "oof_score",
                                                                 F.col("best_round").cast("int"))


def boosted_oof_secondary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold scores of the shallower second model on the same folds."""
    return cv_run(spark, data_dir, modeling.SECONDARY).oof.select("ACCOUNT_ID", "fold", "CHURN", "oof_score")


def fold_average_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring accounts scored by the mean of each model's five fold models."""
    _, accounts = full_matrix(spark, data_dir)
    scores = modeling.fold_averages({f"score_{run.preset.name}": run.models for run in cv_runs(spark, data_dir)}, accounts, "REGION")
    return scores.select("ACCOUNT_ID", "score_primary", "score_secondary")


def blend_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of each blend weight on the pooled out-of-fold scores; the best one flagged."""
    return metrics.blend_search(oof_pair(spark, data_dir), "a", "b", "CHURN", steps=20)


def blend_weight(spark: SparkSession, data_dir: str) -> float:
    """The chosen blend weight (searched once per session); 0, the smallest, if no weight has an AUC because a class is absent."""
    def build():
        best = blend_choice(spark, data_dir).where("is_best = 1").first()
        return float(best["weight"]) if best else 0.0
    return _memo(spark, data_dir, "blend_weight", build)


def scoring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled out-of-fold AUC of each model and of the chosen blend, with the blend weight."""
    both, weight = oof_pair(spark, data_dir), blend_weight(spark, data_dir)
    scores = both.select("CHURN", F.explode(F.create_map(F.lit("primary_auc"), "a", F.lit("secondary_auc"), "b", F.lit("blend_auc"),
                                                         metrics.blend(F.col("a"), F.col("b"), weight))).alias("score_of", "score"))
    aucs = metrics.roc_auc(scores, "score", "CHURN", by=["score_of"])
    named = [F.max(F.when(F.col("score_of") == x, F.col("auc"))).alias(x) for x in ("blend_auc", "primary_auc", "secondary_auc")]
    return aucs.agg(*named).select(F.lit(weight).alias("weight"), "*")


def blended_oof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled out-of-fold scores of the two models, blended at the chosen weight (stored once per session)."""
    def build():
        blended = metrics.blend(F.col("a"), F.col("b"), blend_weight(spark, data_dir)).alias("blend")
        return stored(oof_pair(spark, data_dir).select("ACCOUNT_ID", "CHURN", blended))
    return _memo(spark, data_dir, "blended_oof", build)


def model_fold_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation AUC of each fold model of both boosted-tree models, one row per model and fold."""
    parts = [run.oof.select(F.lit(run.preset.name).alias("model"), "fold", "CHURN", "oof_score") for run in cv_runs(spark, data_dir)]
    return metrics.roc_auc(parts[0].unionByName(parts[1]), "oof_score", "CHURN", by=["model", "fold"])


def blended_oof_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: pooled out-of-fold AUC of each model and of the blend, with the blend's average
    precision and its precision and recall over exactly the top tenth of accounts (ties by id)."""
    b = blended_oof(spark, data_dir)
    ap = metrics.average_precision(b, "blend", "CHURN").select(F.col("avg_precision").alias("blend_avg_precision"))
    pr = metrics.precision_recall_exact(b, "blend", "CHURN", "ACCOUNT_ID", DEFAULT.top_frac).select(
        F.col("precision_at_10").alias("blend_precision_at_10"), F.col("recall_at_10").alias("blend_recall_at_10"))
    out = attach_scalars(attach_scalars(scoring_report(spark, data_dir), ap), pr)
    return out.select("weight", "primary_auc", "secondary_auc", "blend_auc", "blend_avg_precision",
                      "blend_precision_at_10", "blend_recall_at_10")


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts, mean score and churn rate in ten equal-width bins of the blended out-of-fold score."""
    return metrics.calibration(blended_oof(spark, data_dir), "blend", "CHURN", bins=10)


def lift_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate and lift per decile of the blended out-of-fold scores: how deep outreach should go."""
    return metrics.lift_by_group(blended_oof(spark, data_dir), "blend", "CHURN", "ACCOUNT_ID", groups=10)


def churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blended fold-average scores of the scoring accounts (before clipping and layout)."""
    w = blend_weight(spark, data_dir)
    avg = fold_average_scoring(spark, data_dir)
    return avg.select("ACCOUNT_ID", metrics.blend(F.col("score_primary"), F.col("score_secondary"), w).alias("blend"))


def churn_scoring_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole scoring job: one churn probability per template row, in template order."""
    template = read_template(spark, data_dir)
    out = metrics.finalize_scores(template, churn_scores(spark, data_dir), "blend").orderBy("position")
    return out.select("ACCOUNT_ID", "CHURN_PROB")


def write_scores(spark: SparkSession, data_dir: str, out_path: str) -> dict:
    """Runs the scoring job, writes the headed CSV in template order and returns its reports."""
    template = read_template(spark, data_dir)
    final = metrics.finalize_scores(template, churn_scores(spark, data_dir), "blend")
    write_csv(final, out_path, order_by=["position"], columns=["ACCOUNT_ID", "CHURN_PROB"])
    report = scoring_report(spark, data_dir).first().asDict()
    summary = metrics.score_summary(final, "CHURN_PROB").first().asDict()
    return {**report, **summary}


def first_fold_model(spark: SparkSession, data_dir: str) -> modeling.FoldModel:
    return cv_run(spark, data_dir, modeling.PRIMARY).models[0]


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 features of the first fold's primary model by split count and by total gain."""
    fm = first_fold_model(spark, data_dir)
    imp = importance(spark, fm.model, fm.feature_cols)
    by_split = row_ranks(imp.withColumn("_s", -F.col("splits")), "_s", "feature", name="rank_split")
    by_gain = row_ranks(imp.withColumn("_g", -F.col("gain")), "_g", "feature", name="rank_gain")
    j = imp.join(by_split.select("feature", "rank_split"), "feature").join(by_gain.select("feature", "rank_gain"),
                                                                         "feature")
    top = j.where((F.col("rank_split") <= 20) | (F.col("rank_gain") <= 20))
    return top.select("feature", "splits", "gain",
                      F.when(F.col("rank_split") <= 20, F.col("rank_split")).cast("int").alias("rank_split"),
                      F.when(F.col("rank_gain") <= 20, F.col("rank_gain")).cast("int").alias("rank_gain"))


def _explained(spark: SparkSession, data_dir: str):
    def build():
        fm = first_fold_model(spark, data_dir)
        labelled, _ = full_matrix(spark, data_dir)
        rows = fm.encoding.transform(labelled, "REGION_target_enc")
        ex = TreeExplainer.of(fm.model)
        attr = attributions(spark, ex, rows, fm.feature_cols)
        return ex, stored(attr)
    return _memo(spark, data_dir, "attributions", build)


def shapley_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per labelled account and model feature: its value and Shapley contribution to the log-odds."""
    return _explained(spark, data_dir)[1]


def attribution_ranking(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """The features with the highest mean absolute contribution, ranked."""
    attr = shapley_attributions(spark, data_dir)
    mean_abs = attr.groupBy("feature").agg(F.avg(F.abs("contribution")).alias("mean_abs_contribution"))
    ranked = row_ranks(mean_abs.withColumn("_m", -F.col("mean_abs_contribution")), "_m", "feature")
    return ranked.where(F.col("rank") <= n).select(F.col("rank").cast("int"), "feature", "mean_abs_contribution")


def attribution_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value and contribution of the top-ranked feature for every labelled account."""
    top = attribution_ranking(spark, data_dir, 1).select("feature")
    return shapley_attributions(spark, data_dir).join(F.broadcast(top), "feature").select(
        "ACCOUNT_ID", "feature", "value", "contribution")


def compact_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 18 compact features of the labelled accounts, imputed, with their 5 stratified folds."""
    return compact_matrix(spark, data_dir, DEFAULT.folds)
