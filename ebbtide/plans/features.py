"""Jobs over the joined feature table: attributes, interaction features, the matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.config import DEFAULT
from ebbtide.functions.columns import is_finite
from ebbtide.operators import accounts
from ebbtide.operators.features import base_feature_names, base_features
from ebbtide.operators.imputation import fit_imputer
from ebbtide.plans.common import cohort, table
from ebbtide.sources.storage import stored


def features_for(spark: SparkSession, data_dir: str, group: DataFrame | None = None) -> DataFrame:
    """The 118 base features for ``group`` (labelled and scoring accounts by default)."""
    group = cohort(spark, data_dir) if group is None else group
    return base_features(table(spark, data_dir, "trx"), table(spark, data_dir, "dayend_balance"),
                         table(spark, data_dir, "kyc"), group, DEFAULT)


def account_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer account: tenure in days, gender code and region."""
    return accounts.account_attributes(table(spark, data_dir, "kyc"), DEFAULT)


def activity_shift_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort account: silence flags, momentum and recent-versus-longer activity ratios."""
    cols = ["activity_momentum", "channel_shift_ratio", "sum_shift_ratio_7_30", "sum_shift_ratio_30_90",
            "mean_amt_shift_30_90", "counterparty_shift_30_90", "is_silent_30d", "is_silent_7d", "is_silent_3d"]
    return features_for(spark, data_dir).select("ACCOUNT_ID", *cols)


def balance_social_tenure_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort account: balance shifts, P2P sent-to-received ratio, activity per tenure day."""
    cols = ["bal_recent_vs_early", "bal_last_vs_30davg", "p2p_social_ratio", "activity_per_tenure"]
    return features_for(spark, data_dir).select("ACCOUNT_ID", *cols)


def dormancy_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort account: transfer silence combined with trailing zero-balance runs."""
    return features_for(spark, data_dir).select("ACCOUNT_ID", "dormant_combo", "is_fully_dormant",
                                                "is_fully_dormant_30d")


def prepared_matrix(spark: SparkSession, data_dir: str):
    """Base features of the cohort, imputed with medians fitted on the labelled rows.

    The base table is checkpointed once, so fitting the medians and applying
    them do not each rescan the fact tables.
    """
    base = stored(features_for(spark, data_dir))
    names = base_feature_names(DEFAULT)
    imputer = fit_imputer(base.where(F.col("CHURN").isNotNull()), names, DEFAULT)
    return imputer.transform(base), imputer


def churn_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The imputed feature table: id, label (null when scored), region, 118 features, 19 flags."""
    return prepared_matrix(spark, data_dir)[0]


def missing_value_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort's features with flags for missing ratios, ratios filled by medians and counts by -999."""
    return prepared_matrix(spark, data_dir)[0].drop("REGION")


def imputation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature its role, the labelled rows it is missing in (null or not finite), and its fill."""
    base = stored(features_for(spark, data_dir))
    names = base_feature_names(DEFAULT)
    train = base.where(F.col("CHURN").isNotNull())
    missing = train.select(*[F.count_if(~is_finite(F.col(c).cast("double"))).alias(c) for c in names])
    long = missing.unpivot([], names, "feature", "missing_train_rows")
    return fit_imputer(train, names, DEFAULT).report(spark).join(long, "feature", "left").select(
        "feature", "role", F.col("missing_train_rows").cast("long"), "fill_value")
