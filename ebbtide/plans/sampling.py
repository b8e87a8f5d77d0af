"""Jobs that split, weight, sample and encode the labelled accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.config import DEFAULT
from ebbtide.operators import encoding, sampling
from ebbtide.plans.common import table


def labelled_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.stratified_folds(table(spark, data_dir, "train_labels"), "CHURN", "ACCOUNT_ID",
                                     DEFAULT.folds, DEFAULT.seed)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled account's cross-validation fold, class proportions kept."""
    return labelled_folds(spark, data_dir).select("ACCOUNT_ID", "CHURN", "fold")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per labelled account a weight that balances the two classes' totals."""
    return sampling.class_weights(table(spark, data_dir, "train_labels"), "CHURN").select("ACCOUNT_ID", "CHURN", "weight")


def undersample_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every churner and an equal random number of non-churners."""
    return sampling.undersample(table(spark, data_dir, "train_labels"), "CHURN", "ACCOUNT_ID", DEFAULT.seed)


def explanation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly 5000 labelled accounts (or all, if fewer) drawn at random for attribution work."""
    return sampling.sample_rows(table(spark, data_dir, "train_labels"), 5000, "ACCOUNT_ID", DEFAULT.seed)


def customer_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    kyc = table(spark, data_dir, "kyc")
    return kyc.where(F.col("ACCOUNT_TYPE") == DEFAULT.customer_type).select("ACCOUNT_ID", F.col("REGION").alias("_r"))


def region_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per labelled account: its fold, region and the other folds' churn rate for that region."""
    folds = labelled_folds(spark, data_dir)
    j = folds.join(customer_regions(spark, data_dir), "ACCOUNT_ID", "left") \
        .withColumn("region", F.coalesce(F.col("_r"), F.lit(DEFAULT.region_fill))).drop("_r")
    enc = encoding.out_of_fold_encoding(j, "region", "CHURN", "fold", "REGION_target_enc")
    return enc.select("ACCOUNT_ID", "fold", "region", "REGION_target_enc")
