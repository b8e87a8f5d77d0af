"""Shared inputs of the jobs: tables, observed facts and cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.config import DEFAULT, ChurnConfig
from ebbtide.sources.tables import read_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled and scoring accounts, one row each, with ``CHURN`` null for the latter.

    An id present in both keeps its label.
    """
    labels = table(spark, data_dir, "train_labels").select("ACCOUNT_ID", "CHURN")
    scoring = table(spark, data_dir, "test_ids").select("ACCOUNT_ID")
    only_scoring = scoring.join(labels.select("ACCOUNT_ID"), "ACCOUNT_ID", "left_anti")
    return labels.unionByName(only_scoring.withColumn("CHURN", F.lit(None).cast("int")))


def config(cfg: ChurnConfig | None = None) -> ChurnConfig:
    return cfg or DEFAULT
