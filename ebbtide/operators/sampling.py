"""Folds, class weights and exact-size samples.

Randomness comes from a seeded 64-bit hash of the account id, so every draw is
reproducible and independent of partitioning and file order. Exact sizes
("exactly k rows", "fold sizes differ by at most one") need a rank in hash
order, which the ranking helper computes without a one-task window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.columns import attach_scalars
from ebbtide.operators.ranking import row_ranks


def seeded_hash(key: str, seed: int) -> Column:
    """A seeded 64-bit hash of ``key``: the random order of a draw."""
    return F.xxhash64(F.lit(int(seed)), F.col(key))


def stratified_folds(df: DataFrame, label: str = "CHURN", key: str = "ACCOUNT_ID", k: int = 5, seed: int = 42) -> DataFrame:
    """Adds ``fold`` in ``0..k-1``: within each label, rows in hash order are dealt round-robin.

    Fold sizes within a class therefore differ by at most one.
    """
    h = df.withColumn("_h", seeded_hash(key, seed))
    ranked = row_ranks(h, "_h", key, by=[label], name="_r")
    return ranked.withColumn("fold", F.pmod(F.col("_r") - 1, F.lit(k)).cast("int")).drop("_h", "_r")


def class_weights(df: DataFrame, label: str = "CHURN", ratio: float | None = None) -> DataFrame:
    """Adds ``weight``: 1 for negatives, negatives / positives (or ``ratio``) for positives."""
    y = F.col(label)
    if ratio is not None:
        return df.withColumn("weight", F.when(y == 1, F.lit(float(ratio))).otherwise(F.lit(1.0)))
    counts = df.agg(F.count_if(y == 1).alias("_p"), F.count_if(y == 0).alias("_n"))
    j = attach_scalars(df, counts)
    w = F.when((y == 1) & (F.col("_p") > 0), F.col("_n") / F.col("_p")).otherwise(F.lit(1.0))
    return j.withColumn("weight", w.cast("double")).drop("_p", "_n")


def first_in_hash_order(df: DataFrame, n: Column | int, key: str = "ACCOUNT_ID", seed: int = 42,
                        by: list[str] | None = None) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows (per group), uniformly at random for a given seed."""
    by = by or []
    h = df.withColumn("_h", seeded_hash(key, seed))
    ranked = row_ranks(h, "_h", key, by=by, name="_r")
    limit = n if isinstance(n, Column) else F.lit(int(n))
    return ranked.where(F.col("_r") <= limit).drop("_h", "_r")


def undersample(df: DataFrame, label: str = "CHURN", key: str = "ACCOUNT_ID", seed: int = 42) -> DataFrame:
    """Every positive plus exactly ``min(P, N)`` negatives drawn without replacement."""
    y = F.col(label)
    pos = df.where(y == 1)
    neg = df.where(y == 0)
    p = pos.agg(F.count(F.lit(1)).alias("_p"))
    neg = attach_scalars(neg, p)
    picked = first_in_hash_order(neg, F.col("_p"), key, seed).drop("_p")
    return pos.unionByName(picked)


def sample_rows(df: DataFrame, n: int = 5000, key: str = "ACCOUNT_ID", seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement; the size is the purpose of the draw."""
    return first_in_hash_order(df, n, key, seed)
