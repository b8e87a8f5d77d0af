"""Out-of-fold target encoding of a category.

For a row in fold ``f`` the code of its category is the mean label of the rows
in the *other* folds with that category, or the mean label of the other folds
when the category is absent there. Category-by-fold sums are a small table
(categories x folds), so the whole encoding is one aggregate and a join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.columns import attach_scalars
from ebbtide.operators.relational import lookup
from ebbtide.sources.storage import stored


def fold_stats(train: DataFrame, category: str, label: str, fold: str) -> DataFrame:
    """Per (category, fold): label sum and row count."""
    return train.groupBy(category, fold).agg(F.sum(F.col(label).cast("double")).alias("_s"),
                                             F.count(F.lit(1)).alias("_c"))


def out_of_fold_encoding(train: DataFrame, category: str, label: str = "CHURN", fold: str = "fold",
                         out: str | None = None) -> DataFrame:
    """Adds ``out`` (default ``<category>_target_enc``) to each training row from the other folds."""
    out = out or f"{category}_target_enc"
    st = fold_stats(train, category, label, fold)
    cat_tot = st.groupBy(category).agg(F.sum("_s").alias("_cs"), F.sum("_c").alias("_cc"))
    fold_tot = st.groupBy(fold).agg(F.sum("_s").alias("_fs"), F.sum("_c").alias("_fc"))
    all_tot = st.agg(F.sum("_s").alias("_as"), F.sum("_c").alias("_ac"))
    codes = attach_scalars(st.join(cat_tot, category).join(fold_tot, fold), all_tot)
    other_cat = F.col("_cc") - F.col("_c")
    other_all = F.col("_ac") - F.col("_fc")
    enc = F.when(other_cat > 0, (F.col("_cs") - F.col("_s")) / other_cat) \
        .otherwise(F.when(other_all > 0, (F.col("_as") - F.col("_fs")) / other_all))
    codes = codes.select(category, fold, enc.alias(out))
    return train.join(codes, [category, fold], "left")


@dataclass(frozen=True)
class FoldEncoding:
    """The encoding a model trained without fold ``held_out`` uses for new rows.

    Category means over the training folds only; categories unseen there get
    the training folds' mean label.
    """

    category: str
    held_out: int
    table: DataFrame
    fallback: float

    def transform(self, df: DataFrame, out: str) -> DataFrame:
        return lookup(df, self.table, self.category, "_enc", self.fallback, out)


def fit_fold_encodings(train: DataFrame, category: str, label: str, fold: str, held_out: Sequence[int]) -> list[FoldEncoding]:
    """For each fold of ``held_out``, the means per category over the rows outside it.

    All come from one small stored table of label sums per category and fold, so the training rows are
    read once. An encoding has one row per category seen in training; it is broadcast when applied only
    if its row count passes the lookup's size check.
    """
    y = F.col(label).cast("double")
    sums = stored(train.groupBy(category, fold).agg(F.sum(y).alias("_s"), F.count(y).alias("_c")))
    totals = sums.where(F.col(fold).isNotNull()).groupBy(fold).agg(F.coalesce(F.sum("_s"), F.lit(0.0)), F.sum("_c")).collect()
    out = []
    for f in held_out:
        total, count = (sum(r[i] for r in totals if r[0] != f) for i in (1, 2))
        means = sums.where(F.col(fold) != f).groupBy(category).agg(F.try_divide(F.sum("_s"), F.sum("_c")).alias("_enc"))
        out.append(FoldEncoding(category, f, means, total / count if count else 0.0))
    return out
