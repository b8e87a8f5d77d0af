"""Missing values: non-finite to null, missing flags, median and sentinel fills.

The fitted state - one median per ratio-like feature - is computed on the
training rows only and kept apart from the rows it is applied to, so scoring
rows never move it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.config import DEFAULT, ChurnConfig
from ebbtide.functions.columns import is_finite
from ebbtide.operators.ranking import exact_quantiles

NON_FEATURES = ("ACCOUNT_ID", "CHURN", "REGION")


def feature_roles(columns: list[str], cfg: ChurnConfig = DEFAULT,
                  override: dict[str, str] | None = None) -> tuple[list[str], list[str]]:
    """Splits features into ratio-like (name holds a ratio marker) and count-like.

    ``override`` maps a feature to ``"ratio"`` or ``"count"`` to change its role.
    """
    override = override or {}
    ratio_cols, count_cols = [], []
    for c in columns:
        if c in NON_FEATURES:
            continue
        role = override.get(c) or ("ratio" if any(m in c for m in cfg.ratio_markers) else "count")
        (ratio_cols if role == "ratio" else count_cols).append(c)
    return ratio_cols, count_cols


def nullify_non_finite(df: DataFrame, cols: list[str]) -> DataFrame:
    """Turns NaN and +-infinity into null (one projection)."""
    keep = [c for c in df.columns if c not in cols]
    return df.select(*keep, *[F.when(is_finite(F.col(c).cast("double")), F.col(c)).alias(c) for c in cols]) \
        .select(*df.columns)


@dataclass(frozen=True)
class Imputer:
    """Fitted fills: a median per ratio-like feature, a sentinel for count-like ones."""

    ratio_cols: tuple[str, ...]
    count_cols: tuple[str, ...]
    medians: dict
    count_fill: float

    def report(self, spark) -> DataFrame:
        rows = [(c, "ratio", float(self.medians[c])) for c in self.ratio_cols] + \
               [(c, "count", float(self.count_fill)) for c in self.count_cols]
        return spark.createDataFrame(rows, "feature string, role string, fill_value double")

    def transform(self, df: DataFrame) -> DataFrame:
        """Adds ``<ratio>_isnan`` flags (taken before filling) and fills every feature."""
        feats = set(self.ratio_cols) | set(self.count_cols)
        clean = nullify_non_finite(df, [c for c in df.columns if c in feats])
        keep = [F.col(c) for c in clean.columns if c not in feats]
        filled = [F.coalesce(F.col(c).cast("double"), F.lit(float(self.medians[c]))).alias(c) for c in self.ratio_cols]
        filled += [F.coalesce(F.col(c).cast("double"), F.lit(self.count_fill)).alias(c) for c in self.count_cols]
        flags = [F.col(c).isNull().cast("int").alias(f"{c}_isnan") for c in self.ratio_cols]
        order = [c for c in clean.columns if c not in feats]
        return clean.select(*keep, *filled, *flags).select(
            *order, *[c for c in df.columns if c in feats], *[f"{c}_isnan" for c in self.ratio_cols])


def fit_imputer(train: DataFrame, feature_cols: list[str], cfg: ChurnConfig = DEFAULT,
                override: dict[str, str] | None = None) -> Imputer:
    """Exact training medians of the ratio-like features (0 when all are missing).

    The medians come from a distributed exact order statistic over the unpivoted
    training rows; only the 19 resulting numbers reach the driver.
    """
    ratio_cols, count_cols = feature_roles(feature_cols, cfg, override)
    medians = {c: 0.0 for c in ratio_cols}
    if ratio_cols:
        clean = nullify_non_finite(train.select(*ratio_cols), ratio_cols)
        long = clean.select(*[F.col(c).cast("double").alias(c) for c in ratio_cols]).unpivot(
            [], ratio_cols, "feature", "value").where(F.col("value").isNotNull())
        for r in exact_quantiles(long, "feature", "value", [0.5]).collect():
            medians[r["feature"]] = float(r["q_0"])
    return Imputer(tuple(ratio_cols), tuple(count_cols), medians, cfg.count_fill)
