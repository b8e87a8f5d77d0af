"""ebbtide: churn analytics for mobile-wallet activity on Spark.

From a transfer log, day-end balances and an account register, ebbtide builds
point-in-time features per account (recency, volume, channel mix, trends,
dormancy), profiles their distributions, and trains, blends, tunes, evaluates
and explains cross-validated churn models. Every step is a DataFrame-in,
DataFrame-out function that runs on Spark SQL and MLlib.
"""

from ebbtide.config import ChurnConfig

__all__ = ["ChurnConfig"]
