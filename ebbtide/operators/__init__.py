"""DataFrame-in, DataFrame-out operators of the churn pipeline."""
