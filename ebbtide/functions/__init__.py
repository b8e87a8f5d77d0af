"""Column expressions shared by the operators (all built-in, JVM-side)."""

from ebbtide.functions.columns import (
    age_bucket,
    day_age,
    guarded,
    is_finite,
    ratio,
    z,
)

__all__ = ["age_bucket", "day_age", "guarded", "is_finite", "ratio", "z"]
