"""Column helpers. Each returns a built-in Spark expression, so every feature
stays inside whole-stage code generation and never crosses into Python."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ebbtide.config import DEFAULT, ChurnConfig


def wall_clock(at: dt.datetime) -> Column:
    """A timestamp literal without time zone, so comparisons mean the same in every session."""
    return F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")


def day_age(ts: Column, cfg: ChurnConfig = DEFAULT) -> Column:
    """Whole days, floored, from an event back to the age anchor.

    ``floor((anchor - ts) / 1 day)`` in exact integer arithmetic: the calendar
    day difference, minus one when the event is past midnight. Any time on the
    last observed day gives -1; 30 March 12:00 gives 0; 1 January 00:00 gives 90
    (with the default cutoff of 1 April).
    """
    anchor = F.lit(cfg.age_anchor.date())
    past_midnight = (ts.cast("timestamp_ntz") != F.to_date(ts).cast("timestamp_ntz")).cast("int")
    return (F.datediff(anchor, F.to_date(ts)) - past_midnight).cast("int")


def age_bucket(age: Column, width: int) -> Column:
    """Floor-divides an age into bins of ``width`` days; -1 stays -1."""
    return F.floor(age / F.lit(width)).cast("int")


def ratio(num: Column, den: Column) -> Column:
    """``num / den``, null when either side is null or the divisor is zero."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def z(c: Column) -> Column:
    """Missing counts as zero."""
    return F.coalesce(c, F.lit(0))


def guarded(present: Column, value: Column) -> Column:
    """A block value that exists only when the block has qualifying rows.

    Fused aggregates would otherwise turn "no activity" into 0; the guard keeps
    it null, exactly as a filtered, grouped and left-joined block would.
    """
    return F.when(present, value)


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def attach_scalars(df, one_row):
    """Adds the columns of a one-row table (a global aggregate) to every row of ``df``.

    ``one_row`` must be an aggregate without grouping keys, which always has
    exactly one row; it is broadcast, so ``df`` is neither shuffled nor
    multiplied.
    """
    return df.crossJoin(F.broadcast(one_row))
