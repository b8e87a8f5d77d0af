"""Global ranks, running totals and order statistics without a one-task window.

A window with no ``partitionBy`` runs in a single task, which does not survive
a large table. The helpers here sort the table into ranges instead, one per
task, on the group, the value and the tie-breaker together, so a value that a
third of the rows share is split like any other. The ranges are stored once.
Each range is then numbered on its own, and the totals of the ranges before it
(a table with a row per group and range) are added.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.sources.storage import stored

_RANGE = "_range"


def _running(df: DataFrame, by: Sequence[str], order: Sequence[Column], sums: dict[str, Column]) -> DataFrame:
    """Adds to each row the sums, named by the keys, over all rows of its group up to it in ``order``."""
    by = list(by)
    ranged = stored(df.repartitionByRange(*by, *order).withColumn(_RANGE, F.spark_partition_id()))
    earlier = Window.partitionBy(*(by or [F.lit(0)])).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(*by, _RANGE).agg(*(x.alias(f"_{name}") for name, x in sums.items()))
    before = totals.select(*(F.col(c).alias(f"_by{i}") for i, c in enumerate([*by, _RANGE])), *(F.sum(f"_{name}").over(earlier).alias(f"_{name}") for name in sums))
    # A null group is a group of its own.
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"_by{i}")) for i, c in enumerate([*by, _RANGE])))
    upto = Window.partitionBy(*by, _RANGE).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = ranged.select("*", *(x.over(upto).alias(name) for name, x in sums.items()))
    added = (F.coalesce(F.col(f"_{name}"), F.lit(0)) + F.col(name) for name in sums)
    return inside.join(before, same).select(*df.columns, *(x.alias(name) for name, x in zip(sums, added, strict=True)))


def running_totals(
    vt: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    sums: Sequence[str],
    descending: bool = False,
    suffix: str = "_cum",
) -> DataFrame:
    """Adds an inclusive running total ``<s><suffix>`` of each column in ``sums``.

    ``vt`` must hold one row per ``by + order`` combination (aggregate first).
    Rows are ordered by ``order``, all descending or all ascending, within each
    ``by`` group; nulls count as the smallest value.
    """
    keys = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    return _running(vt, by, keys, {s + suffix: F.sum(s) for s in sums})


def row_ranks(df: DataFrame, order: str, tiebreak: str, by: Sequence[str] = (), descending: bool = False, name: str = "rank") -> DataFrame:
    """Adds a 1-based row rank by ``order`` (asc or desc), ties by ``tiebreak`` ascending.

    ``tiebreak`` must be unique within each ``by`` group. Nulls count as the smallest value.
    """
    return _running(df, by, [F.col(order).desc() if descending else F.col(order).asc(), F.col(tiebreak).asc()], {name: F.count(F.lit(1))})


def with_position(rows: DataFrame, name: str = "position") -> DataFrame:
    """Adds the 1-based place of each row of a table just read, files in the order of their names."""
    place = F.struct("_metadata.file_path", "_metadata.file_block_start")
    return row_ranks(rows.select("*", place.alias("_file"), F.monotonically_increasing_id().alias("_id")), "_file", "_id", name=name).drop("_file", "_id")


def kth_value(vt: DataFrame, value: str, weight: str, k_col: str, by: Sequence[str] = (), descending: bool = True) -> DataFrame:
    """The k-th value (counting repeats) per group: one row per group.

    ``vt`` holds one row per distinct value with its multiplicity ``weight``;
    ``k_col`` is a per-group column on ``vt`` (constant within a group). Returns
    the ``by`` columns and ``value``.
    """
    cum = running_totals(vt, by, [value], [weight], descending=descending)
    hit = cum.where(F.col(weight + "_cum") >= F.col(k_col))
    pick = F.max_by if descending else F.min_by
    return hit.groupBy(*by).agg(pick(F.col(value), F.col(value)).alias(value))


def exact_quantiles(long_df: DataFrame, group: str, value: str, probs: Sequence[float]) -> DataFrame:
    """Exact quantiles with linear interpolation (NumPy's default rule) per group.

    ``long_df`` has one row per observation: ``group`` and ``value`` (nulls
    dropped by the caller). For ``n`` values and probability ``p`` the quantile
    interpolates between the values of 0-based ranks ``floor(h)`` and
    ``ceil(h)`` with ``h = (n - 1) p``. Result: ``group`` and one column
    ``q_<i>`` per probability.
    """
    counts = long_df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    cum = running_totals(counts, [group], [value], ["_n"])
    totals = cum.groupBy(group).agg(F.sum("_n").alias("_total"))
    cum = cum.join(totals, group)
    # Rows of a value occupy 0-based ranks [cum - n, cum - 1].
    parts = []
    for i, p in enumerate(probs):
        h = (F.col("_total") - 1) * F.lit(float(p))
        lo_r, hi_r = F.floor(h), F.ceil(h)
        hit_lo = (F.col("_n_cum") - F.col("_n") <= lo_r) & (lo_r <= F.col("_n_cum") - 1)
        hit_hi = (F.col("_n_cum") - F.col("_n") <= hi_r) & (hi_r <= F.col("_n_cum") - 1)
        parts += [
            F.max(F.when(hit_lo, F.col(value))).alias(f"_lo{i}"),
            F.max(F.when(hit_hi, F.col(value))).alias(f"_hi{i}"),
            F.first(h - lo_r).alias(f"_f{i}"),
        ]
    agg = cum.groupBy(group).agg(*parts)
    return agg.select(
        group,
        *[(F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * F.col(f"_f{i}")).alias(f"q_{i}")
          for i in range(len(probs))],
    )
