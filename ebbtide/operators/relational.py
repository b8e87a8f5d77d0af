"""Small relational steps shared by the jobs: cohort restriction, checked lookups, unions.

Each is a single DataFrame expression; they exist so jobs read as the steps of
the pipeline rather than as join and filter details.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A mapping table up to this many rows is broadcast; a larger one is joined normally.
BROADCAST_ROWS = 1_000_000


def restrict_to_cohort(df: DataFrame, cohort: DataFrame, df_key: str, cohort_key: str = "ACCOUNT_ID") -> DataFrame:
    """Rows whose key belongs to the cohort (a semi-join; no cohort column is added)."""
    ids = cohort.select(F.col(cohort_key).alias(df_key))
    return df.join(ids, df_key, "left_semi")


def lookup(df: DataFrame, mapping: DataFrame, on: str, value: str, default, out: str | None = None) -> DataFrame:
    """Maps ``on`` through a two-column mapping table, with ``default`` for unseen keys.

    The mapping is broadcast only after its row count is checked against
    :data:`BROADCAST_ROWS`; a larger mapping is an ordinary join.
    """
    m = mapping.select(on, F.col(value).alias("_mapped"))
    small = m.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    j = df.join(F.broadcast(m) if small else m, on, "left")
    return j.withColumn(out or value, F.coalesce(F.col("_mapped"), F.lit(default))).drop("_mapped")


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenation by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
