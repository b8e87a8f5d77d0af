"""Configuration shared by every operator.

One frozen object carries the observation cutoff, the look-back windows, the
transfer types and the thresholds. Operators take it as an argument, so a
different calendar or type list needs no code change.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class ChurnConfig:
    """Calendar, windows, types and thresholds of a churn run.

    ``cutoff`` is the first instant that is *not* observed: every fact dated at
    or after it is dropped before any feature is computed. Day ages are measured
    back to midnight one day before the cutoff, so a transfer on the last
    observed day has age -1 and one a day and a half earlier has age 0.
    """

    cutoff: dt.date = dt.date(2024, 4, 1)
    # Look-back windows in days for counts, amounts and breadth.
    windows: tuple[int, ...] = (7, 30, 90)
    breadth_windows: tuple[int, ...] = (30, 90)
    recent_days: tuple[int, ...] = (1, 2, 3, 5)
    # The five transfer types of the wallet, matched exactly (case-sensitive).
    trx_types: tuple[str, ...] = ("P2P", "MerchantPay", "BillPay", "CashIn", "CashOut")
    mix_days: int = 90
    weeks: int = 13
    bill_type: str = "BillPay"
    bill_period_days: int = 30
    bill_periods: int = 3
    p2p_type: str = "P2P"
    customer_type: str = "Customer"
    # Balance slices: recent mean from cutoff-30d, early mean before cutoff-60d,
    # slope over the last 14 days.
    bal_recent_days: int = 30
    bal_early_days: int = 60
    bal_slope_days: int = 14
    near_zero_frac: float = 0.01
    drain_frac: float = 0.10
    eps: float = 1e-9
    missing_recency: int = 999
    count_fill: float = -999.0
    region_fill: str = "UNK"
    # Substrings that mark a feature as ratio-like (median-imputed, flagged).
    ratio_markers: tuple[str, ...] = ("ratio", "slope", "momentum", "_cv", "shift", "_vs_")
    seed: int = 42
    folds: int = 5
    top_frac: float = 0.10
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def age_anchor(self) -> dt.datetime:
        """Midnight one day before the cutoff; day ages count back from here."""
        return dt.datetime.combine(self.cutoff - dt.timedelta(days=1), dt.time())

    @property
    def cutoff_ts(self) -> dt.datetime:
        return dt.datetime.combine(self.cutoff, dt.time())

    def lookback_start(self, days: int) -> dt.datetime:
        """Exclusive lower time bound of the window ``age <= days``.

        ``age <= n`` holds exactly when the event is later than ``anchor - (n+1)``
        days, so the window becomes a plain range filter the Parquet reader can
        push down.
        """
        return self.age_anchor - dt.timedelta(days=days + 1)

    def date_from(self, days_back: int) -> dt.date:
        return self.cutoff - dt.timedelta(days=days_back)


DEFAULT = ChurnConfig()
