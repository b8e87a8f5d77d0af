"""Readers and writers for the wallet tables, with declared schemas."""

from ebbtide.sources.tables import (
    SCHEMAS,
    WalletTables,
    load_tables,
    read_table,
    scan_csv,
    scan_parquet,
    write_csv,
)
from ebbtide.sources.observe import observe_before, observed_balances, observed_transactions, parse_time, with_days_ago

__all__ = [
    "SCHEMAS",
    "WalletTables",
    "load_tables",
    "read_table",
    "scan_csv",
    "scan_parquet",
    "write_csv",
    "observe_before",
    "observed_balances",
    "observed_transactions",
    "parse_time",
    "with_days_ago",
]
