"""Scans and sinks for the wallet tables.

Every input is read with a declared schema, so a file with an unexpected column
type fails at read time instead of producing silently different features.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "trx": T.StructType(
        [
            T.StructField("TRX_DATETIME", T.TimestampNTZType()),
            T.StructField("SRC_ACCOUNT", T.LongType()),
            T.StructField("DST_ACCOUNT", T.LongType()),
            T.StructField("TRX_AMT", T.DoubleType()),
            T.StructField("TRX_TYPE", T.StringType()),
        ]
    ),
    "dayend_balance": T.StructType(
        [
            T.StructField("ACCOUNT_ID", T.LongType()),
            T.StructField("DATE", T.DateType()),
            T.StructField("AVAILABLE_BALANCE", T.DoubleType()),
        ]
    ),
    "kyc": T.StructType(
        [
            T.StructField("ACCOUNT_ID", T.LongType()),
            T.StructField("ACCOUNT_TYPE", T.StringType()),
            T.StructField("ACCOUNT_OPEN_DATE", T.DateType()),
            T.StructField("GENDER", T.StringType()),
            T.StructField("REGION", T.StringType()),
        ]
    ),
    "train_labels": T.StructType(
        [T.StructField("ACCOUNT_ID", T.LongType()), T.StructField("CHURN", T.IntegerType())]
    ),
    "test_ids": T.StructType([T.StructField("ACCOUNT_ID", T.LongType())]),
    "sample_submission": T.StructType([T.StructField("ACCOUNT_ID", T.LongType())]),
}


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None,
                 columns: list[str] | None = None) -> DataFrame:
    """Reads a Parquet file, directory or glob, optionally a column subset.

    With a schema the reader does not infer types; selecting columns early lets
    Catalyst prune the rest at the scan.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df.select(*columns) if columns else df


def scan_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a headed CSV file with a declared schema (labels, ids, template)."""
    return spark.read.schema(schema).option("header", True).csv(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads one wallet table ``{data_dir}/{name}.parquet``, or ``.csv`` if there is no such Parquet, with its schema."""
    try:
        return scan_parquet(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name])
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return scan_csv(spark, f"{data_dir}/{name}.csv", SCHEMAS[name])


def write_csv(df: DataFrame, path: str, order_by: list | None = None, single_file: bool = False, columns: list[str] | None = None) -> None:
    """Writes ``columns`` (or all) as headed CSV. Rows follow ``order_by`` within and across the files in name order.

    A single file, only on request, sends everything through one task, so it is
    meant for report-sized tables (profiles, trial tables).
    """
    out = df.orderBy(*order_by) if order_by else df
    if single_file:
        out = out.coalesce(1)
    out.select(*(columns or df.columns)).write.mode("overwrite").option("header", True).csv(path)


@dataclass(frozen=True)
class WalletTables:
    """The six inputs of a churn run."""

    trx: DataFrame
    balances: DataFrame
    kyc: DataFrame
    labels: DataFrame
    test_ids: DataFrame
    template: DataFrame


def load_tables(spark: SparkSession, data_dir: str) -> WalletTables:
    return WalletTables(
        trx=read_table(spark, data_dir, "trx"),
        balances=read_table(spark, data_dir, "dayend_balance"),
        kyc=read_table(spark, data_dir, "kyc"),
        labels=read_table(spark, data_dir, "train_labels"),
        test_ids=read_table(spark, data_dir, "test_ids"),
        template=read_table(spark, data_dir, "sample_submission"),
    )
