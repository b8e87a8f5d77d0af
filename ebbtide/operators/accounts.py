"""Account-register attributes of customer accounts (tenure, gender code, region)."""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.config import DEFAULT, ChurnConfig

KEY = "ACCOUNT_ID"


def customers(kyc: DataFrame, cfg: ChurnConfig = DEFAULT) -> DataFrame:
    return kyc.where(F.col("ACCOUNT_TYPE") == cfg.customer_type)


def tenure(open_date, cfg: ChurnConfig = DEFAULT):
    """Whole days from the opening day to the cutoff; null without an opening day."""
    return F.datediff(F.lit(cfg.cutoff), open_date).cast("int")


def label_encode(df: DataFrame, col: str, out: str) -> DataFrame:
    """0-based code of ``col`` in ascending string order; null gets the code after every value.

    MLlib's ``StringIndexer`` collects the distinct values (a category domain,
    not the data) and applies the mapping as a JVM expression.
    """
    if col not in df.columns:
        return df.withColumn(out, F.lit(-1))
    model = StringIndexer(inputCol=col, outputCol=out, stringOrderType="alphabetAsc",
                          handleInvalid="keep").fit(df)
    return model.transform(df).withColumn(out, F.col(out).cast("int"))


def fill_category(c, cfg: ChurnConfig = DEFAULT):
    return F.coalesce(c, F.lit(cfg.region_fill))


def account_attributes(kyc: DataFrame, cfg: ChurnConfig = DEFAULT) -> DataFrame:
    """Per customer account: ``account_age_days``, ``GENDER_enc`` and ``REGION`` (or UNK)."""
    cust = customers(kyc, cfg)
    coded = label_encode(cust, "GENDER", "GENDER_enc")
    return coded.select(
        KEY,
        tenure(F.col("ACCOUNT_OPEN_DATE"), cfg).alias("account_age_days"),
        "GENDER_enc",
        fill_category(F.col("REGION"), cfg).alias("REGION"),
    )
