"""Subscriptions and other charges that come back month after month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def recurring_charges(ledger: DataFrame, min_months: int = 3) -> DataFrame:
    """Runs of at least `min_months` months in a row with the same charge by the same merchant.

    Months are made distinct before the window, so a group has at most one row for each month.
    """
    charge = ["Account", "tx_merchant", "tx_amount"]
    months = (ledger.where((F.col("tx_amount") < 0) & F.col("tx_merchant").isNotNull()
                           & F.col("tx_date").isNotNull())
              .select(*charge, F.trunc("tx_date", "month").alias("month")).distinct())
    place = F.row_number().over(Window.partitionBy(*charge).orderBy("month"))
    # Within a run, month and place grow together, so their difference stays the same.
    return (months.withColumn("place", place)
            .groupBy(*charge, F.add_months("month", -F.col("place")).alias("run"))
            .agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"),
                 F.count("*").cast("int").alias("months"))
            .where(F.col("months") >= min_months).drop("run"))
