"""Matching card charges to shop orders, and the audit of one card description's matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ledgerflow.functions.money import MONEY_TYPE
from ledgerflow.functions.times import epoch_utc_date
from ledgerflow.operators.ingest import short_hash
from ledgerflow.operators.views import (AMAZON_CATEGORY, card_categories, col_or_null,
                                        match_orders)

#: Records of one file that are numbered together in one-to-one matching.
BLOCK_RECORDS = 100_000


def match_card_orders(card: DataFrame, orders: DataFrame) -> DataFrame:
    """Each active card row with every shop order line of the same UTC day and amount, or
    once with NULL order columns when none matches."""
    pairs = match_orders(card, orders)
    return pairs.select(F.col("source_file").alias("card_file"),
                        F.col("record_no").alias("card_record"),
                        col_or_null(pairs, "Amount", MONEY_TYPE).alias("card_amount"),
                        "order_file", "order_record", "product")


def match_card_orders_single(card: DataFrame, orders: DataFrame) -> DataFrame:
    """Pairs the i-th card row of each (UTC day, amount) with the i-th order line of that
    group, both sides ordered by (file, record); surplus rows stay unpaired.

    Ranks are computed per group on each side, then joined on (day, amount, rank), so no order
    line is used twice and no group's pairs are enumerated.
    """
    cards = card.select(
        F.col("source_file").alias("card_file"), F.col("record_no").alias("card_record"),
        epoch_utc_date(col_or_null(card, "Date", "bigint")).alias("_day"),
        col_or_null(card, "Amount", MONEY_TYPE).alias("_amount"))
    lines = orders.select(
        F.col("source_file").alias("order_file"), F.col("record_no").alias("order_record"),
        F.col("tx_merchant").alias("product"),
        epoch_utc_date(F.col("tx_date")).alias("_day"),
        F.col("tx_amount").cast(MONEY_TYPE).alias("_amount"))
    known = F.col("_day").isNotNull() & F.col("_amount").isNotNull()
    group = ["_day", "_amount"]
    paired = (ranked(cards.where(known), group, "card_file", "card_record")
              .join(ranked(lines.where(known), group, "order_file", "order_record"),
                    [*group, "_rank"], "left"))
    return (paired.unionByName(cards.where(~known), allowMissingColumns=True)
            .select("card_file", "card_record", "order_file", "order_record", "product"))


def ranked(rows: DataFrame, group: list[str], file: str, record: str) -> DataFrame:
    """Adds `_rank`, each row's place in its group by (file, record).

    Rows are numbered within blocks of a file's records, and each block goes on from the counts of
    those before it. So no task sorts a whole group, however frequent one day and amount are.
    """
    block = [*group, file, "_block"]
    rows = rows.withColumn("_block", F.floor(F.col(record) / BLOCK_RECORDS))
    earlier = (Window.partitionBy(*group).orderBy(file, "_block")
               .rowsBetween(Window.unboundedPreceding, -1))
    before = (rows.groupBy(*block).agg(F.count("*").alias("_n"))
              .select(*block, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    within = F.row_number().over(Window.partitionBy(*block).orderBy(record))
    return (rows.withColumn("_place", within).join(before, block)
            .withColumn("_rank", F.col("_before") + F.col("_place"))
            .drop("_block", "_place", "_before"))


def match_audit(card: DataFrame, orders: DataFrame, merchants: DataFrame,
                description: str) -> DataFrame:
    """How one description's card charges match orders of the opposite sign, both sides shown.

    The description filter is applied before the join, so only that merchant's rows shuffle.
    """
    mine = card.where(col_or_null(card, "Description") == description)
    pairs = card_categories(match_orders(mine, orders, sign=-1), merchants)
    epoch = col_or_null(pairs, "Date", "bigint")
    spent = (-col_or_null(pairs, "Amount", MONEY_TYPE)).try_cast(MONEY_TYPE)
    details = col_or_null(pairs, "Extended Details")
    note = F.when(F.col("category") == AMAZON_CATEGORY,
                  F.concat(details, F.lit(" - "), F.col("product"))).otherwise(details)
    return pairs.select(
        short_hash(F.col("unique_hash")).alias("unique_hash"),
        F.lit("amexcc").alias("Account"),
        epoch.alias("tx_date"),
        col_or_null(pairs, "Description").alias("tx_merchant"),
        spent.alias("tx_amount"),
        F.col("category").alias("tx_category"),
        "product",
        epoch_utc_date(epoch).alias("card_date"),
        epoch_utc_date(F.col("order_epoch")).alias("order_date"),
        spent.alias("card_amount"),
        F.col("order_amount").cast(MONEY_TYPE).alias("order_amount"),
        note.alias("tx_note"))
