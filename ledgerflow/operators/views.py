"""Account views: each account's active raw rows mapped to the seven canonical ledger columns.

Canonical columns: unique_hash (short label), Account, tx_date (epoch seconds), tx_merchant,
tx_amount (decimal, money going out negative except shop orders), tx_category, tx_note. Each
view also keeps source_file and record_no so every ledger row can be traced to its record.
The mappings are data: adding an account with the same shape as an existing one needs no code.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import MONEY_TYPE
from ledgerflow.functions.times import epoch_utc_date
from ledgerflow.operators.ingest import active, short_hash

CANONICAL = ("unique_hash", "Account", "tx_date", "tx_merchant", "tx_amount", "tx_category",
             "tx_note")
AMAZON_CATEGORY = "AMAZON"

ColumnFn = Callable[[DataFrame], Column]


def col_or_null(df: DataFrame, name: str, kind: str = "string") -> Column:
    """A raw column by name, or a typed NULL when the account's files lack it."""
    return F.col(f"`{name}`") if name in df.columns else F.lit(None).cast(kind)


def _text(name: str) -> ColumnFn:
    return lambda df: col_or_null(df, name)


def _epoch(name: str) -> ColumnFn:
    return lambda df: col_or_null(df, name, "bigint")


def _money(name: str) -> ColumnFn:
    return lambda df: col_or_null(df, name, MONEY_TYPE)


def _neg(fn: ColumnFn) -> ColumnFn:
    return lambda df: -fn(df)


def _none(df: DataFrame) -> Column:
    return F.lit(None).cast("string")


def _venmo_party(df: DataFrame) -> Column:
    amount = col_or_null(df, "Amount (total)", MONEY_TYPE)
    chosen = F.when(amount < 0, col_or_null(df, "To")).when(amount >= 0, col_or_null(df, "From"))
    return F.coalesce(chosen, col_or_null(df, "Destination"))


def _paypal_party(df: DataFrame) -> Column:
    return F.coalesce(col_or_null(df, "Name"), col_or_null(df, "Type"))


def _psecucc_amount(df: DataFrame) -> Column:
    return -(_money("Principal")(df) + _money("Interest")(df) + _money("Fees")(df))


def _citicc_amount(df: DataFrame) -> Column:
    debit = _money("Debit")(df)
    return F.when(debit != 0, -debit).otherwise(-_money("Credit")(df))


def _mint_amount(df: DataFrame) -> Column:
    amount = _money("Amount")(df)
    return F.when(col_or_null(df, "Transaction Type") == "debit", -amount).otherwise(amount)


def _optional_part(value: Column) -> Column:
    return F.when(value.isNotNull() & (value != ""), F.concat(F.lit(", "), value)).otherwise("")


def _mint_note(df: DataFrame) -> Column:
    return F.trim(F.concat(F.coalesce(col_or_null(df, "Description"), F.lit("")),
                           _optional_part(col_or_null(df, "Labels")),
                           _optional_part(col_or_null(df, "Notes"))))


def _amazon_note(df: DataFrame) -> Column:
    return F.concat(col_or_null(df, "Purchase Order Number"), F.lit(", "),
                    col_or_null(df, "Order ID"))


def _digital_note(df: DataFrame) -> Column:
    return F.concat(col_or_null(df, "ASIN"), F.lit(", "), col_or_null(df, "OrderId"),
                    F.lit(", "), F.coalesce(col_or_null(df, "GiftMessage"), F.lit("")))


def _checking() -> dict:
    return dict(date=_epoch("Date"), merchant=_text("Transaction Description"),
                amount=_money("Amount"), category=_text("Category"), note=_text("Note"))


# Column rules per account. `label` is the Account value; mint takes it from each row.
VIEW_RULES: dict[str, dict] = {
    "amexsv": dict(date=_epoch("Date"), merchant=_text("Type"), amount=_money("Amount"),
                   category=_none, note=_none),
    "venmo": dict(date=_epoch("Datetime"), merchant=_venmo_party, amount=_money("Amount (total)"),
                  category=_text("Type"), note=_text("Note")),
    "paypal": dict(date=_epoch("Date"), merchant=_paypal_party, amount=_money("Amount"),
                   category=_text("Type"), note=_none),
    "psecuch": _checking(),
    "psecupe": _checking(),
    "psecuxd": _checking(),
    "psecudr": _checking(),
    "psecucc": dict(date=_epoch("Date"), merchant=_text("Transaction Description"),
                    amount=_psecucc_amount, category=_text("Category"), note=_text("Note")),
    "chasecc": dict(date=_epoch("Transaction Date"), merchant=_text("Description"),
                    amount=_money("Amount"), category=_text("Category"), note=_text("Memo")),
    "citicc": dict(date=_epoch("Date"), merchant=_text("Description"), amount=_citicc_amount,
                   category=_none, note=_none),
    "chasemo": dict(date=_epoch("Date"), merchant=_text("Description"), amount=_money("Amount"),
                    category=_none, note=_none),
    "mint": dict(date=_epoch("Date"), merchant=_text("Original Description"),
                 amount=_mint_amount, category=_text("Category"), note=_mint_note,
                 label=_text("Account Name")),
    "amazon": dict(date=_epoch("Order Date"), merchant=_text("Product Name"),
                   amount=_money("Total Owed"), category=lambda df: F.lit(AMAZON_CATEGORY),
                   note=_amazon_note),
    "amazon_digital": dict(date=_epoch("OrderDate"), merchant=_text("ProductName"),
                           amount=_money("OurPrice"), category=_none, note=_digital_note),
}

# The accounts the unified ledger stacks, in order; the card account joins orders and merchants.
LEDGER_ACCOUNTS = ("amexcc", "amexsv", "psecuch", "psecucc", "paypal", "venmo", "chasecc",
                   "citicc", "chasemo", "psecupe", "psecuxd", "psecudr", "mint", "amazon")


def empty_view(spark) -> DataFrame:
    return spark.createDataFrame(
        [], "unique_hash string, Account string, tx_date bigint, tx_merchant string, "
            "tx_amount decimal(18,4), tx_category string, tx_note string, "
            "source_file string, record_no bigint")


def signed_amount(account: str, raw: DataFrame) -> Column:
    if account == "amexcc":
        return -_money("Amount")(raw)
    return VIEW_RULES[account]["amount"](raw)


def account_view(account: str, raw: DataFrame, label: str | None = None) -> DataFrame:
    """Active rows of a simple account (all but amexcc) as canonical ledger rows."""
    rules = VIEW_RULES[account]
    rows = active(raw)
    account_label = rules["label"](rows) if "label" in rules else F.lit(label or account)
    return rows.select(
        short_hash(F.col("unique_hash")).alias("unique_hash"),
        account_label.alias("Account"),
        rules["date"](rows).alias("tx_date"),
        rules["merchant"](rows).alias("tx_merchant"),
        rules["amount"](rows).try_cast(MONEY_TYPE).alias("tx_amount"),
        rules["category"](rows).cast("string").alias("tx_category"),
        rules["note"](rows).cast("string").alias("tx_note"),
        "source_file", "record_no")


def card_charges(raw: DataFrame) -> DataFrame:
    """Active card rows, each once: account, epoch and signed amount, without orders or merchants."""
    rows = active(raw)
    return rows.select(F.lit("amexcc").alias("Account"), _epoch("Date")(rows).alias("tx_date"),
                       signed_amount("amexcc", rows).try_cast(MONEY_TYPE).alias("tx_amount"),
                       "source_file", "record_no")


def card_merchants(raw: DataFrame) -> DataFrame:
    """Merchant and own category of the active card rows."""
    rows = active(raw)
    return rows.select(col_or_null(rows, "Description").alias("tx_merchant"),
                       col_or_null(rows, "Category").alias("tx_category"))


def card_categories(card: DataFrame, merchants: DataFrame) -> DataFrame:
    """Adds `category`: the merchant's manual category if set, else the card row's Category.

    Matches Description to merchant_id exactly; NULL never matches. The dimension has
    one row per merchant, so no card row multiplies.
    """
    dim = (merchants.where(F.col("merchant_id").isNotNull())
           .select(F.col("merchant_id").alias("_mid"), F.col("category").alias("_mcat")))
    joined = card.join(dim, col_or_null(card, "Description") == F.col("_mid"), "left")
    return joined.withColumn("category", F.coalesce(F.col("_mcat"), col_or_null(card, "Category"))
                             ).drop("_mid", "_mcat")


def order_keys(orders: DataFrame, sign: int = 1) -> DataFrame:
    """Shop orders keyed for matching: UTC day and amount (times `sign`)."""
    return orders.select(
        epoch_utc_date(F.col("tx_date")).alias("_oday"),
        (F.col("tx_amount") * sign).cast(MONEY_TYPE).alias("_oamount"),
        F.col("tx_merchant").alias("product"),
        F.col("source_file").alias("order_file"),
        F.col("record_no").alias("order_record"),
        F.col("tx_date").alias("order_epoch"),
        F.col("tx_amount").alias("order_amount"))


def match_orders(card: DataFrame, orders: DataFrame, sign: int = 1) -> DataFrame:
    """Left join of card rows to shop orders on same UTC day and Amount = sign * order amount.

    Every matching order gives a row, so a charge matching two orders appears twice; NULL days
    or amounts never match. Both sides are shuffled on (day, amount), which spreads evenly;
    adaptive execution splits a hot (day, amount) pair if one appears.
    """
    keyed = card.withColumn("_cday", epoch_utc_date(_epoch("Date")(card)))
    cond = ((keyed["_cday"] == F.col("_oday"))
            & (_money("Amount")(keyed) == F.col("_oamount")))
    return keyed.join(order_keys(orders, sign), cond, "left")


def amexcc_view(raw: DataFrame, orders: DataFrame, merchants: DataFrame) -> DataFrame:
    """Card rows with the merchant's manual category and, for shop charges, the product as note."""
    return card_view(card_categories(match_orders(active(raw), orders), merchants),
                     "source_file", "record_no")


def card_view(card: DataFrame, *more: str | Column) -> DataFrame:
    """Card rows with `category` and `product` as ledger rows, with the columns `more`."""
    note = F.when((F.col("category") == AMAZON_CATEGORY) & F.col("product").isNotNull(),
                  F.col("product")).otherwise(col_or_null(card, "Extended Details"))
    return card.select(
        short_hash(F.col("unique_hash")).alias("unique_hash"),
        F.lit("amexcc").alias("Account"),
        _epoch("Date")(card).alias("tx_date"),
        _text("Description")(card).alias("tx_merchant"),
        (-_money("Amount")(card)).try_cast(MONEY_TYPE).alias("tx_amount"),
        F.col("category").alias("tx_category"),
        note.alias("tx_note"), *more)
