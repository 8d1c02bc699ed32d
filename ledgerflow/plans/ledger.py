"""The unified ledger: account views stacked, categories resolved, dates shown locally.

    raw tables -> account views -> UNION ALL -> merchant category -> local date -> ledger

Everything is one lazy DataFrame. Each view reads only its own account's partition of the raw
table, so the union reads the store once; the card view also reads the shop orders to match
charges. The merchant dimension is joined once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.times import epoch_to_local_date, epoch_to_zone_date
from ledgerflow.operators.ingest import MONTH_RULE, REAL_ZONE
from ledgerflow.operators.views import (CANONICAL, LEDGER_ACCOUNTS, account_view, amexcc_view,
                                        card_charges, card_merchants, empty_view)
from ledgerflow.plans.store import MERCHANT_SCHEMA, LedgerStore

# Account views registered for SQL, by the names the ledger's users query.
VIEW_NAMES = ("amexsv", "venmo", "paypal", "psecuch", "psecucc", "chasecc", "citicc", "amexcc",
              "psecupe", "psecuxd", "psecudr", "chasemo", "mint", "amazon_digital", "amazon")


def empty_merchants(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], MERCHANT_SCHEMA)


def view(store: LedgerStore, account: str, merchants: DataFrame,
         labels: dict[str, str] | None = None, rows: DataFrame | None = None) -> DataFrame:
    """One account's view over the store; empty when the account has no files yet.

    `rows` are the raw rows to show, by default all.
    """
    spark = store.spark
    raw = store.raw_table(account, rows)
    if raw is None:
        return empty_view(spark)
    if account == "amexcc":
        return amexcc_view(raw, view(store, "amazon", merchants, labels, rows), merchants)
    return account_view(account, raw, (labels or {}).get(account))


def account_views(store: LedgerStore, merchants: DataFrame,
                  accounts: tuple[str, ...] = VIEW_NAMES,
                  labels: dict[str, str] | None = None,
                  rows: DataFrame | None = None) -> dict[str, DataFrame]:
    return {a: view(store, a, merchants, labels, rows) for a in accounts}


def union_accounts(views: dict[str, DataFrame],
                   accounts: tuple[str, ...] = LEDGER_ACCOUNTS) -> DataFrame:
    """Bag union of the ledger accounts' views, canonical columns only; nothing is removed."""
    parts = [views[a].select(*CANONICAL) for a in accounts]
    return reduce(DataFrame.unionByName, parts)


def resolve_category(union: DataFrame, merchants: DataFrame) -> DataFrame:
    """tx_category = merchant's manual category, else its learned set, else the row's own.

    tx_merchant matches merchant_id exactly; NULL never matches. Other columns stay.
    """
    dim = (merchants.where(F.col("merchant_id").isNotNull())
           .select(F.col("merchant_id").alias("_mid"), F.col("category").alias("_mcat"),
                   F.col("tx_category").alias("_mlearned")))
    joined = union.join(dim, F.col("tx_merchant") == F.col("_mid"), "left")
    return joined.select(
        *[F.coalesce("_mcat", "_mlearned", "tx_category").alias(c) if c == "tx_category"
          else F.col(c) for c in union.columns])


def local_dates(ledger: DataFrame, time_mode: str = MONTH_RULE) -> DataFrame:
    """Shows tx_date (epoch) as the local calendar date."""
    shown = (epoch_to_zone_date(F.col("tx_date")) if time_mode == REAL_ZONE
             else epoch_to_local_date(F.col("tx_date")))
    return ledger.withColumn("tx_date", shown)


def all_transactions(store: LedgerStore, merchants: DataFrame | None = None,
                     time_mode: str = MONTH_RULE,
                     labels: dict[str, str] | None = None,
                     rows: DataFrame | None = None) -> DataFrame:
    """The unified ledger: every account's active transactions once (a charge matching two
    shop orders twice), with local date, signed amount, resolved category and note."""
    dim = merchants if merchants is not None else empty_merchants(store.spark)
    union = union_accounts(account_views(store, dim, LEDGER_ACCOUNTS, labels, rows))
    return local_dates(resolve_category(union, dim), time_mode)


def merchant_rows(store: LedgerStore, rows: DataFrame | None = None) -> DataFrame:
    """Merchant and own category of all ledger rows, as those of merchants without a dimension row show
    them. Card charges are taken without their orders, which change neither."""
    parts = []
    for account in LEDGER_ACCOUNTS:
        raw = store.raw_table(account, rows)
        if raw is not None:
            parts.append(card_merchants(raw) if account == "amexcc" else account_view(account, raw))
    columns = ["tx_merchant", "tx_category"]
    return reduce(DataFrame.unionByName, [p.select(*columns) for p in parts],
                  empty_view(store.spark).select(*columns))


def single_rows(store: LedgerStore, accounts: tuple[str, ...] = LEDGER_ACCOUNTS,
                time_mode: str = MONTH_RULE) -> DataFrame:
    """Account, tx_date and tx_amount of the ledger's transactions, each once, and where it comes from.

    Card charges are taken without their shop orders, which repeat some of them.
    """
    columns = ["source_file", "record_no", "Account", "tx_date", "tx_amount"]
    tables = {a: store.raw_table(a) for a in accounts}
    parts = [card_charges(raw) if a == "amexcc" else account_view(a, raw)
             for a, raw in tables.items() if raw is not None]
    return local_dates(reduce(DataFrame.unionByName, [p.select(*columns) for p in parts],
                              empty_view(store.spark).select(*columns)), time_mode)


def monthly_spend(store: LedgerStore, time_mode: str = MONTH_RULE) -> DataFrame:
    """Money in, money out and number of transactions by account and local month.

    Each transaction counts once. Those without a date or an account label form groups of their own.
    """
    amount = F.col("tx_amount")

    def total(counted: Column, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(counted, value)), F.lit(0)).cast("decimal(28,4)")

    return (single_rows(store, time_mode=time_mode)
            .groupBy("Account", F.trunc("tx_date", "month").alias("month"))
            .agg(total(amount > 0, amount).alias("money_in"),
                 total(amount < 0, -amount).alias("money_out"),
                 F.count(F.lit(1)).alias("transactions")))


def ledger_changes(store: LedgerStore, known: Column, merchants: DataFrame | None = None,
                   time_mode: str = MONTH_RULE) -> DataFrame:
    """Ledger rows whose number of copies changed since only the raw rows `known` were loaded.

    `known` is a condition on raw rows, such as a limit on `load_id`, or on `arrived_at` where files
    were loaded in the order of their arrival. A charge whose note changed because its order came
    later gives two rows: the old version and the new one.
    """
    raw = store.raw_rows()
    before, after = (all_transactions(store, merchants, time_mode, rows=rows).select(
        *CANONICAL, F.lit(old).alias("old"), F.lit(1 - old).alias("new"))
        for rows, old in ((raw.where(known), 1), (raw, 0)))
    return (before.unionByName(after).groupBy(*CANONICAL)
            .agg(F.sum("old").alias("copies_before"), F.sum("new").alias("copies_after"))
            .where(F.col("copies_before") != F.col("copies_after")))


def ledger_with_epoch(store: LedgerStore, merchants: DataFrame | None = None) -> DataFrame:
    """The ledger with the inner epoch kept as tx_epoch next to the shown date."""
    dim = merchants if merchants is not None else empty_merchants(store.spark)
    resolved = resolve_category(union_accounts(account_views(store, dim, LEDGER_ACCOUNTS)), dim)
    return resolved.withColumn("tx_epoch", F.col("tx_date")).transform(local_dates)


def ledger_ordered(store: LedgerStore, merchants: DataFrame | None = None) -> DataFrame:
    """The ledger sorted by the inner epoch (NULLs first), then by a total tie-break order."""
    ledger = ledger_with_epoch(store, merchants)
    cols = ["tx_epoch", *CANONICAL]
    return ledger.select(*cols).orderBy(
        F.col("tx_epoch").asc_nulls_first(), F.col("Account").asc_nulls_first(),
        F.col("unique_hash").asc_nulls_first(), F.col("tx_amount").asc_nulls_first(),
        F.col("tx_note").asc_nulls_first(), F.col("tx_merchant").asc_nulls_first(),
        F.col("tx_category").asc_nulls_first())


def register_sql_views(store: LedgerStore, merchants: DataFrame | None = None,
                       time_mode: str = MONTH_RULE) -> dict[str, DataFrame]:
    """Registers <account>_view for every account and all_transactions as temp views,
    replacing earlier definitions. Returns the registered DataFrames by name."""
    dim = merchants if merchants is not None else empty_merchants(store.spark)
    views = account_views(store, dim, VIEW_NAMES)
    registered = {}
    for account in VIEW_NAMES:
        df = views[account].select(*CANONICAL)
        df.createOrReplaceTempView(f"{account}_view")
        registered[f"{account}_view"] = df
    ledger = local_dates(resolve_category(union_accounts(views), dim), time_mode)
    ledger.createOrReplaceTempView("all_transactions")
    registered["all_transactions"] = ledger
    return registered
