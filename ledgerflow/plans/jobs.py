"""Ledger jobs over a folder of drop-zone tables, one per report, each `(spark, tables_dir)`.

The folder holds statement_file, statement_line, merchant_seed and enrichment_reply as Parquet.
Record-level reports (scans, cleaning, fingerprints) run on the parsed records directly; ledger
reports read the raw tables of a store ingested once per application (see `workspace`). The
merchant dimension of the ledger is merchant_seed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import money, text, times
from ledgerflow.operators import enrichment, ingest as ing, merchants as mer, records as rec
from ledgerflow.operators import views as vw
from ledgerflow.operators import recurring, transfers
from ledgerflow.operators import name_groups
from ledgerflow.operators.drain import drain
from ledgerflow.operators.matching import match_audit as audit_rows
from ledgerflow.operators.matching import match_card_orders as card_order_pairs
from ledgerflow.operators.matching import match_card_orders_single as single_pairs
from ledgerflow.plans import batch, history, ledger as led, live_enrichment as live, repair, undo
from ledgerflow.plans.store import LedgerStore, new_store_root
from ledgerflow.plans.workspace import ingest_tables, prepared_store
from ledgerflow.sources import tables
from ledgerflow.sources.dropzone import dropzone_scan as scan_files
from ledgerflow.spec import DATETIME, NUMERIC, TEXT, AccountSpecs

DEFAULT_AUDIT_DESCRIPTION = "KESTREL MARKETPLACE NA"
DEFAULT_HISTORY_CUTOFF = datetime(2024, 1, 1)
DEFAULT_CHANGES_SINCE = "2024-07-01T00:00:00Z"
DEFAULT_UNDO = ("2024-07-01T00:00:00Z", "2025-01-06T09:00:00Z")


# Records straight from the tables ---------------------------------------------------------
def parsed_files(spark: SparkSession, d: str, specs: AccountSpecs | None = None):
    """File plan and data records, with their fields in file order, of all listed files."""
    specs = specs or AccountSpecs.default()
    listed = scan_files(tables.statement_files(spark, d))
    headers = rec.file_headers(listed, specs)
    width = rec.tokenize_width(headers)
    names = rec.header_names(headers, specs, width)
    layouts = rec.expected_layouts(names, specs)
    plan = rec.file_plan(names, rec.layouts_frame(spark, layouts))
    stored_width = rec.layout_widths(layouts).stored
    return plan, rec.data_records(tables.statement_lines(spark, d), plan, width, stored_width)


def long_fields(records: DataFrame) -> DataFrame:
    """One row per (record, header position): account, path, record_no, position, name, value."""
    zipped = F.arrays_zip(F.col("headings").alias("n"), F.col("fields").alias("v"))
    return (records.where(~F.col("blank"))
            .select("account", F.col("source_file").alias("path"), "record_no",
                    F.posexplode(zipped).alias("pos", "f"))
            .select("account", "path", "record_no", (F.col("pos") + 1).cast("int").alias("position"),
                    F.col("f.n").alias("column_name"), F.col("f.v").alias("value")))


def typed_fields(spark: SparkSession, records: DataFrame,
                 specs: AccountSpecs | None = None) -> DataFrame:
    """Named fields with their spec type (TEXT unless the account's spec says otherwise)."""
    specs = specs or AccountSpecs.default()
    kinds = [(a, c, k) for a in specs.names() for c, k in specs.get(a).column_types.items()
             if k in (NUMERIC, DATETIME)]
    kind_df = spark.createDataFrame(kinds, "account string, column_name string, kind string")
    named = long_fields(records).where(F.col("column_name").isNotNull()
                                       & (F.col("column_name") != ""))
    return (named.join(F.broadcast(kind_df), ["account", "column_name"], "left")
            .withColumn("kind", F.coalesce("kind", F.lit(TEXT))))


def _distinct_present(fields: DataFrame, kind: str) -> DataFrame:
    return (fields.where((F.col("kind") == kind) & ~text.is_missing(F.col("value")))
            .select(F.col("value").alias("raw")).distinct())


def null_tokens(spark: SparkSession, d: str) -> DataFrame:
    _, records = parsed_files(spark, d)
    raw = F.coalesce(F.col("value"), F.lit(""))
    return (long_fields(records).select(raw.alias("raw")).distinct()
            .withColumn("missing", text.is_missing(F.col("raw"))))


def normalize_whitespace(spark: SparkSession, d: str) -> DataFrame:
    _, records = parsed_files(spark, d)
    return (_distinct_present(typed_fields(spark, records), TEXT)
            .withColumn("cleaned", text.normalize_whitespace(F.col("raw"))))


def parse_money(spark: SparkSession, d: str) -> DataFrame:
    _, records = parsed_files(spark, d)
    return (_distinct_present(typed_fields(spark, records), NUMERIC)
            .withColumn("amount", money.parse_money(F.col("raw"))))


def _datetime_raw(spark: SparkSession, d: str) -> DataFrame:
    _, records = parsed_files(spark, d)
    return _distinct_present(typed_fields(spark, records), DATETIME)


def parse_datetime(spark: SparkSession, d: str) -> DataFrame:
    parts = times.parse_datetime(F.col("raw"))
    return _datetime_raw(spark, d).select("raw", parts["parsed"].alias("parsed"),
                                          parts["offset_minutes"].alias("offset_minutes"))


def local_to_epoch(spark: SparkSession, d: str) -> DataFrame:
    parsed = _datetime_raw(spark, d).withColumn("_parsed", times.parse_datetime(F.col("raw")))
    return parsed.select("raw", times.local_to_epoch(F.col("_parsed")).alias("epoch"))


def dropzone_scan(spark: SparkSession, d: str) -> DataFrame:
    return scan_files(tables.statement_files(spark, d)).select("path", "account", "arrived_at")


def _scan(spark: SparkSession, d: str, keep) -> DataFrame:
    _, records = parsed_files(spark, d)
    return (long_fields(records.where(keep(F.col("account"))))
            .select("path", "record_no", "position", "column_name", "value"))


def csv_header_scan(spark: SparkSession, d: str) -> DataFrame:
    specs = AccountSpecs.default()
    special = [a for a in specs.names()
               if not specs.get(a).has_header or specs.get(a).header_row != 1]
    return _scan(spark, d, lambda a: ~a.isin(*special))


def csv_preamble_scan(spark: SparkSession, d: str) -> DataFrame:
    specs = AccountSpecs.default()
    preamble = [a for a in specs.names()
                if specs.get(a).has_header and specs.get(a).header_row > 1]
    return _scan(spark, d, lambda a: a.isin(*preamble))


def csv_headerless_scan(spark: SparkSession, d: str) -> DataFrame:
    specs = AccountSpecs.default()
    headerless = [a for a in specs.names() if not specs.get(a).has_header]
    _, records = parsed_files(spark, d)
    rows = records.where(F.col("account").isin(*headerless) & ~F.col("blank"))
    return rows.select(F.col("source_file").alias("path"), "record_no",
                       *[F.get(F.col("fields"), i).alias(n)
                         for i, n in enumerate(specs.get("amexsv").headers)])


def drop_unnamed_columns(spark: SparkSession, d: str) -> DataFrame:
    specs = AccountSpecs.default()
    listed = scan_files(tables.statement_files(spark, d))
    headers = rec.file_headers(listed, specs)
    names = rec.header_names(headers, specs, rec.tokenize_width(headers))
    return (names.where(F.col("header_row") > 0)
            .select("path", F.posexplode("headings").alias("pos", "column_name"))
            .where(F.col("column_name").isNotNull() & (F.col("column_name") != ""))
            .select("path", (F.col("pos") + 1).cast("int").alias("position"), "column_name"))


def header_signature_quarantine(spark: SparkSession, d: str) -> DataFrame:
    """What the ingest decided on each file; it keeps those not accepted in its table `quarantine`."""
    return _store(spark, d).file_plans().select("path", "account", "signature", "accepted")


def repair_quarantined_files(spark: SparkSession, d: str) -> DataFrame:
    """Loads the quarantined files whose column names differ only in case or white space."""
    store = ingest_tables(spark, d, name="repair")
    return repair.repair_quarantined(store, tables.statement_lines(spark, d))


# Records as ingested ------------------------------------------------------------------------
def _store(spark: SparkSession, d: str) -> LedgerStore:
    return prepared_store(spark, d)


def _raw(spark: SparkSession, d: str) -> DataFrame:
    return _store(spark, d).raw_rows()


def row_fingerprint(spark: SparkSession, d: str) -> DataFrame:
    specs = AccountSpecs.default()
    keyed = [a for a in specs.names() if specs.get(a).hash_columns]
    return (_raw(spark, d).where(~F.col("account").isin(*keyed))
            .select("source_file", "record_no", "unique_hash"))


def key_fingerprint(spark: SparkSession, d: str) -> DataFrame:
    specs = AccountSpecs.default()
    keyed = [a for a in specs.names() if specs.get(a).hash_columns]
    return (_raw(spark, d).where(F.col("account").isin(*keyed))
            .select("account", "source_file", "record_no", "unique_hash"))


def short_hash(spark: SparkSession, d: str) -> DataFrame:
    return _raw(spark, d).select("source_file", "record_no",
                                 ing.short_hash(F.col("unique_hash")).alias("short"))


def tag_duplicates(spark: SparkSession, d: str) -> DataFrame:
    return _raw(spark, d).select("account", "source_file", "record_no", "unique_hash", "Tags")


def active_rows(spark: SparkSession, d: str) -> DataFrame:
    return ing.active(_raw(spark, d)).select("account", "source_file", "record_no", "unique_hash")


def required_columns(spark: SparkSession, d: str) -> DataFrame:
    venmo = _store(spark, d).typed_rows("venmo")
    return venmo.select("source_file", "record_no", vw.col_or_null(venmo, "ID").alias("ID"))


def ingest_rejects(spark: SparkSession, d: str) -> DataFrame:
    return _store(spark, d).rejects().select("account", "source_file", "record_no", "unique_hash",
                                             "missing_columns")


def ingest_manifest(spark: SparkSession, d: str) -> DataFrame:
    return _store(spark, d).manifest().select(
        "path", "account", "status", "archived_name", "rows_kept", "rows_duplicate",
        "rows_rejected")


def ignore_hashes(spark: SparkSession, d: str, account: str = "venmo",
                  hashes: list[str] | None = None, enabled: bool = False) -> DataFrame:
    """An account's raw rows without ignored fingerprints (when enabled), tags recomputed."""
    specs = AccountSpecs.default()
    hashes = list(hashes if hashes is not None else specs.get(account).ignore_hashes)
    rows = _raw(spark, d).where(F.col("account") == account)
    if enabled and hashes:
        rows = ing.tag_duplicates(ing.without_ignored(rows.drop("Tags"), hashes, True),
                                  batch.ORDER, batch.RECORD_KEY)
    return rows.select("source_file", "record_no", "unique_hash", "Tags")


def tag_against_history(spark: SparkSession, d: str,
                        cutoff: datetime = DEFAULT_HISTORY_CUTOFF) -> DataFrame:
    """Two ingest runs: files arrived before `cutoff`, then the rest tagged against them."""
    store = LedgerStore(spark, new_store_root(spark, "history"))
    files = tables.statement_files(spark, d)
    lines = tables.statement_lines(spark, d)
    early = F.col("arrived_at") < F.lit(cutoff)
    batch.ingest(spark, store, files.where(early), lines)
    run = batch.ingest(spark, store, files.where(~early), lines)
    return (store.raw_rows().where(F.col("load_id") == run.load_id)
            .select("account", "source_file", "record_no", "unique_hash", "Tags"))


def dropzone_batch_ingest(spark: SparkSession, d: str) -> DataFrame:
    """The startup job into a fresh store: summary per account folder."""
    store = LedgerStore(spark, new_store_root(spark, "batch"))
    return batch.batch_ingest(spark, store, tables.statement_files(spark, d),
                              tables.statement_lines(spark, d), tables.merchant_seed(spark, d))


# Account rules ------------------------------------------------------------------------------
def _active_table(spark: SparkSession, d: str, account: str) -> DataFrame:
    return ing.active(_store(spark, d).typed_rows(account))


def signed_amount(spark: SparkSession, d: str) -> DataFrame:
    parts = []
    for account in (*vw.LEDGER_ACCOUNTS, "amazon_digital"):
        raw = _active_table(spark, d, account)
        parts.append(raw.select(F.lit(account).alias("account"), "source_file", "record_no",
                                vw.signed_amount(account, raw).try_cast(money.MONEY_TYPE)
                                .alias("tx_amount")))
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _rule_report(spark: SparkSession, d: str, accounts: tuple[str, ...], rule: str,
                 out: str) -> DataFrame:
    parts = []
    for account in accounts:
        raw = _active_table(spark, d, account)
        parts.append(raw.select(F.lit(account).alias("account"), "source_file", "record_no",
                                vw.VIEW_RULES[account][rule](raw).cast("string").alias(out)))
    return _union(parts)


def counterparty(spark: SparkSession, d: str) -> DataFrame:
    return _rule_report(spark, d, ("venmo", "paypal"), "merchant", "tx_merchant")


def compose_note(spark: SparkSession, d: str) -> DataFrame:
    return _rule_report(spark, d, ("mint", "amazon", "amazon_digital"), "note", "tx_note")


def _seed(spark: SparkSession, d: str) -> DataFrame:
    return tables.merchant_seed(spark, d)


def _view(spark: SparkSession, d: str, account: str) -> DataFrame:
    return led.view(_store(spark, d), account, _seed(spark, d))


def view_amexsv(spark, d): return _view(spark, d, "amexsv")
def view_venmo(spark, d): return _view(spark, d, "venmo")
def view_paypal(spark, d): return _view(spark, d, "paypal")
def view_psecuch(spark, d): return _view(spark, d, "psecuch")
def view_psecupe(spark, d): return _view(spark, d, "psecupe")
def view_psecuxd(spark, d): return _view(spark, d, "psecuxd")
def view_psecudr(spark, d): return _view(spark, d, "psecudr")
def view_psecucc(spark, d): return _view(spark, d, "psecucc")
def view_chasecc(spark, d): return _view(spark, d, "chasecc")
def view_citicc(spark, d): return _view(spark, d, "citicc")
def view_chasemo(spark, d): return _view(spark, d, "chasemo")
def view_mint(spark, d): return _view(spark, d, "mint")
def view_amazon(spark, d): return _view(spark, d, "amazon")
def view_amazon_digital(spark, d): return _view(spark, d, "amazon_digital")
def view_amexcc(spark, d): return _view(spark, d, "amexcc")


# Matching -----------------------------------------------------------------------------------
def _card_and_orders(spark: SparkSession, d: str):
    store = _store(spark, d)
    return ing.active(store.typed_rows("amexcc")), led.view(store, "amazon", _seed(spark, d))


def match_card_orders(spark: SparkSession, d: str) -> DataFrame:
    card, orders = _card_and_orders(spark, d)
    return card_order_pairs(card, orders)


def match_card_orders_single(spark: SparkSession, d: str) -> DataFrame:
    card, orders = _card_and_orders(spark, d)
    return single_pairs(card, orders)


def card_category_override(spark: SparkSession, d: str) -> DataFrame:
    card, _ = _card_and_orders(spark, d)
    return vw.card_categories(card, _seed(spark, d)).select(
        "source_file", "record_no", vw.col_or_null(card, "Description").alias("Description"),
        "category")


def match_audit(spark: SparkSession, d: str,
                description: str = DEFAULT_AUDIT_DESCRIPTION) -> DataFrame:
    card, orders = _card_and_orders(spark, d)
    return audit_rows(card, orders, _seed(spark, d), description)


def match_audit_sample(spark: SparkSession, d: str, n: int = 10,
                       description: str = DEFAULT_AUDIT_DESCRIPTION) -> DataFrame:
    rows = match_audit(spark, d, description)
    return rows.orderBy(*[F.col(c).asc_nulls_first() for c in
                          ("tx_date", "unique_hash", "product", "order_date", "order_amount",
                           "tx_note")]).limit(n)


# Ledger -------------------------------------------------------------------------------------
def union_accounts(spark: SparkSession, d: str) -> DataFrame:
    views = led.account_views(_store(spark, d), _seed(spark, d), vw.LEDGER_ACCOUNTS)
    return led.union_accounts(views)


def resolve_category(spark: SparkSession, d: str) -> DataFrame:
    return led.resolve_category(union_accounts(spark, d), _seed(spark, d))


def all_transactions(spark: SparkSession, d: str) -> DataFrame:
    registered = led.register_sql_views(_store(spark, d), _seed(spark, d))
    return registered["all_transactions"]


def recurring_charges(spark: SparkSession, d: str, min_months: int = 3) -> DataFrame:
    return recurring.recurring_charges(all_transactions(spark, d), min_months)


def ledger_ordered(spark: SparkSession, d: str) -> DataFrame:
    return led.ledger_ordered(_store(spark, d), _seed(spark, d))


def own_transfers(spark: SparkSession, d: str, max_days: int = 3) -> DataFrame:
    """Pairs of rows that are the two sides of a transfer between own accounts. Shop orders aren't money."""
    accounts = tuple(a for a in vw.LEDGER_ACCOUNTS if a != "amazon")
    return transfers.own_transfers(led.single_rows(_store(spark, d), accounts), max_days)


def ledger_monthly_spend(spark: SparkSession, d: str) -> DataFrame:
    return led.monthly_spend(_store(spark, d))


def ledger_changes(spark: SparkSession, d: str, since: str = DEFAULT_CHANGES_SINCE) -> DataFrame:
    """What the files that arrived from `since` on changed in the ledger."""
    known = F.col("arrived_at") < F.lit(since).cast("timestamp")
    return led.ledger_changes(_store(spark, d), known, _seed(spark, d))


def ledger_history(spark: SparkSession, d: str) -> DataFrame:
    """Every version of each ledger row, and when it held."""
    return history.write_history(_store(spark, d), _seed(spark, d))


def undo_load(spark: SparkSession, d: str, since: str = DEFAULT_UNDO[0], until: str = DEFAULT_UNDO[1]) -> DataFrame:
    """Withdraws the files that arrived from `since` to before `until`; the raw rows left, with their tags
    before and after."""
    store = ingest_tables(spark, d, name="undo")
    arrived = F.col("arrived_at")
    files = store.file_plans().where((arrived >= F.lit(since).cast("timestamp")) & (arrived < F.lit(until).cast("timestamp")))
    return undo.withdraw_files(store, files.select(F.col("path").alias("source_file"))).select(
        "account", "source_file", "record_no", "unique_hash", "old_tags", "Tags")


def ledger_real_zone(spark: SparkSession, d: str) -> DataFrame:
    store = prepared_store(spark, d, led.REAL_ZONE)
    return led.all_transactions(store, _seed(spark, d), time_mode=led.REAL_ZONE)


def ledger_sql_views(spark: SparkSession, d: str) -> DataFrame:
    """Registers the sixteen names and counts what each returns now, through SQL."""
    registered = led.register_sql_views(_store(spark, d), _seed(spark, d))
    parts = [spark.sql(f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {name}")
             for name in registered]
    return _union(parts).select("view_name", F.col("row_count").cast("bigint"))


def epoch_to_local_date(spark: SparkSession, d: str) -> DataFrame:
    views = led.account_views(_store(spark, d), _seed(spark, d), led.VIEW_NAMES)
    epochs = _union([v.select(F.col("tx_date").alias("epoch")) for v in views.values()])
    return (epochs.where(F.col("epoch").isNotNull()).distinct()
            .withColumn("local_date", times.epoch_to_local_date(F.col("epoch"))))


# Merchants ----------------------------------------------------------------------------------
def _ledger(spark: SparkSession, d: str) -> DataFrame:
    return led.all_transactions(_store(spark, d), _seed(spark, d))


def new_merchants(spark: SparkSession, d: str) -> DataFrame:
    return mer.new_merchants(led.merchant_rows(_store(spark, d)), _seed(spark, d))


def merchant_categories(spark: SparkSession, d: str) -> DataFrame:
    rows = led.merchant_rows(_store(spark, d))
    return mer.merchant_categories(rows, mer.new_merchants(rows, _seed(spark, d)))


def merchant_refresh(spark: SparkSession, d: str) -> DataFrame:
    """Writes the refreshed dimension as a new version and returns that version."""
    fresh = LedgerStore(spark, new_store_root(spark, "merchants"))
    fresh.commit_merchants(mer.merchant_refresh(_seed(spark, d), led.merchant_rows(_store(spark, d))))
    return fresh.merchants()


def merchants_pending(spark: SparkSession, d: str, batch_size: int = 3) -> DataFrame:
    return mer.merchants_pending(_seed(spark, d), batch_size)


def merchant_key_variants(spark: SparkSession, d: str) -> DataFrame:
    return mer.merchant_key_variants(_seed(spark, d))


def merchant_name_groups(spark: SparkSession, d: str) -> DataFrame:
    """The ledger's merchant names, grouped over case, punctuation and typing errors."""
    return name_groups.merchant_name_groups(_ledger(spark, d))


def merchant_dimension_merge(spark: SparkSession, d: str) -> DataFrame:
    """Merges merchants stored under several spacings and writes the new dimension version."""
    fresh = LedgerStore(spark, new_store_root(spark, "merchants"))
    fresh.commit_merchants(mer.merge_key_variants(_seed(spark, d)))
    return fresh.merchants()


def infer_merchant_category(spark: SparkSession, d: str) -> DataFrame:
    return mer.infer_merchant_category(_ledger(spark, d), _seed(spark, d))


def parse_enrichment_json(spark: SparkSession, d: str) -> DataFrame:
    return enrichment.parse_enrichment_json(tables.enrichment_replies(spark, d))


def enrich_merchants(spark: SparkSession, d: str) -> DataFrame:
    return enrichment.enrich_merchants(tables.enrichment_replies(spark, d))


def apply_merchant_metadata(spark: SparkSession, d: str) -> DataFrame:
    """Applies the accepted provider replies to merchant_seed and writes the new version."""
    updates = enrichment.enrich_merchants(tables.enrichment_replies(spark, d))
    fresh = LedgerStore(spark, new_store_root(spark, "merchants"))
    fresh.commit_merchants(mer.apply_merchant_metadata(_seed(spark, d), updates))
    return fresh.merchants()


def live_enrichment(spark: SparkSession, d: str) -> DataFrame:
    """Asks a provider that knows the merchants of provider_entry, a table of fixed size, about all pending
    ones; returns the log of its calls."""
    entries = {r["merchant"]: r["entry"] for r in tables.provider_entries(spark, d).toLocalIterator()}
    store = LedgerStore(spark, new_store_root(spark, "live"))
    return live.enrich_live(store, live.directory_provider(entries), _seed(spark, d))


def merchant_enrichment_drain(spark: SparkSession, d: str) -> DataFrame:
    """Asks the provider directory about all pending merchants until a round fills none; returns
    the final dimension and the round that filled each merchant."""
    entries = tables.provider_entries(spark, d)
    fresh = LedgerStore(spark, new_store_root(spark, "drain"))
    return drain(fresh, _seed(spark, d), lambda names: enrichment.ask_directory(names, entries))
