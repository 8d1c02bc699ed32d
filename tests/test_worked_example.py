"""End-to-end: card charges, shop orders and the merchant dimension, derived by hand.

All names, amounts and references below are made up for the test.
"""

from decimal import Decimal

from dropzone_tables import drop_zone
from ledgerflow.plans import batch, ledger
from ledgerflow.plans.store import MERCHANT_SCHEMA, LedgerStore, new_store_root

CARD = """Date,Description,Card Member,Account #,Amount,Extended Details,Category
01/15/2024,WEB  SHOP,A PERSON,-11001,25.50,ref 1,Retail
01/15/2024,WEB SHOP,A PERSON,-11001,25.50,ref 2,Retail
07/04/2024,CAFE,A PERSON,-11001,4.00,,Dining
07/05/2024,CAFE,A PERSON,-11001,6.25,,Groceries"""

ORDERS = """Order ID,Order Date,Purchase Order Number,Total Owed,Product Name
111-1,2024-01-15T14:00:00Z,Not Applicable,25.50,Desk Lamp
111-2,2024-01-15T15:00:00Z,,25.50,Notebook"""

VENMO = """Account Statement,,,,,,,,,
Account Activity,,,,,,,,,
,ID,Datetime,Type,Note,From,To,Amount (total),Destination,Ending Balance
,,,,,,,,,$0.00
,901,2024-01-15T09:30:00,Payment,"two
lines",Al,Bo,- $25.00,,
,,,,,,,,,$75.00"""


def _store(spark, files):
    f, l = drop_zone(spark, files)
    store = LedgerStore(spark, new_store_root(spark, "example"))
    run = batch.ingest(spark, store, f, l)
    batch.write_manifest(store, run.plan, run.staged, run.load_id)
    return store


def _seed(spark):
    return spark.createDataFrame([("WEB SHOP", None, None, None, None, None, "AMAZON", None, None)],
                                 MERCHANT_SCHEMA)


def test_fingerprints_and_tags(spark):
    store = _store(spark, {"dropzone/amexcc/jan.csv": CARD,
                           "dropzone/amazon/orders.csv": ORDERS})
    raw = {(r.source_file, r.record_no): r for r in store.raw_rows().collect()}
    card1 = raw[("dropzone/amexcc/jan.csv", 1)]
    card2 = raw[("dropzone/amexcc/jan.csv", 2)]
    card3 = raw[("dropzone/amexcc/jan.csv", 3)]
    order2 = raw[("dropzone/amazon/orders.csv", 2)]
    assert card1.unique_hash == "592fe84a4bc68893328ce2eefbab5509d94b5494308584ddf4092fe424b49f62"
    assert card2.unique_hash == card1.unique_hash
    assert (card1.Tags, card2.Tags) == ("", "duplicate")
    assert card3.unique_hash == "19e738c5e9d90513564f9d3fcc78a23339ab1e581f4558b5162e6d2f92704b56"
    assert order2.unique_hash == "e74961e9d8ac75819beddf4f25acb9db7ba23ac3f67476c2698366fdbe6eb4ad"


def test_preamble_file_with_rejects(spark):
    store = _store(spark, {"dropzone/venmo/jan.csv": VENMO})
    view = ledger.view(store, "venmo", _seed(spark)).collect()
    assert [(r.tx_merchant, r.tx_amount, r.tx_note) for r in view] == [
        ("Bo", Decimal("-25.0000"), "two lines")]
    rejects = store.rejects().collect()
    assert sorted(r.record_no for r in rejects) == [1, 3]
    assert {r.missing_columns for r in rejects} == {"ID"}
    manifest = store.manifest().collect()
    assert [(m.status, m.rows_kept, m.rows_rejected) for m in manifest] == [("loaded", 1, 2)]


def test_reload_doubles_raw_rows_and_keeps_ledger(spark):
    files = {"dropzone/amexcc/jan.csv": CARD, "dropzone/amazon/orders.csv": ORDERS}
    f, l = drop_zone(spark, files)
    store = LedgerStore(spark, new_store_root(spark, "reload"))
    batch.ingest(spark, store, f, l)
    before = sorted(ledger.all_transactions(store, _seed(spark)).collect())
    batch.ingest(spark, store, f, l)
    raw = store.raw_rows()
    assert raw.count() == 12
    assert raw.where("load_id = 2 AND Tags != 'duplicate'").count() == 0
    assert sorted(ledger.all_transactions(store, _seed(spark)).collect()) == before
