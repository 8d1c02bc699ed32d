"""Monthly spend and ledger changes over made-up statements."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from dropzone_tables import drop_zone
from ledgerflow.plans import batch, ledger
from ledgerflow.plans.store import MERCHANT_SCHEMA, LedgerStore, new_store_root

CARD = """Date,Description,Card Member,Account #,Amount,Extended Details,Category
01/15/2024,WEB SHOP,A PERSON,-11001,25.50,ref 1,Retail
01/20/2024,CAFE,A PERSON,-11001,-4.00,,Dining
pending,CAFE,A PERSON,-11001,6.25,,Dining"""
ORDERS = """Order ID,Order Date,Purchase Order Number,Total Owed,Product Name
111-1,2024-01-15T14:00:00Z,Not Applicable,25.50,Desk Lamp
111-2,2024-01-15T15:00:00Z,,25.50,Notebook"""


def _store(spark, files, arrived=None):
    store = LedgerStore(spark, new_store_root(spark, "reports"))
    batch.ingest(spark, store, *drop_zone(spark, files, arrived))
    return store


def test_monthly_spend_counts_a_charge_once(spark):
    store = _store(spark, {"dropzone/amexcc/jan.csv": CARD, "dropzone/amazon/orders.csv": ORDERS,
                           "dropzone/amexcc/again.csv": CARD})
    rows = {(r.Account, r.month): (r.money_in, r.money_out, r.transactions)
            for r in ledger.monthly_spend(store).collect()}
    january, zero = date(2024, 1, 1), Decimal(0)
    assert rows == {("amexcc", january): (Decimal("4.00"), Decimal("25.50"), 2),
                    ("amexcc", None): (zero, Decimal("6.25"), 1),
                    ("amazon", january): (Decimal("51.00"), zero, 2)}


def test_changes_show_a_note_that_an_order_replaced(spark):
    late = datetime(2024, 3, 1)
    store = _store(spark, {"dropzone/amexcc/jan.csv": CARD, "dropzone/amazon/orders.csv": ORDERS},
                   {"dropzone/amazon/orders.csv": late})
    dim = spark.createDataFrame([("WEB SHOP", None, None, None, None, None, "AMAZON", None, None)],
                                MERCHANT_SCHEMA)
    changes = ledger.ledger_changes(store, F.col("arrived_at") < F.lit(late), dim).collect()
    card = sorted((r.tx_note, r.copies_before, r.copies_after) for r in changes if r.Account == "amexcc")
    assert card == [("Desk Lamp", 0, 1), ("Notebook", 0, 1), ("ref 1", 1, 0)]
    assert sum(r.copies_after - r.copies_before for r in changes) == 3
    assert ledger.ledger_changes(store, F.lit(True), dim).count() == 0
