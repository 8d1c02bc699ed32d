"""Small cases of matching, recurring charges, provider replies, long amounts and odd headers.

All names, amounts and replies are made up for the test.
"""

from datetime import date
from decimal import Decimal

from dropzone_tables import drop_zone
from pyspark.sql import functions as F

from ledgerflow.functions.money import render_stored_money
from ledgerflow.operators import matching
from ledgerflow.operators.enrichment import parse_enrichment_json
from ledgerflow.operators.recurring import recurring_charges
from ledgerflow.plans import batch
from ledgerflow.plans.store import LedgerStore, new_store_root


def test_replies_must_hold_one_array_of_objects(spark):
    replies = ['[{"merchant": "A"}, {"merchant": "B"}]', '[{"merchant": "A"}, null]',
               '[{"merchant": "A"}] and [1]', '[{"merchant": "A"}], [{"merchant": "B"}]', "[1]", "[]"]
    log = spark.createDataFrame([(i, 1, r) for i, r in enumerate(replies)],
                                "batch_id long, attempt int, reply string")
    assert sorted((r.batch_id, r.merchant_id) for r in parse_enrichment_json(log).collect()) == [
        (0, "A"), (0, "B")]


def test_long_amounts_read_as_doubles(spark):
    amounts = ["12345678901234.5678", "-99999999999999.9999", "123456789012.5000", "25.5000", "-0.0000"]
    shown = spark.createDataFrame([(a,) for a in amounts], "a string").select(render_stored_money(F.col("a")))
    assert [r[0] for r in shown.collect()] == [repr(float(a)) for a in amounts]


def test_ranks_continue_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(matching, "BLOCK_RECORDS", 3)
    rows = spark.createDataFrame([(1, f, n) for f in "ab" for n in range(10)], "g int, f string, n int")
    ranks = {(r.f, r.n): r._rank for r in matching.ranked(rows, ["g"], "f", "n").collect()}
    assert [ranks[k] for k in sorted(ranks)] == list(range(1, 21))


def test_recurring_charges_split_at_gaps(spark):
    days = [date(2023, 11, 5), date(2023, 12, 5), date(2023, 12, 20), date(2024, 1, 5),
            date(2024, 3, 5), date(2024, 4, 5)]
    ledger = spark.createDataFrame([(None, "GYM", Decimal("-9.99"), d) for d in days],
                                   "Account string, tx_merchant string, tx_amount decimal(18,4), tx_date date")
    assert [tuple(r) for r in recurring_charges(ledger).collect()] == [
        (None, "GYM", Decimal("-9.9900"), date(2023, 11, 1), date(2024, 1, 1), 3)]


def test_repeated_and_reserved_column_names(spark):
    text = "Transaction Date,Amount,Amount,Tags,tags\n01/02/2024,-1.00,7,x,y"
    store = LedgerStore(spark, new_store_root(spark, "names"))
    batch.ingest(spark, store, *drop_zone(spark, {"dropzone/chasecc/a.csv": text}))
    row = store.raw_table("chasecc").first()
    assert (row["Amount"], row["Amount.1"], row["Tags"], row["Tags (4)"], row["tags (5)"]) == (
        Decimal("-1.0000"), "7", "", "x", "y")
