"""Drop zones without files, or without those of some accounts, and fields and headers with line breaks."""

from datetime import datetime

import pytest
from dropzone_tables import drop_zone

from ledgerflow.functions.times import parse_datetime
from ledgerflow.plans import jobs

HEADER = "Transaction Date,Post Date,Description,Category,Type,Amount,Memo"
LEDGER_JOBS = ("ingest_manifest", "ingest_rejects", "header_signature_quarantine", "match_card_orders",
               "match_card_orders_single", "card_category_override", "match_audit", "match_audit_sample",
               "signed_amount", "counterparty", "compose_note", "required_columns", "ledger_monthly_spend",
               "dropzone_batch_ingest", "csv_header_scan", "drop_unnamed_columns", "merchant_refresh")
SEED = ("merchant_id string, city string, region string, country string, phone_number string, url string, "
        "category string, tx_category string, gpt_category string")


@pytest.fixture
def folder(spark, tmp_path):
    """Writes a drop zone of made-up files as tables and returns their folder."""
    def write(files):
        listed, lines = drop_zone(spark, files)
        tables = {"statement_file": listed, "statement_line": lines, "merchant_seed": spark.createDataFrame([], SEED)}
        for name, table in tables.items():
            table.coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def test_dates_with_line_breaks(spark):
    rows = spark.createDataFrame([("2024-01-15\n",), (" 1/5/24\r\n",), ("2024-01-15 08:30 ",), ("1/5\n/24",),
                                  ("2024-01-15\nx",)], "raw string")
    got = [r[0].parsed for r in rows.select(parse_datetime(rows.raw)).collect()]
    assert got == [datetime(2024, 1, 15), datetime(2024, 1, 5), datetime(2024, 1, 15, 8, 30), None, None]


def test_header_with_a_line_break_and_repeats(spark, folder):
    header = 'Transaction Date,"Long\n""name""",Memo,Memo,Amount'
    d = folder({"dropzone/chasecc/a.csv": header + '\n"1/2/2024\n","x\ny",one,two,-3.50'})
    names = ["Transaction Date", 'Long\n"name"', "Memo", "Memo", "Amount"]
    assert [r.column_name for r in jobs.drop_unnamed_columns(spark, d).orderBy("position").collect()] == names
    scanned = jobs.csv_header_scan(spark, d).orderBy("position").collect()
    assert [(r.column_name, r.value) for r in scanned] == list(
        zip(names, ["1/2/2024\n", "x\ny", "one", "two", "-3.50"]))
    row = jobs.header_signature_quarantine(spark, d).first()
    assert (row.signature, row.accepted) == (",".join(names), True)
    ledger = jobs.all_transactions(spark, d).first()
    assert (str(ledger.tx_date), float(ledger.tx_amount), ledger.tx_note) == ("2024-01-02", -3.5, "one")


def test_a_drop_zone_without_files(spark, folder):
    d = folder({})
    assert jobs.all_transactions(spark, d).count() == 0
    assert {name: getattr(jobs, name)(spark, d).count() for name in LEDGER_JOBS} == dict.fromkeys(LEDGER_JOBS, 0)


def test_a_drop_zone_without_card_files(spark, folder):
    d = folder({"dropzone/chasecc/a.csv": HEADER + "\n01/01/2024,01/01/2024,CAFE,Food,Sale,-2.00,"})
    counts = {name: getattr(jobs, name)(spark, d).count() for name in LEDGER_JOBS[3:8]}
    assert set(counts.values()) == {0} and jobs.all_transactions(spark, d).count() == 1
