"""Reports over one small, made-up drop zone, each against rows worked out by hand."""

from datetime import date
from decimal import Decimal

import pytest
from dropzone_tables import drop_zone
from pyspark.sql import functions as F

from ledgerflow.plans import jobs

FILES = {
    "dropzone/venmo/v.csv": ",,\nStatement,,\n,ID,Datetime,Type,Status,Note,From,To,Amount (total),Destination\n"
                            ",1,2024-03-31T23:30:00,Payment,Done,rent,Ann,Bob,- $5.00,\n,,,,,,,,,$3.00",
    "dropzone/amexsv/s.csv": "01/02/2024,Interest,1.50\n01/03/2024,Interest,1.50",
    "dropzone/amexcc/c.csv": "Date,Description,Amount,Extended Details,Category\n"
                             "01/05/2024,MARKET,-7.00,back,Shopping\n01/05/2024,MARKET,8.00,bought,Shopping",
    "dropzone/amazon/o.csv": "Order Date,Product Name,Total Owed,Purchase Order Number,Order ID\n01/05/2024,Lamp,7.00,P,1",
    "dropzone/amazon_digital/d.csv": "OrderDate,ProductName,OurPrice,ASIN,OrderId,GiftMessage\n"
                                     "02/01/2024,Film,2.99,B0,9,\n02/02/2024,Song,0.99,,8,hi",
    "dropzone/psecuch/bad.csv": "Date,Transaction Description,Amount\n01/01/2024,FEE,-1.00",
    "dropzone/psecuch/worse.csv": "Date,Text,Amount\n01/01/2024,FEE,-1.00",
}
SEED = ("merchant_id string, city string, region string, country string, phone_number string, url string, "
        "category string, tx_category string, gpt_category string")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    d = tmp_path_factory.mktemp("tables")
    files, lines = drop_zone(spark, FILES)
    seed = spark.createDataFrame([("MARKET", *[None] * 5, "AMAZON", None, None)], SEED)
    for name, table in (("statement_file", files), ("statement_line", lines), ("merchant_seed", seed)):
        table.coalesce(1).write.parquet(f"{d}/{name}.parquet")
    return str(d)


def test_scans_of_each_layout(spark, folder):
    found = jobs.csv_preamble_scan(spark, folder).where("record_no = 1").orderBy("position").collect()
    assert [(r.position, r.column_name, r.value) for r in found][:3] == [
        (1, None, None), (2, "ID", "1"), (3, "Datetime", "2024-03-31T23:30:00")]
    rows = jobs.csv_headerless_scan(spark, folder).orderBy("record_no").collect()
    assert [tuple(r)[1:] for r in rows] == [(1, "01/02/2024", "Interest", "1.50"), (2, "01/03/2024", "Interest", "1.50")]


def test_manifest_and_quarantine(spark, folder):
    files = {r.path.split("/", 1)[1]: r for r in jobs.ingest_manifest(spark, folder).collect()}
    assert {n: (r.status, r.rows_kept, r.rows_duplicate, r.rows_rejected) for n, r in files.items()} == {
        "venmo/v.csv": ("loaded", 1, 0, 1), "amexsv/s.csv": ("loaded", 2, 0, 0), "amexcc/c.csv": ("loaded", 2, 0, 0),
        "amazon/o.csv": ("loaded", 1, 0, 0), "amazon_digital/d.csv": ("loaded", 2, 0, 0),
        "psecuch/bad.csv": ("loaded", 1, 0, 0), "psecuch/worse.csv": ("failed", 0, 0, 0)}
    assert files["psecuch/worse.csv"].archived_name is None and files["venmo/v.csv"].archived_name.endswith("_v.csv")
    refused = jobs.header_signature_quarantine(spark, folder).where("NOT accepted").collect()
    assert [(r.path, r.signature) for r in refused] == [("dropzone/psecuch/worse.csv", "Date,Text,Amount")]


def test_ignored_fingerprints(spark, folder):
    rows = jobs.ignore_hashes(spark, folder, "amexsv").orderBy("record_no").collect()
    assert len(rows) == 2  # off by default
    left = jobs.ignore_hashes(spark, folder, "amexsv", [rows[0].unique_hash], True).collect()
    assert [(r.record_no, r.Tags) for r in left] == [(2, "")]


def test_views_by_name(spark, folder):
    counts = {r.view_name: r.row_count for r in jobs.ledger_sql_views(spark, folder).collect()}
    assert len(counts) == 16 and {n: c for n, c in counts.items() if c} == {
        "venmo_view": 1, "amexsv_view": 2, "amexcc_view": 2, "amazon_view": 1, "amazon_digital_view": 2,
        "psecuch_view": 1, "all_transactions": 7}
    assert spark.sql("SELECT sum(tx_amount) FROM venmo_view").first()[0] == Decimal("-5.0000")
    digital = jobs.view_amazon_digital(spark, folder).orderBy("record_no").collect()
    assert [(r.Account, r.tx_merchant, r.tx_amount, r.tx_category, r.tx_note) for r in digital] == [
        ("amazon_digital", "Film", Decimal("2.9900"), None, "B0, 9, "), ("amazon_digital", "Song", Decimal("0.9900"), None, None)]


def test_order_and_zone(spark, folder):
    rows = jobs.ledger_ordered(spark, folder).collect()
    assert [r.tx_date for r in rows] == sorted(r.tx_date for r in rows) and len(rows) == 7
    venmo = F.col("Account") == "venmo"
    assert jobs.all_transactions(spark, folder).where(venmo).first().tx_date == date(2024, 4, 1)  # the month rule's slip
    assert jobs.ledger_real_zone(spark, folder).where(venmo).first().tx_date == date(2024, 3, 31)


def test_audit_of_one_description(spark, folder):
    rows = jobs.match_audit(spark, folder, "MARKET").orderBy("tx_amount").collect()
    assert [(r.tx_amount, r.product, r.order_amount, r.order_date, r.tx_note) for r in rows] == [
        (Decimal("-8.0000"), None, None, None, None),
        (Decimal("7.0000"), "Lamp", Decimal("7.0000"), date(2024, 1, 5), "back - Lamp")]
    assert len(jobs.match_audit_sample(spark, folder, 1, "MARKET").collect()) == 1
