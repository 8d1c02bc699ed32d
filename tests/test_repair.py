"""Made-up files in quarantine, some of which only spell their column names differently."""

from dropzone_tables import drop_zone

from ledgerflow.plans import batch
from ledgerflow.plans.repair import repair_quarantined
from ledgerflow.plans.store import LedgerStore, new_store_root

FILES = {
    "dropzone/chasecc/a.csv": "Transaction Date,Description,Amount\n01/01/2024,CAFE,-1.00",
    "dropzone/chasecc/b.csv": "amount ,Transaction  Date,Description\n-1.00,01/01/2024,CAFE\n-2.00,01/02/2024,BAR",
    "dropzone/chasecc/c.csv": "Transaction Date,DESCRIPTION,Amount\n01/02/2024,BAR,-2.00\n01/03/2024,INN,-3.00",
    "dropzone/chasecc/d.csv": "Transaction Date,Description,Amount,Memo\n01/04/2024,X,-4.00,",
    "dropzone/chasecc/e.csv": "Transaction Date,Description,Amount,amount\n01/04/2024,X,-4.00,"}


def test_names_that_differ_in_case_or_space(spark):
    store = LedgerStore(spark, new_store_root(spark, "repair"))
    files, lines = drop_zone(spark, FILES)
    batch.batch_ingest(spark, store, files, lines, refresh=False)
    assert store.raw_rows().count() == 1
    found = {r.path[17:18]: tuple(r)[2:] for r in repair_quarantined(store, lines).collect()}
    assert found == {
        "b": ("loaded", ["amount ", "Transaction  Date"], ["Amount", "Transaction Date"], 2, 1, 0),
        "c": ("loaded", ["DESCRIPTION"], ["Description"], 2, 1, 0),
        "d": ("failed", [], [], 0, 0, 0), "e": ("failed", [], [], 0, 0, 0)}
    rows = store.raw_table("chasecc").orderBy("source_file", "record_no").collect()
    assert [(r.Description, float(r.Amount), r.Tags) for r in rows] == [
        ("CAFE", -1, ""), ("CAFE", -1, "duplicate"), ("BAR", -2, ""), ("BAR", -2, "duplicate"), ("INN", -3, "")]
    again = repair_quarantined(store, lines).collect()
    assert {r.path[17:18] for r in again} == {"d", "e"} and store.raw_rows().count() == 5
