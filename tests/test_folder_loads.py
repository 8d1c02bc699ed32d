"""Real CSV files on disk: stray quotes, quoted line breaks, odd file and folder names."""

import csv
import io
import random

from ledgerflow.plans import batch
from ledgerflow.plans.store import LedgerStore, new_store_root

HEADER = "Transaction Date,Post Date,Description,Category,Type,Amount,Memo\n"


def test_a_folder_with_odd_names_loads_once(spark, tmp_path):
    folder = tmp_path / "dropzone" / "chasecc"
    folder.mkdir(parents=True)
    (folder / "new file+100%.csv").write_text(
        HEADER + '01/01/2024,01/01/2024,5" PIPE,Home,Sale,-2.00,\n'
                 "01/02/2024,01/02/2024,CAFE,Food,Sale,-3.00,\n"
                 "01/03/2024,01/03/2024,CAFE,Food,Sale,-4.00,")
    store = LedgerStore(spark, new_store_root(spark, "folder"))
    summary = batch.load_folder(spark, store, str(tmp_path / "dropzone"), refresh=False).first()
    assert (summary.files_loaded, summary.rows_kept) == (1, 3)
    assert {r.source_file for r in store.raw_rows().collect()} == {"dropzone/chasecc/new file+100%.csv"}
    charges = store.raw_table("chasecc").orderBy("record_no").collect()
    assert [(r.Description, float(r.Amount)) for r in charges] == [
        ('5" PIPE', -2.0), ("CAFE", -3.0), ("CAFE", -4.0)]
