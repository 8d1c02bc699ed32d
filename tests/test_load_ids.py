"""Batch loads and streams that share a store never replace each other's rows."""

from dropzone_tables import drop_zone

from ledgerflow.plans import batch
from ledgerflow.plans.store import LedgerStore, new_store_root

HEADER = "Transaction Date,Post Date,Description,Category,Type,Amount,Memo\n"


def _file(*merchants):
    """A made-up card statement with one charge for each merchant."""
    return HEADER + "\n".join(f"01/0{i}/2024,01/0{i}/2024,{m},Food,Sale,-{i}.00," for i, m in enumerate(merchants, 1))


def _loaded(store):
    return sorted((r.source_file.rsplit("/", 1)[-1], r.load_id) for r in store.raw_rows().collect())


def test_load_without_records_or_rejects(spark):
    store = LedgerStore(spark, new_store_root(spark, "loads"))
    files, lines = drop_zone(spark, {"dropzone/chasecc/only_header.csv": HEADER.strip()})
    assert batch.batch_ingest(spark, store, files, lines, refresh=False).first().rows_kept == 0
    assert store.rejects().count() == 0 and store.raw_rows().count() == 0


def test_a_replayed_load_keeps_its_id(spark):
    store = LedgerStore(spark, new_store_root(spark, "loads"))
    assert [store.load_id("a"), store.load_id(), store.load_id("a"), store.load_id("b")] == [1, 2, 1, 3]
