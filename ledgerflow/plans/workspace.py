"""Stores built from a folder of drop-zone tables, shared by the jobs of one Spark application.

Ingesting the drop zone is the expensive step; reports over the ledger read the raw tables it
writes. Within one application each (tables folder, time mode) is ingested once into a fresh
store under the shared work root, and later reports reuse it.
"""

from __future__ import annotations

from ledgerflow.operators.ingest import MONTH_RULE
from ledgerflow.plans.batch import ingest, write_manifest
from ledgerflow.plans.store import LedgerStore, new_store_root, work_root
from ledgerflow.sources import tables

_STORES: dict[tuple, LedgerStore] = {}


def ingest_tables(spark, tables_dir: str, time_mode: str = MONTH_RULE,
                  name: str = "ledger") -> LedgerStore:
    """Ingests every listed statement file of a tables folder into a new store."""
    store = LedgerStore(spark, new_store_root(spark, name))
    run = ingest(spark, store, tables.statement_files(spark, tables_dir),
                 tables.statement_lines(spark, tables_dir), time_mode=time_mode)
    write_manifest(store, run.plan, run.staged, run.load_id)
    return store


def prepared_store(spark, tables_dir: str, time_mode: str = MONTH_RULE) -> LedgerStore:
    """The store ingested from `tables_dir` in this application, ingesting it on first use."""
    key = (spark.sparkContext.applicationId, work_root(spark), tables_dir.rstrip("/"), time_mode)
    if key not in _STORES:
        _STORES[key] = ingest_tables(spark, tables_dir, time_mode)
    return _STORES[key]
