"""End-to-end jobs: the store, batch ingest, the ledger and per-report jobs."""
