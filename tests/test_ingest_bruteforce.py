"""The Spark ingest agrees row for row with the sequential loader on the small tables."""

import os

import pytest

from bruteforce import ledger, load
from ledgerflow.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_raw_rows_match_sequential_loader(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    want, want_rejects, _ = load(d)
    got = {(r.source_file, r.record_no): (r.account, r.unique_hash, r.Tags)
           for r in jobs.tag_duplicates(spark, d).collect()}
    assert len(got) == len(want)
    diff = [k for k in want if got.get(k) != want[k]]
    assert not diff, [(k, want[k], got.get(k)) for k in diff[:5]]
    rejects = {(r.source_file, r.record_no): (r.account, r.unique_hash, r.missing_columns)
               for r in jobs.ingest_rejects(spark, d).collect()}
    assert rejects == want_rejects


def _key(row):
    return tuple((v is None, str(v) if v is not None else "") for v in row)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ledger_matches_row_by_row_derivation(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    want = sorted(ledger(d), key=_key)
    got = sorted((tuple(r) for r in jobs.all_transactions(spark, d).collect()), key=_key)
    assert len(got) == len(want)
    assert got == want
