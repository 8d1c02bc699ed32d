"""One-to-one matching and the provider retry walk, checked against sequential versions."""

import json
import os

import pyarrow.parquet as pq
import pytest

from ledgerflow.plans import jobs


def _walk(attempts, retry_limit=3):
    """Sequential retry walk over one batch's recorded attempts; returns the used attempt."""
    retries, names = retry_limit, len(attempts[0]["merchants"])
    for a in attempts:
        if retries <= 0 or names <= 0:
            return None
        reply = a["reply"]
        if reply is None:
            retries -= 1
            continue
        if not (reply.startswith("[") and reply.endswith("]")):
            names -= 1
            continue
        try:
            items = json.loads(reply)
        except ValueError:
            retries -= 1
            continue
        if isinstance(items, list) and all(isinstance(i, dict) for i in items):
            return a["attempt"]
        retries -= 1
    return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_enrich_merchants_uses_the_walked_attempt(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    replies = pq.read_table(f"{d}/enrichment_reply.parquet").to_pylist()
    batches = {}
    for r in replies:
        batches.setdefault(r["batch_id"], []).append(r)
    want = {}
    for b, attempts in batches.items():
        used = _walk(sorted(attempts, key=lambda a: a["attempt"]))
        if used is not None:
            reply = next(a["reply"] for a in attempts if a["attempt"] == used)
            want[b] = (used, len(json.loads(reply)))
    rows = jobs.enrich_merchants(spark, d).collect()
    got = {}
    for r in rows:
        got.setdefault(r.batch_id, [r.attempt, 0])[1] += 1
    assert {b: tuple(v) for b, v in got.items()} == want


def test_single_matching_pairs_in_order(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    pairs = jobs.match_card_orders(spark, d).collect()
    single = jobs.match_card_orders_single(spark, d).collect()
    cards = sorted({(p.card_file, p.card_record) for p in pairs})
    assert sorted((s.card_file, s.card_record) for s in single) == cards
    used = [(s.order_file, s.order_record) for s in single if s.order_file is not None]
    assert len(used) == len(set(used))
    candidates = {}
    for p in pairs:
        if p.order_file is not None:
            candidates.setdefault((p.card_file, p.card_record), set()).add(
                (p.order_file, p.order_record))
    for s in single:
        if s.order_file is not None:
            assert (s.order_file, s.order_record) in candidates[(s.card_file, s.card_record)]


def test_live_provider_batches_shrink_and_retry(spark):
    """A stub provider: cut-off reply for three names, an error once, JSON otherwise.

    The merchant names and metadata are made up for the test.
    """
    from ledgerflow.operators.enrichment import call_provider, enrich_merchants

    calls = {"n": 0}

    def provider(names):
        calls["n"] += 1
        if len(names) >= 3:
            return '[{"merchant": "' + names[0] + '", "city": " Cut'
        if calls["n"] == 2:
            raise RuntimeError("made-up provider outage")
        return json.dumps([{"merchant": n, "city": " Town ", "URL": "u"} for n in names])

    pending = spark.createDataFrame([("ALPHA",), ("BETA",), ("GAMMA",), (None,)],
                                    "merchant_id string").coalesce(1)
    log = call_provider(pending, provider, batch_size=3)
    rows = sorted((r.merchant_id, r.city, r.url, r.region)
                  for r in enrich_merchants(log).collect())
    assert rows == [("ALPHA", "Town", "u", ""), ("BETA", "Town", "u", "")]
    attempts = sorted((r.attempt, len(r.merchants), r.reply is None) for r in log.collect())
    assert attempts == [(1, 3, False), (2, 2, True), (3, 2, False)]
